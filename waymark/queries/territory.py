"""Queries that build and traverse the territory hierarchy and roll up measures over it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.execution import run_concurrently, materialize, materialize_all
from waymark.operators.territory import (
    altitudes,
    building,
    measures,
    navigation,
    sources,
)
from waymark.operators.territory.overrides import NAMED_LEVELS
from waymark.operators.territory.rollup import (
    TERRITORY_KEYS,
    explode_levels,
    infer_parents,
)
from waymark.operators.territory.sources import edition
from waymark.plans import loading, territories
from waymark.plans.geometry import load_zoning_points, load_municipality_outlines
from waymark.plans.reports import export
from waymark.plans.rollups import StoredRollup
from waymark.plans.steps import Steps
from waymark.queries import EDITION, PREVIOUS_EDITION, PREVIOUS_VINTAGE, VINTAGE
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse

CLIENT_INPUT_LEVELS = {"CP": "postcode", "COM": "municipality_code"}

# Conversions upward, downward and across the branches of the hierarchy.
LEVEL_CONVERSIONS = (
    ("COM", "REG"),
    ("DEP", "COM"),
    ("EPCI", "DEP"),
    ("CV", "EPCI"),
    ("CP", "COM"),
    ("DEP", "PDC_PPDC"),
)


def build_base_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active zone with its parent at each administrative and postal level."""
    return territories.derive_base_table(Tables(spark, data_dir), VINTAGE)


def build_postcode_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alternative base level, with one row per municipality and postcode."""
    return building.postcode_municipalities(Tables(spark, data_dir).areas)


def build_postal_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hierarchy of postcodes, delivery sites, hubs and directorates."""
    steps = Steps(Warehouse.scratch(spark), EDITION)
    return loading.load_postal_hierarchy(steps, Tables(spark, data_dir))


def build_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all territories from zone to country level, with their names and population."""
    steps = Steps(Warehouse.scratch(spark), EDITION)
    territories_df = territories.build_territories(steps, Tables(spark, data_dir))
    return territories_df.select(
        *TERRITORY_KEYS, "territory_name", "legal_form", "population", "zones"
    )


def override_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's parents and their names after applying manual overrides."""
    warehouse = Warehouse.scratch(spark)
    territories_df = territories.build_territories(
        Steps(warehouse, EDITION), Tables(spark, data_dir), overrides=True
    )
    official = warehouse.read("base_territories").selectExpr(
        "za", "com", "arr old_arr", "cv old_cv"
    )
    overridden = warehouse.read(territories.OVERRIDDEN_BASE_TABLE)
    names = (
        explode_levels(overridden, NAMED_LEVELS)
        .join(territories_df, TERRITORY_KEYS)
        .groupBy("za")
    )
    names = names.pivot("territory_level", list(NAMED_LEVELS)).agg(
        F.max("territory_name")
    )
    zones = official.join(overridden.select("za", "arr", "cv", "dep", "reg"), "za")
    zones = zones.selectExpr("*", "arr != old_arr OR cv != old_cv AS changed")
    return zones.join(
        names.toDF("za", *(f"{level.lower()}_name" for level in NAMED_LEVELS)), "za"
    )


def refresh_base_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last year's stored zones from this year's sources."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    territories.store_base(
        warehouse, territories.derive_base_table(tables, PREVIOUS_VINTAGE), tables.areas
    )
    territory_lists = edition(tables.territory_lists, VINTAGE)
    sites = building.find_dominant_sites(
        tables.addresses, tables.areas, territory_lists
    )
    return territories.refresh_base(warehouse, territory_lists, sites, EDITION).select(
        "za",
        "arr",
        "cv",
        "dep",
        "reg",
        "epci",
        "pdc_ppdc",
        "ppdc_pdc",
        "dex",
        "changed",
        "geo_date",
    )


def rollup_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures for in-service delivery points by territory and modification year."""
    tables = Tables(spark, data_dir)
    base = territories.derive_base_table(tables, VINTAGE)
    return measures.compute_delivery_measures(
        tables.delivery_points, tables.addresses, base
    )


def rollup_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the parents of higher-level territories from their zones."""
    levels = ["COM", "ARR", "CV", "EPCI", "CP"]
    base = materialize(build_base_territories(spark, data_dir))
    return infer_parents(base, levels, [*levels, "DEP", "REG"])


def refresh_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh last year's stored population rollup from this year's edition and return the changed rows."""
    warehouse = Warehouse.scratch(spark)
    boundaries = Tables(spark, data_dir).boundaries
    warehouse.replace(
        "population",
        measures.compute_population_totals(edition(boundaries, PREVIOUS_VINTAGE)),
    )
    current_totals = measures.compute_population_totals(edition(boundaries, VINTAGE))
    return territories.refresh_rollup(
        warehouse, "population", current_totals
    ).changes.selectExpr(
        *TERRITORY_KEYS,
        "change_sign",
        "old.municipalities AS old_municipalities",
        "old.population AS old_population",
        "new.municipalities",
        "new.population",
    )


def update_rollup_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update two columns of last year's address rollup for reassigned zones and changed addresses."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    base = territories.store_base(
        warehouse, territories.derive_base_table(tables, PREVIOUS_VINTAGE), tables.areas
    )
    rollup = StoredRollup(warehouse, "address_totals", measures.ADDRESS_MEASURES)
    active = tables.addresses.filter("active")
    territory_lists = edition(tables.territory_lists, VINTAGE)
    sites = building.find_dominant_sites(
        tables.addresses, tables.areas, territory_lists
    )
    before, refreshed_base = run_concurrently(
        spark,
        lambda: rollup.build(measures.with_address_counts(base, active)),
        lambda: territories.refresh_base(warehouse, territory_lists, sites, EDITION),
    )
    update_cols = ["housenumbers", "top_number"]
    after = rollup.update(
        measures.recount_affected_zones(refreshed_base, active, tables.address_changes),
        update_cols,
    )
    return after.join(
        before.select(*TERRITORY_KEYS, F.struct(*update_cols).alias("old")),
        TERRITORY_KEYS,
    ).select(
        *after.columns,
        F.col("old.housenumbers").alias("old_housenumbers"),
        (F.col("old") != F.struct(*update_cols)).alias("updated"),
    )


def linked_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy's transitive closure, with one row per territory and ancestor."""
    return navigation.build_ancestor_closure(_build_territory_links(spark, data_dir))


def extend_to_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map territories from one level to another through a level common to both."""
    return navigation.convert_levels(
        _build_territory_links(spark, data_dir), LEVEL_CONVERSIONS
    )


def navigate_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client file's municipalities and postcodes, with all their ancestors and descendants."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    territories_df = territories.build_territories(Steps(warehouse, EDITION), tables)
    links = materialize(
        navigation.build_territory_links(warehouse.read("base_territories"))
    )
    territory_lookup = territories_df.select(
        *TERRITORY_KEYS, "territory_name", "population"
    )
    return navigation.navigate(
        _get_client_territory_codes(tables), territory_lookup, links
    )


def extend_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EPCI groups, departments and postal sites that overlap each client file's territories."""
    return navigation.extend_selections(
        _get_client_territory_codes(Tables(spark, data_dir)),
        materialize(build_base_territories(spark, data_dir)),
        key="file_name",
        from_levels=list(CLIENT_INPUT_LEVELS),
        to_levels=["EPCI", "DEP", "PDC_PPDC"],
    )


def compare_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's member municipalities between last year's and this year's editions."""
    territory_lists = Tables(spark, data_dir).territory_lists
    return sources.compare_member_lists(
        territory_lists, PREVIOUS_VINTAGE, VINTAGE
    ).withColumns(
        {
            name: F.array_join(name, ",")
            for name in ("all_members", "new_members", "lost_members")
        }
    )


def update_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the altitude range of every municipality and its ancestor territories."""
    return territories.update_altitudes(
        Warehouse.scratch(spark), Tables(spark, data_dir), VINTAGE
    )


def select_altitude_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities whose altitudes need refreshing, and the pages to fetch."""
    tables = Tables(spark, data_dir)
    municipalities = materialize(
        territories.get_current_municipalities(tables, VINTAGE)
    )
    to_refresh = altitudes.find_municipalities_to_refresh(
        altitudes.build_page_keys(
            municipalities, edition(tables.territory_lists, VINTAGE)
        ),
        territories.municipality_altitudes(tables, municipalities, VINTAGE),
        territories.get_current_events(tables),
        since=PREVIOUS_EDITION,
    )
    return export(Warehouse.scratch(spark), "altitude_refresh", to_refresh)


def municipality_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population, area, altitude, neighbours and mailboxes per municipality, for use in maps."""
    tables = Tables(spark, data_dir)
    municipalities, outlines = materialize_all(
        territories.get_current_municipalities(tables, VINTAGE),
        load_municipality_outlines(tables, VINTAGE),
    )
    return measures.build_municipality_profiles(
        municipalities,
        edition(tables.boundaries, VINTAGE),
        outlines,
        territories.municipality_altitudes(tables, municipalities, VINTAGE),
        load_zoning_points(tables),
    )


def _get_client_territory_codes(tables: Tables) -> DataFrame:
    return explode_levels(tables.client_addresses, CLIENT_INPUT_LEVELS).select(
        "file_name", *TERRITORY_KEYS
    )


def _build_territory_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        navigation.build_territory_links(build_base_territories(spark, data_dir))
    )
