"""Build the territory tables from the zones and one edition of the official sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import union_all
from waymark.functions.aggregates import (
    any_true,
    common_value,
    distinct_values,
    first_value_by,
    last_value_by,
)
from waymark.functions.codes import COUNTRY, department_of, is_overseas
from waymark.operators.dictionary.mining import get_lexicon_lists
from waymark.operators.territory.levels import FRANCE
from waymark.operators.territory.rollup import TERRITORY_KEYS, explode_levels, roll_up
from waymark.operators.territory.sources import (
    map_members_to_groups,
    get_listed_municipalities,
    repair_boundary_attributes,
)
from waymark.operators.updates import update_where

POSTAL_COLUMNS = {
    "PDC_PPDC": "site_code",
    "PPDC_PDC": "hub_code",
    "DEX": "directorate_code",
}


def find_dominant_sites(
    addresses: DataFrame, areas: DataFrame, territory_lists: DataFrame
) -> DataFrame:
    """Return the site serving the most active, publishable addresses per postcode, and its parents."""
    served_addresses = addresses.filter(
        "active AND publishable AND site_code IS NOT NULL"
    )
    zone_counts = served_addresses.groupBy("area_code", "site_code").count()
    site_counts = zone_counts.join(areas.select("area_code", "postcode"), "area_code")
    site_counts = site_counts.groupBy("postcode", "site_code").agg(
        F.expr("sum(count) AS count")
    )
    sites = territory_lists.filter("territory_level = 'SITE'").selectExpr(
        "territory_code AS site_code", "hub_code", "directorate_code"
    )
    return (
        site_counts.groupBy("postcode")
        .agg(
            F.expr("min_by(site_code, struct(-count, site_code)) AS site_code"),
            F.expr("sum(count) AS addresses"),
        )
        .join(sites, "site_code", "left")
    )


def build_postal_hierarchy(sites: DataFrame, territory_lists: DataFrame) -> DataFrame:
    """Build postcodes and their parent territories from the output of ``find_dominant_sites``.

    A row has a higher-level code only if all of its postcodes agree on that code.
    """
    aggregates = {name: common_value(name) for name in POSTAL_COLUMNS.values()}
    aggregates |= {"postcodes": F.count("*"), "addresses": F.sum("addresses")}
    territories = roll_up(sites, {"CP": "postcode", **POSTAL_COLUMNS}, aggregates)
    site_names = territory_lists.filter("territory_level = 'SITE'").select(
        "territory_code", "territory_name"
    )
    return territories.join(site_names, "territory_code", "left").selectExpr(
        *TERRITORY_KEYS,
        "if(territory_level = 'CP', territory_code, territory_name) AS territory_name",
        "if(territory_level = 'CP', site_code, NULL) AS site_code",
        "if(territory_level IN ('CP', 'PDC_PPDC'), hub_code, NULL) AS hub_code",
        "if(territory_level != 'DEX', directorate_code, NULL) AS directorate_code",
        "postcodes",
        "addresses",
    )


def base_territories(
    areas: DataFrame,
    territory_lists: DataFrame,
    boundaries: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Build the base table: one row per active zone with its code at each level.

    Boundaries take precedence over the territory lists, with the municipality code as the final
    fallback. A missing district or canton gets a placeholder code within its department, so that
    roll-up totals are preserved.
    """
    boundary_codes = boundaries.selectExpr(
        "municipality_code",
        "department_code AS drawn_department",
        "region_code AS drawn_region",
    )
    zones = areas.filter("active").join(boundary_codes, "municipality_code", "left")
    department = F.coalesce(
        "drawn_department", "department_code", department_of("municipality_code")
    )
    return (
        _with_sources(zones, territory_lists, sites)
        .withColumn("dep", department)
        .withColumn("overseas", is_overseas("dep"))
        .selectExpr(
            "area_code AS za",
            "concat_ws('-', former_name, postcode, town_name) AS zone_name",
            "municipality_code AS com",
            "city_code AS com_globale_arm",
            "coalesce(district_code, rpad(dep, greatest(length(dep), 4), 'Z')) AS arr",
            "coalesce(canton_code, rpad(dep, greatest(length(dep), 5), 'Z')) AS cv",
            "group_code AS epci",
            "dep",
            "coalesce(drawn_region, region_code, left(dep, 2)) AS reg",
            f"if(overseas, '{COUNTRY}O', '{COUNTRY}M') AS metropole_dom_tom",
            f"'{COUNTRY}' AS pays",
            "postcode AS cp",
            *(f"{name} AS {level.lower()}" for level, name in POSTAL_COLUMNS.items()),
        )
    )


def refresh_base(
    stored: DataFrame, territory_lists: DataFrame, sites: DataFrame, as_of: date
) -> DataFrame:
    """Update the stored base rows whose municipality or postcode appears in the new sources.

    Rows that differ are flagged as ``changed`` and have ``geo_date`` set to ``as_of``.
    """
    admin_updates = {
        "arr": "district_code",
        "cv": "canton_code",
        "dep": "department_code",
        "reg": "region_code",
        "epci": "coalesce(group_code, epci)",
    }
    postal_updates = {level.lower(): source for level, source in POSTAL_COLUMNS.items()}
    codes_sql = f"array({', '.join([*admin_updates, *postal_updates])})"
    zones = stored.selectExpr(
        "*", f"{codes_sql} AS was", "com AS municipality_code", "cp AS postcode"
    )
    return (
        _with_sources(zones, territory_lists, sites)
        .transform(update_where, "vintage IS NOT NULL", admin_updates)
        .transform(update_where, "site_code IS NOT NULL", postal_updates)
        .withColumn("changed", F.expr(f"NOT {codes_sql} <=> was"))
        .transform(update_where, "changed", {"geo_date": f"DATE '{as_of}'"})
        .select(*stored.columns, "changed")
    )


def postcode_municipalities(areas: DataFrame) -> DataFrame:
    """Aggregate zones by municipality and postcode to build the alternative base level."""
    town_names = F.array_join(distinct_values("town_name"), ", ")
    former_codes = F.array_join(distinct_values("former_code"), ",")
    return areas.groupBy("municipality_code", "postcode").agg(
        F.concat_ws("-", "municipality_code", "postcode").alias("territory_code"),
        F.concat_ws(" ", "postcode", town_names).alias("territory_name"),
        F.expr("count(*) AS zones"),
        F.expr("max(reference_date) AS reference_date"),
        any_true("active").alias("any_active"),
        common_value("former_code").alias("common_former_code"),
        F.when(F.count("former_code") > 0, former_codes).alias("former_codes"),
        first_value_by("former_name", "reference_date", "area_code").alias(
            "first_former_name"
        ),
        last_value_by("former_name", "reference_date", "area_code").alias(
            "last_former_name"
        ),
    )


def build_all_territories(
    base: DataFrame,
    territory_lists: DataFrame,
    boundaries: DataFrame,
    lexicon: DataFrame,
) -> DataFrame:
    """Return each territory in the base table with its name, legal form, population and zone count.

    Population is recorded per municipality, so it is only available on the administrative branch.
    Each municipality is counted once, regardless of how many zones it has.
    """
    population_levels = ["COM", *FRANCE.ancestors("COM")]
    populations = boundaries.selectExpr("municipality_code AS com", "population")
    territories = (
        explode_levels(base.join(populations, "com", "left"), FRANCE.levels)
        .groupBy(*TERRITORY_KEYS, "com", "population")
        .count()
        .groupBy(TERRITORY_KEYS)
        .agg(F.expr("sum(population) AS population"), F.expr("sum(count) AS zones"))
    )
    names = _resolve_territory_names(base, territory_lists, boundaries, lexicon)
    return territories.join(names, TERRITORY_KEYS, "left").select(
        *TERRITORY_KEYS,
        F.expr(
            "if(territory_level IN ('CP', 'METROPOLE_DOM_TOM', 'PAYS'), territory_code, named.name)"
            " AS territory_name"
        ),
        F.expr("if(territory_level = 'EPCI', named.legal_form, NULL) AS legal_form"),
        F.when(
            F.col("territory_level").isin(population_levels), F.col("population")
        ).alias("population"),
        "zones",
    )


def _resolve_territory_names(
    base: DataFrame,
    territory_lists: DataFrame,
    boundaries: DataFrame,
    lexicon: DataFrame,
) -> DataFrame:
    """Select each territory's name and legal form from the source with the lowest ``priority`` value."""
    listed_names = territory_lists.selectExpr(
        """explode(CASE territory_level
            WHEN 'COM' THEN array('COM_GLOBALE_ARM')
            WHEN 'CANOV' THEN array('CV')
            WHEN 'SITE' THEN array('PDC_PPDC', 'PPDC_PDC', 'DEX')
            ELSE array(territory_level) END) AS level""",
        "territory_code AS code",
        "territory_name AS name",
        "if(territory_level = 'CANOV', 2, 1) AS priority",
        "legal_form",
    )
    preferred_sources = (
        base.selectExpr("'ZA'", "za", "zone_name", "0"),
        repair_boundary_attributes(boundaries).selectExpr(
            "'COM'", "municipality_code", "municipality_name", "0"
        ),
        get_lexicon_lists(lexicon, "DEP_NAME")
        .dropna()
        .selectExpr("'DEP'", "term", "replacement", "0"),
    )
    candidates = union_all(
        [
            listed_names,
            *(df.toDF("level", "code", "name", "priority") for df in preferred_sources),
        ]
    )
    best_names = candidates.groupBy("level", "code").agg(
        F.expr("min(struct(priority, name, legal_form))")
    )
    return best_names.toDF(*TERRITORY_KEYS, "named")


def _with_sources(
    zones: DataFrame, territory_lists: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join zones to their listed municipality, inter-municipal group and postal site.

    The group is looked up by ``city_code`` when present, otherwise by ``municipality_code``.
    """
    groups = map_members_to_groups(territory_lists).selectExpr(
        "municipality_code AS member_code", "group_code"
    )
    return (
        zones.join(
            get_listed_municipalities(territory_lists), "municipality_code", "left"
        )
        .join(
            groups,
            F.expr("member_code = coalesce(city_code, municipality_code)"),
            "left",
        )
        .join(sites.select("postcode", *POSTAL_COLUMNS.values()), "postcode", "left")
    )
