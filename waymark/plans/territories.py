"""Build and refresh the working territory tables, and keep measure tables up to date."""

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    materialize,
    materialize_counted,
    union_all,
)
from waymark.functions.codes import COUNTRY, department_of
from waymark.operators.changes import before_image, snapshot_diff
from waymark.operators.lineage import updating
from waymark.operators.lineage.events import (
    conform_events,
    merger_members,
    filter_municipality_events,
)
from waymark.operators.territory import altitudes, building
from waymark.operators.territory.levels import FRANCE
from waymark.operators.territory.overrides import (
    apply_name_overrides,
    apply_parent_overrides,
)
from waymark.operators.territory.rollup import TERRITORY_KEYS, infer_parents, roll_up
from waymark.operators.territory.sources import (
    conform_hierarchy,
    edition,
    get_listed_municipalities,
)
from waymark.plans.loading import load_postal_hierarchy
from waymark.plans.publishing import (
    Publication,
    PublishResult,
    publish,
    publish_links,
    publish_territories,
)
from waymark.plans.steps import Steps
from waymark.sources.pages import extract_altitudes
from waymark.sources.tables import Tables
from waymark.sources.warehouse import DELETED, Warehouse

# The atlas describes the municipalities as of this date.
ATLAS_DATE = date(2009, 1, 1)
ARCHIVE_MARKER = "_A_"
OVERRIDDEN_BASE_TABLE = "imposed_base_territories"

_SOURCE_TABLES = ("current_territory_lists", "current_boundaries", "postal_territories")


class BuildMode(StrEnum):
    """Whether to rebuild the base table from scratch or update it from new sources."""

    CREATE = "create"
    UPDATE = "update"


def derive_base_table(tables: Tables, vintage: int) -> DataFrame:
    """Derive the base table for one edition directly from the input tables."""
    territory_lists = edition(tables.territory_lists, vintage)
    boundaries = edition(tables.boundaries, vintage)
    sites = building.find_dominant_sites(
        tables.addresses, tables.areas, territory_lists
    )
    return building.base_territories(tables.areas, territory_lists, boundaries, sites)


def with_postcode_zones(tables: Tables) -> Tables:
    """Return the tables at a coarser grain, with one zone per municipality and postcode."""
    zones = building.postcode_municipalities(tables.areas).selectExpr(
        "territory_code AS area_code",
        "postcode",
        "municipality_code",
        "common_former_code AS former_code",
        "substring(territory_name, length(postcode) + 2) AS town_name",
        "string(NULL) AS former_name",
        "reference_date",
        "any_active AS active",
    )
    zone_lookup = tables.areas.selectExpr(
        "area_code", "municipality_code || '-' || postcode AS zone"
    )

    def remap_area_codes(df: DataFrame) -> DataFrame:
        joined = df.join(zone_lookup, "area_code", "left")
        return joined.withColumn("area_code", F.coalesce("zone", "area_code")).select(
            df.columns
        )

    return tables.replace(
        areas=zones,
        streets=remap_area_codes(tables.streets),
        addresses=remap_area_codes(tables.addresses),
    )


def get_current_municipalities(tables: Tables, vintage: int) -> DataFrame:
    """Return one edition's municipalities, with boroughs in place of their parent cities."""
    return get_listed_municipalities(
        conform_hierarchy(edition(tables.territory_lists, vintage))
    )


def get_current_events(tables: Tables) -> DataFrame:
    """Return the conformed municipality-to-municipality events."""
    return filter_municipality_events(conform_events(tables.code_events))


def build_base(
    steps: Steps, tables: Tables, mode: BuildMode = BuildMode.CREATE
) -> DataFrame:
    """Load the edition's sources where needed, then create or update ``base_territories``.

    Each row's ``geo_date`` is the date its codes last changed.
    """
    store, vintage = steps.store, steps.edition.year

    def load_source(name: str, df: DataFrame) -> DataFrame:
        source_versions = tables.versions(name)
        return steps.table(
            f"current_{name}", lambda: edition(df, vintage), notes=source_versions
        )

    territory_lists, boundaries, postal_hierarchy = run_concurrently(
        store.spark,
        lambda: load_source("territory_lists", tables.territory_lists),
        lambda: load_source("boundaries", tables.boundaries.drop("outline")),
        lambda: load_postal_hierarchy(steps, tables),
    )
    sites = postal_hierarchy.filter("territory_level = 'CP'").withColumnRenamed(
        "territory_code", "postcode"
    )

    def build() -> int:
        if mode == BuildMode.UPDATE:
            refresh_base(store, territory_lists, sites, steps.edition)
        else:
            base = building.base_territories(
                tables.areas, territory_lists, boundaries, sites
            )
            store_base(store, base, tables.areas)
        return store.rows_written("base_territories")

    steps.run("base_territories", build, _SOURCE_TABLES, {"mode": mode})
    return store.read("base_territories")


def store_base(store: Warehouse, base: DataFrame, areas: DataFrame) -> DataFrame:
    """Overwrite ``base_territories``, setting ``geo_date`` to the date each zone last changed."""
    dates = areas.selectExpr("area_code AS za", "reference_date AS geo_date")
    return store.replace("base_territories", base.join(dates, "za"))


def refresh_base(
    store: Warehouse, territory_lists: DataFrame, sites: DataFrame, as_of: date
) -> DataFrame:
    """Upsert the base rows changed by new sources, and return all rows with a ``changed`` flag."""
    refreshed = building.refresh_base(
        store.read("base_territories"), territory_lists, sites, as_of
    )
    refreshed, changed_count = materialize_counted(refreshed, "changed")
    if changed_count:
        store.merge(
            "base_territories", refreshed.filter("changed").drop("changed"), ["za"]
        )
    return refreshed


def build_territories(
    steps: Steps,
    tables: Tables,
    mode: BuildMode = BuildMode.CREATE,
    overrides: bool = False,
) -> DataFrame:
    """Build ``territories``, partitioned by level, with each row's ``parents`` and known altitudes.

    If ``overrides`` is set, build from ``imposed_base_territories``, which includes the manual parent
    overrides, and apply the manual name overrides. Overrides never affect the official base table.
    """
    store = steps.store
    base, inputs = build_base(steps, tables, mode), [
        *_SOURCE_TABLES,
        "base_territories",
    ]
    if overrides:
        overridden_base = apply_parent_overrides(base, tables.territory_overrides)
        source_versions = tables.versions("territory_overrides")
        base = steps.table(
            OVERRIDDEN_BASE_TABLE,
            lambda: overridden_base,
            ["base_territories"],
            source_versions,
        )
        inputs.append(OVERRIDDEN_BASE_TABLE)

    def build() -> int:
        territory_lists = store.read("current_territory_lists")
        boundaries = store.read("current_boundaries")
        parents = (
            infer_parents(base, FRANCE.levels, FRANCE.levels[1:])
            .groupBy("child_level", "child_code")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(parent_level, parent_code)))"
                )
            )
            .toDF(*TERRITORY_KEYS, "parents")
        )
        territories = building.build_all_territories(
            base, territory_lists, boundaries, tables.lexicon
        )
        if overrides:
            territories = apply_name_overrides(territories, tables.territory_overrides)
        _store_territories(store, territories.join(parents, TERRITORY_KEYS, "left"))
        return store.rows_written("territories")

    steps.run(
        "territories",
        build,
        inputs,
        tables.versions("lexicon") | {"overrides": overrides},
    )
    return store.read("territories")


def release_territories(
    steps: Steps,
    tables: Tables,
    mode: BuildMode = BuildMode.CREATE,
    overrides: bool = False,
) -> PublishResult:
    """Build the country's territories, then publish them and their links."""
    territories = build_territories(steps, tables, mode, overrides)
    base = steps.store.read(OVERRIDDEN_BASE_TABLE if overrides else "base_territories")
    publish_links(steps.store, base, steps.edition)
    return publish_territories(steps.store, territories, steps.edition)


def municipality_altitudes(
    tables: Tables, municipalities: DataFrame, vintage: int
) -> DataFrame:
    """Compute altitude ranges for the given municipalities from manual values and downloaded pages.

    Only pages for these municipalities, and for those merged into them, are parsed.
    """
    members = merger_members(get_current_events(tables), ATLAS_DATE)
    members = members.filter(F.col("effective") <= date(vintage, 1, 1))
    codes = municipalities.select("municipality_code")
    subjects = codes.union(
        members.join(codes, "municipality_code").select("member_code")
    )
    page_altitudes = extract_altitudes(
        tables.downloads.join(subjects.toDF("subject"), "subject", "left_semi")
    )
    return altitudes.resolve_altitude_ranges(
        municipalities, page_altitudes, members, tables.lexicon
    )


def update_altitudes(
    store: Warehouse, tables: Tables, vintage: int, force: bool = False
) -> DataFrame:
    """Backfill ``municipality_altitudes`` and roll it up to ``territory_altitudes``.

    ``force`` also recomputes existing ranges. Unresolved municipalities go to ``missing_altitudes``.
    """
    municipalities = materialize(get_current_municipalities(tables, vintage))

    def find_missing(ranges: DataFrame) -> DataFrame:
        return municipalities.join(
            ranges.filter("z_min <= z_max"), "municipality_code", "left_anti"
        )

    is_incremental = store.exists("municipality_altitudes") and not force
    pending = (
        find_missing(store.read("municipality_altitudes"))
        if is_incremental
        else municipalities
    )
    new_ranges = municipality_altitudes(tables, pending, vintage)
    ranges = store.merge("municipality_altitudes", new_ranges, ["municipality_code"])
    rolled_up, _ = store.replace_all(
        {
            "territory_altitudes": altitudes.roll_up_altitudes(municipalities, ranges),
            "missing_altitudes": find_missing(ranges),
        }
    )
    if store.exists("territories"):
        _store_territories(store, store.read("territories").drop("z_min", "z_max"))
    return rolled_up


def update_zones(store: Warehouse, tables: Tables, target_date: date) -> DataFrame:
    """Update ``zones`` to the geography as of ``target_date``, seeding it from the register if absent.

    Before-images go to ``zones_history``. The streets and addresses of a zone that changed
    municipality are upserted with the new code into ``moved_streets`` and ``moved_addresses``.
    Returns every zone with its ``outcome`` and its counts of moved streets and addresses.
    """
    version = store.version("zones")
    areas = store.read("zones") if version else tables.areas
    zones, updated_count = materialize_counted(
        updating.update_zones(areas, get_current_events(tables), target_date),
        "outcome = 'UPDATED'",
    )
    updated = zones.filter("outcome = 'UPDATED'")
    moves = updated.filter("municipality_code != before.municipality_code")
    moves = moves.select("area_code", "municipality_code")
    streets = tables.streets.join(moves, "area_code")
    addresses = tables.addresses.join(moves, "area_code")
    if updated_count:
        changed_on = F.lit(target_date).alias("changed_on")
        before_images = updated.select("area_code", changed_on, before_image("before"))
        run_concurrently(
            store.spark,
            lambda: store.append(
                "zones_history", before_images, batch=f"version {version}"
            ),
            lambda: store.merge("moved_streets", streets, ["street_code"]),
            lambda: store.merge("moved_addresses", addresses, ["address_code"]),
        )
    if updated_count or not version:
        store.merge(
            "zones",
            (updated if version else zones).select(areas.columns),
            ["area_code"],
        )

    for name, df in (("streets_moved", streets), ("addresses_moved", addresses)):
        counts = df.groupBy("area_code").agg(F.expr(f"count(*) AS {name}"))
        zones = zones.join(counts, "area_code", "left").fillna(0, [name])
    return zones.drop("before")


def refresh_rollup(
    store: Warehouse, table: str, rolled_up: DataFrame, extra_keys: Sequence[str] = ()
) -> PublishResult:
    """Sync a stored roll-up with a newly computed one, writing only the rows that differ."""
    publication = Publication(
        table, (*TERRITORY_KEYS, *extra_keys), keeps_history=False
    )
    return publish(store, publication, rolled_up)


def restate_measures(
    store: Warehouse,
    table: str,
    columns: Sequence[str],
    events: DataFrame,
    target_date: date,
) -> DataFrame:
    """Restate a stored table of territory measures using the geography as of ``target_date``.

    COM measures are allocated to successor municipalities and rolled up again. Updated and deleted
    rows are archived under the level ``<level>_A_<geography_date>``. Returns the current rows,
    without writing anything if the table is already at the target date.
    """
    is_current = f"NOT contains(territory_level, '{ARCHIVE_MARKER}')"
    existing = store.read(table).filter(is_current)
    if existing.filter(F.col("geography_date") < target_date).isEmpty():
        return existing

    municipality_measures = existing.filter("territory_level = 'COM'").selectExpr(
        "territory_code AS municipality_code", "geography_date", *columns
    )
    allocated = updating.restate(municipality_measures, columns, events, target_date)
    aggregations = {name: F.sum(name) for name in columns}
    restated = roll_up(
        allocated.withColumn("dep", department_of("municipality_code")),
        {"COM": "municipality_code", "DEP": "dep", "PAYS": f"'{COUNTRY}'"},
        aggregations | {"source_codes": F.count_distinct("source_code")},
        ["geography_date"],
    )
    restated = materialize(restated.select(existing.columns))
    diff = snapshot_diff(
        existing, restated.select(*TERRITORY_KEYS, *columns), TERRITORY_KEYS
    )
    archive_level = F.expr(f"territory_level || '{ARCHIVE_MARKER}' || geography_date")
    superseded = diff.filter("change_sign IN ('!', '-')").select("old.*")
    deletes = diff.filter("change_sign = '-'").selectExpr(
        *TERRITORY_KEYS, f"true AS {DELETED}"
    )
    changes = union_all(
        [restated, superseded.withColumn("territory_level", archive_level), deletes]
    )
    return store.merge(table, changes, TERRITORY_KEYS).filter(is_current)


def _store_territories(store: Warehouse, territories: DataFrame) -> None:
    schema_template = territories.selectExpr(
        *TERRITORY_KEYS, "int(NULL) AS z_min", "int(NULL) AS z_max"
    )
    ranges = store.read_or_empty("territory_altitudes", schema_template).select(
        schema_template.columns
    )
    enriched = territories.join(ranges, TERRITORY_KEYS, "left")
    store.replace("territories", enriched, partition_by=["territory_level"])
