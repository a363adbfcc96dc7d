"""Views and published snapshots of the address hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import look_up
from waymark.functions.lexical import lookup
from waymark.functions.text import number_label
from waymark.operators.dictionary.entries import complement_label
from waymark.operators.ranking import top_n_per_group

ADDRESS_LEVELS = ("AREA", "STREET", "HOUSENUMBER", "COMPLEMENT")

# What an address's coordinates represent, by geocoding precision class.
POINT_KINDS = {
    1: "MUNICIPALITY_CENTER",
    2: "TOWN_HALL",
    3: "AREA",
    4: "STREET_CENTER",
    5: "STREET_SECTION_CENTER",
    6: "STREET_SECTION",
    7: "PARCEL",
    8: "ENTRANCE",
}
SAME_POINT_TOLERANCE_M = 0.001

_USABLE_POINT_CONDITION = """visible AND point_state = 1 AND geo_class >= 4
    AND x IS NOT NULL AND y IS NOT NULL AND srid IS NOT NULL"""


def address_view(
    addresses: DataFrame,
    streets: DataFrame,
    areas: DataFrame,
    territory_lists: DataFrame,
    level: str | None = None,
    live_only: bool = True,
) -> DataFrame:
    """Enrich addresses with their labels, locality, coordinates and serving site, optionally for one ``level``.

    A null or unmatched foreign key yields nulls and never drops the row.
    """
    filtered = addresses.filter("active AND publishable") if live_only else addresses
    if level is not None:
        filtered = filtered.filter(F.col("address_level") == level)
    streets = streets.filter("active") if live_only else streets
    street_names = streets.select("street_code", "street_name", "short_name")
    sites = territory_lists.filter("territory_level = 'SITE'").selectExpr(
        "territory_code AS site_code", "territory_name AS site_name"
    )
    complement = F.when(F.expr("address_level = 'COMPLEMENT'"), complement_label())
    return (
        filtered.withColumn("complement", complement)
        .drop("housenumber", "number_ext")
        .transform(
            look_up,
            _select_housenumbers(addresses),
            "number_code",
            spread_by="address_code",
        )
        .transform(look_up, street_names, "street_code", spread_by="address_code")
        .join(areas, "area_code", "left")
        .transform(look_up, sites, "site_code", spread_by="address_code")
        .selectExpr(
            "address_code",
            "address_level",
            "complement",
            "housenumber",
            "number_ext",
            "street_name",
            "short_name",
            "postcode",
            "municipality_code",
            "town_name",
            "former_name",
            "x",
            "y",
            "int(geo_class) AS geo_class",
            "site_code",
            "site_name",
        )
    )


def delivery_point_view(
    points: DataFrame, addresses: DataFrame, streets: DataFrame, areas: DataFrame
) -> DataFrame:
    """Enrich each delivery point with its address, mailbox totals and a ``usable`` flag."""
    address_keys = addresses.selectExpr(
        "address_code",
        "area_code",
        "street_code",
        "number_code",
        "active AND publishable AS live",
    )
    street_names = streets.select("street_code", "street_name")
    return (
        with_mailbox_totals(points)
        .transform(look_up, address_keys, "address_code", spread_by="point_id")
        .transform(
            look_up,
            _select_housenumbers(addresses),
            "number_code",
            spread_by="point_id",
        )
        .transform(look_up, street_names, "street_code", spread_by="point_id")
        .transform(look_up, areas, "area_code", spread_by="point_id")
        .selectExpr(
            "point_id",
            "address_code",
            "housenumber",
            "number_ext",
            "street_name",
            "area_code",
            "postcode",
            "municipality_code",
            "mailboxes",
            "no_ads",
            f"({_USABLE_POINT_CONDITION} AND live AND municipality_code IS NOT NULL) IS TRUE AS usable",
        )
    )


def with_mailbox_totals(points: DataFrame) -> DataFrame:
    """Add ``mailboxes`` and ``no_ads``, treating null counts as 0."""
    return points.selectExpr(
        "*",
        "coalesce(boxes_standard, 0L) + coalesce(boxes_other, 0L) AS mailboxes",
        "coalesce(boxes_no_ads, 0L) AS no_ads",
    )


def usable_points(
    points: DataFrame,
    addresses: DataFrame,
    areas: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the points suitable for building zone boundaries, with their declared zone and municipality.

    A usable point is in service, visible, geocoded to street-centre precision or better, and has a
    live address in a known zone. ``extra_columns`` lists additional address columns to include.
    """
    live_addresses = addresses.filter("active AND publishable").select(
        "address_code", "area_code", *extra_columns
    )
    zones = areas.selectExpr("area_code", "municipality_code", "active AS zone_active")
    return (
        points.filter(_USABLE_POINT_CONDITION)
        .join(live_addresses, "address_code")
        .join(zones, "area_code")
    )


def sample_addresses(
    addresses: DataFrame, areas: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` live house numbers per municipality, without replacement.

    Addresses are ordered by a seeded hash of their code, so the sample does not depend on
    partitioning or row order.
    """
    population = addresses.filter(
        "active AND publishable AND address_level = 'HOUSENUMBER'"
    )
    population = population.join(areas, "area_code").select(
        "municipality_code", "address_code"
    )
    order_by = [F.xxhash64(F.lit(seed), "address_code"), "address_code"]
    sampled = top_n_per_group(
        population, ["municipality_code"], order_by, sample_size, "draw_no"
    )
    population_sizes = population.groupBy("municipality_code").count()
    return sampled.join(population_sizes, "municipality_code").selectExpr(
        "municipality_code", "draw_no", "address_code", "count AS population_size"
    )


def register_snapshot(
    addresses: DataFrame, streets: DataFrame | None = None
) -> DataFrame:
    """Return active addresses in the register's movement schema, with ``element_name`` if ``streets`` is given."""
    columns = [
        "address_code",
        "address_level",
        "parent_code",
        "housenumber",
        "number_ext",
    ]
    columns += ["x", "y", "geo_class"]
    active = addresses.filter("active")
    if streets is None:
        return active.select(columns)
    street_names = streets.selectExpr(
        "street_code AS address_code", "'STREET' AS address_level", "street_name"
    )
    complement = F.when(F.expr("address_level = 'COMPLEMENT'"), complement_label())
    return (
        active.withColumn("label", complement)
        .join(street_names, ["address_code", "address_level"], "left")
        .selectExpr(*columns, "coalesce(street_name, label) AS element_name")
    )


def apply_movements(snapshot: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply each address's latest movement (change record) to the snapshot as a delete or an upsert."""
    latest = top_n_per_group(
        movements, ["address_code"], [F.desc("changed_at"), F.desc("change_id")]
    )
    unchanged = snapshot.join(
        movements.select("address_code"), "address_code", "left_anti"
    )
    return unchanged.unionByName(
        latest.filter("movement != 'S'").select(snapshot.columns)
    )


def mark_orphans(snapshot: DataFrame) -> DataFrame:
    """Add ``is_orphan``, true when no chain of parents at strictly higher levels leads to a zone."""
    parents = snapshot.filter("address_level = 'AREA'").selectExpr(
        "address_code AS parent_code", "1 AS depth"
    )
    for depth, level in enumerate(ADDRESS_LEVELS[1:-1], start=2):
        at_level = snapshot.filter(f"address_level = '{level}'")
        rooted = at_level.join(parents, "parent_code", "left_semi")
        parents = parents.union(rooted.selectExpr("address_code", f"{depth}"))
    row_depth = f"array_position(array{ADDRESS_LEVELS}, address_level)"
    is_rooted = f"address_level = 'AREA' OR depth < {row_depth}"
    return snapshot.join(parents, "parent_code", "left").selectExpr(
        *snapshot.columns, f"({is_rooted}) IS NOT TRUE AS is_orphan"
    )


def snapshot_entries(snapshot: DataFrame) -> DataFrame:
    """Count the ``uses`` of each street, number and complement entry in a snapshot with ``element_name``."""
    entry = F.when(
        F.expr("address_level = 'HOUSENUMBER'"),
        number_label("housenumber", "number_ext"),
    )
    entry = entry.when(
        F.expr("address_level IN ('STREET', 'COMPLEMENT')"), F.col("element_name")
    )
    entries = snapshot.select(
        F.expr("address_level AS element"), entry.alias("entry")
    ).dropna()
    return entries.groupBy("element", "entry").agg(F.expr("count(*) AS uses"))


def distinctive_points(snapshot: DataFrame) -> DataFrame:
    """Return the points to publish: street points, and house-number points that differ from their parent's."""
    geocoded = snapshot.filter("x IS NOT NULL AND y IS NOT NULL")
    parents = geocoded.selectExpr(
        "address_code AS parent_code", "x AS parent_x", "y AS parent_y"
    )
    return (
        geocoded.filter("address_level IN ('STREET', 'HOUSENUMBER')")
        .join(parents, "parent_code", "left")
        .filter(
            f"address_level = 'STREET' OR hypot(x - parent_x, y - parent_y) > {SAME_POINT_TOLERANCE_M}"
        )
        .select(
            "address_code",
            lookup("geo_class", POINT_KINDS, "UNKNOWN").alias("point_kind"),
            "x",
            "y",
        )
    )


def _select_housenumbers(addresses: DataFrame) -> DataFrame:
    return addresses.selectExpr(
        "address_code AS number_code", "housenumber", "number_ext"
    )
