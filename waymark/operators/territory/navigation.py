"""Traverse the territory hierarchy: ancestors, descendants and conversions between levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, union_all
from waymark.operators.territory.levels import FRANCE, LevelGraph
from waymark.operators.territory.rollup import TERRITORY_KEYS, explode_levels, roll_up

LINK_KEYS = ["child_level", "child_code", "parent_level", "parent_code"]
DIRECTIONS = ("SELF", "UP", "DOWN")


def navigate(
    selections: DataFrame,
    territories: DataFrame,
    links: DataFrame,
    directions: Sequence[str] = DIRECTIONS,
    levels: Sequence[str] = tuple(FRANCE.levels),
) -> DataFrame:
    """Return the selected ``territories``, their ancestors or their descendants at the given ``levels``.

    ``selections`` holds the selected levels and codes; its other columns identify each selection.
    Unknown and duplicate territories are ignored. Each output row has a ``direction`` and
    ``reached_from``, the number of selected territories it is reachable from.
    """
    if not directions or set(directions) - set(DIRECTIONS):
        raise ValueError(f"directions must be among {DIRECTIONS}")
    selected = selections.distinct().join(territories, TERRITORY_KEYS, "left_semi")
    closure = materialize(build_ancestor_closure(links))
    ancestor_keys = ["ancestor_level", "ancestor_code"]
    pairs_by_direction = {
        "SELF": territories.select(*TERRITORY_KEYS, *TERRITORY_KEYS),
        "UP": closure.select(*TERRITORY_KEYS, *ancestor_keys),
        "DOWN": closure.select(*ancestor_keys, *TERRITORY_KEYS),
    }
    pairs = union_all(
        pairs_by_direction[direction]
        .toDF(*TERRITORY_KEYS, "level", "code")
        .withColumn("direction", F.lit(direction))
        for direction in dict.fromkeys(directions)
    )
    selection_keys = selections.drop(*TERRITORY_KEYS).columns
    reachable = selected.join(
        pairs.filter(F.col("level").isin(*levels)), TERRITORY_KEYS
    )
    reachable = reachable.groupBy(*selection_keys, "level", "code", "direction").count()
    reachable = reachable.toDF(
        *selection_keys, *TERRITORY_KEYS, "direction", "reached_from"
    )
    attribute_cols = territories.drop(*TERRITORY_KEYS).columns
    return reachable.join(territories, TERRITORY_KEYS).select(
        *reachable.columns, *attribute_cols
    )


def build_territory_links(base: DataFrame, graph: LevelGraph = FRANCE) -> DataFrame:
    """Return the distinct child-to-parent edges in a base table. A child may have several parents."""
    link_structs = ", ".join(
        f"struct('{child}' AS child_level, {child.lower()} AS child_code,"
        f" '{parent}' AS parent_level, {parent.lower()} AS parent_code)"
        for child, parent in graph.links
    )
    return base.selectExpr(f"inline(array({link_structs}))").dropna().distinct()


def build_ancestor_closure(links: DataFrame, graph: LevelGraph = FRANCE) -> DataFrame:
    """Return every territory-ancestor pair with its shortest ``distance`` and number of ``paths``.

    Swap the two sides to look up descendants. The transitive closure is built top-down, so the
    many leaf zones are joined only once, against the few territories above them.
    """

    def filter_links(min_height: int) -> DataFrame:
        levels = [level for level in graph.levels if graph.height(level) >= min_height]
        return links.filter(F.col("child_level").isin(levels)).select(LINK_KEYS)

    max_child_height = max(map(graph.height, graph.levels)) - 1
    closure = filter_links(max_child_height).selectExpr(
        "*", "1 AS distance", "1L AS paths"
    )
    for height in reversed(range(max_child_height)):
        direct_links = filter_links(height)
        parent_closure = closure.toDF(
            "parent_level", "parent_code", "level", "code", "distance", "paths"
        )
        indirect_paths = direct_links.join(
            parent_closure, ["parent_level", "parent_code"]
        ).selectExpr(
            "child_level", "child_code", "level", "code", "distance + 1", "paths"
        )
        all_paths = direct_links.selectExpr("*", "1 AS distance", "1L AS paths").union(
            indirect_paths
        )
        closure = all_paths.groupBy(LINK_KEYS).agg(F.min("distance"), F.sum("paths"))
    return closure.toDF(
        *TERRITORY_KEYS, "ancestor_level", "ancestor_code", "distance", "paths"
    )


def convert_levels(
    links: DataFrame, conversions: Sequence[tuple[str, str]], graph: LevelGraph = FRANCE
) -> DataFrame:
    """Map all territories of one level to another, for each (from, to) pair of levels.

    Territories are joined on their *members*, the territories they contain at their common level.
    ``shared`` counts the members in common, and ``complete`` is true if they cover the whole target.
    """
    routes = [
        (source, graph.common_level(source, target), target)
        for source, target in conversions
    ]
    nodes = links.selectExpr(
        "stack(2, child_level, child_code, parent_level, parent_code) AS (common_level, member)"
    ).distinct()
    members = materialize(
        nodes.selectExpr("*", "common_level AS level", "member AS code")
        .union(build_ancestor_closure(links, graph).drop("distance", "paths"))
        .filter(
            F.col("common_level").isin([common_level for _, common_level, _ in routes])
        )
    )

    routes_expr = f"inline(array({', '.join(map(str, routes))})) AS (from_level, through, to_level)"
    sources = (
        members.selectExpr("*", routes_expr)
        .filter("level = from_level AND common_level = through")
        .selectExpr(
            "from_level", "code AS from_code", "to_level", "common_level", "member"
        )
    )
    targets = members.withColumnsRenamed({"level": "to_level", "code": "to_code"})
    target_keys = ["to_level", "to_code", "common_level"]
    return (
        sources.join(targets, ["common_level", "member", "to_level"])
        .groupBy("from_level", "from_code", *target_keys)
        .agg(F.expr("count(*) AS shared"))
        .join(targets.groupBy(target_keys).count(), target_keys)
        .selectExpr(
            "from_level",
            "from_code",
            *target_keys,
            "shared",
            "shared = count AS complete",
        )
    )


def extend_selections(
    selections: DataFrame,
    base: DataFrame,
    key: str,
    from_levels: Sequence[str],
    to_levels: Sequence[str],
) -> DataFrame:
    """Expand each mixed-level selection, identified by ``key``, to zones and roll up to ``to_levels``.

    ``selected_zones`` and ``all_zones`` measure the selection's coverage of each territory.
    """
    zones = selections.distinct().join(
        explode_levels(base, from_levels), TERRITORY_KEYS
    )
    zones = zones.select(key, *{"za", *map(str.lower, to_levels)}).distinct()
    selected_counts = roll_up(zones, to_levels, {"selected_zones": F.count("*")}, [key])
    total_counts = roll_up(base, to_levels, {"all_zones": F.count("*")})
    return selected_counts.join(total_counts, TERRITORY_KEYS).select(
        key, *TERRITORY_KEYS, "selected_zones", "all_zones"
    )
