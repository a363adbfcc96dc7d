"""Compute areas, adjacency and shared borders for a polygon coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    materialize,
    materialize_all,
    force_shuffle_join,
)
from waymark.functions.aggregates import distinct_values
from waymark.functions.boxes import box_area, outline_box, box_intersection
from waymark.functions.outlines import ellipsoid_area, plane_area
from waymark.functions.projection import LOCAL_SRIDS
from waymark.functions.similarity import round_score
from waymark.operators.graph import connected_components
from waymark.operators.ranking import top_n_per_group
from waymark.operators.spatial.auditing import audit_outlines
from waymark.operators.spatial.dissolving import assemble_outlines
from waymark.operators.spatial.edges import (
    ENDPOINT_COLUMNS,
    EDGE_LENGTH,
    reverse_edges,
    explode_edges,
    normalize_edge_direction,
)
from waymark.operators.spatial.joins import join_boxes
from waymark.operators.spatial.topology import borders, build_topology
from waymark.operators.territory.rollup import TERRITORY_KEYS, roll_up

_PAIR_KEYS = ["group_code", "code_a", "code_b"]


def with_area(outlines: DataFrame) -> DataFrame:
    """Keep the outlines with a supported SRID and add their ellipsoidal ``area_km2``."""
    supported = outlines.filter(F.col("srid").isin(*LOCAL_SRIDS))
    return supported.withColumn("area_km2", ellipsoid_area("outline", "srid") / 1e6)


def dissolve_levels(
    outlines: DataFrame, levels: Mapping[str, str], code_col: str = "municipality_code"
) -> DataFrame:
    """Dissolve the outlines by territory and SRID, and count each territory's ``members``.

    ``levels`` maps levels to code columns. All levels share one topology, in which ``code_col``
    identifies the individual outlines.
    """
    keys = [*TERRITORY_KEYS, "srid"]
    aggregations = {"members": F.count("*"), "plane_area": F.sum("plane_area")}
    members = outlines.withColumn("plane_area", plane_area("outline"))
    totals, dissolved = run_concurrently(
        outlines.sparkSession,
        lambda: materialize(roll_up(members, levels, aggregations, ["srid"])),
        lambda: assemble_outlines(
            borders(build_topology(outlines, [code_col, *levels.values()]), levels),
            keys,
        ),
    )
    return totals.join(dissolved, keys, "left").fillna(0, ["edges", "perimeter_m"])


def find_neighbours(outlines: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Return ordered pairs of adjacent territories per level, with their shared edge count and length.

    ``levels`` maps levels to code columns. Territories that touch only at a vertex are not neighbours.
    """
    code_cols = list(levels.values())
    stack_args = ", ".join(
        f"'{level}', a.{code_col}, b.{code_col}" for level, code_col in levels.items()
    )
    shared_edges = _find_shared_edges(outlines, code_cols).selectExpr(
        f"stack({len(levels)}, {stack_args}) AS (territory_level, territory_code, neighbour_code)",
        "srid",
        *ENDPOINT_COLUMNS,
    )
    return (
        shared_edges.filter("territory_code != neighbour_code")
        .distinct()
        .groupBy(*TERRITORY_KEYS, "neighbour_code")
        .agg(
            F.expr("count(*) AS shared_edges"),
            F.expr(f"sum({EDGE_LENGTH}) AS border_m"),
        )
    )


def find_neighbours_from_topology(
    topology: DataFrame, levels: Mapping[str, str]
) -> DataFrame:
    """Derive the ordered pairs of ``find_neighbours`` from a topology whose owners have the levels' codes."""
    stack_args = ", ".join(
        f"'{level}', array_union(left.{col}, right.{col})"
        for level, col in levels.items()
    )
    shared_arcs = topology.selectExpr(
        f"stack({len(levels)}, {stack_args}) AS (territory_level, codes)"
    ).filter("size(codes) > 1")
    pairs = shared_arcs.withColumn("territory_code", F.explode("codes")).withColumn(
        "neighbour_code", F.explode("codes")
    )
    return pairs.filter("territory_code != neighbour_code").drop("codes").distinct()


def collect_neighbour_lists(territories: DataFrame, pairs: DataFrame) -> DataFrame:
    """Collect each territory's ``neighbours`` into a sorted list, which is empty if it has none."""
    joined = territories.select(TERRITORY_KEYS).join(pairs, TERRITORY_KEYS, "left")
    return joined.groupBy(TERRITORY_KEYS).agg(
        distinct_values("neighbour_code").alias("neighbours")
    )


def internal_borders(outlines: DataFrame) -> DataFrame:
    """Return the border ``lines`` between each pair of members of a group.

    ``stretches`` counts the border's connected components. A line is a run of consecutive edges on a
    ring of the first member, so the edges do not need to be chained.
    """
    members = outlines.filter("group_code IS NOT NULL")
    edges = normalize_edge_direction(
        explode_edges(members, ["group_code", "srid", "municipality_code"])
    )
    edge_keys = ["group_code", "srid", *ENDPOINT_COLUMNS]
    ring_keys = ["polygon_no", "ring_no"]
    edges = edges.repartition(*edge_keys).withColumnRenamed(
        "municipality_code", "code_a"
    )
    other_edges = force_shuffle_join(edges.selectExpr(*edge_keys, "code_a AS code_b"))
    shared_edges = edges.join(other_edges, edge_keys).filter("code_a < code_b")
    shared_edges = top_n_per_group(
        shared_edges, [*edge_keys, "code_a", "code_b"], [*ring_keys, "vertex_no"]
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_PAIR_KEYS, *ring_keys).orderBy("vertex_no")
    )
    line_id = F.xxhash64(*_PAIR_KEYS, *ring_keys, F.col("vertex_no") - row_number)
    shared_edges = materialize(
        reverse_edges(shared_edges, "NOT forward").withColumn("line", line_id)
    )

    endpoints = shared_edges.selectExpr(
        *_PAIR_KEYS, "line", "stack(2, x1, y1, x2, y2) AS (x, y)"
    )
    min_line_at_vertex = (
        F.min("line").over(Window.partitionBy(*_PAIR_KEYS, "x", "y")).alias("meets")
    )
    components = connected_components(
        endpoints.select("line", min_line_at_vertex).filter("line != meets")
    )
    lines = shared_edges.groupBy(*_PAIR_KEYS, "line").agg(
        F.expr("count(*) AS edges"),
        F.expr(f"sum({EDGE_LENGTH}) AS length"),
        F.expr(
            "sort_array(collect_list(struct(vertex_no, struct(x1 x, y1 y) v))).v AS starts"
        ),
        F.expr("max_by(struct(x2 x, y2 y), vertex_no) AS last"),
    )
    return (
        lines.join(components.toDF("line", "stretch"), "line", "left")
        .groupBy(_PAIR_KEYS)
        .agg(
            F.expr("sum(edges) AS shared_edges"),
            F.expr("int(count_if(coalesce(stretch, line) = line)) AS stretches"),
            F.expr("sum(length) AS border_m"),
            F.expr("sort_array(collect_list(array_append(starts, last))) AS lines"),
        )
    )


def pair_by_envelope(
    sources: DataFrame, targets: DataFrame, code_col: str
) -> DataFrame:
    """Match two sets of outlines one-to-one by the Dice coefficient (``dice``) of their bounding boxes.

    Each source is matched to its best target, and then only the best match per target is kept.
    """

    def get_distinct_boxes(outlines: DataFrame, box_col: str) -> DataFrame:
        # When outlines have the same bounding box, only the one with the smallest code can be matched.
        grouped = outlines.groupBy("srid", outline_box().alias(box_col))
        return grouped.agg(F.min(code_col).alias(f"{box_col}_code"))

    overlap_area = box_area(box_intersection("source", "target"))
    dice = 2 * overlap_area / (box_area("source") + box_area("target"))
    box_dfs = materialize_all(
        get_distinct_boxes(sources, "source"), get_distinct_boxes(targets, "target")
    )
    overlaps = (
        join_boxes(*box_dfs, ["srid"], ("source", "target"))
        .filter(overlap_area > 0)
        .select("source_code", "target_code", dice.alias("dice"))
    )
    dice_desc = round_score("dice", 9).desc()
    best_per_source = top_n_per_group(
        overlaps, ["source_code"], [dice_desc, "target_code"]
    )
    return top_n_per_group(best_per_source, ["target_code"], [dice_desc, "source_code"])


def compare_geometries(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Compare the geometries of keys present in both snapshots, returning ``is_same`` and a ``reason``.

    Outlines are compared by their audited areas, which are also returned, and points ``x``, ``y`` by
    distance. The reason is UNMEASURED for a missing, empty or self-intersecting geometry. Otherwise it
    is ANOTHER_SRID if the SRIDs differ, or CHANGED if the difference exceeds ``tolerance``.
    """
    area_exprs = []
    difference = "hypot(old.x - new.x, old.y - new.y)"
    if "outline" in new.columns:
        old, new = (
            audit_outlines(df.select(*keys, "srid", "outline"), keys)
            for df in (old, new)
        )
        area_exprs = [f"{side}.plane_area AS {side}_area" for side in ("old", "new")]
        difference = "abs(old.plane_area - new.plane_area)"
    reason = f"""CASE WHEN {difference} IS NULL THEN 'UNMEASURED'
                      WHEN NOT old.srid <=> new.srid THEN 'ANOTHER_SRID'
                      WHEN {difference} > {tolerance}D THEN 'CHANGED' END"""
    joined = old.alias("old").join(new.alias("new"), list(keys))
    return joined.selectExpr(
        *keys, f"{reason} IS NULL AS is_same", f"{reason} AS reason", *area_exprs
    )


def _find_shared_edges(outlines: DataFrame, code_cols: Sequence[str]) -> DataFrame:
    """Return each edge shared by two different outlines, with their codes as structs ``a`` and ``b``."""
    edges = normalize_edge_direction(explode_edges(outlines, ["srid", *code_cols]))
    edges_a = edges.select(
        "srid", *ENDPOINT_COLUMNS, F.struct(*code_cols).alias("a")
    ).repartition("srid", *ENDPOINT_COLUMNS)
    edges_b = force_shuffle_join(edges_a.withColumnRenamed("a", "b"))
    return (
        edges_a.join(edges_b, ["srid", *ENDPOINT_COLUMNS]).filter("a != b").distinct()
    )
