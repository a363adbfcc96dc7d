"""Node shared borders that were digitized with different vertices by inserting the missing ones.

Where a neighbour's vertex lies near an edge, as at a T-junction, the edge is split at that vertex. Both
outlines then have the same vertices along their border, and therefore the same edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.boxes import vertex_box
from waymark.functions.similarity import round_score
from waymark.operators.ranking import top_n_per_group
from waymark.operators.spatial.edges import (
    ENDPOINT_COLUMNS,
    EDGE_LENGTH,
    OUTLINE_KEYS,
    collect_outlines,
    explode_edges,
    normalize_edge_direction,
)
from waymark.operators.spatial.joins import join_points_to_boxes
from waymark.operators.spatial.snapping import SNAP_DISTANCE_M

_RING_KEYS = [*OUTLINE_KEYS, "polygon_no", "ring_no"]
_VERTEX_KEYS = [*OUTLINE_KEYS, "x", "y"]


def find_insertions(
    outlines: DataFrame, distance: float = SNAP_DISTANCE_M
) -> DataFrame:
    """Find the vertices (``x``, ``y``) of other outlines to insert into each cleaned outline.

    A vertex qualifies if it is missing from the outline and projects strictly inside an edge at most
    ``distance`` away, rounded to the millimetre. It is assigned to the nearest such edge (ties: smallest
    midpoint). ``vertex_no`` is the edge's start vertex and ``share`` is the fractional position along it.
    """
    endpoints = F.expr("array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y))")
    edges = materialize(
        explode_edges(outlines, OUTLINE_KEYS).withColumn(
            "box", vertex_box(endpoints, distance + 0.001)
        )
    )
    vertices = edges.selectExpr(*OUTLINE_KEYS, "x1 AS x", "y1 AS y")
    dot_product = "(x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)"
    cross_product = "(x - x1) * (y2 - y1) - (y - y1) * (x2 - x1)"
    candidates = (
        join_points_to_boxes(
            vertices.select("srid", "x", "y").distinct(), edges, ["srid"]
        )
        .withColumn(
            "share",
            F.expr(
                f"({dot_product}) / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
            ),
        )
        .withColumn(
            "away", round_score(F.expr(f"abs({cross_product}) / {EDGE_LENGTH}"), 3)
        )
        .filter(f"share > 0 AND share < 1 AND away <= {distance}D")
        .join(vertices, _VERTEX_KEYS, "left_anti")
    )
    order_by = [
        "away",
        F.expr("x1 + x2"),
        F.expr("y1 + y2"),
        "polygon_no",
        "ring_no",
        "vertex_no",
    ]
    return top_n_per_group(candidates, _VERTEX_KEYS, order_by).select(
        *_RING_KEYS, "vertex_no", "share", "x", "y"
    )


def insert_vertices(outlines: DataFrame, insertions: DataFrame) -> DataFrame:
    """Insert the vertices from ``find_insertions`` in order along each edge, keeping their coordinates."""
    affected = outlines.join(insertions, OUTLINE_KEYS, "left_semi")
    existing = explode_edges(affected, OUTLINE_KEYS).selectExpr(
        *_RING_KEYS, "vertex_no", "0D AS share", "x1 AS x", "y1 AS y"
    )
    vertices = existing.unionByName(insertions).withColumn(
        "vertex_no", F.struct("vertex_no", "share", "x", "y")
    )
    unchanged = outlines.join(insertions, OUTLINE_KEYS, "left_anti").select(
        *OUTLINE_KEYS, "outline"
    )
    return collect_outlines(vertices, OUTLINE_KEYS).unionByName(unchanged)


def compute_shared_lengths(outlines: DataFrame, output_col: str) -> DataFrame:
    """Compute the total length of the distinct edges that each outline shares with another outline."""
    edges = normalize_edge_direction(explode_edges(outlines, OUTLINE_KEYS)).select(
        *OUTLINE_KEYS, *ENDPOINT_COLUMNS
    )
    owner_count = F.count("*").over(Window.partitionBy("srid", *ENDPOINT_COLUMNS))
    edge_counts = (
        edges.repartition("srid", *ENDPOINT_COLUMNS)
        .distinct()
        .withColumn("owners", owner_count)
    )
    return edge_counts.groupBy(OUTLINE_KEYS).agg(
        F.expr(f"sum(if(owners > 1, {EDGE_LENGTH}, 0)) AS {output_col}")
    )
