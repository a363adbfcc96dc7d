"""Explode outlines into rings and edges, and rebuild outlines from vertices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import evaluate_once, rotate
from waymark.functions.outlines import clean_outline, signed_area

OUTLINE_KEYS = ["municipality_code", "srid"]
ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
EDGE_LENGTH = "hypot(x2 - x1, y2 - y1)"


def clean_outlines(df: DataFrame) -> DataFrame:
    """Clean each ``outline`` and drop the rows where the result is empty."""
    return df.withColumn("outline", evaluate_once(clean_outline("outline"))).filter(
        "size(outline) > 0"
    )


def explode_rings(
    outlines: DataFrame, keep_cols: Sequence[str], oriented: bool = False
) -> DataFrame:
    """Explode clean outlines into one row per ``ring``, with a zero-based ``polygon_no`` and ``ring_no``.

    If ``oriented`` is true, rings are wound so that the outline's interior is on their left.
    """
    rings = outlines.selectExpr(
        *keep_cols, "posexplode(outline) AS (polygon_no, polygon)"
    ).selectExpr(*keep_cols, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
    if not oriented:
        return rings
    needs_reversal = (signed_area("ring") > 0) != F.expr("ring_no = 0")
    return rings.withColumn(
        "ring", F.when(needs_reversal, F.reverse("ring")).otherwise(F.col("ring"))
    )


def explode_edges(
    outlines: DataFrame, keep_cols: Sequence[str], oriented: bool = False
) -> DataFrame:
    """Return one row per edge of ``explode_rings``, with a zero-based ``vertex_no`` and ``ENDPOINT_COLUMNS``."""
    rings = explode_rings(outlines, keep_cols, oriented)
    vertex_pairs = rings.withColumn("next", rotate("ring")).selectExpr(
        *keep_cols,
        "polygon_no",
        "ring_no",
        "posexplode(arrays_zip(ring, next)) AS (vertex_no, edge)",
    )
    return vertex_pairs.selectExpr(
        "* EXCEPT (edge)",
        "edge.ring.x AS x1",
        "edge.ring.y AS y1",
        "edge.next.x AS x2",
        "edge.next.y AS y2",
    )


def reverse_edges(edges: DataFrame, condition: str = "true") -> DataFrame:
    """Swap the endpoints of the edges that match the SQL ``condition``."""
    swaps = zip(ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2])
    return edges.withColumns(
        {
            col: F.expr(f"if({condition}, {opposite_col}, {col})")
            for col, opposite_col in swaps
        }
    )


def normalize_edge_direction(edges: DataFrame) -> DataFrame:
    """Put each edge's smaller endpoint first; ``forward`` is true if it was already in that order."""
    return reverse_edges(
        edges.selectExpr("*", "x1 < x2 OR x1 = x2 AND y1 < y2 AS forward"),
        "NOT forward",
    )


def collect_outlines(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild each ``outline`` from vertices ``x``, ``y`` numbered as in ``explode_edges``."""
    nesting_levels = (
        (["polygon_no", "ring_no"], "vertex_no", "struct(x, y)", "ring"),
        (["polygon_no"], "ring_no", "ring", "polygon"),
        ([], "polygon_no", "polygon", "outline"),
    )
    parts = vertices.repartition(*keys)
    for group_cols, order_col, element, output_col in nesting_levels:
        collect_expr = f"sort_array(collect_list(struct({order_col}, {element} AS part))).part AS {output_col}"
        parts = parts.groupBy(*keys, *group_cols).agg(F.expr(collect_expr))
    return parts


def line_edges(line: str) -> str:
    """Build SQL for the array of edge structs between consecutive vertices of a line."""
    return f"""transform(slice({line}, 2, size({line})), (head, i) ->
        struct({line}[i].x AS x1, {line}[i].y AS y1, head.x AS x2, head.y AS y2))"""


def side_of(edge: str, x: str, y: str) -> str:
    """Build SQL for an orientation test: positive if the point is left of the edge struct, 0 if collinear."""
    x1, y1, x2, y2 = (f"{edge}.{col}" for col in ENDPOINT_COLUMNS)
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def edges_cross(a: str, b: str) -> str:
    """Build a SQL predicate for whether two edge structs cross at a single point interior to both."""

    def separates_endpoints(edge: str, other: str) -> str:
        start_side, end_side = (
            side_of(edge, f"{other}.x{n}", f"{other}.y{n}") for n in (1, 2)
        )
        return f"{start_side} * {end_side} < 0"

    # Without the bounding box check, rounding could make distant collinear edges appear to cross.
    boxes_intersect = " AND ".join(
        f"least({edge}.{axis}1, {edge}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
        for edge, other in ((a, b), (b, a))
        for axis in "xy"
    )
    return f"{boxes_intersect} AND {separates_endpoints(a, b)} AND {separates_endpoints(b, a)}"
