"""Merge small detached polygons of outlines into the larger polygons that they touch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.arrays import evaluate_once
from waymark.functions.outlines import clean_polygon, polygon_area
from waymark.operators.graph import follow_chains
from waymark.operators.spatial.dissolving import dissolve
from waymark.operators.spatial.edges import explode_edges


def assign_pieces(
    outlines: DataFrame, code_col: str, group_cols: Sequence[str] = ("srid",)
) -> DataFrame:
    """Return one row per ``polygon`` (piece), with the ``final_code`` of the outline to merge it into.

    A piece is flagged ``is_fragment`` if it has at most half the area of its outline's largest piece.
    A fragment merges into the largest piece that shares a vertex with it, if that piece is larger.
    The target may be merged in turn, and ``hops`` is the length of that chain. Pieces are merged only
    if they match on ``group_cols``.
    """
    # The node struct identifies a piece and sorts by descending area, rounded to 0.01 square metres.
    node_expr = f"struct(-floor(piece_area * 100 + 0.5) AS smallness, {code_col} AS code, piece_no) AS node"
    pieces = materialize(
        outlines.selectExpr(
            code_col, *group_cols, "posexplode(outline) AS (piece_no, polygon)"
        )
        .withColumn("polygon", evaluate_once(clean_polygon("polygon")))
        .filter("polygon IS NOT NULL")
        .withColumns(
            {"piece_no": F.expr("piece_no + 1"), "piece_area": polygon_area("polygon")}
        )
        .selectExpr("*", node_expr)
    )
    max_areas = pieces.groupBy(code_col).agg(F.expr("max(-node.smallness) AS largest"))
    is_fragment = "-2 * node.smallness <= largest AS is_fragment"
    pieces = pieces.join(max_areas, code_col).selectExpr("*", is_fragment)

    merge_targets = materialize(_find_merge_targets(pieces, group_cols))
    terminal_nodes = (
        merge_targets.filter("NOT host.is_fragment")
        .selectExpr("host.node", "NULL")
        .distinct()
    )
    chains = follow_chains(
        merge_targets.selectExpr("node", "host.node AS next").union(terminal_nodes)
    )
    return pieces.join(chains, "node", "left").selectExpr(
        *pieces.drop("node", "largest").columns,
        f"coalesce(last.code, {code_col}) AS final_code",
        "coalesce(hops, 0) AS hops",
    )


def merge_pieces(
    pieces: DataFrame, code_col: str, group_cols: Sequence[str] = ("srid",)
) -> DataFrame:
    """Dissolve the pieces from ``assign_pieces`` into outlines by their ``final_code``."""
    reassigned = pieces.selectExpr(
        f"final_code AS {code_col}", *group_cols, "array(polygon) AS outline"
    )
    keys = [code_col, *group_cols]
    return dissolve(explode_edges(reassigned, keys, oriented=True), keys).select(
        *keys, "outline"
    )


def _find_merge_targets(pieces: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each fragment's ``host``: the largest piece sharing a vertex with it, or null if none is larger."""
    vertex_keys = [*group_cols, "x", "y"]
    vertices = pieces.selectExpr(
        "node", "is_fragment", *group_cols, "inline(flatten(polygon))"
    )
    fragment_vertices = vertices.filter("is_fragment")
    largest_per_vertex = (
        vertices.join(fragment_vertices.select(vertex_keys), vertex_keys, "left_semi")
        .groupBy(vertex_keys)
        .agg(F.expr("min(struct(node, is_fragment)) AS host"))
    )
    merge_target = F.expr(
        "min(if(host.node.smallness < node.smallness, host, NULL)) AS host"
    )
    return (
        fragment_vertices.join(largest_per_vertex, vertex_keys)
        .groupBy("node")
        .agg(merge_target)
    )
