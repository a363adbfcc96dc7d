"""Find the bounded regions that no outline covers, and merge the small ones into a neighbour.

*Exterior arcs* belong to only one outline. They are ordered into cycles in blocks, as a coastline can
be far too long for one task. With the uncovered side on the left, anticlockwise cycles enclose gaps.
The other cycles enclose covered areas, each an island in the smallest gap that contains it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import materialize, materialize_all
from waymark.functions.arrays import array_sum, bind
from waymark.functions.boxes import vertex_box
from waymark.functions.outlines import convert_vertex, line_length
from waymark.functions.projection import LOCAL_SRIDS, WEB_MERCATOR_SRID
from waymark.functions.similarity import round_score
from waymark.operators.ranking import top_n_per_group
from waymark.operators.spatial import topology
from waymark.operators.spatial.dissolving import assemble_outlines, order_arcs
from waymark.operators.spatial.edges import line_edges, side_of
from waymark.operators.spatial.joins import join_points_to_boxes

# Measured in Web Mercator, where areas are about twice their true size in France.
MAX_FILLED_GAP_M2 = 1_000_000
BAND_M = 2_000


@dataclass(frozen=True)
class Gaps:
    """The gaps found in a polygon coverage."""

    arcs: DataFrame
    """The coverage's topology."""
    gained: DataFrame
    """One row per ``arc`` that borders a filled gap, with the gap's ``recipient``."""
    summary: DataFrame
    """One row per ``gap``, with its location, area, neighbour count and the owner it merges into if ``filled``."""


def find_gaps(outlines: DataFrame, owner_cols: Sequence[str]) -> Gaps:
    """Find the gaps between clean outlines, and the neighbour that shares the longest border with each.

    ``owner_cols`` are an outline's code columns from coarsest to finest, such as municipality and
    zone. The longest border is selected at each level in turn.
    """
    arcs = topology.build_topology(
        outlines.filter(F.col("srid").isin(*LOCAL_SRIDS)), owner_cols
    )
    mercator_line = F.transform(
        "line", lambda v: convert_vertex(v, F.col("srid"), WEB_MERCATOR_SRID)
    )
    measures = {
        "area": _signed_area_term(F.col("line")),
        "web_area": bind(mercator_line, _signed_area_term),
        "border_m": line_length("line"),
    }
    ordered = order_arcs(
        topology.get_exterior_arcs(arcs).withColumns(
            measures | {"box": vertex_box("line")}
        ),
        ["srid"],
    )
    exterior_arcs, cycles = materialize_all(
        ordered.drop("place"), _summarize_cycles(ordered)
    )
    borders = materialize(
        _measure_gap_borders(
            exterior_arcs.join(_assign_cycles_to_gaps(exterior_arcs, cycles), "cycle"),
            owner_cols,
        )
    )
    filled_gap_arcs = borders.filter("filled").selectExpr(
        "explode(arcs) AS arc", "recipient"
    )
    summary = borders.filter("owner = recipient").selectExpr(
        *("gap", "srid", "least.x AS gap_x", "least.y AS gap_y"),
        *("plane_area", "neighbours", "owner.*", "border_m", "filled"),
    )
    return Gaps(arcs, filled_gap_arcs, summary)


def fill_gaps(outlines: DataFrame, gaps: Gaps, owner_cols: Sequence[str]) -> DataFrame:
    """Return the outlines with each small gap merged into its recipient."""
    keys = ["srid", *owner_cols]
    recipients = gaps.summary.filter("filled")
    updated_sides = {
        side: F.expr(
            f"if(recipient IS NOT NULL AND size({side}) < size({opposite}), array_append({side}, recipient), {side})"
        )
        for side, opposite in (("left", "right"), ("right", "left"))
    }
    borders = topology.get_owner_borders(
        gaps.arcs.join(gaps.gained, "arc", "left").withColumns(updated_sides)
    )
    merged = assemble_outlines(borders.join(recipients, keys, "left_semi"), keys)
    return (
        outlines.join(merged.selectExpr(*keys, "outline AS merged"), keys, "left")
        .withColumn("outline", F.coalesce("merged", "outline"))
        .select(outlines.columns)
    )


def _signed_area_term(line: Column) -> Column:
    """Return a line's contribution to the signed area of any ring that includes it (shoelace formula)."""
    end_vertices = F.slice(line, 2, F.size(line))
    return (
        array_sum(
            F.transform(
                end_vertices, lambda end, i: (line[i].x + end.x) * (end.y - line[i].y)
            )
        )
        / 2
    )


def _summarize_cycles(exterior_arcs: DataFrame) -> DataFrame:
    """Compute each ``cycle``'s signed ``area``, bounding ``box`` and a ``probe`` point on its boundary."""
    box_fields = ", ".join(
        f"{bound}(box.{axis}_{bound}) AS {axis}_{bound}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    return exterior_arcs.groupBy("srid", "cycle").agg(
        F.expr("sum(area) AS area"),
        F.expr(f"struct({box_fields}) AS box"),
        F.expr(
            "min(struct((line[0].x + line[1].x) / 2 AS x, (line[0].y + line[1].y) / 2 AS y)) AS probe"
        ),
    )


def _assign_cycles_to_gaps(exterior_arcs: DataFrame, cycles: DataFrame) -> DataFrame:
    """Map each ``cycle`` to the ``gap`` it borders, omitting cycles that border the unbounded exterior.

    Uses ray casting: a gap's shell encloses an island if an odd number of its edges cross a ray going
    east from the island's probe point. Only arcs in that point's horizontal band can cross the ray.
    """
    gap_shells = cycles.filter("area > 0").drop("probe")
    islands = cycles.filter("area <= 0").selectExpr(
        "srid", "cycle AS island", "probe.*"
    )
    band_expr = f"explode(sequence(floor(box.y_min / {BAND_M}), floor(box.y_max / {BAND_M}))) AS band"
    crosses_ray = f"(edge.y1 > y) != (edge.y2 > y) AND ({side_of('edge', 'x', 'y')} > 0) = (edge.y2 > y)"
    crossing_counts = (
        join_points_to_boxes(islands, gap_shells, ["srid"])
        .withColumn("band", F.floor(F.col("y") / BAND_M))
        .join(exterior_arcs.selectExpr("cycle", "line", band_expr), ["cycle", "band"])
        .groupBy("island", "cycle", "area")
        .agg(
            F.expr(
                f"sum(size(filter({line_edges('line')}, edge -> {crosses_ray}))) AS crossings"
            )
        )
    )
    innermost = top_n_per_group(
        crossing_counts.filter("crossings % 2 = 1"), ["island"], ["area", "cycle"]
    )
    return gap_shells.selectExpr("cycle", "cycle AS gap").union(
        innermost.select("island", "cycle")
    )


def _measure_gap_borders(
    exterior_arcs: DataFrame, owner_cols: Sequence[str]
) -> DataFrame:
    """Aggregate ``arcs`` and ``border_m`` by gap and ``owner``, and add the gap-level attributes."""
    sums = (F.sum(name).alias(name) for name in ("area", "web_area", "border_m"))
    borders = exterior_arcs.groupBy("gap", "srid", "owner").agg(
        *sums,
        F.expr("min(array_min(line)) AS least"),
        F.expr("collect_list(arc) AS arcs"),
    )
    gap_window = Window.partitionBy("gap")
    code_cols = [f"owner.{name}" for name in owner_cols]
    order_by = []
    for depth, code_col in enumerate(code_cols, start=1):
        length = F.sum("border_m").over(Window.partitionBy("gap", *code_cols[:depth]))
        borders = borders.withColumn(f"length_{depth}", round_score(length, 3))
        order_by += [F.desc(f"length_{depth}"), code_col]
    return borders.withColumns(
        {
            "least": F.min("least").over(gap_window),
            "plane_area": F.sum("area").over(gap_window),
            "filled": F.sum("web_area").over(gap_window) <= MAX_FILLED_GAP_M2,
            "neighbours": F.size(F.collect_set(code_cols[0]).over(gap_window)),
            "recipient": F.first("owner").over(gap_window.orderBy(*order_by)),
        }
    )
