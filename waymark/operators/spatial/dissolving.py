"""Chain border arcs into rings, and nest the rings into an outline.

Each arc is linked to its predecessor at its first vertex. Only the arc IDs are ordered along their
cycles, in blocks of bounded size, so no task holds a whole border until it collects the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    ROWS_PER_BLOCK,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    spread,
)
from waymark.functions.boxes import vertex_box
from waymark.functions.outlines import RING_TYPE, ring_length, signed_area
from waymark.operators.graph import order_cycles
from waymark.operators.ranking import top_n_per_group
from waymark.operators.spatial.edges import (
    ENDPOINT_COLUMNS,
    reverse_edges,
    explode_edges,
    normalize_edge_direction,
)
from waymark.operators.spatial.joins import ShapeIndex

# Arcs are partitioned into blocks by tile, so that a ring rarely crosses a block boundary.
TILE_SIZE_M = 20_000
# Outlines with more (hole, shell) pairs than this are nested with a spatial join.
MOST_NESTING_TESTS = 100_000

# A cycle that revisits a vertex has closed a separate ring, such as a hole that touches its shell.
_REPEATED_VERTEX_POSITION = (
    "int(array_position(transform(seen.trail, earlier -> earlier[0]), piece[0]))"
)
_SIMPLE_RINGS = f"""aggregate(
    transform(cuts, (cut, i) -> flatten(slice(runs, cut + 1, coalesce(get(cuts, i + 1), size(runs)) - cut))),
    struct(cast(array() AS array<{RING_TYPE}>) trail, cast(array() AS array<{RING_TYPE}>) rings),
    (seen, piece) -> if(
        {_REPEATED_VERTEX_POSITION} = 0,
        struct(array_append(seen.trail, piece) trail, seen.rings rings),
        struct(
            array_append(slice(seen.trail, 1, {_REPEATED_VERTEX_POSITION} - 1), piece) trail,
            array_append(seen.rings, flatten(slice(seen.trail, {_REPEATED_VERTEX_POSITION}, size(cuts)))) rings)),
    seen -> array_append(seen.rings, flatten(seen.trail)))"""

# A hole belongs to its smallest enclosing shell. Of the shells whose bounding box contains it, the
# largest needs no point-in-polygon test.
_SHELL_CONTAINS_HOLE = """size(filter(shells[i].ring, (a, n) -> exists(array(shells[i].ring[(n + 1) % size(shells[i].ring)]),
    b -> (a.y > hole.y) != (b.y > hole.y) AND hole.x < a.x + (hole.y - a.y) * (b.x - a.x) / (b.y - a.y)))) % 2 = 1"""
_ENCLOSING_SHELLS = f"""transform(holes, hole -> array_max(filter(
    array_compact(transform(shells.box, (box, i) ->
        if(hole.x >= box.x_min AND hole.x <= box.x_max AND hole.y >= box.y_min AND hole.y <= box.y_max, i, NULL))),
    (i, nth) -> nth = 0 OR {_SHELL_CONTAINS_HOLE})))"""
_NESTED_POLYGONS = f"""transform(array({_ENCLOSING_SHELLS}), homes -> concat(
    transform(shells, (shell, i) -> array_prepend(filter(holes, (hole, j) -> homes[j] = i).ring, shell.ring)),
    transform(filter(holes, (hole, j) -> homes[j] IS NULL), stray -> array(stray.ring))))[0]"""


def dissolve(
    edges: DataFrame, keys: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Run ``assemble_outlines`` on individual oriented edges. Edges that occur twice in a group cancel out."""
    border_edges = (
        normalize_edge_direction(edges)
        .groupBy(*keys, *ENDPOINT_COLUMNS)
        .agg(F.expr("sum(if(forward, 1, -1)) AS winding"))
        .filter("winding % 2 != 0")
    )
    line_expr = "array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)) AS line"
    return assemble_outlines(
        reverse_edges(border_edges, "winding < 0").selectExpr(*keys, line_expr),
        keys,
        rows_per_block,
    )


def assemble_outlines(
    arcs: DataFrame, keys: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Assemble each group's arcs into an ``outline``, with its number of ``edges`` and ``perimeter_m``.

    Each arc's ``line`` is expected to have the interior on its left.
    """
    keys = list(keys)
    ring_struct = F.expr("struct(-area AS smallness, box, x, y, ring)")
    groups = _build_rings(
        order_arcs(arcs.select(*keys, "line"), keys, rows_per_block), keys
    ).groupBy(keys)
    groups = groups.agg(
        F.expr("sum(size(ring)) AS edges"),
        F.sum(ring_length("ring")).alias("perimeter_m"),
        F.sort_array(F.collect_list(F.when(F.expr("area > 0"), ring_struct))).alias(
            "shells"
        ),
        F.sort_array(F.collect_list(F.when(F.expr("area <= 0"), ring_struct))).alias(
            "holes"
        ),
    )
    summary_cols = [*keys, "edges", "perimeter_m"]
    needs_join = f"bigint(size(shells)) * size(holes) > {MOST_NESTING_TESTS}"
    groups = groups.selectExpr(
        *summary_cols,
        f"if({needs_join}, NULL, {_NESTED_POLYGONS}) AS outline",
        f"if({needs_join}, shells || holes, NULL) AS rings",
    )
    groups, oversized_count = materialize_counted(groups, "rings IS NOT NULL")
    if not oversized_count:
        return groups.drop("rings")
    joined = groups.select(summary_cols).join(
        _nest_by_join(groups.selectExpr(*keys, "inline(rings)"), keys), keys
    )
    return groups.filter("rings IS NULL").drop("rings").union(joined)


def order_arcs(
    arcs: DataFrame, keys: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add each arc's ``cycle``, its position in it (``place``), and whether its ``line`` starts at a junction.

    Every vertex must have even degree within its group. Where several rings touch, each continues along
    the arc that bounds the angular sector on its left. Cycles are traced in both directions, and some
    lines reversed, only if overlapping outlines have produced arcs with conflicting directions.
    """
    links, metrics = materialize_with_metrics(
        _link_arc_ends(arcs, keys),
        ends=F.count("*"),
        conflicts=F.expr("count_if((node ^ previous) & 1 = 1)"),
    )
    locality_cols = [*keys, "tile_x", "tile_y", "x"]
    nodes = links.select(*locality_cols, "node", "previous", "is_junction")
    node_count = metrics["ends"]
    if metrics["conflicts"]:
        ordered = materialize(
            order_cycles(nodes, locality_cols, rows_per_block, node_count)
        )
        canonical_cycles = (
            ordered.groupBy("cycle")
            .agg(F.min("node").alias("least"))
            .filter("least & 1 = 0")
        )
        ordered = ordered.join(canonical_cycles, "cycle", "left_semi")
    else:
        ordered = order_cycles(
            nodes.filter("node & 1 = 0"), locality_cols, rows_per_block, node_count // 2
        )
    ordered = ordered.selectExpr(
        "node & -2 AS node",
        "node & 1 = 1 AS is_reversed",
        "cycle",
        "place",
        "is_junction",
    )
    ordered_arcs = (
        links.filter("node & 1 = 0")
        .select("node", *keys, "arc.*")
        .join(ordered, "node")
    )
    return ordered_arcs.withColumn(
        "line", F.expr("if(is_reversed, reverse(line), line)")
    ).drop("node", "is_reversed")


def _link_arc_ends(arcs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one ``node`` per direction of each arc, linked to its ``previous`` node.

    The even node is the forward direction and carries the arc's data.
    """
    # Sort first so that a retried task assigns the same IDs to its arcs.
    numbered_arcs = arcs.sortWithinPartitions(
        *keys, F.expr("slice(line, 1, 2)")
    ).select(
        *keys,
        F.struct(*arcs.drop(*keys).columns).alias("arc"),
        (2 * F.monotonically_increasing_id()).alias("node"),
    )
    stack_expr = """stack(2, arc.line[0], arc.line[1], node, arc,
        element_at(arc.line, -1), element_at(arc.line, -2), node + 1, NULL)"""
    endpoints = numbered_arcs.selectExpr(
        *keys, f"{stack_expr} AS (at, onward, node, arc)"
    ).selectExpr(
        *keys,
        "at.x",
        "at.y",
        "struct(atan2(onward.y - at.y, onward.x - at.x) AS heading, node, arc) AS leaving",
    )
    pair_offset = "int(ends[0].node & 1)"
    paired_end = f"ends[pmod(((i - {pair_offset}) ^ 1) + {pair_offset}, size(ends))]"
    ends_by_vertex = endpoints.groupBy(*keys, "x", "y").agg(
        F.sort_array(F.collect_list("leaving")).alias("ends")
    )
    return ends_by_vertex.selectExpr(
        *keys,
        "x",
        *(f"floor({axis} / {TILE_SIZE_M}) AS tile_{axis}" for axis in "xy"),
        "size(ends) > 2 AS is_junction",
        f"inline(transform(ends, (e, i) -> struct(e.node, e.arc, {paired_end}.node ^ 1 AS previous)))",
    )


def _build_rings(ordered_arcs: DataFrame, keys: list[str]) -> DataFrame:
    """Split the cycles into rings with no repeated vertex, each with a point ``x``, ``y`` on its boundary."""
    arc_struct = "struct(place, is_junction, slice(line, 1, size(line) - 1) AS run)"
    cycles = (
        spread(ordered_arcs, *keys)
        .groupBy(*keys, "cycle")
        .agg(F.expr(f"sort_array(collect_list({arc_struct})) AS stops"))
    )
    split_indices = "array_compact(transform(stops, (stop, i) -> if(i = 0 OR stop.is_junction, i, NULL)))"
    rings = cycles.selectExpr(*keys, "stops.run AS runs", f"{split_indices} AS cuts")
    return rings.selectExpr(*keys, f"explode({_SIMPLE_RINGS}) AS ring").select(
        "*",
        signed_area("ring").alias("area"),
        vertex_box("ring").alias("box"),
        *(F.expr(f"(ring[0].{axis} + ring[1].{axis}) / 2 AS {axis}") for axis in "xy"),
    )


def _nest_by_join(rings: DataFrame, keys: list[str]) -> DataFrame:
    """Build each group's ``outline``, joining every hole to its smallest enclosing shell (anticlockwise ring)."""
    rings = materialize(rings.withColumn("ring_id", F.monotonically_increasing_id()))
    holes = rings.filter("smallness >= 0").select(*keys, "ring_id", "x", "y")
    shells = rings.filter("smallness < 0").selectExpr(
        "*", "ring_id AS shell", "array(array(ring)) AS outline"
    )
    shell_keys = [*keys, "shell", "smallness"]
    enclosing_shells = ShapeIndex(
        explode_edges(shells, shell_keys), shell_keys
    ).containing(holes)
    parents = top_n_per_group(
        enclosing_shells, ["ring_id"], [F.desc("smallness"), "shell"]
    ).select("ring_id", "shell")
    polygons = rings.join(parents, "ring_id", "left").groupBy(
        *keys, F.coalesce("shell", "ring_id")
    )
    polygons = polygons.agg(
        F.expr("sort_array(collect_list(struct(smallness, ring))) AS rings")
    )
    return polygons.groupBy(keys).agg(
        F.expr("transform(sort_array(collect_list(rings)), p -> p.ring) AS outline")
    )
