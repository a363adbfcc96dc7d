"""Build the topology of a coverage, storing each border arc once with its left and right outlines.

An *arc* runs between two vertices where borders meet, diverge or touch, so all its edges have the same
owners. A territory's border at any level can then be selected by filtering arcs, without a shuffle, and
there are far fewer arcs than edges to assemble into rings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import materialize, spread
from waymark.operators.spatial.edges import explode_rings

# Arcs are also split at this vertex interval along a ring, to limit row size and per-task group size.
LONGEST_ARC = 1_000


def build_topology(outlines: DataFrame, owner_cols: Sequence[str]) -> DataFrame:
    """Materialize the arcs of cleaned outlines, each with an ``arc`` id, ``srid``, ``line``, ``left`` and ``right``.

    Each side is an array of structs of ``owner_cols``, which together must uniquely identify an outline.
    A side is empty on an exterior boundary, and has multiple entries only where outlines overlap.
    """
    ring_vertices = (
        explode_rings(
            outlines.select("srid", F.struct(*owner_cols).alias("owner"), "outline"),
            ["srid", "owner"],
            True,
        )
        .selectExpr(
            "srid",
            "struct(owner, polygon_no, ring_no) AS of",
            "size(ring) AS size",
            "ring",
        )
        .selectExpr(
            "* EXCEPT (ring)",
            """posexplode(arrays_zip(concat(slice(ring, -1, 1), slice(ring, 1, size - 1)), ring,
                concat(slice(ring, 2, size), slice(ring, 1, 1)))) AS (number, around)""",
        )
        .selectExpr(
            "srid",
            "around.ring.*",
            """struct(struct(of, number) AS leaving, struct(of, pmod(number - 1, size) AS number) AS arriving,
                around.`0` AS before, around.`2` AS after) AS visit""",
        )
    )
    vertices = (
        spread(ring_vertices, "srid", "x", "y")
        .groupBy("srid", "x", "y")
        .agg(F.collect_list("visit").alias("visits"))
    )
    is_pass_through = """visits[0].before != visits[0].after AND (size(visits) = 1
        OR size(visits) = 2 AND visits[0].before = get(visits, 1).after AND visits[0].after = get(visits, 1).before)"""
    is_split_point = f"NOT ({is_pass_through}) OR exists(visits, v -> v.leaving.number % {LONGEST_ARC} = 0) AS is_cut"
    # Deduplicate edges: of all the rings that share an edge, in either direction, only the first emits it.
    unique_edges = """filter(visits, v -> NOT exists(visits, other ->
        other.after = v.after AND other.leaving < v.leaving
        OR other.before = v.after AND other.arriving < v.leaving))"""
    side_template = (
        "sort_array(filter(visits, other -> other.{} = after).leaving.of.owner)"
    )
    edges = vertices.selectExpr("*", is_split_point).selectExpr(
        "*", f"inline({unique_edges})"
    )
    edges = edges.selectExpr(
        "srid",
        "leaving.*",
        f"leaving.number DIV {LONGEST_ARC} AS stretch",
        "after",
        f"""if(is_cut, struct(struct(x, y) AS vertex,
            {side_template.format("after")} AS left, {side_template.format("before")} AS right), NULL) AS head""",
    )
    partition_keys = ["srid", "of", "stretch"]
    runs = edges.withColumn(
        "run",
        F.count("head").over(Window.partitionBy(partition_keys).orderBy("number")),
    )
    arcs = runs.groupBy(*partition_keys, "run").agg(
        F.expr("any_value(head, true) AS head"),
        F.expr("sort_array(collect_list(struct(number, after))).after AS rest"),
    )
    line = "array_prepend(rest, head.vertex) AS line"
    return materialize(
        arcs.selectExpr(
            "monotonically_increasing_id() AS arc",
            "srid",
            line,
            "head.left",
            "head.right",
        )
    )


def borders(topology: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Return each territory's border ``line``s, oriented with the territory on the left.

    ``levels`` maps each level to an owner field. An arc is part of a territory's border if it occurs
    an odd number of times among the territory's members.
    """
    level_exprs = (
        f"transform({_odd_count_owners(f'left.{field}', f'right.{field}')}, odd -> struct('{level}' AS level, odd AS odd))"
        for level, field in levels.items()
    )
    border_arcs = topology.selectExpr(
        "srid", "line", f"inline(concat({', '.join(level_exprs)}))"
    )
    return border_arcs.selectExpr(
        "level AS territory_level",
        "odd.owner AS territory_code",
        "srid",
        _ORIENTED_LINE,
    )


def get_owner_borders(topology: DataFrame) -> DataFrame:
    """Return the border ``line``s of each distinct owner, with the owner's fields."""
    border_arcs = topology.selectExpr(
        "srid", "line", f"explode({_odd_count_owners('left', 'right')}) AS odd"
    )
    return border_arcs.selectExpr("srid", "odd.owner.*", _ORIENTED_LINE)


def get_exterior_arcs(topology: DataFrame) -> DataFrame:
    """Return each ``arc`` covered on one side only, as a ``line`` oriented with its ``owner`` on the right."""
    return topology.filter("(size(left) + size(right)) % 2 = 1").selectExpr(
        "arc",
        "srid",
        "if(size(left) > size(right), left, right)[0] AS owner",
        "if(size(left) > size(right), reverse(line), line) AS line",
    )


_ORIENTED_LINE = "if(odd.winding > 0, line, reverse(line)) AS line"


def _odd_count_owners(left: str, right: str) -> str:
    """Build SQL for the values with an odd total count in two arrays, each with its left minus right count."""
    winding = f"size({left}) - size(array_remove({left}, one)) - size({right}) + size(array_remove({right}, one))"
    owners = f"transform(array_union({left}, {right}), one -> struct(one AS owner, {winding} AS winding))"
    return f"filter({owners}, counted -> counted.winding % 2 != 0)"
