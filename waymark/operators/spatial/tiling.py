"""Recursively subdivide an extent into quadtree tiles until each tile's point count is within capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, materialize_counted, union_all

LEVELS_PER_PASS = 8


def build_quadtree_tiles(
    points: DataFrame, capacity: int = 1000, max_depth: int = 24
) -> DataFrame:
    """Build non-empty tiles of at most ``capacity`` points per srid, with their bounds and point count.

    A ``tile_key`` has one digit per level: 0 south-west, 1 south-east, 2 north-west, 3 north-east.
    Each point's full-depth key is computed up front. Key prefixes are then counted several levels
    per pass, and only points in tiles still over capacity continue, until ``max_depth`` is reached.
    """
    points = points.select("srid", "x", "y").dropna()
    ranges = (
        f"struct(min({axis}) AS low, max({axis}) AS high, 0L AS halves) {axis}_range"
        for axis in "xy"
    )
    roots = materialize(
        points.groupBy("srid").agg(F.expr("count(*) points"), *map(F.expr, ranges))
    )

    x_bits, y_bits = (
        f"bigint(conv(bin({_axis_bits(axis, max_depth)}), 4, 10))" for axis in "xy"
    )
    quadkey = f"lpad(conv({x_bits} + 2 * {y_bits}, 10, 4), {max_depth}, '0') AS path"
    pending_points = points.join(
        roots.filter(f"points > {capacity}"), "srid"
    ).selectExpr("srid", quadkey)
    pending_points = materialize(pending_points)
    leaves = [
        roots.filter(f"points <= {capacity}").selectExpr(
            "srid", "'' AS tile_key", "points"
        )
    ]
    needs_split = f"points > {capacity} AND length(tile_key) < {max_depth}"
    for start_depth in range(0, max_depth, LEVELS_PER_PASS):
        end_depth = min(start_depth + LEVELS_PER_PASS, max_depth)
        keyed_points = pending_points.selectExpr(
            "srid", "path", f"left(path, {end_depth}) AS tile_key"
        )
        tiles = (
            _count_prefixes(keyed_points, start_depth + 1)
            .filter(f"in_parent > {capacity}")
            .drop("in_parent")
        )
        tiles, pending_tile_count = materialize_counted(
            tiles, f"{needs_split} AND length(tile_key) = {end_depth}"
        )
        leaves.append(tiles.filter(f"NOT ({needs_split})"))
        if not pending_tile_count:
            break
        pending_points = keyed_points.join(
            tiles.filter(needs_split), ["srid", "tile_key"], "left_semi"
        )

    digit = "substring(tile_key, step, 1)"
    x_range = _bisect_axis("x", "length(tile_key)", f"{digit} IN ('1', '3')")
    y_range = _bisect_axis("y", "length(tile_key)", f"{digit} IN ('2', '3')")
    with_root_bounds = union_all(leaves).join(roots.drop("points"), "srid")
    return with_root_bounds.selectExpr(
        "*", f"{x_range} AS x", f"{y_range} AS y"
    ).selectExpr(
        "srid",
        "tile_key",
        "length(tile_key) AS depth",
        "x.low AS x_min",
        "y.low AS y_min",
        "x.high AS x_max",
        "y.high AS y_max",
        "points",
    )


def _count_prefixes(keyed_points: DataFrame, min_length: int) -> DataFrame:
    """Count the ``points`` under each ``tile_key`` prefix and under its parent tile (``in_parent``)."""
    sibling_window = "PARTITION BY srid, left(tile_key, length(tile_key) - 1)"
    return (
        keyed_points.groupBy("srid", "tile_key")
        .count()
        .selectExpr("*", f"explode(sequence({min_length}, length(tile_key))) AS depth")
        .groupBy("srid", F.expr("left(tile_key, depth) AS tile_key"))
        .agg(F.expr("sum(count) AS points"))
        .selectExpr("*", f"sum(points) OVER ({sibling_window}) AS in_parent")
    )


def _bisect_axis(axis: str, depth: str | int, in_upper_half: str) -> str:
    """Build SQL that bisects the root range ``r`` at each ``step``, recording each choice as a bit in ``halves``."""
    steps = f"slice(sequence(0, {depth}), 2, {depth})"
    return f"""aggregate({steps}, {axis}_range, (r, step) -> if(
        {in_upper_half},
        struct((r.low + r.high) / 2 AS low, r.high AS high, 2 * r.halves + 1 AS halves),
        struct(r.low AS low, (r.low + r.high) / 2 AS high, 2 * r.halves AS halves)))"""


def _axis_bits(axis: str, depth: int) -> str:
    """Build SQL for a coordinate's tile index along an axis, with one bit per bisection.

    A single division yields all the bits. Falls back to stepwise bisection only for points so close
    to a tile boundary that floating-point error could change the result.
    """
    low = f"{axis}_range.low"
    high = f"{axis}_range.high"
    epsilon = f"1e-13 * (abs({low}) + abs({high}))"
    lower_idx, upper_idx = (
        f"floor(try_divide({axis} - {low} {sign} {epsilon}, {high} - {low}) * {2**depth})"
        for sign in "-+"
    )
    bisection = _bisect_axis(axis, depth, f"{axis} >= (r.low + r.high) / 2")
    return f"if({lower_idx} = {upper_idx}, {lower_idx}, {bisection}.halves)"
