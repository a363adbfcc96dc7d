"""Thin points to a minimum spacing, highest degree first, without materializing point pairs.

All positions in a small grid cell are neighbours. When a few such cells form an isolated clique, the
cell aggregates alone determine which position is retained, regardless of the clique's size. The remaining
positions are thinned tile by tile, with each tile (*district*) buffered by a margin of surrounding points.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    ROWS_PER_BLOCK,
    materialize,
    materialize_counted,
    release,
    spread,
)
from waymark.functions.boxes import point_box
from waymark.operators.spatial.edges import OUTLINE_KEYS
from waymark.operators.spatial.joins import CELL_KEYS, explode_grid_cells, join_near

SPACING_M = 5.0
# Tile size and margin width, as multiples of the spacing.
DISTRICT_SPACINGS = 100
MARGIN_SPACINGS = 10

_GRID_KEYS = [*OUTLINE_KEYS, *CELL_KEYS]
_OUTCOME_SCHEMA = "seed_id bigint, degree bigint, is_removed boolean, is_open boolean"


def thin_points(
    points: DataFrame, spacing: float = SPACING_M, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the retained positions per municipality, with their ``points`` and original ``neighbours`` counts.

    Equivalent to repeatedly removing the position with the most neighbours within ``spacing``
    (ties: the largest ``seed_id``, which is the position's smallest point id). A position that ranks
    above all its neighbours is always removed before any of them, so distant parts of a municipality
    can be thinned in parallel.
    """
    radius = spacing + 0.0005
    positions = materialize(
        points.groupBy(*OUTLINE_KEYS, "x", "y").agg(
            F.expr("min(point_id) AS seed_id"), F.expr("count(*) AS points")
        )
    )
    with_cells = positions.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / (0.7 * radius)) for axis in "xy"}
    )
    candidates = with_cells.join(
        _find_cliques(with_cells, radius), _GRID_KEYS, "left"
    ).where("coalesce(seed_id = survivor, true)")
    candidates = candidates.selectExpr(
        *positions.columns, "members - 1 AS neighbours", "survivor IS NULL AS is_open"
    )
    state, unresolved_count = materialize_counted(candidates, "is_open")
    release(positions)

    iteration = 0
    while unresolved_count:
        outcomes = _run_thinning_pass(
            state.where("is_open"),
            radius,
            iteration,
            math.ceil(unresolved_count / rows_per_block),
        )
        remaining = (
            state.drop("is_open")
            .join(outcomes, "seed_id", "left")
            .where("is_removed IS NOT TRUE")
        )
        remaining = remaining.selectExpr(
            *positions.columns, "coalesce(neighbours, degree) AS neighbours", "is_open"
        )
        previous_state, (state, unresolved_count) = state, materialize_counted(
            remaining, "is_open"
        )
        release(previous_state)
        iteration += 1
    return state.drop("is_open")


def _find_cliques(positions: DataFrame, radius: float) -> DataFrame:
    """Find the cells that belong to an isolated clique, with its size (``members``) and ``survivor`` id."""
    cells = positions.groupBy(_GRID_KEYS).agg(
        *(
            F.expr(f"{bound}({axis}) AS {axis}_{bound}")
            for bound in ("min", "max")
            for axis in "xy"
        ),
        F.expr("count(*) AS members"),
        F.expr("min(seed_id) AS survivor"),
    )
    cells = cells.selectExpr("*", "x_min AS x", "y_min AS y")

    def filter_nearby_cells(box: str) -> str:
        squared_gaps = (
            f"pow(greatest(c.{axis}_min - {box}.{axis}_max, {box}.{axis}_min - c.{axis}_max, 0), 2)"
            for axis in "xy"
        )
        return f"filter(around, c -> {' + '.join(squared_gaps)} < {radius**2}D)"

    # Any cell within one radius of a cell's clique has its corner within three radii of that cell's corner.
    pairs = join_near(cells, cells, OUTLINE_KEYS, 3 * radius)
    neighbourhoods = pairs.groupBy("a").agg(F.collect_list("b").alias("around"))
    bbox_fields = ", ".join(
        f"array_{bound}(near.{axis}_{bound}) AS {axis}_{bound}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    return (
        neighbourhoods.selectExpr(
            "*", f"explode(array({filter_nearby_cells('a')})) AS near"
        )
        .selectExpr("*", f"explode(array(struct({bbox_fields}))) AS hull")
        .where(
            f"pow(hull.x_max - hull.x_min, 2) + pow(hull.y_max - hull.y_min, 2) < {radius**2}D"
        )
        .where(f"size({filter_nearby_cells('hull')}) = size(near)")
        .selectExpr(
            *(f"a.{key}" for key in _GRID_KEYS),
            "aggregate(near.members, 0L, (total, more) -> total + more) AS members",
            "array_min(near.survivor) AS survivor",
        )
    )


def _run_thinning_pass(
    unresolved: DataFrame, radius: float, iteration: int, num_blocks: int
) -> DataFrame:
    """Run one thinning pass and return each position's outcome. A removal in any tile applies globally.

    The grid shifts between passes so that a cluster is not always split at the same tile boundary.
    """
    tile_size = DISTRICT_SPACINGS * radius
    margin = MARGIN_SPACINGS * radius
    shift_exprs = (f"{axis} + {iteration * tile_size / 3}D AS {axis}" for axis in "xy")
    shifted = unresolved.selectExpr(
        *OUTLINE_KEYS, "seed_id", "struct(x, y) AS at", *shift_exprs
    )
    tiled = explode_grid_cells(
        shifted.withColumn("box", point_box(margin)), "box", f"{tile_size}D"
    )
    edge_distances = ", ".join(
        f"{axis} - cell_{axis} * {tile_size}D, (cell_{axis} + 1) * {tile_size}D - {axis}"
        for axis in "xy"
    )
    num_buckets = max(
        num_blocks, 4 * unresolved.sparkSession.sparkContext.defaultParallelism
    )
    tiled = tiled.select(
        *(*_GRID_KEYS, "seed_id", "at.*"),
        F.expr(f"least({edge_distances}) + {margin}D AS depth"),
        F.pmod(F.hash(*_GRID_KEYS), F.lit(num_buckets)).alias("lane"),
    )
    outcomes = (
        spread(tiled, "lane")
        .groupBy("lane")
        .applyInPandas(lambda rows: _thin_bucket(rows, radius), _OUTCOME_SCHEMA)
    )
    return outcomes.groupBy("seed_id").agg(
        F.expr("max(degree) AS degree"),
        F.expr("bool_or(is_removed) AS is_removed"),
        F.expr("bool_and(is_open) AS is_open"),
    )


def _thin_bucket(rows: pd.DataFrame, radius: float) -> pd.DataFrame:
    rows = rows.sort_values("seed_id", ascending=False, ignore_index=True)
    positions = rows[["x", "y", "depth"]].to_numpy().T
    outcomes = np.zeros((3, len(rows)), np.int64)
    for window_idx in rows.groupby(_GRID_KEYS).indices.values():
        outcomes[:, window_idx] = _thin_window(
            *map(partial(np.take, indices=window_idx), positions), radius
        )
    return rows[["seed_id"]].assign(
        degree=outcomes[0], is_removed=outcomes[1] > 0, is_open=outcomes[2] > 0
    )


def _thin_window(
    x: np.ndarray, y: np.ndarray, depth: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return each position's degree and whether it is removed or unresolved. Expects descending id order.

    ``depth`` is the distance to the edge of the buffered tile. A position's degree is known beyond one radius
    from that edge, and its neighbours' degrees beyond two. An undecidable position blocks lower-ranked neighbours.
    """
    column, row = (
        ((axis - axis.min()) // radius).astype(np.int64) + 1 for axis in (x, y)
    )
    height = row.max() + 2
    cells = column * height + row
    order = np.argsort(cells)
    strip_centres = cells[:, None] + height * np.arange(-1, 2)
    starts = np.searchsorted(cells[order], strip_centres - 1)
    ends = np.searchsorted(cells[order], strip_centres + 2)

    def query_radius(i: int) -> np.ndarray:
        candidates = np.concatenate(
            [order[start:end] for start, end in zip(starts[i], ends[i])]
        )
        return candidates[
            (x[candidates] - x[i]) ** 2 + (y[candidates] - y[i]) ** 2 < radius**2
        ]

    degrees = np.array([len(query_radius(i)) - 1 for i in range(len(x))])
    is_degree_known = depth > 1.01 * radius
    remaining_degrees = degrees.copy()
    priorities = degrees * is_degree_known
    is_removed, is_blocked = np.zeros((2, len(x)), bool)
    while priorities[current := priorities.argmax()] > 0:
        neighbours, priorities[current] = query_radius(current), 0
        if is_degree_known[neighbours].all() and not is_blocked[neighbours].any():
            is_removed[current] = True
            remaining_degrees[neighbours] -= 1
            priorities[neighbours] -= 1
        else:
            is_blocked[current] = True
    return degrees, is_removed, ~is_degree_known | (remaining_degrees > 0)
