"""Voronoi cells around the thinned delivery points of multi-zone municipalities.

Seeds are partitioned into square tiles, with smaller tiles in denser municipalities to limit the
seeds per tile. Each cell is first clipped against the seeds in its own tile and that tile's halo.
Only a seed inside one of the cell's circumcircles (centred on a vertex and passing through the
cell's seed) can clip it further, so the few cells whose circumcircles extend beyond the halo are
also clipped against the other tiles those circles overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    materialize,
    materialize_counted,
    spread,
    union_all,
)
from waymark.functions.arrays import evaluate_once
from waymark.functions.boxes import (
    box,
    covers,
    outline_box,
    box_intersection,
    point_box,
    vertex_box,
)
from waymark.functions.similarity import round_score
from waymark.operators.ranking import top_n_per_group
from waymark.operators.spatial.carving import CELL_SCHEMA, carve_cells
from waymark.operators.spatial.edges import OUTLINE_KEYS
from waymark.operators.spatial.joins import (
    CELL_KEYS,
    explode_grid_cells,
    join_near,
    join_points_to_boxes,
)
from waymark.operators.spatial.thinning import SPACING_M, thin_points

# Seeds are 5 m apart, so a tile of the smallest size always stays below this limit.
SEEDS_PER_TILE = 3_200
TILE_SIZES_M = (2000.0, 1000.0, 500.0, 250.0)

_HALO_FRACTION = 0.25
_TILE_KEYS = ["municipality_code", "frame", "tile", *CELL_KEYS]


def build_labelled_cells(
    points: DataFrame, outlines: DataFrame, margin: float = 0.0
) -> DataFrame:
    """Build each seed's Voronoi cell as a ``ring``, with its ``points`` count and ``area_code``.

    The cells partition the bounding box of the municipality's outline, padded by ``margin``. Each
    cell is assigned to the zone whose points in that cell have the highest total precision.
    """
    zone_points = _get_multi_zone_points(points, outlines)
    frames = outlines.select(*OUTLINE_KEYS, outline_box(margin).alias("frame"))
    seeds = thin_points(zone_points)
    cells, (assignments, unmatched_count) = run_concurrently(
        points.sparkSession,
        lambda: voronoi_cells(seeds.join(frames, OUTLINE_KEYS)),
        lambda: materialize_counted(
            _with_nearest_seed(zone_points, seeds), "seed_id IS NULL"
        ),
    )
    # Nearly every point has a seed within a few metres; only unmatched points need the cell join.
    if unmatched_count:
        fallback = join_nearest_cells(
            assignments.filter("seed_id IS NULL").drop("seed_id"),
            cells,
            ["point_id"],
            decimals=3,
        )
        assignments = assignments.filter("seed_id IS NOT NULL").union(
            fallback.select(assignments.columns)
        )
    cell_labels = (
        assignments.groupBy("seed_id", "area_code")
        .agg(F.expr("sum(geo_class) AS weight"), F.expr("count(*) AS points"))
        .groupBy("seed_id")
        .agg(
            F.expr("min_by(area_code, struct(-weight, area_code)) AS area_code"),
            F.expr("sum(points) AS points"),
        )
    )
    return cells.join(cell_labels, "seed_id")


def voronoi_cells(
    seeds: DataFrame, tile_sizes: Sequence[float] = TILE_SIZES_M
) -> DataFrame:
    """Compute the Voronoi cell of each ``seed_id`` as a ``ring``, clipped to its ``frame``."""
    tile_x, tile_y = _seed_tile()
    is_home = ((tile_x == F.col("cell_x")) & (tile_y == F.col("cell_y"))).alias(
        "is_home"
    )
    seeds = materialize(seeds.select("municipality_code", "frame", "seed_id", "x", "y"))
    tiles = materialize(
        _explode_tiles(
            _with_tile_size(seeds, tile_sizes),
            box_intersection("frame", _box_around_seed(_HALO_FRACTION)),
        )
        .groupBy(_TILE_KEYS)
        .agg(F.collect_list(F.struct("seed_id", "x", "y", is_home)).alias("seeds"))
    )
    pending = spread(tiles, *_TILE_KEYS).selectExpr(
        "*", "filter(seeds, s -> s.is_home) AS cells"
    )
    search_box, radius_tiles = _tile_halo_box(), 4
    completed = []
    while True:
        cells = pending.mapInArrow(carve_cells, CELL_SCHEMA).withColumn(
            "circles", _circumcircles_box()
        )
        cells = cells.withColumn("is_open", ~covers(search_box, "circles"))
        cells, open_count = materialize_counted(cells, "is_open")
        completed.append(cells.filter("NOT is_open"))
        if not open_count:
            return union_all(completed).select(
                "municipality_code", "seed_id", "x", "y", "ring"
            )
        search_box = _box_around_seed(radius_tiles)
        radius_tiles = 8 * radius_tiles
        pending = _clip_cells_by_tiles(
            cells.filter("is_open"), box_intersection("circles", search_box), tiles
        )


def join_nearest_cells(
    points: DataFrame, cells: DataFrame, keys: Sequence[str], decimals: int
) -> DataFrame:
    """Join each point, identified by ``keys``, to the stored cell with the nearest seed.

    Distances are rounded to ``decimals`` places, and ties are broken by the smallest ``seed_id``.
    """
    cell_boxes = cells.withColumn(
        "box", evaluate_once(vertex_box("ring", margin=1.0))
    ).drop("ring")
    cell_boxes = cell_boxes.withColumnsRenamed({"x": "seed_x", "y": "seed_y"})
    return _select_nearest(
        join_points_to_boxes(points, cell_boxes, ["municipality_code"]), keys, decimals
    )


def _select_nearest(pairs: DataFrame, keys: Sequence[str], decimals: int) -> DataFrame:
    distance = round_score(F.expr("hypot(x - seed_x, y - seed_y)"), decimals)
    return top_n_per_group(pairs, keys, [distance, "seed_id"])


def _get_multi_zone_points(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the active-zone points in each outline's bounding box, if they span multiple zones."""
    bounded_points = materialize(
        points.filter("zone_active")
        .join(
            outlines.select(*OUTLINE_KEYS, evaluate_once(outline_box()).alias("box")),
            OUTLINE_KEYS,
        )
        .filter(covers("box", point_box()))
        .select("point_id", *OUTLINE_KEYS, "area_code", "geo_class", "x", "y")
    )
    municipalities = bounded_points.groupBy("municipality_code").agg(
        F.expr("min(area_code) != max(area_code) AS is_contested")
    )
    return bounded_points.join(
        municipalities.filter("is_contested"), "municipality_code", "left_semi"
    )


def _with_nearest_seed(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add the ``seed_id`` of the nearest seed within ``2 * SPACING_M``, or null if there is none."""
    pairs = join_near(points, seeds, ["municipality_code"], 2 * SPACING_M)
    pairs = pairs.selectExpr("a.*", "b.seed_id", "b.x AS seed_x", "b.y AS seed_y")
    return points.join(
        _select_nearest(pairs, ["point_id"], decimals=3).select("point_id", "seed_id"),
        "point_id",
        "left",
    )


def _with_tile_size(seeds: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Add ``tile``, the largest size that keeps a municipality's tiles within ``SEEDS_PER_TILE``."""
    candidates = seeds.withColumn("tile", F.explode(F.lit(list(sizes))))
    seed_counts = candidates.groupBy("municipality_code", "tile", *_seed_tile()).count()
    size_limit_sql = f"min(if(count > {SEEDS_PER_TILE}, tile, double('inf')))"
    best_size = F.array_max(
        F.filter(F.lit(list(sizes)), lambda size: size < F.col("too_large"))
    )
    size_limits = seed_counts.groupBy("municipality_code").agg(
        F.expr(size_limit_sql).alias("too_large")
    )
    tile_sizes = size_limits.select(
        "municipality_code", F.coalesce(best_size, F.lit(min(sizes))).alias("tile")
    )
    return seeds.join(tile_sizes, "municipality_code")


def _seed_tile() -> tuple[Column, Column]:
    """Return the x and y indices of the seed's tile, relative to the frame's minimum corner."""
    return tuple(F.expr(f"floor(({axis} - frame.{axis}_min) / tile)") for axis in "xy")


def _box_around_seed(radius_tiles: float) -> Column:
    """Return the square extending ``radius_tiles`` tiles from the seed in each direction."""
    return box(
        *(
            F.expr(f"{axis} {sign} {radius_tiles}D * tile")
            for sign in "-+"
            for axis in "xy"
        )
    )


def _tile_halo_box() -> Column:
    """Return the bounding box of the seed's tile, including its halo."""
    (tile_x, tile_y), tile_size = _seed_tile(), F.col("tile")
    x_min = F.col("frame.x_min") + (tile_x - _HALO_FRACTION) * tile_size
    y_min = F.col("frame.y_min") + (tile_y - _HALO_FRACTION) * tile_size
    side_length = (1 + 2 * _HALO_FRACTION) * tile_size
    return box(x_min, y_min, x_min + side_length, y_min + side_length)


def _circumcircles_box() -> Column:
    """Return the bounding box of a cell's circumcircles, clipped to the frame."""
    bounds = (
        f"array_{bound}(transform(ring, v -> v.{axis} {sign} sqrt(pow(v.x - x, 2) + pow(v.y - y, 2))))"
        for bound, sign in (("min", "-"), ("max", "+"))
        for axis in "xy"
    )
    return box_intersection("frame", box(*map(F.expr, bounds)))


def _explode_tiles(rows: DataFrame, region: Column) -> DataFrame:
    """Explode each row into one row per tile that intersects its ``region``."""
    bounds = (
        f"region.{axis}_{bound} - frame.{axis}_min"
        for bound in ("min", "max")
        for axis in "xy"
    )
    shifted = rows.withColumn("region", region).withColumn(
        "region", box(*map(F.expr, bounds))
    )
    return explode_grid_cells(shifted, "region", "tile")


def _clip_cells_by_tiles(
    cells: DataFrame, region: Column, tiles: DataFrame
) -> DataFrame:
    """Clip each cell against the tiles in its region and collect its ``cutters`` for a final pass.

    The seeds already known to clip a cell are added to each tile's seeds, so only those that can
    clip it further are tested.
    """
    cell_sql = "struct(seed_id, x, y)"
    tile_batches = (
        _explode_tiles(cells, region)
        .groupBy(*_TILE_KEYS, F.array(*_seed_tile()).alias("home"))
        .agg(
            F.expr(f"collect_list({cell_sql}) AS cells"),
            F.expr("flatten(collect_list(cutters)) known"),
        )
        .join(tiles, _TILE_KEYS)
        .withColumn(
            "seeds", F.expr("concat(known, transform(seeds, s -> struct(s.x, s.y)))")
        )
    )
    return (
        spread(tile_batches.drop("known"), *_TILE_KEYS, "home")
        .mapInArrow(carve_cells, CELL_SCHEMA)
        .groupBy("municipality_code", "frame", "tile", "seed_id", "x", "y")
        .agg(F.expr("flatten(collect_set(cutters)) AS seeds"))
        .selectExpr(
            "municipality_code", "frame", "tile", "seeds", f"array({cell_sql}) AS cells"
        )
    )
