"""Grid-based spatial joins. Dense areas are spread over many grid cells to avoid join key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    tiled_join,
    materialize,
    force_shuffle_join,
    union_all,
)
from waymark.functions.boxes import point_box
from waymark.operators.spatial.edges import ENDPOINT_COLUMNS, side_of

CELL_KEYS = ["cell_x", "cell_y"]


def explode_grid_cells(
    df: DataFrame, box_col: str, cell_size: str | float
) -> DataFrame:
    """Repeat each row for every ``cell_x``, ``cell_y`` of a square grid that its bounding box intersects."""
    for axis in "xy":
        cell_range = f"sequence(floor({box_col}.{axis}_min / {cell_size}), floor({box_col}.{axis}_max / {cell_size}))"
        df = df.withColumn(f"cell_{axis}", F.expr(f"explode({cell_range})"))
    return df


def join_boxes(
    left: DataFrame, right: DataFrame, on: Sequence[str], box_cols: tuple[str, str]
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose ``box_cols`` intersect, returning each pair once.

    Boxes may differ in size by any factor. Each is indexed in a grid with cells of about its own
    size, and the smaller box of a pair probes the larger box's grid. Both inputs are read more than
    once, so they should be materialized.
    """
    partial_joins = run_concurrently(
        left.sparkSession,
        lambda: join_larger_boxes(left, right, on, box_cols),
        lambda: join_larger_boxes(right, left, on, box_cols[::-1], strictly=True),
    )
    return union_all(partial_joins)


def join_larger_boxes(
    small_boxes: DataFrame,
    large_boxes: DataFrame,
    on: Sequence[str],
    box_cols: tuple[str, str],
    strictly: bool = False,
) -> DataFrame:
    """Return the ``join_boxes`` pairs whose second box is in a coarser grid or, unless ``strictly``, the same one."""
    a, b = box_cols
    # Cell sizes are powers of four, so there are only a few to collect.
    cell_sizes = large_boxes.selectExpr(f"collect_set({_cell_size(b)})").first()[0]
    probes = small_boxes.withColumn(
        "cell_size", F.explode(F.lit(cell_sizes).cast("array<double>"))
    )
    probes = probes.filter(f"cell_size {'>' if strictly else '>='} {_cell_size(a)}")
    indexed = explode_grid_cells(
        large_boxes.selectExpr("*", f"{_cell_size(b)} AS cell_size"), b, "cell_size"
    )

    grid_keys = ["cell_size", *CELL_KEYS]
    pairs = explode_grid_cells(probes, a, "cell_size").join(
        force_shuffle_join(indexed), [*on, *grid_keys]
    )
    for axis in "xy":
        # Deduplicate by keeping each pair only in the cell that contains its overlap's minimum corner.
        overlap_min = f"greatest({a}.{axis}_min, {b}.{axis}_min)"
        pairs = pairs.filter(f"{overlap_min} <= least({a}.{axis}_max, {b}.{axis}_max)")
        pairs = pairs.filter(f"floor({overlap_min} / cell_size) = cell_{axis}")
    return pairs.drop(*grid_keys)


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each point ``x``, ``y`` to the rows whose ``box`` contains it. ``boxes`` should be materialized."""
    point_boxes = points.withColumn("spot", point_box())
    return join_larger_boxes(point_boxes, boxes, on, ("spot", "box")).drop("spot")


def join_near(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    radius: float,
    crowded: bool = False,
) -> DataFrame:
    """Return the pairs of points within ``radius``, to the millimetre, as structs ``a`` and ``b``.

    Set ``crowded`` if both sides may be skewed towards one location, to spread its pairs across tasks.
    """
    padded_radius = radius + 0.0005

    def index_points(points: DataFrame, alias: str, margin: float) -> DataFrame:
        point_boxes = points.select(
            *on, F.struct("*").alias(alias), point_box(margin).alias("box")
        )
        return explode_grid_cells(point_boxes, "box", 4 * padded_radius).drop("box")

    a = index_points(left, "a", padded_radius)
    b = index_points(right, "b", 0.0)
    keys = [*on, *CELL_KEYS]
    pairs = tiled_join(a, b, keys) if crowded else a.join(b, keys)
    return pairs.filter(
        f"pow(a.x - b.x, 2) + pow(a.y - b.y, 2) < {padded_radius**2}D"
    ).select("a", "b")


class ShapeIndex:
    """Point-in-polygon index that casts a ray east from each point and applies the even-odd rule.

    A shape consists of all the materialized ``edges`` with the same ``keys``. It is split into
    horizontal bands about two edges high, so each point is tested against only a few edges
    regardless of ring length.
    """

    def __init__(self, edges: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self.extents = materialize(
            edges.groupBy(self._keys).agg(
                F.expr(
                    "struct(min(x1) x_min, min(y1) y_min, max(x1) x_max, max(y1) y_max) AS box"
                ),
                F.expr("2 * avg(abs(y2 - y1)) + 0.001 AS band_height"),
            )
        )
        self._bands = edges.join(self.extents, self._keys).selectExpr(
            *keys,
            f"struct({', '.join(ENDPOINT_COLUMNS)}) AS edge",
            "explode(sequence(floor(y1 / band_height), floor(y2 / band_height))) AS band",
        )

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each distinct row with an ``x`` and ``y`` to the keys of every shape that contains it.

        Shape keys that are also columns of ``points`` act as join keys and limit which shapes are tested.
        """
        join_keys = [key for key in self._keys if key in points.columns]
        if join_keys == self._keys:
            candidates = points.join(self.extents, join_keys).filter(
                "y BETWEEN box.y_min AND box.y_max"
            )
        else:
            candidates = join_points_to_boxes(points, self.extents, join_keys)
        return (
            candidates.withColumn("band", F.expr("floor(y / band_height)"))
            .join(self._bands, [*self._keys, "band"])
            .filter("(edge.y1 > y) != (edge.y2 > y)")
            .filter(f"({side_of('edge', 'x', 'y')} > 0) = (edge.y2 > y)")
            .groupBy(
                *points.columns, *(key for key in self._keys if key not in join_keys)
            )
            .agg(F.expr("count(*) % 2 = 1 AS is_inside"))
            .filter("is_inside")
            .drop("is_inside")
        )


def _cell_size(box_col: str) -> str:
    extent = f"greatest({box_col}.x_max - {box_col}.x_min, {box_col}.y_max - {box_col}.y_min, 8)"
    return f"pow(4, ceil(log(4, {extent})))"
