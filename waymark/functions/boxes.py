"""Expressions on bounding boxes, represented as ``struct<x_min, y_min, x_max, y_max>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column

BOX_TYPE = "struct<x_min: double, y_min: double, x_max: double, y_max: double>"


def box(
    x_min: ColumnOrName, y_min: ColumnOrName, x_max: ColumnOrName, y_max: ColumnOrName
) -> Column:
    """Build a bounding box from its bounds."""
    return F.struct(x_min, y_min, x_max, y_max).cast(BOX_TYPE)


def sides(bbox: ColumnOrName) -> tuple[Column, Column, Column, Column]:
    """Return the west, south, east and north bounds of a bounding box."""
    bbox = column(bbox)
    return bbox.x_min, bbox.y_min, bbox.x_max, bbox.y_max


def point_box(margin: float = 0.0) -> Column:
    """Return the bounding box of the row's point ``x``, ``y``, expanded by ``margin``."""
    return box(*(F.expr(f"{axis} {sign} {margin}D") for sign in "-+" for axis in "xy"))


def edge_box() -> Column:
    """Return the bounding box of the row's edge from ``x1``, ``y1`` to ``x2``, ``y2``."""
    return box(
        *(
            F.expr(f"{func}({axis}1, {axis}2)")
            for func in ("least", "greatest")
            for axis in "xy"
        )
    )


def vertex_box(vertices: ColumnOrName, margin: float = 0.0) -> Column:
    """Return the bounding box of an array of vertices, expanded by ``margin``."""
    xs, ys = column(vertices).x, column(vertices).y
    west = F.array_min(xs) - margin
    south = F.array_min(ys) - margin
    return box(west, south, F.array_max(xs) + margin, F.array_max(ys) + margin)


def outline_box(margin: float = 0.0) -> Column:
    """Return the bounding box of the row's clean ``outline``, expanded by ``margin``."""
    return vertex_box(F.flatten(F.flatten("outline")), margin)


def box_intersection(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Intersect two bounding boxes. If they are disjoint, the result has min > max on some axis."""
    x_mins, y_mins, x_maxs, y_maxs = zip(sides(a), sides(b))
    return box(
        F.greatest(*x_mins), F.greatest(*y_mins), F.least(*x_maxs), F.least(*y_maxs)
    )


def covers(outer: ColumnOrName, inner: ColumnOrName) -> Column:
    """Return whether ``outer`` fully contains ``inner``, boundary included."""
    a, b = column(outer), column(inner)
    return (
        (a.x_min <= b.x_min)
        & (a.y_min <= b.y_min)
        & (b.x_max <= a.x_max)
        & (b.y_max <= a.y_max)
    )


def box_area(bbox: ColumnOrName) -> Column:
    """Return the area of a bounding box."""
    west, south, east, north = sides(bbox)
    return (east - west) * (north - south)
