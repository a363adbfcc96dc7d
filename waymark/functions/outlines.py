"""Expressions on outlines (multipolygon geometries).

An *outline* is an array of polygons, a polygon is an array of rings (exterior first), and a ring is
an array of ``struct<x, y>`` vertices. A *clean* ring has at least three distinct vertices, no nulls
or consecutive duplicates, and no closing vertex.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column
from waymark.functions.arrays import array_sum, bind, rotate
from waymark.functions.projection import (
    WEB_MERCATOR_SRID,
    WORLD_SRID,
    from_sphere,
    from_web_mercator,
    to_equal_area,
    to_local,
    to_sphere,
    to_web_mercator,
)

RING_TYPE = "array<struct<x: double, y: double>>"
OUTLINE_TYPE = f"array<array<{RING_TYPE}>>"


def vertex(x: Column, y: Column) -> Column:
    """Build a ``struct<x, y>`` vertex."""
    return F.struct(x.alias("x"), y.alias("y"))


def clean_polygon(polygon: ColumnOrName) -> Column:
    """Clean each ring and drop degenerate ones; return null if the exterior ring is degenerate."""

    def clean_ring(ring: Column) -> Column:
        return bind(
            F.filter(ring, lambda v: F.abs(v.x) + F.abs(v.y) < float("inf")),
            lambda vertices: F.filter(
                vertices, lambda v, i: v != F.get(vertices, (i + 1) % F.size(vertices))
            ),
        )

    def is_valid_ring(ring: Column) -> Column:
        return F.exists(ring, lambda v: (v != F.get(ring, 0)) & (v != F.get(ring, 1)))

    return bind(
        F.transform(polygon, clean_ring),
        lambda rings: F.when(
            is_valid_ring(F.get(rings, 0)), F.filter(rings, is_valid_ring)
        ),
    )


def clean_outline(outline: ColumnOrName) -> Column:
    """Clean each polygon and drop degenerate ones; return an empty array, never null, if none remain."""
    return F.coalesce(F.array_compact(F.transform(outline, clean_polygon)), F.array())


def signed_area(ring: ColumnOrName) -> Column:
    """Return a ring's signed planar area, positive for counterclockwise orientation."""
    origin_x = F.get(ring, 0).x
    shoelace_terms = F.zip_with(
        ring, rotate(ring), lambda a, b: (b.y - a.y) * (a.x + b.x - 2 * origin_x)
    )
    return array_sum(shoelace_terms) / 2


def line_length(line: ColumnOrName) -> Column:
    """Return the planar length of a line given as an array of vertices."""
    segment_lengths = F.zip_with(
        line,
        F.slice(line, 2, F.array_size(line)),
        lambda a, b: F.hypot(b.x - a.x, b.y - a.y),
    )
    return array_sum(F.array_compact(segment_lengths))


def ring_length(ring: ColumnOrName) -> Column:
    """Return the planar perimeter of a clean ring."""
    return array_sum(
        F.zip_with(ring, rotate(ring), lambda a, b: F.hypot(b.x - a.x, b.y - a.y))
    )


def polygon_area(
    polygon: ColumnOrName, area_func: Callable[[Column], Column] = signed_area
) -> Column:
    """Return the area of the exterior ring minus its holes, regardless of ring orientation."""
    return array_sum(
        F.transform(
            polygon,
            lambda ring, i: F.abs(area_func(ring)) * F.when(i == 0, 1).otherwise(-1),
        )
    )


def plane_area(outline: ColumnOrName) -> Column:
    """Return a clean outline's planar area in its own coordinate system."""
    return array_sum(F.transform(outline, lambda polygon: polygon_area(polygon)))


def ellipsoid_area(outline: ColumnOrName, srid: ColumnOrName) -> Column:
    """Return a clean outline's ellipsoidal area in square metres, or null for an unknown SRID.

    Straight edges curve slightly in the equal-area projection. To correct for this, each ring's area
    is computed with and without edge midpoints and then extrapolated, as in Simpson's rule.
    """

    def compute_ring_area(ring: Column) -> Column:
        densified_edges = F.zip_with(
            ring,
            rotate(ring),
            lambda a, b: F.array(a, vertex((a.x + b.x) / 2, (a.y + b.y) / 2)),
        )
        lon_lat_ring = F.transform(
            F.flatten(densified_edges), lambda v: world_vertex(v, srid)
        )
        return bind(
            F.transform(lon_lat_ring, lambda v: vertex(*to_equal_area(v.x, v.y))),
            extrapolate_area,
        )

    def extrapolate_area(densified_ring: Column) -> Column:
        coarse_area = bind(
            F.filter(densified_ring, lambda _, i: i % 2 == 0), signed_area
        )
        return (4 * signed_area(densified_ring) - coarse_area) / 3

    return array_sum(
        F.transform(outline, lambda polygon: polygon_area(polygon, compute_ring_area))
    )


def world_vertex(local_vertex: Column, srid: ColumnOrName) -> Column:
    """Convert a vertex to longitude (x) and latitude (y), for use inside lambda functions."""
    sphere_vertex = vertex(*to_sphere(local_vertex.x, local_vertex.y, srid))
    return bind(sphere_vertex, lambda point: vertex(*from_sphere(point.x, point.y)))


def convert_vertex(source: Column, from_srid: Column, to_srid: int) -> Column:
    """Reproject a vertex between local systems, WGS 84 and Web Mercator, for use inside lambda functions."""

    def project_to_target(point: Column) -> Column:
        if to_srid == WEB_MERCATOR_SRID:
            return vertex(*to_web_mercator(point.x, point.y))
        return (
            point
            if to_srid == WORLD_SRID
            else vertex(*to_local(point.x, point.y, F.lit(to_srid)))
        )

    lon_lat = (
        F.when(from_srid == WORLD_SRID, source)
        .when(
            from_srid == WEB_MERCATOR_SRID,
            vertex(*from_web_mercator(source.x, source.y)),
        )
        .otherwise(world_vertex(source, from_srid))
    )
    return F.when(from_srid == to_srid, source).otherwise(
        bind(lon_lat, project_to_target)
    )


def world_outline(outline: ColumnOrName, srid: ColumnOrName) -> Column:
    """Convert an outline to longitude (x) and latitude (y)."""
    return map_vertices(outline, lambda v: world_vertex(v, srid))


def map_rings(outline: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every ring."""
    return F.transform(outline, lambda polygon: F.transform(polygon, func))


def map_vertices(outline: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every vertex."""
    return map_rings(outline, lambda ring: F.transform(ring, func))


def outline_wkt(outline: ColumnOrName) -> Column:
    """Serialize a clean outline as a WKT MULTIPOLYGON; return null if it is empty."""
    text = _parenthesized_list(
        F.transform(
            outline, lambda rings: _parenthesized_list(F.transform(rings, _ring_text))
        )
    )
    return F.when(F.array_size(outline) > 0, F.concat(F.lit("MULTIPOLYGON "), text))


def ring_wkt(ring: ColumnOrName) -> Column:
    """Serialize a clean ring as a WKT POLYGON."""
    return F.concat(F.lit("POLYGON ("), _ring_text(ring), F.lit(")"))


def lines_wkt(lines: ColumnOrName) -> Column:
    """Serialize an array of vertex arrays as a WKT MULTILINESTRING."""
    return F.concat(
        F.lit("MULTILINESTRING "), _parenthesized_list(F.transform(lines, _line_text))
    )


def geometry_wkt(geometry_type: ColumnOrName, parts: ColumnOrName) -> Column:
    """Serialize a feature's geometry as WKT, leaving its coordinates unchanged."""
    type_col = column(geometry_type)
    polygons = F.transform(
        parts, lambda paths: _parenthesized_list(F.transform(paths, _line_text))
    )
    text = F.when(type_col == "MULTIPOLYGON", _parenthesized_list(polygons)).when(
        type_col == "MULTILINESTRING", F.get(polygons, 0)
    )
    return F.concat(
        type_col, F.lit(" "), text.otherwise(_line_text(F.get(F.get(parts, 0), 0)))
    )


def _parenthesized_list(texts: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(texts, ", "), F.lit(")"))


def _ring_text(ring: ColumnOrName) -> Column:
    return _line_text(F.concat(ring, F.slice(ring, 1, 1)))


def _line_text(line: Column) -> Column:
    return _parenthesized_list(
        F.transform(
            line,
            lambda v: F.concat_ws(
                " ", _format_coordinate(v.x), _format_coordinate(v.y)
            ),
        )
    )


def _format_coordinate(coordinate: Column) -> Column:
    """Format a coordinate at full precision, avoiding the scientific notation a cast uses outside this range."""
    is_safe_to_cast = F.abs(coordinate).between(1e-3, 9_999_999.0)
    return F.when(is_safe_to_cast, coordinate.cast("string")).otherwise(
        F.format_string("%.20f", coordinate)
    )
