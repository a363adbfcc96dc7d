"""Map projections on the GRS80 ellipsoid, as column expressions.

The Lambert conformal conic follows Snyder (1987). The transverse Mercator uses Krüger's series in
the third flattening, as given by Karney (2011); three terms give millimetre accuracy.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column
from waymark.functions.codes import MAINLAND_SRID
from waymark.functions.lexical import lookup

WORLD_SRID = 4326
WEB_MERCATOR_SRID = 3857

# UTM zone of each overseas SRID; southern zones are negative.
UTM_ZONES = {4559: 20, 2972: 22, 2975: -40, 4471: -38}
LOCAL_SRIDS = (MAINLAND_SRID, *UTM_ZONES)

RADIUS = 6378137.0
_FLATTENING = 1 / 298.257222101
_E = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_N = _FLATTENING / (2 - _FLATTENING)

_UTM_SCALE = 0.9996 * RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_UTM_EASTING = 500_000.0
_UTM_MERIDIANS = {
    srid: math.radians(6 * abs(zone) - 183) for srid, zone in UTM_ZONES.items()
}
_UTM_NORTHINGS = {
    srid: 0.0 if zone > 0 else 10_000_000.0 for srid, zone in UTM_ZONES.items()
}
_SPHERE_TO_PLANE = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_PLANE_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96,
    -(_N**2) / 48 - _N**3 / 15,
    -17 * _N**3 / 480,
)
_CONFORMAL_TO_GEODETIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def _lambert_constants(
    south_lat: float, north_lat: float, origin_lat: float
) -> tuple[float, float, float]:
    """Compute the cone constant and the radii at the equator and origin from latitudes in degrees."""

    def isometric_latitude(degrees: float) -> float:
        sin_lat = math.sin(math.radians(degrees))
        return math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat)

    def parallel_radius(degrees: float) -> float:
        angle = math.radians(degrees)
        return RADIUS * math.cos(angle) / math.sqrt(1 - (_E * math.sin(angle)) ** 2)

    cone = math.log(parallel_radius(south_lat) / parallel_radius(north_lat))
    cone /= isometric_latitude(north_lat) - isometric_latitude(south_lat)
    equator_radius = (
        parallel_radius(south_lat)
        * math.exp(cone * isometric_latitude(south_lat))
        / cone
    )
    return (
        cone,
        equator_radius,
        equator_radius * math.exp(-cone * isometric_latitude(origin_lat)),
    )


# Lambert-93: standard parallels 44 N and 49 N, origin 46.5 N 3 E at (700000, 6600000).
_CONE, _EQUATOR_RADIUS, _ORIGIN_RADIUS = _lambert_constants(44, 49, 46.5)
_LAMBERT_MERIDIAN = math.radians(3)
_APEX_X = 700_000.0
_APEX_Y = 6_600_000.0 + _ORIGIN_RADIUS


def to_world(
    x: ColumnOrName, y: ColumnOrName, srid: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a point in one of ``LOCAL_SRIDS`` to longitude and latitude in degrees; nulls for other SRIDs."""
    return from_sphere(*to_sphere(x, y, srid))


def to_sphere(
    x: ColumnOrName, y: ColumnOrName, srid: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a point to longitude and conformal latitude in radians (first step of ``to_world``)."""
    x = column(x)
    y = column(y)
    is_lambert = column(srid) == MAINLAND_SRID
    east_offset = x - _APEX_X
    south_offset = _APEX_Y - y
    northing = (y - lookup(srid, _UTM_NORTHINGS)) / _UTM_SCALE
    xi, eta = _kruger(northing, (x - _UTM_EASTING) / _UTM_SCALE, _PLANE_TO_SPHERE)

    conic_longitude = _LAMBERT_MERIDIAN + F.atan2(east_offset, south_offset) / _CONE
    conic_latitude = F.atan(
        F.sinh(F.log(F.hypot(east_offset, south_offset) / _EQUATOR_RADIUS) / -_CONE)
    )
    utm_longitude = lookup(srid, _UTM_MERIDIANS) + F.atan2(F.sinh(eta), F.cos(xi))
    utm_latitude = F.asin(F.sin(xi) / F.cosh(eta))
    return (
        F.when(is_lambert, conic_longitude).otherwise(utm_longitude),
        F.when(is_lambert, conic_latitude).otherwise(utm_latitude),
    )


def from_sphere(longitude: Column, conformal_latitude: Column) -> tuple[Column, Column]:
    """Convert conformal coordinates in radians to geodetic degrees (second step of ``to_world``)."""
    latitude = conformal_latitude
    for order, coefficient in enumerate(_CONFORMAL_TO_GEODETIC, start=1):
        latitude += coefficient * F.sin(2 * order * conformal_latitude)
    return F.degrees(longitude), F.degrees(latitude)


def to_local(
    longitude: ColumnOrName, latitude: ColumnOrName, srid: ColumnOrName
) -> tuple[Column, Column]:
    """Project a point in degrees to x and y in one of ``LOCAL_SRIDS``; nulls for other SRIDs."""
    longitude = F.radians(longitude)
    sin_lat = F.sin(F.radians(latitude))
    isometric_latitude = F.atanh(sin_lat) - _E * F.atanh(_E * sin_lat)
    radius = _EQUATOR_RADIUS * F.exp(-_CONE * isometric_latitude)
    angle = _CONE * (longitude - _LAMBERT_MERIDIAN)

    longitude_offset = longitude - lookup(srid, _UTM_MERIDIANS)
    xi, eta = _kruger(
        F.atan2(F.sinh(isometric_latitude), F.cos(longitude_offset)),
        F.atanh(F.sin(longitude_offset) / F.cosh(isometric_latitude)),
        _SPHERE_TO_PLANE,
    )
    is_lambert = column(srid) == MAINLAND_SRID
    x = F.when(is_lambert, _APEX_X + radius * F.sin(angle))
    y = F.when(is_lambert, _APEX_Y - radius * F.cos(angle))
    return (
        x.otherwise(_UTM_EASTING + _UTM_SCALE * eta),
        y.otherwise(lookup(srid, _UTM_NORTHINGS) + _UTM_SCALE * xi),
    )


def to_web_mercator(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> tuple[Column, Column]:
    """Project a point in degrees to Web Mercator (EPSG:3857) metres."""
    return RADIUS * F.radians(longitude), RADIUS * F.atanh(F.sin(F.radians(latitude)))


def from_web_mercator(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Convert a point in Web Mercator metres to longitude and latitude in degrees."""
    return F.degrees(column(x) / RADIUS), F.degrees(F.atan(F.sinh(column(y) / RADIUS)))


def to_equal_area(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> tuple[Column, Column]:
    """Project to cylindrical equal-area metres, where planar area equals area on the ellipsoid."""
    e_sin_lat = _E * F.sin(F.radians(latitude))
    northing = (e_sin_lat / (1 - F.pow(e_sin_lat, 2)) + F.atanh(e_sin_lat)) * (
        RADIUS * (1 - _E**2) / (2 * _E)
    )
    return RADIUS * F.radians(longitude), northing


def _kruger(
    xi: Column, eta: Column, coefficients: Sequence[float]
) -> tuple[Column, Column]:
    """Convert transverse Mercator coordinates between the ellipsoid and its conformal sphere.

    ``xi`` and ``eta`` are the normalized northing and easting, following Karney's notation.
    """
    new_xi, new_eta = xi, eta
    for order, coefficient in enumerate(coefficients, start=1):
        a, b = 2 * order * xi, 2 * order * eta
        new_xi += coefficient * F.sin(a) * F.cosh(b)
        new_eta += coefficient * F.cos(a) * F.sinh(b)
    return new_xi, new_eta
