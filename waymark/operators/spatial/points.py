"""Parse, validate and reproject point DataFrames, and extend lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import evaluate_once
from waymark.functions.codes import MAINLAND_SRID, department_of, in_bounds, srid_of
from waymark.functions.projection import (
    LOCAL_SRIDS,
    WEB_MERCATOR_SRID,
    WORLD_SRID,
    from_web_mercator,
    to_local,
    to_web_mercator,
    to_world,
)

_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
_WKT_POINT = rf"(?i)\A *POINT *\( *{_NUMBER} +{_NUMBER} *\) *\z"
_LAT_LON = rf"\A *{_NUMBER} *, *{_NUMBER} *\z"
_GEOJSON_POINT = r"""from_json(
    if(geo_text RLIKE r'\}\s*\z', geo_text, NULL),
    'type string, coordinates array<double>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def parse_points(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Parse a point from ``geo_text`` or ``geo_x`` and ``geo_y``, for rows that have any of them.

    ``point_format`` is the first match among WKT, GEOJSON, LATLON and XY, or INVALID.
    ``in_bounds`` indicates whether the point is within its ``srid``'s bounds, if that can be checked.
    """
    points = with_parsed_point(
        rows.filter("coalesce(geo_x, geo_y, geo_text) IS NOT NULL")
    ).selectExpr(
        key,
        "coalesce(point.format, 'INVALID') AS point_format",
        "point.x",
        "point.y",
        "point.srid",
    )
    return points.withColumn("in_bounds", in_bounds("x", "y", "srid"))


def with_parsed_point(rows: DataFrame) -> DataFrame:
    """Add a ``point`` struct (format, x, y, srid) parsed from the geo columns, or null if no format matches."""

    def extract_number(text_expr: str, pattern: str, group: int) -> str:
        return f"try_cast(regexp_extract({text_expr}, r'{pattern}', {group}) AS double)"

    def parse_coordinate(col_name: str) -> str:
        return extract_number(
            f"replace({col_name}, ',', '.')", rf"\A *{_NUMBER} *\z", 1
        )

    def extract_geojson_coordinate(index: int) -> str:
        is_point = "json.type = 'Point' AND size(json.coordinates) = 2"
        return f"if({is_point}, json.coordinates[{index}], NULL)"

    declared_srid = (
        r"try_cast(regexp_extract(geo_srid, r'\A *([0-9]{1,5}) *\z', 1) AS int)"
    )
    local_srid, world_srid = (
        f"coalesce({declared_srid}, {default})"
        for default in (MAINLAND_SRID, WORLD_SRID)
    )
    formats = {
        "WKT": (
            extract_number("geo_text", _WKT_POINT, 1),
            extract_number("geo_text", _WKT_POINT, 2),
            local_srid,
        ),
        "GEOJSON": (
            extract_geojson_coordinate(0),
            extract_geojson_coordinate(1),
            WORLD_SRID,
        ),
        "LATLON": (
            extract_number("geo_text", _LAT_LON, 2),
            extract_number("geo_text", _LAT_LON, 1),
            world_srid,
        ),
        "XY": (parse_coordinate("geo_x"), parse_coordinate("geo_y"), local_srid),
    }
    candidates = rows.withColumn("json", F.expr(_GEOJSON_POINT)).selectExpr(
        "*",
        *(
            f"struct('{name}' AS format, {x} AS x, {y} AS y, {srid} AS srid) AS {name}"
            for name, (x, y, srid) in formats.items()
        ),
    )
    match_exprs = ", ".join(
        f"if({name}.x + {name}.y IS NULL, NULL, {name})" for name in formats
    )
    return candidates.selectExpr(*rows.columns, f"coalesce({match_exprs}) AS point")


def on_web_map(points: DataFrame) -> DataFrame:
    """Reproject ``x`` and ``y`` to Web Mercator. Out-of-bounds points in other systems become null."""
    is_web_mercator = F.col("srid") == WEB_MERCATOR_SRID
    is_convertible = in_bounds("x", "y", "srid") | _is_valid_lon_lat()
    prepared = points.withColumn("given", F.when(is_web_mercator, F.struct("x", "y")))
    prepared = prepared.withColumns(
        {axis: F.when(is_convertible, F.col(axis)) for axis in "xy"}
    )
    projected = reproject(prepared, WEB_MERCATOR_SRID)
    return projected.withColumns(
        {axis: F.coalesce(f"given.{axis}", axis) for axis in "xy"}
    ).drop("given")


def to_local_crs(points: DataFrame) -> DataFrame:
    """Return the points within the bounds of a local CRS, reprojecting lon/lat points to that CRS."""
    candidates = points.filter(_is_valid_lon_lat()).select(
        "*",
        F.struct("x", "y").alias("degrees"),
        F.explode(F.lit(list(LOCAL_SRIDS))).alias("trial"),
    )
    candidates = reproject(candidates, F.col("trial")).withColumn(
        "local", evaluate_once(F.struct("x", "y"))
    )
    # Check the round trip: a point on the far side of the globe can also project into the bounds.
    longitude, latitude = to_world("local.x", "local.y", "srid")
    round_trip_error = F.hypot(
        longitude - F.col("degrees.x"), latitude - F.col("degrees.y")
    )
    candidates = candidates.filter(in_bounds("local.x", "local.y", "srid")).withColumn(
        "miss", evaluate_once(round_trip_error)
    )
    converted = candidates.filter("miss < 1e-4").select(points.columns)
    return points.filter(in_bounds("x", "y", "srid")).union(converted)


def reproject(points: DataFrame, to_srid: int | Column) -> DataFrame:
    """Convert ``x``, ``y`` and ``srid`` between the local coordinate systems, EPSG:4326 and EPSG:3857."""

    def select_by_srid(
        web_coords: tuple[Column, Column], local_coords: tuple[Column, Column]
    ) -> dict[str, Column]:
        is_wgs84 = F.col("srid") == WORLD_SRID
        is_web_mercator = F.col("srid") == WEB_MERCATOR_SRID
        return {
            axis: F.when(is_wgs84, F.col(axis))
            .when(is_web_mercator, web_coord)
            .otherwise(local_coord)
            for axis, web_coord, local_coord in zip("xy", web_coords, local_coords)
        }

    wgs84_cols = select_by_srid(from_web_mercator("x", "y"), to_world("x", "y", "srid"))
    target_cols = select_by_srid(to_web_mercator("x", "y"), to_local("x", "y", "srid"))
    return points.withColumns(wgs84_cols | {"srid": F.lit(to_srid)}).withColumns(
        target_cols
    )


def with_world_coordinates(points: DataFrame) -> DataFrame:
    """Filter to in-bounds points and add ``longitude``, ``latitude``, ``web_x`` and ``web_y``."""
    wgs84_cols = dict(zip(("longitude", "latitude"), to_world("x", "y", "srid")))
    web_mercator_cols = dict(
        zip(("web_x", "web_y"), to_web_mercator("longitude", "latitude"))
    )
    return (
        points.filter(in_bounds("x", "y", "srid"))
        .withColumns(wgs84_cols)
        .withColumns(web_mercator_cols)
    )


def audit_coordinates(addresses: DataFrame, areas: DataFrame) -> DataFrame:
    """Count active addresses per municipality whose point is missing, unchecked, in bounds or out of bounds."""
    area_lookup = areas.select("area_code", "municipality_code")
    area_lookup = area_lookup.withColumn(
        "department_code", department_of("municipality_code")
    )
    return (
        addresses.filter("active")
        .join(area_lookup.withColumn("srid", srid_of("department_code")), "area_code")
        .withColumns(
            {
                "located": F.expr("x + y IS NOT NULL"),
                "inside": in_bounds("x", "y", "srid"),
            }
        )
        .groupBy("municipality_code", "department_code", "srid")
        .agg(
            F.expr("count_if(NOT located) AS no_point"),
            F.expr("count_if(located AND srid IS NULL) AS unchecked"),
            F.expr("count_if(located AND inside) AS in_bounds"),
            F.expr("count_if(located AND NOT inside) AS out_of_bounds"),
        )
    )


def build_street_axes(addresses: DataFrame) -> DataFrame:
    """Build a two-vertex line per street, from its first to its last accurately geocoded house number."""
    house_numbers = addresses.filter(
        "active AND address_level = 'HOUSENUMBER' AND geo_class >= 5"
    )
    house_numbers = house_numbers.dropna(
        subset=["street_code", "housenumber", "x", "y"]
    )
    point = F.struct("x", "y")
    sort_key = F.struct("housenumber", "address_code")
    line = F.array(F.min_by(point, sort_key), F.max_by(point, sort_key))
    return house_numbers.groupBy("street_code").agg(line.alias("line"))


def extend_lines(lines: DataFrame, before: float, after: float) -> DataFrame:
    """Extend each ``line`` along its start-to-end direction by adding a vertex at each end.

    A distance of 0 leaves that end unchanged. ``length_m`` is the distance between the original
    endpoints. Lines whose endpoints coincide have no direction and are dropped.
    """

    def extrapolate(endpoint: str, distance: float) -> str:
        x, y = (
            f"{endpoint}.{axis} + (last.{axis} - first.{axis}) * {distance}D / length_m AS {axis}"
            for axis in "xy"
        )
        return f"array(struct({x}, {y}))" if distance else "array()"

    return (
        lines.selectExpr(
            "*", "get(line, 0) AS first", "try_element_at(line, -1) AS last"
        )
        .selectExpr("*", "hypot(last.x - first.x, last.y - first.y) AS length_m")
        .filter("length_m > 0")
        .withColumn(
            "line",
            F.expr(
                f"concat({extrapolate('first', -before)}, line, {extrapolate('last', after)})"
            ),
        )
        .drop("first", "last")
    )


def _is_valid_lon_lat() -> Column:
    return F.expr(f"srid = {WORLD_SRID} AND abs(x) <= 180 AND abs(y) < 90")
