"""Spatial queries for points, outlines and zone construction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.outlines import (
    line_length,
    lines_wkt,
    outline_wkt,
    plane_area,
    ring_wkt,
    signed_area,
)
from waymark.operators.changes import AREA_TOLERANCE_M2
from waymark.operators.spatial import (
    coverage,
    locating,
    points,
    simplifying,
    thinning,
    tiling,
)
from waymark.operators.spatial.fragments import assign_pieces
from waymark.operators.spatial.topology import build_topology
from waymark.operators.spatial.voronoi import build_labelled_cells
from waymark.operators.spatial.zoning import build_zone_outlines
from waymark.operators.territory.rollup import TERRITORY_KEYS, roll_up
from waymark.operators.territory.sources import edition
from waymark.plans import geometry
from waymark.plans.geometry import load_zoning_points, load_municipality_outlines
from waymark.plans.steps import Steps
from waymark.queries import EDITION, PREVIOUS_VINTAGE, VINTAGE
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse

BOUNDARY_LEVELS = {
    "COM": "municipality_code",
    "DEP": "department_code",
    "REG": "region_code",
}
MAPPED_LEVELS = ("COM", "ARR", "CV", "EPCI", "DEP", "REG", "PAYS")
STREET_EXTENSION_M = 50.0


def parse_client_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse client points supplied as x/y, WKT, GeoJSON or latitude/longitude."""
    return points.parse_points(Tables(spark, data_dir).client_addresses)


def audit_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each municipality's SRID and how many of its addresses are within bounds."""
    tables = Tables(spark, data_dir)
    return points.audit_coordinates(tables.addresses, tables.areas)


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject delivery points to longitude/latitude and Web Mercator."""
    reprojected = points.with_world_coordinates(Tables(spark, data_dir).delivery_points)
    return reprojected.select("point_id", "longitude", "latitude", "web_x", "web_y")


def quad_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition delivery points into quadtree tiles of at most 1,000 points each."""
    return tiling.build_quadtree_tiles(Tables(spark, data_dir).delivery_points)


def extend_street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each street's axis from its first to its last house number and extend both ends."""
    axes = points.build_street_axes(Tables(spark, data_dir).addresses)
    return points.extend_lines(axes, STREET_EXTENSION_M, STREET_EXTENSION_M).selectExpr(
        "street_code",
        "length_m",
        "line[0].x AS start_x",
        "line[0].y AS start_y",
        "element_at(line, -1).x AS end_x",
        "element_at(line, -1).y AS end_y",
    )


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the municipality containing each usable delivery point with its declared one."""
    tables = Tables(spark, data_dir)
    spatial_index = locating.index_outlines(load_municipality_outlines(tables, VINTAGE))
    return locating.locate_points(load_zoning_points(tables), spatial_index)


def distance_to_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable delivery point's signed distance to its municipality's border."""
    tables = Tables(spark, data_dir)
    outlines = load_municipality_outlines(tables, VINTAGE)
    return locating.distance_to_border(load_zoning_points(tables), outlines)


def thin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin delivery point positions so that no two are within five metres of each other."""
    thinned = thinning.thin_points(load_zoning_points(Tables(spark, data_dir)))
    return thinned.select(
        "seed_id", "municipality_code", "srid", "x", "y", "points", "neighbours"
    )


def voronoi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Voronoi cell and zone of each thinned point in multi-zone municipalities."""
    tables = Tables(spark, data_dir)
    return build_labelled_cells(
        load_zoning_points(tables), load_municipality_outlines(tables, VINTAGE)
    ).select(
        "seed_id",
        "municipality_code",
        "area_code",
        "points",
        signed_area("ring").alias("cell_area"),
        ring_wkt("ring").alias("cell_wkt"),
    )


def zones_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each municipality's outline into zone outlines."""
    tables = Tables(spark, data_dir)
    zones = build_zone_outlines(
        load_zoning_points(tables),
        tables.areas,
        load_municipality_outlines(tables, VINTAGE),
    )
    return zones.select(
        "area_code",
        "municipality_code",
        "drawn_from",
        F.coalesce(plane_area("outline"), F.lit(0.0)).alias("plane_area"),
        outline_wkt("outline").alias("outline_wkt"),
    )


def territory_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true area and population density of each municipality, department and region."""
    outlines_with_area = coverage.with_area(
        load_municipality_outlines(Tables(spark, data_dir), VINTAGE)
    )
    totals = roll_up(outlines_with_area, BOUNDARY_LEVELS, ["area_km2", "population"])
    return totals.withColumn("density", F.try_divide("population", "area_km2"))


def territory_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipalities, departments and regions that share a border segment."""
    outlines = load_municipality_outlines(Tables(spark, data_dir), VINTAGE)
    return geometry.update_neighbours(
        Warehouse.scratch(spark), outlines, BOUNDARY_LEVELS
    )


def border_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct border arc with its left and right municipality, for map rendering."""
    arcs = build_topology(
        load_municipality_outlines(Tables(spark, data_dir), VINTAGE),
        ["municipality_code"],
    )
    return arcs.select(
        "srid",
        *(
            F.array_min(f"{side}.municipality_code").alias(f"{side}_code")
            for side in ("left", "right")
        ),
        line_length("line").alias("border_m"),
        lines_wkt(F.array("line")).alias("arc_wkt"),
    )


def dissolve_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve municipality outlines into inter-municipal groups, departments and regions."""
    levels = {"EPCI": "group_code", "DEP": "department_code", "REG": "region_code"}
    outlines = load_municipality_outlines(Tables(spark, data_dir), VINTAGE)
    return coverage.dissolve_levels(outlines, levels).select(
        *TERRITORY_KEYS,
        "srid",
        "members",
        "edges",
        "perimeter_m",
        "plane_area",
        outline_wkt("outline").alias("outline_wkt"),
    )


def internal_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borders shared between members of each inter-municipal group."""
    borders = coverage.internal_borders(
        load_municipality_outlines(Tables(spark, data_dir), VINTAGE)
    )
    return borders.withColumn("border_wkt", lines_wkt("lines")).drop("lines")


def snap_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap the previous vintage's misaligned outlines together and return the moved vertices."""
    outlines = load_municipality_outlines(Tables(spark, data_dir), PREVIOUS_VINTAGE)
    return geometry.snap_outlines(Warehouse.scratch(spark), outlines)


def repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, snap and simplify the previous vintage's outlines; count neighbours before and after."""
    steps = Steps.of_vintage(Warehouse.scratch(spark), PREVIOUS_VINTAGE)
    return geometry.repair_coverage(steps, Tables(spark, data_dir)).select(
        "municipality_code",
        "moved_vertices",
        "outline_status",
        F.array_size("before").alias("neighbours_before"),
        F.array_size("after").alias("neighbours_after"),
        plane_area("outline").alias("plane_area"),
        outline_wkt("simplified").alias("outline_wkt"),
    )


def simplify_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify municipality outlines with a 100-metre tolerance, keeping shared borders aligned."""
    keys = ["municipality_code"]
    outlines = materialize(load_municipality_outlines(Tables(spark, data_dir), VINTAGE))
    simplified = materialize(simplifying.simplify_coverage(outlines, keys))
    return (
        simplifying.count_vertices(outlines, keys, "vertices_before")
        .join(simplifying.count_vertices(simplified, keys, "vertices_after"), keys)
        .join(
            simplified.select(*keys, outline_wkt("outline").alias("outline_wkt")), keys
        )
    )


def fill_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between outlines and assign each small gap to a municipality."""
    outlines = load_municipality_outlines(Tables(spark, data_dir), VINTAGE)
    return geometry.fill_outlines(Warehouse.scratch(spark), outlines)


def absorb_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small detached municipality fragments and the municipality each is merged into."""
    boundaries = edition(Tables(spark, data_dir).boundaries, VINTAGE)
    fragments = assign_pieces(boundaries, "municipality_code").filter("is_fragment")
    return fragments.select(
        "municipality_code", "piece_no", "piece_area", "final_code", "hops"
    )


def pair_by_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outlines across the previous and current vintages by bounding box, ignoring codes."""
    tables = Tables(spark, data_dir)
    previous, current = (
        load_municipality_outlines(tables, year) for year in (PREVIOUS_VINTAGE, VINTAGE)
    )
    pairs = coverage.pair_by_envelope(previous, current, "municipality_code")
    return pairs.selectExpr("*", "source_code = target_code AS same_code")


def compare_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare municipalities in both vintages and explain area changes over 100 square metres."""
    boundaries = Tables(spark, data_dir).boundaries
    previous, current = (
        edition(boundaries, year) for year in (PREVIOUS_VINTAGE, VINTAGE)
    )
    return coverage.compare_geometries(
        previous, current, ["municipality_code"], AREA_TOLERANCE_M2
    )


def build_territory_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each administrative territory's area and simplified world-coordinate outline from zones."""
    steps = Steps(Warehouse.scratch(spark), EDITION)
    geometries = geometry.build_geometry(steps, Tables(spark, data_dir))
    return geometries.filter(F.col("territory_level").isin(*MAPPED_LEVELS)).select(
        *TERRITORY_KEYS,
        "municipalities",
        "area_km2",
        outline_wkt("outline").alias("outline_wkt"),
    )
