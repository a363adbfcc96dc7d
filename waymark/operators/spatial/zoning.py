"""Split municipality outlines into zone polygons based on the locations of each zone's points.

The overlay joins two edge tables: the *borders* between Voronoi cells of different zones, and the
*boundary* edges of the outlines (the ``rim`` column). Both are split at their intersections. Zone
rings are then assembled from the border segments inside the outline and the boundary segments,
with each boundary segment assigned to the zone of its nearest seed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import run_concurrently, materialize, materialize_all, union_all
from waymark.functions.boxes import edge_box
from waymark.operators.ranking import top_n_per_group
from waymark.operators.spatial.dissolving import dissolve
from waymark.operators.spatial.edges import (
    ENDPOINT_COLUMNS,
    OUTLINE_KEYS,
    edges_cross,
    line_edges,
    reverse_edges,
    explode_edges,
    side_of,
    normalize_edge_direction,
)
from waymark.operators.spatial.joins import ShapeIndex, join_boxes
from waymark.operators.spatial.voronoi import build_labelled_cells, join_nearest_cells

# Offset borders by a fraction of a millimetre, in a direction that no mapped line follows. This
# avoids degenerate intersections, where a border overlaps the boundary or hits one of its vertices.
_PERTURBATION_M = {"x": 0.000_314_159, "y": 0.000_173_205}
_FRAME_MARGIN_M = 1.0

# A half-edge pairs an undirected edge with a zone, which lies on its left if ``forward`` is true.
_HALF_EDGE_COLUMNS = ["area_code", "forward", *ENDPOINT_COLUMNS]


def build_zone_outlines(
    points: DataFrame, areas: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Build the ``outline`` of each active zone whose municipality has an outline.

    The outline is null if the zone is assigned no area. ``drawn_from`` is CELLS where multiple
    zones have usable ``points``. Otherwise it is WHOLE for the zone with the most points, which gets
    the entire outline, and NONE for the rest. A vertex that a border adds to the boundary is also
    added to the neighbouring outline, so the zones form a coverage if the input outlines do.
    Outlines that no border intersects are returned unchanged.
    """
    points, outlines = materialize_all(
        points.select(
            "point_id", *OUTLINE_KEYS, "area_code", "zone_active", "geo_class", "x", "y"
        ),
        outlines.select(*OUTLINE_KEYS, "outline"),
    )
    spark = points.sparkSession

    def index_boundaries() -> tuple[DataFrame, ShapeIndex]:
        edges = materialize(
            explode_edges(outlines, OUTLINE_KEYS, oriented=True).select(
                *OUTLINE_KEYS, *ENDPOINT_COLUMNS
            )
        )
        return edges, ShapeIndex(edges, ["municipality_code"])

    def find_borders_and_intersections() -> tuple[DataFrame, DataFrame]:
        edges = materialize(_find_zone_borders(cells))
        return edges, materialize(
            _find_intersections(edges, normalize_edge_direction(boundary_edges))
        )

    cells, (boundary_edges, outline_index) = run_concurrently(
        spark,
        lambda: materialize(
            build_labelled_cells(points, outlines, _FRAME_MARGIN_M).drop("points")
        ),
        index_boundaries,
    )
    zones, (borders, intersections) = run_concurrently(
        spark,
        lambda: materialize(_resolve_zone_sources(points, areas, outlines, cells)),
        find_borders_and_intersections,
    )

    def assign_boundary_edges() -> tuple[DataFrame, DataFrame]:
        crossed_edges = normalize_edge_direction(boundary_edges).join(
            intersections.select("srid", "rim.*"),
            ["srid", *ENDPOINT_COLUMNS],
            "left_semi",
        )
        codes = materialize(
            union_all(
                df.select("municipality_code") for df in (crossed_edges, cells)
            ).distinct()
        )
        return codes, _boundary_half_edges(
            normalize_edge_direction(boundary_edges.join(codes, "municipality_code")),
            intersections,
            cells,
            zones,
        )

    inner_edges, (affected_codes, outer_edges) = run_concurrently(
        spark,
        lambda: materialize(
            _interior_half_edges(borders, intersections, outline_index)
        ),
        assign_boundary_edges,
    )
    edges = reverse_edges(inner_edges.union(outer_edges), "NOT forward").drop("forward")
    dissolved = dissolve(edges, ["area_code"]).select("area_code", "outline")
    unchanged = outlines.join(affected_codes, "municipality_code", "left_anti")
    unchanged = unchanged.join(
        zones.filter("drawn_from = 'WHOLE'"), OUTLINE_KEYS
    ).select(dissolved.columns)
    return zones.join(dissolved.union(unchanged), "area_code", "left")


def _resolve_zone_sources(
    points: DataFrame, areas: DataFrame, outlines: DataFrame, cells: DataFrame
) -> DataFrame:
    """Determine ``drawn_from`` for each active zone whose municipality has an outline."""
    zones = areas.filter("active").join(outlines, "municipality_code")
    point_counts = zones.join(points.groupBy("area_code").count(), "area_code", "left")
    main_zones = top_n_per_group(
        point_counts, ["municipality_code"], [F.desc_nulls_last("count"), "area_code"]
    )
    divided_municipalities = cells.selectExpr(
        "municipality_code", "true AS is_divided"
    ).distinct()
    return (
        zones.join(
            main_zones.selectExpr("area_code", "true AS is_main"), "area_code", "left"
        )
        .join(divided_municipalities, "municipality_code", "left")
        .selectExpr(
            "area_code",
            *OUTLINE_KEYS,
            "if(is_divided, 'CELLS', if(is_main, 'WHOLE', 'NONE')) AS drawn_from",
        )
    )


def _find_zone_borders(cells: DataFrame) -> DataFrame:
    """Return the cell edges that separate two different zones, offset by ``_PERTURBATION_M``."""
    outlines = cells.selectExpr(
        "municipality_code", "area_code", "array(array(ring)) AS outline"
    )
    return (
        normalize_edge_direction(
            explode_edges(outlines, ["municipality_code", "area_code"])
        )
        .groupBy("municipality_code", *ENDPOINT_COLUMNS)
        .agg(
            F.expr("max(if(forward, area_code, NULL)) AS left_zone"),
            F.expr("max(if(forward, NULL, area_code)) AS right_zone"),
        )
        .filter("left_zone != right_zone")
        .withColumns(
            {
                column: F.col(column) + _PERTURBATION_M[column[0]]
                for column in ENDPOINT_COLUMNS
            }
        )
    )


def _find_intersections(borders: DataFrame, boundary_edges: DataFrame) -> DataFrame:
    """Return each pair of crossing ``border`` and ``rim`` edges with their shared ``cut`` point."""

    def pack_edges(edges: DataFrame, name: str) -> DataFrame:
        return edges.withColumns(
            {name: F.struct(*ENDPOINT_COLUMNS), f"{name}_box": edge_box()}
        ).drop(*ENDPOINT_COLUMNS)

    boundary_edges = boundary_edges.join(
        borders.select("municipality_code").distinct(), "municipality_code"
    )
    borders = pack_edges(borders, "border")
    boundary_edges = pack_edges(boundary_edges, "rim")
    start_side = side_of("border", "rim.x1", "rim.y1")
    end_side = side_of("border", "rim.x2", "rim.y2")
    intersection_sql = "rim.x1 + (rim.x2 - rim.x1) * share AS x, rim.y1 + (rim.y2 - rim.y1) * share AS y"
    return (
        join_boxes(
            borders, boundary_edges, ["municipality_code"], ("border_box", "rim_box")
        )
        .filter(edges_cross("border", "rim"))
        .selectExpr("*", f"{start_side} / ({start_side} - {end_side}) AS share")
        .selectExpr(
            *OUTLINE_KEYS, "border", "rim", f"struct({intersection_sql}) AS cut"
        )
    )


def _interior_half_edges(
    borders: DataFrame, intersections: DataFrame, outline_index: ShapeIndex
) -> DataFrame:
    """Return two half-edges per border segment inside the outline, one for each adjacent zone."""
    split_points = intersections.select("municipality_code", "border.*", "cut")
    segments = outline_index.containing(_split_edges(borders, split_points))
    unpivot_sql = "stack(2, left_zone, true, right_zone, false) AS (area_code, forward)"
    return segments.selectExpr(unpivot_sql, *ENDPOINT_COLUMNS).select(
        _HALF_EDGE_COLUMNS
    )


def _boundary_half_edges(
    boundary_edges: DataFrame,
    intersections: DataFrame,
    cells: DataFrame,
    zones: DataFrame,
) -> DataFrame:
    """Assign each boundary segment to its nearest seed's zone, or to the outline's WHOLE zone."""
    segments = _split_edges(
        boundary_edges, intersections.select("srid", "rim.*", "cut")
    )
    single_zone_edges = segments.join(
        zones.filter("drawn_from = 'WHOLE'"), OUTLINE_KEYS
    )
    multi_zone_segments = segments.join(
        cells.select("municipality_code").distinct(), "municipality_code"
    )
    shifted_back = multi_zone_segments.withColumns(
        {axis: F.col(axis) - offset for axis, offset in _PERTURBATION_M.items()}
    )
    segment_keys = ["municipality_code", "forward", *ENDPOINT_COLUMNS]
    multi_zone_edges = join_nearest_cells(shifted_back, cells, segment_keys, decimals=9)
    return multi_zone_edges.select(_HALF_EDGE_COLUMNS).union(
        single_zone_edges.select(_HALF_EDGE_COLUMNS)
    )


def _split_edges(edges: DataFrame, split_points: DataFrame) -> DataFrame:
    """Split each edge at its ``cut`` points and add each segment's midpoint as ``x`` and ``y``."""
    join_keys = split_points.drop("cut").columns
    sorted_cuts_sql = "sort_array(collect_set(struct(hypot(cut.x - x1, cut.y - y1), cut))).cut AS cuts"
    vertices_sql = "concat(array(struct(x1 x, y1 y)), coalesce(cuts, array()), array(struct(x2 x, y2 y)))"
    passthrough_columns = edges.drop(*ENDPOINT_COLUMNS).columns
    return (
        edges.join(
            split_points.groupBy(join_keys).agg(F.expr(sorted_cuts_sql)),
            join_keys,
            "left",
        )
        .selectExpr(*passthrough_columns, f"{vertices_sql} AS stops")
        .selectExpr(*passthrough_columns, f"inline({line_edges('stops')})")
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr("*", "(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y")
    )
