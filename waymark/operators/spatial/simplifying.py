"""Simplify a polygon coverage while preserving its topology.

Rings are split at junctions into arcs, and each distinct arc is simplified once with the
Douglas-Peucker algorithm (1973). Any simplified segment that would pass on the other side of a
retained vertex is split again, until none does (Saalfeld, 1999). This prevents new intersections
and keeps every island and hole on its original side of a border.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    spread,
)
from waymark.functions.boxes import vertex_box
from waymark.functions.outlines import RING_TYPE
from waymark.operators.spatial import plane
from waymark.operators.spatial.edges import (
    ENDPOINT_COLUMNS,
    collect_outlines,
    explode_edges,
    side_of,
    normalize_edge_direction,
)
from waymark.operators.spatial.joins import (
    CELL_KEYS,
    explode_grid_cells,
    join_points_to_boxes,
)

TOLERANCE_M = 100.0

# Minimum distance from a simplified segment to other vertices, so it still clears them after reprojection.
CLEARANCE_M = 0.05

# A span is the vertex chain replaced by one simplified segment. It is keyed by its first edge.
_SPAN_SCHEMA = f"srid int, chain {RING_TYPE}"
_SPAN_ID = "slice(chain, 1, 2) AS span_id"
_NEIGHBOURHOOD_M = 4_000


def simplify_coverage(
    outlines: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE_M
) -> DataFrame:
    """Simplify cleaned outlines, returning the ``keys``, ``srid`` and simplified ``outline`` of each."""
    keys = [*keys, "srid"]
    edges = materialize(explode_edges(outlines, keys))
    arcs = _extract_arcs(edges, keys).withColumn(
        "obstacles", F.expr("slice(chain, 1, 0)")
    )
    spans = unchecked = materialize(
        arcs.mapInArrow(partial(_split_chains, tolerance), _SPAN_SCHEMA)
    )
    while True:
        keyed_spans = unchecked.selectExpr("*", _SPAN_ID, "0 AS forced_splits")
        with_obstacles = keyed_spans.join(
            _find_obstacles(unchecked, tolerance), ["srid", "span_id"]
        )
        new_spans = with_obstacles.mapInArrow(
            partial(_split_chains, tolerance, only_new=True), _SPAN_SCHEMA
        )
        new_spans, new_span_count = materialize_counted(new_spans)
        if not new_span_count:
            break
        # The first sub-span has the same id as its parent, so the anti join removes the parent.
        replaced_ids = broadcast_if_small(
            new_spans.selectExpr("srid", _SPAN_ID), new_span_count
        )
        spans = spans.selectExpr("*", _SPAN_ID).join(
            replaced_ids, ["srid", "span_id"], "left_anti"
        )
        spans = spans.select(new_spans.columns).union(new_spans)
        unchecked = materialize(_find_nearby_spans(spans, new_spans))
    vertices = edges.withColumnsRenamed({"x1": "x", "y1": "y"})
    retained_vertices = vertices.join(
        _get_retained_vertices(spans), ["srid", "x", "y"], "left_semi"
    )
    return collect_outlines(retained_vertices, keys)


def count_vertices(
    outlines: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the distinct vertices in each ring and sum the counts per outline."""
    vertices = (
        explode_edges(outlines, keys)
        .select(*keys, "polygon_no", "ring_no", "x1", "y1")
        .distinct()
    )
    return vertices.groupBy(*keys).agg(F.expr(f"int(count(*)) AS {output_col}"))


def _extract_arcs(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct vertex ``chain`` between consecutive junctions, with its ``forced_splits``.

    Two arcs with the same endpoints must not collapse to the same segment, so each is split at
    least once. A closed arc is first split into two such arcs.
    """
    junctions = (
        normalize_edge_direction(edges)
        .select("srid", *ENDPOINT_COLUMNS)
        .distinct()
        .selectExpr("srid", "stack(2, x1, y1, x2, y2) AS (x1, y1)")
        .groupBy("srid", "x1", "y1")
        .agg(F.expr("count(*) != 2 AS is_junction"))
        .filter("is_junction")
    )
    rings = (
        edges.join(junctions, ["srid", "x1", "y1"], "left")
        .selectExpr("*", "struct(x1 AS x, y1 AS y) AS vertex")
        .groupBy(*keys, "polygon_no", "ring_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(vertex_no, vertex))).vertex AS ring"
            ),
            F.expr(
                "sort_array(collect_list(if(is_junction, vertex_no, NULL))) AS cuts"
            ),
            F.expr("min_by(vertex_no, vertex) AS lowest"),
        )
        .selectExpr("srid", "ring", "if(size(cuts) = 0, array(lowest), cuts) AS cuts")
    )
    chains = """transform(cuts, (cut, i) -> if(
        i + 1 < size(cuts),
        slice(ring, cut + 1, cuts[i + 1] - cut + 1),
        concat(slice(ring, cut + 1, size(ring)), slice(ring, 1, cuts[0] + 1))))"""
    arcs = rings.selectExpr("srid", f"explode({chains}) AS chain")
    arcs = arcs.selectExpr("srid", "least(chain, reverse(chain)) AS chain")
    arcs = arcs.selectExpr("*", "array(chain[0], element_at(chain, -1)) AS ends")
    parallel_arc_count = "count(*) OVER (PARTITION BY srid, ends)"
    return (
        spread(arcs, "srid", "ends")
        .distinct()
        .selectExpr(
            "srid",
            "chain",
            f"if(ends[0] = ends[1], 2, int({parallel_arc_count} > 1)) AS forced_splits",
        )
    )


def _get_retained_vertices(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "srid", "inline(array(chain[0], element_at(chain, -1)))"
    ).distinct()


def _find_obstacles(spans: DataFrame, tolerance: float) -> DataFrame:
    """Collect the other retained vertices within the tolerance band of each simplified segment."""
    segment_fields = "chain[0].x x1, chain[0].y y1, element_at(chain, -1).x x2, element_at(chain, -1).y y2"
    segments = spans.filter("size(chain) > 2").withColumn(
        "box", vertex_box("chain", CLEARANCE_M)
    )
    segments = segments.selectExpr(
        "srid", "box", _SPAN_ID, f"struct({segment_fields}) AS cut"
    )
    length = "hypot(cut.x2 - cut.x1, cut.y2 - cut.y1)"
    return (
        join_points_to_boxes(_get_retained_vertices(spans), segments, ["srid"])
        .filter("(x != cut.x1 OR y != cut.y1) AND (x != cut.x2 OR y != cut.y2)")
        .filter(f"abs({side_of('cut', 'x', 'y')}) <= {tolerance}D * {length}")
        .groupBy("srid", "span_id")
        .agg(F.expr("collect_list(struct(x, y)) AS obstacles"))
    )


def _find_nearby_spans(spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the spans that share a grid cell with a new span. Only these can have new obstacles."""

    def explode_to_cells(rows: DataFrame) -> DataFrame:
        with_bbox = rows.withColumn("box", vertex_box("chain", CLEARANCE_M))
        return explode_grid_cells(with_bbox, "box", _NEIGHBOURHOOD_M)

    affected_cells = explode_to_cells(new_spans).select("srid", *CELL_KEYS).distinct()
    return (
        explode_to_cells(spans)
        .join(affected_cells, affected_cells.columns, "left_semi")
        .select(spans.columns)
        .distinct()
    )


def _split_chains(
    tolerance: float, batches: Iterator[pa.RecordBatch], only_new: bool = False
) -> Iterator[pa.RecordBatch]:
    """Split chains at their farthest vertex until every span can be replaced by a single segment."""
    for batch in batches:
        points, offsets = plane.flatten_point_lists(batch["chain"])
        obstacles = plane.flatten_point_lists(batch["obstacles"])
        rows = np.arange(len(batch))
        first = offsets[:-1]
        last = offsets[1:] - 1
        forced_splits = batch["forced_splits"].to_numpy()
        is_first_pass = True
        while len(rows):
            span_idx, point_idx = plane.expand_ranges(first, last + 1)
            distances = plane.segment_distances(
                points[point_idx], points[first][span_idx], points[last][span_idx]
            )
            distances[
                (point_idx == first[span_idx]) | (point_idx == last[span_idx])
            ] = -1
            max_distances = np.maximum.reduceat(distances, plane.firsts(span_idx))
            farthest_idx = np.flatnonzero(distances == max_distances[span_idx])
            split_idx = point_idx[farthest_idx[plane.firsts(span_idx[farthest_idx])]]
            has_violation = _violates_topology(points, first, last, rows, *obstacles)
            needs_split = (max_distances > tolerance) | (max_distances >= 0) & (
                (forced_splits > 0) | has_violation
            )

            if not (only_new and is_first_pass):
                chains = plane.build_point_lists(
                    points[point_idx[~needs_split[span_idx]]],
                    (last - first + 1)[~needs_split],
                )
                yield pa.record_batch(
                    {"srid": batch["srid"].take(rows[~needs_split]), "chain": chains}
                )
            first = first[needs_split]
            split_idx = split_idx[needs_split]
            last = last[needs_split]
            first = np.concatenate((first, split_idx))
            last = np.concatenate((split_idx, last))
            rows = np.tile(rows[needs_split], 2)
            forced_splits = np.tile(forced_splits[needs_split] - 1, 2)
            is_first_pass = False


def _violates_topology(
    points: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    rows: np.ndarray,
    obstacles: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return whether each simplified span is too close to an obstacle in its row or passes on its other side."""
    span_idx, obstacle_idx = plane.expand_ranges(offsets[rows], offsets[rows + 1])
    query_points = obstacles[obstacle_idx]
    first = first[span_idx]
    last = last[span_idx]
    is_too_close = (
        plane.segment_distances(query_points, points[first], points[last]) < CLEARANCE_M
    )
    pair_idx, edge_starts = plane.expand_ranges(first, last + 1)
    edge_ends = np.where(
        edge_starts == last[pair_idx], first[pair_idx], edge_starts + 1
    )
    crossings = pair_idx[
        plane.crosses_east_ray(
            query_points[pair_idx], points[edge_starts], points[edge_ends]
        )
    ]
    is_enclosed = np.bincount(crossings, minlength=len(span_idx)) % 2 == 1
    return np.bincount(span_idx[is_too_close | is_enclosed], minlength=len(rows)) > 0
