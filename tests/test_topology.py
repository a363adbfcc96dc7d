"""Test arc construction, ring assembly, noding, and thinning using per-cell aggregates."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.brute_force import geometry
from tests.support import (
    assert_same_rows,
    executed_plans,
    collect_dicts,
    collect_sorted_tuples,
)
from waymark import execution
from waymark.functions.outlines import OUTLINE_TYPE
from waymark.operators.spatial import coverage, dissolving, thinning, topology
from waymark.plans.geometry import snap_edition, snap_to_edges
from waymark.plans.steps import Steps
from waymark.sources.tables import Tables


def box(x, y, width, height=None):
    corners = (
        (x, y),
        (x + width, y),
        (x + width, y + (height or width)),
        (x, y + (height or width)),
    )
    return [tuple(map(float, corner)) for corner in corners]


@pytest.fixture
def land(spark):
    def make_outlines_df(shapes):
        rows = [(code, 2154, code[0], outline) for code, outline in shapes.items()]
        return spark.createDataFrame(
            rows,
            f"municipality_code string, srid int, parent string, outline {OUTLINE_TYPE}",
        )

    return make_outlines_df


@pytest.fixture
def places(spark):
    def make_points_df(coords):
        rows = [(n, "A", 2154, *xy) for n, xy in enumerate(coords)]
        return spark.createDataFrame(
            rows,
            "point_id long, municipality_code string, srid int, x double, y double",
        )

    return make_points_df


def polygons_of(outline):
    return [[list(map(tuple, ring)) for ring in polygon] for polygon in outline]


def test_each_edge_belongs_to_one_arc_with_correct_left_and_right_faces(
    land, monkeypatch
):
    monkeypatch.setattr(topology, "LONGEST_ARC", 40)
    zigzag = [(float(n % 2), float(n)) for n in range(101)]
    shapes = {
        "A1": [[[(-50.0, 100.0), (-50.0, 0.0), *zigzag]]],
        "A2": [
            [[*zigzag[30:], (50.0, 100.0), (50.0, 0.0), *zigzag[:30]], box(20, 20, 5)]
        ],
        "B1": [[box(20, 20, 5)], [box(50, 100, 9)]],
    }
    arcs_df = topology.build_topology(land(shapes), ["municipality_code", "parent"])
    half_edge_counts = Counter()
    for arc in arcs_df.collect():
        edges = list(pairwise(map(tuple, arc.line)))
        assert len(edges) <= 40
        half_edge_counts.update((face[0], edge) for face in arc.left for edge in edges)
        half_edge_counts.update(
            (face[0], edge[::-1]) for face in arc.right for edge in edges
        )
    assert arcs_df.count() < 15 and half_edge_counts == Counter(
        (code, edge)
        for code, outline in shapes.items()
        for polygon in outline
        for index, ring in enumerate(polygon)
        for edge in geometry.edges_of(
            [ring if (geometry.signed_area(ring) > 0) == (index == 0) else ring[::-1]]
        )
    )
    assert collect_sorted_tuples(
        coverage.find_neighbours_from_topology(arcs_df, {"UP": "parent"})
    ) == [("UP", "A", "B"), ("UP", "B", "A")]


@pytest.mark.parametrize("most_tests", [0, dissolving.MOST_NESTING_TESTS])
def test_dissolve_assigns_holes_to_innermost_ring_and_closes_overlapping_rings(
    land, monkeypatch, most_tests
):
    monkeypatch.setattr(dissolving, "MOST_NESTING_TESTS", most_tests)
    # The L-shape's bounding box contains the two inner squares' holes, but the L-shape itself does not.
    l_shape = [
        (11.0, 11.0),
        (89.0, 11.0),
        (89.0, 89.0),
        (88.5, 89.0),
        (88.5, 11.5),
        (11.0, 11.5),
    ]
    nested = [[box(0, 0, 100), box(10, 10, 80)], [box(20, 20, 60), box(30, 30, 40)]]
    nested += [[box(40, 40, 20), box(45, 45, 5)], [l_shape]]
    shapes = {f"A{n}": [polygon] for n, polygon in enumerate(nested)}
    shapes |= {"B1": [[box(0, 0, 7)]], "B2": [[box(0, 0, 7, 3)]]}
    nested_row, overlap_row = (
        coverage.dissolve_levels(land(shapes), {"UP": "parent"})
        .orderBy("territory_code")
        .collect()
    )
    assert [list(map(set, polygon)) for polygon in polygons_of(nested_row.outline)] == [
        list(map(set, p)) for p in nested
    ]
    actual_edges = sorted(
        map(
            sorted,
            geometry.edges_of(geometry.rings_of(polygons_of(overlap_row.outline))),
        )
    )
    assert actual_edges == sorted(
        sorted(edge)
        for height in (7, 3)
        for edge in geometry.edges_of([box(0, 0, 7, height)])[1:]
    )


def test_t_junctions_become_shared_edges(land, store):
    shapes = {
        "long": [[box(0, 0, 100, 30)[::-1]]],
        "near": [[box(10, 30.6, 20)]],
        "next": [[[(30.0, 30.6), (70.0, 31.0004), (70.0, 50.6), (30.0, 50.6)]]],
        "far": [[box(80, 31.001, 10)]],
    }
    report = {
        row.municipality_code: row
        for row in snap_to_edges(store, land(shapes)).collect()
    }
    assert polygons_of(report["long"].outline)[0][0][:5] == [
        (0, 30),
        (10, 30.6),
        (30, 30.6),
        (70, 31.0004),
        (100, 30),
    ]
    metrics = {
        code: (r.inserted, round(r.shared_before_m), round(r.shared_after_m))
        for code, r in report.items()
    }
    assert metrics == {
        "long": (3, 0, 60),
        "near": (0, 20, 40),
        "next": (0, 20, 60),
        "far": (0, 0, 0),
    }

    tables = Tables(
        store.spark, boundaries=land(shapes).selectExpr("*", "2024 AS vintage")
    )
    for outlines_df in (
        store.read("snapped_outlines"),
        snap_edition(Steps.of_vintage(store, 2024), tables, True),
    ):
        neighbours_df = coverage.find_neighbours(
            outlines_df, {"COM": "municipality_code"}
        ).where("territory_code = 'long'")
        assert collect_sorted_tuples(neighbours_df, "neighbour_code") == [
            ("near",),
            ("next",),
        ]


def test_dense_cluster_is_thinned_using_cell_aggregates(spark, monkeypatch):
    row_counts = []
    original_materialize = execution.materialize
    for module in (execution, thinning):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: (
                stored_df := original_materialize(df),
                row_counts.append(stored_df.count()),
            )[0],
        )
    dense_points_df = spark.range(50_000).selectExpr(
        *("id + 7 AS point_id", "'A' AS municipality_code", "2154 AS srid"),
        *("id % 250 * 0.012D - 1 AS x", "id DIV 250 * 0.015D - 1 AS y"),
    )
    results = []
    plans = executed_plans(
        lambda: results.append(thinning.thin_points(dense_points_df)) or results[0]
    )
    assert collect_sorted_tuples(results[0], "seed_id", "neighbours") == [(7, 49_999)]
    assert row_counts == [50_000, 1] and "InPandas" not in "".join(plans)


def test_thinning_handles_component_spanning_spatial_partitions(places, monkeypatch):
    monkeypatch.setattr(thinning, "DISTRICT_SPACINGS", 8)
    monkeypatch.setattr(thinning, "MARGIN_SPACINGS", 3)
    rng = random.Random(1)
    street_points = [(rng.uniform(-100, 100), rng.uniform(0, 12)) for _ in range(250)]
    dense_points = [(rng.gauss(40, 2), rng.gauss(0, 2)) for _ in range(400)]
    points_df = places(
        [
            *street_points,
            *dense_points,
            *product([500.0, 505.0004, 510.001], [0.0, 9.0]),
        ]
    )
    assert_same_rows(
        collect_dicts(thinning.thin_points(points_df)),
        geometry.thin(collect_dicts(points_df)),
    )
