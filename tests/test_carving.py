"""Tests that Voronoi cells are exact, with arbitrary precision used mostly for final vertices."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from waymark.operators.spatial import carving

SIDE_M = 1_000.0


def carved_rings(points):
    bbox_type = pa.struct(
        [(bound, pa.float64()) for bound in ("x_min", "y_min", "x_max", "y_max")]
    )
    seeds_type = pa.list_(
        pa.struct([("seed_id", pa.int64()), ("x", pa.float64()), ("y", pa.float64())])
    )
    seeds = pa.array(
        [[(seed_id, *point) for seed_id, point in enumerate(points)]], seeds_type
    )
    columns = [
        pa.array(["here"]),
        pa.array([(0, 0, SIDE_M, SIDE_M)], bbox_type),
        pa.array([SIDE_M]),
        seeds,
        seeds,
    ]
    (cells,) = carving.carve_cells(
        [
            pa.record_batch(
                columns, ["municipality_code", "frame", "tile", "seeds", "cells"]
            )
        ]
    )
    return [
        [(vertex["x"], vertex["y"]) for vertex in ring]
        for ring in cells["ring"].to_pylist()
    ]


def test_intermediate_vertices_skip_exact_arithmetic(monkeypatch):
    vertex_counts = []
    original_exact_corners = carving._Cells._exact_corners

    def exact_corners_spy(cells, sides):
        vertex_counts.append(len(sides))
        return original_exact_corners(cells, sides)

    monkeypatch.setattr(carving._Cells, "_exact_corners", exact_corners_spy)
    rings = carved_rings(np.random.default_rng(1).uniform(0, SIDE_M, (300, 2)))
    assert sum(vertex_counts) < 1.1 * sum(map(len, rings))


@pytest.mark.parametrize("jitter", [0, 1e-6])
@pytest.mark.parametrize("rows", [1, 12])
def test_cells_tile_exactly_with_nearly_cocircular_or_collinear_seeds(rows, jitter):
    grid = (
        np.array(list(product(range(12), range(rows)))) @ [[30.1, 7.3], [-7.3, 30.1]]
        + 200
    )
    rings = carved_rings(
        grid + jitter * np.random.default_rng(2).integers(-1, 2, grid.shape)
    )
    # Skip zero-length edges: two distinct exact vertices may round to the same point.
    edge_counts = Counter(
        edge
        for ring in rings
        for edge in zip(ring, [*ring[1:], ring[0]])
        if edge[0] != edge[1]
    )
    boundary_edges = np.array(
        [edge for edge in edge_counts if edge[::-1] not in edge_counts]
    )
    assert set(edge_counts.values()) == {1}
    assert abs(boundary_edges[:, 0] - boundary_edges[:, 1]).sum() == pytest.approx(
        4 * SIDE_M, abs=1e-9
    )
