"""Test point queries against brute-force comparison of each point with every edge or seed."""

import numpy as np
import pytest

from tests.brute_force import geometry
from tests.brute_force.geometry import (
    contains,
    distances,
    edges_of,
    outlines,
    point_coordinates,
)
from tests.support import assert_same_rows, group_rows
from waymark.queries import spatial
from waymark.queries.common_sql import IN_BOUNDS


def test_reprojection_matches_reference_formulas(data):
    points = data.sql(
        f"SELECT point_id, x, y, srid FROM delivery_points WHERE {IN_BOUNDS}"
    )
    reprojected = {
        row["point_id"]: row for row in data.result(spatial.reproject_points)
    }
    assert len(reprojected) == len(points)
    for point_id, *source_coords in (point.values() for point in points):
        _, longitude, latitude, *web_mercator = reprojected[point_id].values()
        assert np.allclose(
            (longitude, latitude),
            geometry.to_degrees(*source_coords),
            rtol=0,
            atol=2e-8,
        )
        assert np.allclose(
            web_mercator,
            geometry.to_web_mercator(longitude, latitude),
            rtol=0,
            atol=1e-6,
        )


def test_quadtree_tiles_match_recursive_split(data):
    def split_tile(quadkey, low, high, points):
        if len(points) <= 1000 or len(quadkey) == 24:
            yield quadkey, len(quadkey), *low.tolist(), *high.tolist(), len(points)
            return
        midpoint = (low + high) / 2
        for quadrant, is_upper in enumerate([(0, 0), (1, 0), (0, 1), (1, 1)]):
            quadrant_points = points[((points >= midpoint) == is_upper).all(axis=1)]
            if len(quadrant_points):
                bounds = np.where(is_upper, midpoint, low), np.where(
                    is_upper, high, midpoint
                )
                yield from split_tile(f"{quadkey}{quadrant}", *bounds, quadrant_points)

    rows = data.sql(
        "SELECT srid, x, y FROM delivery_points WHERE isfinite(x + y) AND srid IS NOT NULL"
    )
    coords_by_srid = {
        srid: point_coordinates(points)
        for srid, points in group_rows(rows, "srid").items()
    }
    expected = [
        (srid, *tile)
        for srid, coords in coords_by_srid.items()
        for tile in split_tile("", coords.min(axis=0), coords.max(axis=0), coords)
    ]
    assert_same_rows(data.result(spatial.quad_tiles), expected, tolerance=0)


def test_point_in_polygon_matches_brute_force(data):
    expected = []
    for srid, points in group_rows(geometry.usable_points(data), "srid").items():
        coords = point_coordinates(points)
        containing_codes = [[] for _ in points]
        for code, outline in outlines(data).items():
            if outline["srid"] == srid:
                for index in np.flatnonzero(contains(outline["rings"], coords)):
                    containing_codes[index].append(code)
        for point, codes in zip(points, containing_codes):
            declared_code = point["municipality_code"]
            placement = (
                "HOME"
                if declared_code in codes
                else "ELSEWHERE" if codes else "NOWHERE"
            )
            expected.append(
                (point["point_id"], declared_code, min(codes, default=None), placement)
            )
    assert_same_rows(data.result(spatial.locate_points), expected)


def test_signed_border_distances_match_brute_force(data):
    expected = []
    point_groups = group_rows(geometry.usable_points(data), "municipality_code", "srid")
    for code, outline in outlines(data).items():
        points = point_groups[code, outline["srid"]]
        coords = point_coordinates(points)
        signed_distances = -distances(edges_of(outline["rings"]), coords)
        for exterior, *holes in reversed(outline["polygons"]):
            in_hole = np.any([contains([hole], coords) for hole in holes], axis=0)
            in_polygon = contains([exterior], coords) & ~in_hole
            signed_distances = np.where(
                in_polygon, distances(edges_of([exterior]), coords), signed_distances
            )
        expected += [
            (point["point_id"], code, d)
            for point, d in zip(points, signed_distances.tolist())
        ]
    assert_same_rows(data.result(spatial.distance_to_border), expected, tolerance=1e-6)


def test_thinning_removes_points_with_most_neighbours_first(data):
    point_groups = group_rows(geometry.usable_points(data), "municipality_code", "srid")
    expected = [
        {"municipality_code": code, "srid": srid} | seed
        for (code, srid), points in point_groups.items()
        for seed in geometry.thin(points)
    ]
    assert_same_rows(data.result(spatial.thin_points), expected)


def test_voronoi_cells_partition_bounding_box_by_nearest_seed(data):
    cells = group_rows(data.result(spatial.voronoi_cells), "municipality_code")
    assert cells.keys() == geometry.labelled_seeds(data).keys()
    for code, ((low, high), seeds) in geometry.labelled_seeds(data).items():
        expected_labels = [
            {name: seed[name] for name in ("seed_id", "area_code", "points")}
            for seed in seeds
        ]
        assert_same_rows(cells[code], expected_labels)
        assert sum(cell["cell_area"] for cell in cells[code]) == pytest.approx(
            np.prod(high - low), 1e-9
        )
        seed_coords = point_coordinates(seeds)
        for seed_xy, cell in zip(
            seed_coords, sorted(cells[code], key=lambda cell: cell["seed_id"])
        ):
            (ring,) = geometry.parse_wkt(cell["cell_wkt"])
            assert geometry.signed_area(ring) == pytest.approx(cell["cell_area"])
            for vertex in np.array(ring):
                assert (low - 1e-6 <= vertex).all() and (vertex <= high + 1e-6).all()
                assert (
                    np.hypot(*(vertex - seed_xy))
                    <= np.hypot(*(vertex - seed_coords).T).min() + 1e-5
                )


def test_zones_partition_municipality_by_nearest_seed(data):
    zones = group_rows(data.result(spatial.zones_from_points), "municipality_code")
    active_areas = group_rows(data.sql("FROM areas WHERE active"), "municipality_code")
    points_by_area = group_rows(geometry.usable_points(data), "area_code")
    assert zones.keys() == active_areas.keys() & outlines(data).keys()
    for code, rows in zones.items():
        outline, area_codes = outlines(data)[code], [
            zone["area_code"] for zone in active_areas[code]
        ]
        main_zone = min(area_codes, key=lambda zone: (-len(points_by_area[zone]), zone))
        _, seeds = geometry.labelled_seeds(data).get(code, (None, []))
        expected_sources = {
            zone: "CELLS" if seeds else "WHOLE" if zone == main_zone else "NONE"
            for zone in area_codes
        }
        assert {row["area_code"]: row["drawn_from"] for row in rows} == expected_sources
        assert sum(row["plane_area"] for row in rows) == pytest.approx(
            geometry.area(outline["polygons"])
        )

        vertices = np.concatenate(outline["rings"])
        sample_points = np.random.default_rng(1).uniform(
            vertices.min(0), vertices.max(0), (300, 2)
        )
        expected_zones = np.full(len(sample_points), main_zone, dtype=object)
        if seeds:
            nearest = np.linalg.norm(
                sample_points[:, None] - point_coordinates(seeds), axis=2
            ).argmin(axis=1)
            expected_zones = np.array([seeds[index]["area_code"] for index in nearest])
        for row in rows:
            polygons = geometry.parse_polygons(row["outline_wkt"])
            assert geometry.area(polygons) == pytest.approx(row["plane_area"])
            expected_mask = contains(outline["rings"], sample_points) & (
                expected_zones == row["area_code"]
            )
            assert (
                contains(geometry.rings_of(polygons), sample_points) == expected_mask
            ).all()
