"""Test outline queries against Python reference implementations and geometric invariants."""

import math
from collections import Counter, defaultdict
from functools import cache, partial
from itertools import pairwise, permutations

import numpy as np
import pytest

from tests.brute_force import geometry
from tests.brute_force.geometry import contains, distances, edges_of, outlines, rings_of
from tests.support import assert_same_rows, group_rows
from waymark.queries import spatial, territory, territory_sql

LEVELS = {"COM": "municipality_code", "DEP": "department_code", "REG": "region_code"}


def group_of(outline):
    return outline["group_code"] and outline["group_code"].split("/")[0]


def length_of(edges):
    return sum((math.dist(*edge) for edge in edges), 0.0)


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


@cache
def true_areas(data):
    return {
        code: geometry.area(
            row["polygons"], partial(geometry.true_area, srid=row["srid"])
        )
        / 1e6
        for code, row in outlines(data).items()
        if row["srid"] in geometry.KNOWN_SRIDS
    }


def shared_edges(data):
    borders = defaultdict(list)
    for (_, *edge), owners in geometry.outlines_by_edge(
        outlines(data).values()
    ).items():
        for level, column in LEVELS.items():
            for pair in permutations({owner[column] for owner in owners} - {None}, 2):
                borders[level, *pair].append(edge)
    return borders


def test_areas_are_measured_on_the_ellipsoid(data):
    rows = group_rows(
        data.result(spatial.territory_areas), "territory_level", "territory_code"
    )
    outlines_with_area = [
        outlines(data)[code] | {"area": area} for code, area in true_areas(data).items()
    ]
    for level, column in LEVELS.items():
        for code, members in group_rows(outlines_with_area, column).items():
            if code is not None:
                (row,) = rows.pop((level, code))
                area, population = (
                    total(m[name] for m in members) for name in ("area", "population")
                )
                assert row["area_km2"] == pytest.approx(area, rel=5e-6)
                assert row["population"] == population
                assert row["density"] == (population and population / row["area_km2"])
    assert not rows


def test_neighbours_share_edges(data):
    expected = [
        (*key, len(edges), length_of(edges))
        for key, edges in shared_edges(data).items()
    ]
    assert_same_rows(data.result(spatial.territory_neighbours), expected)


def test_municipality_profiles_join_all_sources(data):
    populations = {
        r["municipality_code"]: r["population"]
        for r in data.sql("FROM boundaries WHERE vintage = 2024")
    }
    neighbour_counts = Counter(
        code for level, code, _ in shared_edges(data) if level == "COM"
    )
    points = group_rows(geometry.usable_points(data), "municipality_code")
    municipalities = data.sql(territory_sql.MUNICIPALITY_ALTITUDES)

    @cache
    def count_mailboxes(code):
        mailboxes, no_ads = (
            sum(p[name] for p in points[code]) for name in ("mailboxes", "no_ads")
        )
        return mailboxes, no_ads, mailboxes - no_ads

    expected = []
    for department, rows in group_rows(municipalities, "department_code").items():
        for row in rows:
            code = row["territory_code"]
            num_ranked_higher = sum(
                count_mailboxes(other["territory_code"])[2] > count_mailboxes(code)[2]
                for other in rows
            )
            attributes = (
                populations.get(code),
                true_areas(data).get(code),
                row["z_min"],
                row["z_max"],
            )
            counts = (
                neighbour_counts[code],
                *count_mailboxes(code),
                department and num_ranked_higher + 1,
            )
            expected.append(
                (code, row["territory_name"], department, *attributes, *counts)
            )
    assert_same_rows(
        data.result(territory.municipality_profiles), expected, tolerance=1e-5
    )


def test_border_arcs_contain_each_edge_once_with_its_municipalities(data):
    actual_edges = []
    for srid, *codes, length, wkt in map(dict.values, data.result(spatial.border_arcs)):
        edges = list(pairwise(*geometry.parse_wkt(wkt)))
        assert length == pytest.approx(length_of(edges))
        actual_edges += [((srid, *sorted(edge)), set(codes) - {None}) for edge in edges]
    owners = geometry.outlines_by_edge(outlines(data).values())
    assert sorted(actual_edges) == sorted(
        (edge, {row["municipality_code"] for row in rows})
        for edge, rows in owners.items()
    )


def test_dissolved_outlines_consist_of_unshared_edges(data):
    members_by_territory = defaultdict(list)
    for outline in outlines(data).values():
        codes = group_of(outline), outline["department_code"], outline["region_code"]
        for level, code in zip(("EPCI", "DEP", "REG"), codes):
            if code is not None:
                members_by_territory[level, code, outline["srid"]].append(outline)
    rows = data.result(spatial.dissolve_territories)
    assert len(rows) == len(members_by_territory)
    for level, code, srid, *measures, wkt in (row.values() for row in rows):
        members = members_by_territory[level, code, srid]
        border = [
            edge[1:]
            for edge, owners in geometry.outlines_by_edge(members).items()
            if len(owners) % 2
        ]
        area = sum(geometry.area(outline["polygons"]) for outline in members)
        assert measures == pytest.approx(
            [len(members), len(border), length_of(border), area]
        )
        polygons = geometry.parse_polygons(wkt)
        assert sorted(tuple(sorted(e)) for e in edges_of(rings_of(polygons))) == sorted(
            border
        )
        assert geometry.area(polygons) == pytest.approx(area)
        assert all(len(set(ring)) == len(ring) for ring in rings_of(polygons))
        for exterior, *holes in polygons:
            assert all(
                contains([exterior], np.mean(hole[:2], axis=0))[0] for hole in holes
            )


def test_internal_borders_contain_each_shared_edge_once(data):
    groups = {code: group_of(outline) for code, outline in outlines(data).items()}
    borders = {
        (groups[a], a, b): edges
        for (level, a, b), edges in shared_edges(data).items()
        if level == "COM" and a < b and groups[a] is not None and groups[a] == groups[b]
    }
    rows = data.result(spatial.internal_borders)
    assert len(rows) == len(borders)
    for group, a, b, *measures, wkt in (row.values() for row in rows):
        edges = borders[group, a, b]
        assert measures == pytest.approx(
            [len(edges), len(geometry.connected_components(edges)), length_of(edges)]
        )
        actual_edges = [
            sorted(edge) for line in geometry.parse_wkt(wkt) for edge in pairwise(line)
        ]
        assert sorted(actual_edges) == sorted(edges)


def test_vertices_snap_to_minimum_of_connected_component(data):
    expected = []
    for rows in group_rows(outlines(data, 2023).values(), "srid").values():
        vertices = list(
            {(r["municipality_code"], *v) for r in rows for v in rings_of(r["rings"])}
        )
        coords = np.array([vertex[1:] for vertex in vertices])
        links = [
            (vertex, vertices[index])
            for vertex, point in zip(vertices, coords)
            for index in np.flatnonzero(abs(coords[:, 0] - point[0]) < 2)
            if vertex[0] != vertices[index][0]
            and round(math.dist(point, coords[index]), 3) <= 1
        ]
        for cluster in geometry.connected_components(links):
            code, *target = min(cluster)
            moved = [vertex for vertex in cluster if list(vertex[1:]) != target]
            expected += [
                (*vertex, *target, code, math.dist(vertex[1:], target))
                for vertex in moved
            ]
    assert_same_rows(data.result(spatial.snap_borders), expected)


def test_simplification_stays_within_tolerance_and_preserves_topology(data):
    rows = {
        row["municipality_code"]: row for row in data.result(spatial.simplify_coverage)
    }
    assert rows.keys() == outlines(data).keys()
    reference_vertex_count = 0
    for sources in group_rows(outlines(data).values(), "srid").values():
        degrees = Counter(
            vertex
            for _, *endpoints in geometry.outlines_by_edge(sources)
            for vertex in endpoints
        )
        ring_pairs = []
        for source in sources:
            row = rows[source["municipality_code"]]
            polygons = geometry.parse_polygons(row["outline_wkt"])
            assert list(map(len, polygons)) == list(map(len, source["polygons"]))
            assert row["vertices_before"] == sum(
                len(set(ring)) for ring in source["rings"]
            )
            assert row["vertices_after"] == sum(
                len(set(ring)) for ring in rings_of(polygons)
            )
            ring_pairs += zip(source["rings"], rings_of(polygons))

        retained_vertices = {
            vertex for _, simplified in ring_pairs for vertex in simplified
        }
        assert all(
            vertex in retained_vertices
            for vertex, degree in degrees.items()
            if degree > 2
        )
        assert (
            geometry.count_crossings(
                edges_of([simplified for _, simplified in ring_pairs])
            )
            == 0
        )
        for ring, simplified in ring_pairs:
            assert simplified == [
                vertex for vertex in ring if vertex in retained_vertices
            ]
            assert geometry.signed_area(simplified) * geometry.signed_area(ring) > 0
            for chain in split_ring(ring, retained_vertices):
                assert distances([(chain[0], chain[-1])], chain).max() <= 100
            arcs = split_ring(
                ring, {vertex for vertex in ring if degrees[vertex] > 2} or {min(ring)}
            )
            reference_vertex_count += max(
                4, sum(1 + len(geometry.douglas_peucker(arc)) for arc in arcs)
            )
    assert (
        sum(row["vertices_after"] for row in rows.values())
        <= 1.25 * reference_vertex_count
    )


def split_ring(ring, split_vertices):
    split_indices = [
        index for index, vertex in enumerate(ring) if vertex in split_vertices
    ]
    return [
        (ring * 2)[a : b + 1]
        for a, b in pairwise([*split_indices, split_indices[0] + len(ring)])
    ]


def test_gaps_are_assigned_to_neighbour_with_longest_border(data):
    expected = []
    for srid, rings, borders, filled in (gap.values() for gap in geometry.gaps(data)):
        code = min(borders, key=lambda code: (-round(borders[code], 3), code))
        area = geometry.area([rings])
        expected.append(
            (srid, *min(rings[0]), area, len(borders), code, borders[code], filled)
        )
    assert_same_rows(data.result(spatial.fill_holes), expected, tolerance=1e-4)


def test_fragments_are_assigned_transitively_to_largest_neighbour(data):
    pieces = [
        {
            "rank": (-round(geometry.area([rings]), 2), code, number),
            "area": geometry.area([rings]),
            "vertices": {(outline["srid"], vertex) for vertex in rings_of(rings)},
        }
        for code, outline in outlines(data).items()
        for number, polygon in enumerate(outline["outline"], start=1)
        if (rings := geometry.clean_polygon(polygon))
    ]
    largest = {
        code: neg_area
        for neg_area, code, _ in sorted((p["rank"] for p in pieces), reverse=True)
    }

    def is_fragment(piece):
        return 2 * piece["rank"][0] >= largest[piece["rank"][1]]

    def resolve_owner(piece, hops):
        larger_neighbours = [
            p
            for p in pieces
            if p["rank"][0] < piece["rank"][0] and p["vertices"] & piece["vertices"]
        ]
        if larger_neighbours and is_fragment(piece):
            return resolve_owner(
                min(larger_neighbours, key=lambda neighbour: neighbour["rank"]),
                hops + 1,
            )
        return piece["rank"][1], hops

    expected = [
        (*p["rank"][1:], p["area"], *resolve_owner(p, 0))
        for p in filter(is_fragment, pieces)
    ]
    assert_same_rows(data.result(spatial.absorb_fragments), expected, tolerance=1e-4)


def test_outlines_are_paired_by_bounding_box_overlap(data):
    def get_bounding_boxes(vintage, srid):
        rows = sorted(
            (c, np.concatenate(r["rings"]))
            for c, r in outlines(data, vintage).items()
            if r["srid"] == srid
        )
        return [code for code, _ in rows], np.array(
            [(v.min(0), v.max(0)) for _, v in rows]
        )

    matches = []
    for srid in group_rows(outlines(data).values(), "srid"):
        targets, corners = get_bounding_boxes(2024, srid)
        lows, highs = corners.transpose(1, 0, 2)
        for source, (low, high) in zip(*get_bounding_boxes(2023, srid)):
            overlap = (
                (np.minimum(high, highs) - np.maximum(low, lows)).clip(0).prod(axis=1)
            )
            dice = 2 * overlap / ((high - low).prod() + (highs - lows).prod(axis=1))
            best = dice.round(9).argmax()
            if overlap[best] > 0:
                matches.append(
                    (source, targets[best], float(dice[best]), source == targets[best])
                )
    matches.sort(key=lambda match: (-round(match[2], 9), match[0]), reverse=True)
    assert_same_rows(
        data.result(spatial.pair_by_envelope), {m[1]: m for m in matches}.values()
    )


def test_outlines_are_compared_by_area_when_valid(data):
    def get_area_if_valid(row):
        polygons = geometry.clean_outline(row["outline"])
        return (
            geometry.area(polygons)
            if geometry.outline_status(polygons) == "OK"
            else None
        )

    expected = []
    for code, rows in group_rows(
        data.sql("FROM boundaries ORDER BY vintage"), "municipality_code"
    ).items():
        if len(rows) == 2:
            old_area, new_area = map(get_area_if_valid, rows)
            is_comparable = (
                None not in (old_area, new_area) and rows[0]["srid"] == rows[1]["srid"]
            )
            is_same = is_comparable and abs(old_area - new_area) <= 100
            expected.append(
                {"municipality_code": code, "is_same": is_same, "new_area": new_area}
            )
    assert_same_rows(data.result(spatial.compare_outlines), expected, tolerance=1e-4)


def test_repair_coverage_snaps_then_simplifies(data):
    moves = group_rows(data.result(spatial.snap_borders), "municipality_code")
    rows = group_rows(data.result(spatial.repair_coverage), "municipality_code")
    assert len(rows) == len(data.sql("FROM boundaries WHERE vintage = 2023"))
    original, snapped = [], []
    for code, (row,) in rows.items():
        source = outlines(data, 2023).get(code, {"polygons": []})
        targets = {
            (move["x"], move["y"]): (move["new_x"], move["new_y"])
            for move in moves[code]
        }
        polygons = geometry.clean_outline(
            [
                [[dict(zip("xy", targets.get(v, v))) for v in r] for r in p]
                for p in source["polygons"]
            ]
        )
        status = geometry.outline_status(source["polygons"])
        status = geometry.outline_status(polygons) if status == "OK" else status
        assert (row["moved_vertices"], row["outline_status"]) == (len(targets), status)
        if status == "OK":
            assert row["plane_area"] == pytest.approx(geometry.area(polygons))
            original.append(source)
            snapped.append(source | row | {"rings": rings_of(polygons)})
        else:
            assert list(row.values())[3:] == [None] * 4

    for column, coverage in (
        ("neighbours_before", original),
        ("neighbours_after", snapped),
    ):
        edge_codes = (
            {o["municipality_code"] for o in owners}
            for owners in geometry.outlines_by_edge(coverage).values()
        )
        counts = Counter(
            a
            for a, _ in {
                pair for codes in edge_codes for pair in permutations(codes, 2)
            }
        )
        assert all(row[column] == counts[row["municipality_code"]] for row in snapped)
    actual_rings = [
        rings_of(geometry.parse_polygons(row["outline_wkt"])) for row in snapped
    ]
    retained_vertices = {
        (row["srid"], v)
        for row, rings in zip(snapped, actual_rings)
        for v in rings_of(rings)
    }
    for row, rings in zip(snapped, actual_rings):
        assert rings == [
            [v for v in ring if (row["srid"], v) in retained_vertices]
            for ring in row["rings"]
        ]


def test_wgs84_outlines_are_unions_of_their_municipalities(data):
    members = defaultdict(list)
    for zone in data.sql(territory_sql.BUILD_BASE_TERRITORIES):
        for level in spatial.MAPPED_LEVELS:
            if zone["com"] in outlines(data) and zone[level.lower()] is not None:
                members[level, zone[level.lower()]].append(zone["com"])
    rows = group_rows(
        data.result(spatial.build_territory_geometry),
        "territory_level",
        "territory_code",
    )
    assert rows.keys() == members.keys()
    shapes = {
        key: geometry.parse_polygons(row["outline_wkt"]) for key, (row,) in rows.items()
    }
    for key, (row,) in rows.items():
        codes = set(members[key])
        area = total(true_areas(data).get(code) for code in codes)
        assert row["municipalities"] == len(codes)
        assert row["area_km2"] == pytest.approx(area, abs=0.00501 * len(members[key]))
        total_member_area = sum(geometry.area(shapes["COM", code]) for code in codes)
        assert geometry.area(shapes[key]) == pytest.approx(total_member_area, rel=1e-7)
    edges = {
        tuple(sorted(e))
        for key, shape in shapes.items()
        for e in edges_of(rings_of(shape))
    }
    assert geometry.count_crossings(list(edges)) == 0


def test_wgs84_outlines_match_sources_within_tolerance(data):
    filled_gaps = [gap for gap in geometry.gaps(data) if gap["filled"]]
    for row in group_rows(
        data.result(spatial.build_territory_geometry), "territory_level"
    )["COM"]:
        code, source = row["territory_code"], outlines(data)[row["territory_code"]]
        if source["srid"] not in geometry.KNOWN_SRIDS:
            assert row["outline_wkt"] is None
            continue
        assigned_gaps = [
            g["rings"]
            for g in filled_gaps
            if min(g["borders"], key=lambda c: (-round(g["borders"][c], 3), c)) == code
        ]
        rings = source["rings"] + rings_of(assigned_gaps)
        edge_counts = Counter(tuple(sorted(edge)) for edge in edges_of(rings))
        vertices = np.concatenate(rings)
        sample_points = np.random.default_rng(1).uniform(
            vertices.min(0) - 200, vertices.max(0) + 200, (150, 2)
        )
        sample_points = sample_points[
            distances(
                [edge for edge, count in edge_counts.items() if count % 2],
                sample_points,
            )
            > 101
        ]
        wgs84_points = [
            geometry.to_degrees(*point, source["srid"]) for point in sample_points
        ]
        actual_rings = rings_of(geometry.parse_polygons(row["outline_wkt"]))
        assert (
            contains(actual_rings, wgs84_points) == contains(rings, sample_points)
        ).all()
