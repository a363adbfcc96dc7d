"""Brute-force planar geometry, and map projections using Snyder's textbook formulas."""

import ast
import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.support import group_rows
from waymark.functions.codes import SRID_BOXES
from waymark.queries.publishing_sql import DELIVERY_POINT_VIEW

RADIUS, E2 = 6378137.0, 0.00669438002290
UTM_ORIGINS = {4559: (-63, 0), 2972: (-51, 0), 2975: (57, 1e7), 4471: (45, 1e7)}
KNOWN_SRIDS = (2154, *UTM_ORIGINS)


def clean_polygon(polygon):
    rings = []
    for raw_ring in polygon or []:
        points = [
            (v["x"], v["y"]) for v in raw_ring or [] if v and None not in v.values()
        ]
        points = [point for point in points if math.isfinite(sum(point))]
        if len(set(points)) >= 3:
            rings.append([a for a, b in edges_of([points]) if a != b])
        elif not rings:
            break
    return rings


def clean_outline(outline):
    return [rings for polygon in outline or [] if (rings := clean_polygon(polygon))]


@cache
def outlines(data, vintage=2024):
    """Return boundaries with a non-empty outline, keyed by code, with cleaned ``polygons`` and ``rings``."""
    rows = (row for row in data.table("boundaries") if row["vintage"] == vintage)
    return {
        row["municipality_code"]: row
        | {"polygons": polygons, "rings": rings_of(polygons)}
        for row in rows
        if (polygons := clean_outline(row["outline"]))
    }


def usable_points(data):
    return data.sql(
        f"""SELECT p.*, v.area_code, v.municipality_code, z.active AS zone_active, mailboxes, no_ads
            FROM ({DELIVERY_POINT_VIEW}) v JOIN delivery_points p USING (point_id)
            JOIN areas z USING (area_code) WHERE usable"""
    )


def point_coordinates(rows):
    return np.array([(row["x"], row["y"]) for row in rows], dtype=float).reshape(-1, 2)


def parse_wkt(text):
    """Parse WKT into nested lists of (x, y) tuples. Null input returns an empty list."""
    body = (
        (text or "()")[(text or "()").index("(") :].replace("(", "[").replace(")", "]")
    )
    return ast.literal_eval(re.sub(r"(-?[0-9.]+) (-?[0-9.]+)", r"(\1, \2)", body))


def parse_polygons(text):
    polygons = parse_wkt(text)
    assert all(ring[0] == ring[-1] and len(ring) >= 4 for ring in rings_of(polygons))
    return [[ring[:-1] for ring in polygon] for polygon in polygons]


def rings_of(polygons):
    return [ring for polygon in polygons for ring in polygon]


def edges_of(rings):
    return [edge for ring in rings for edge in zip(ring, ring[1:] + ring[:1])]


def outlines_by_edge(rows):
    """Index outlines by undirected edge (srid, endpoint, endpoint), with one entry per occurrence."""
    rows_by_edge = defaultdict(list)
    for row in rows:
        for edge in edges_of(row["rings"]):
            rows_by_edge[row["srid"], *sorted(edge)].append(row)
    return rows_by_edge


def signed_area(ring):
    x0, y0 = ring[0]
    terms = (
        (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
        for a, b in edges_of([ring])
    )
    return sum(terms) / 2


def area(polygons, area_fn=signed_area):
    ring_areas = (
        abs(area_fn(ring)) * (-1 if i else 1)
        for p in polygons
        for i, ring in enumerate(p)
    )
    return sum(ring_areas, 0.0)


def contains(rings, points):
    x, y = np.reshape(points, (-1, 2)).T
    inside = np.zeros(len(x), dtype=bool)
    for (x1, y1), (x2, y2) in edges_of(rings):
        if y1 != y2:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
    return inside


def distances(edges, points):
    points = np.reshape(points, (-1, 2))
    min_dists = np.full(len(points), np.inf)
    for a, b in np.array(edges):
        fractions = np.clip((points - a) @ (b - a) / ((b - a) @ (b - a)), 0, 1)
        min_dists = np.minimum(
            min_dists, np.hypot(*(points - a - np.outer(fractions, b - a)).T)
        )
    return min_dists


def count_crossings(edges):
    """Count the pairs of edges that cross at a point interior to both."""
    starts, ends = np.array(edges).transpose(1, 0, 2)

    def orientation(a, b, c):
        return (b - a)[..., 0] * (c - a)[..., 1] - (b - a)[..., 1] * (c - a)[..., 0]

    total = 0
    for a, b in zip(starts, ends):
        straddles = orientation(a, b, starts) * orientation(a, b, ends) < 0
        total += (
            orientation(starts[straddles], ends[straddles], a)
            * orientation(starts[straddles], ends[straddles], b)
            < 0
        ).sum()
    return total // 2


def outline_status(polygons):
    if not polygons:
        return "EMPTY"
    return (
        "CROSSING"
        if any(count_crossings(edges_of([r])) for r in rings_of(polygons))
        else "OK"
    )


def connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def snap_rings(rings_by_code):
    """Return each code's rings with every cluster of nearby vertices snapped to its smallest member."""
    vertices = list(
        {
            (code, *vertex)
            for code, rings in rings_by_code.items()
            for vertex in rings_of(rings)
        }
    )
    coords = np.array([vertex[1:] for vertex in vertices])
    close_pairs = [
        (vertex, vertices[index])
        for vertex, coord in zip(vertices, coords)
        for index in np.flatnonzero(abs(coords[:, 0] - coord[0]) < 2)
        if vertex[0] != vertices[index][0]
        and round(math.dist(coord, coords[index]), 3) <= 1
    ]
    targets = {
        vertex: min(cluster)[1:]
        for cluster in connected_components(close_pairs)
        for vertex in cluster
    }
    snapped = {
        code: [[targets.get((code, *v), v) for v in r] for r in rings]
        for code, rings in rings_by_code.items()
    }
    return {
        code: [
            [a for a, b in edges_of([ring]) if a != b]
            for ring in rings
            if len(set(ring)) > 2
        ]
        for code, rings in snapped.items()
    }


def node_rings(rings_by_code):
    """Node each code's rings by inserting nearby vertices from other codes into the closest edge."""
    coords = np.array(
        list({vertex for rings in rings_by_code.values() for vertex in rings_of(rings)})
    )
    result = {}
    for code, rings in rings_by_code.items():
        candidates, nodes, existing = (
            defaultdict(list),
            defaultdict(list),
            set(rings_of(rings)),
        )
        low = np.min([*existing, (np.inf,) * 2], axis=0) - 2
        high = np.max([*existing, (-np.inf,) * 2], axis=0) + 2
        in_bbox = coords[((coords > low) & (coords < high)).all(axis=1)]
        for edge in edges_of(rings):
            a, b = np.array(edge)
            fractions = ((in_bbox - a) * (b - a)).sum(axis=1) / ((b - a) ** 2).sum()
            dists = distances([edge], in_bbox).round(3)
            for n in np.flatnonzero((fractions > 0) & (fractions < 1) & (dists <= 1)):
                candidates[tuple(in_bbox[n])].append(
                    (dists[n], *(a + b), edge, fractions[n])
                )
        for vertex in candidates.keys() - existing:
            *_, edge, fraction = min(candidates[vertex])
            nodes[edge].append((fraction, vertex))
        result[code] = [
            [
                v
                for e in edges_of([r])
                for _, v in [(0, e[0]), *sorted(nodes.pop(e, []))]
            ]
            for r in rings
        ]
    return result


def shared_lengths(rings_by_code):
    """Return, for each code, the total length of the distinct edges it shares with other codes."""
    edges_by_code = {
        code: {frozenset(edge) for edge in edges_of(rings)}
        for code, rings in rings_by_code.items()
    }
    counts = Counter(edge for edges in edges_by_code.values() for edge in edges)
    return {
        code: sum(math.dist(*edge) for edge in edges if counts[edge] > 1)
        for code, edges in edges_by_code.items()
    }


def thin(points):
    """Spatially thin one municipality's points and return the remaining seeds with a ``neighbours`` count."""
    seeds = [
        {
            "seed_id": min(row["point_id"] for row in rows),
            "x": x,
            "y": y,
            "points": len(rows),
        }
        for (x, y), rows in group_rows(points, "x", "y").items()
    ]
    seeds.sort(key=lambda seed: -seed["seed_id"])
    coords = point_coordinates(seeds)
    neighbours = [
        np.flatnonzero(np.hypot(*(coords - coord).T).round(3) <= 5) for coord in coords
    ]
    counts = np.array([len(indexes) - 1 for indexes in neighbours])
    while counts.max() > 0:
        densest_index = counts.argmax()
        counts[neighbours[densest_index]] -= 1
        counts[densest_index] = -1
    return [
        seed | {"neighbours": len(neighbours[i]) - 1}
        for i, seed in enumerate(seeds)
        if counts[i] == 0
    ]


@cache
def labelled_seeds(data):
    """Map each municipality with cells to its bounding box and seeds, with ``area_code`` and ``points``."""
    result = {}
    for code, points in group_rows(usable_points(data), "municipality_code").items():
        if not (outline := outlines(data).get(code)):
            continue
        vertices = np.concatenate(outline["rings"])
        low, high = vertices.min(axis=0), vertices.max(axis=0)
        points = [
            point
            for point, coord in zip(points, point_coordinates(points))
            if point["zone_active"] and point["srid"] == outline["srid"]
            if (low <= coord).all() and (coord <= high).all()
        ]
        if len(group_rows(points, "area_code")) < 2:
            continue
        seeds = sorted(thin(points), key=lambda seed: seed["seed_id"])
        seed_coords = point_coordinates(seeds)
        points_by_seed = defaultdict(list)
        for point, coord in zip(points, point_coordinates(points)):
            points_by_seed[np.hypot(*(seed_coords - coord).T).round(3).argmin()].append(
                point
            )
        for i, seed in enumerate(seeds):
            zones = group_rows(points_by_seed[i], "area_code")
            best_zone = min(
                zones,
                key=lambda zone: (-sum(p["geo_class"] for p in zones[zone]), zone),
            )
            seed.update(area_code=best_zone, points=len(points_by_seed[i]))
        result[code] = (low, high), seeds
    return result


def douglas_peucker(polyline, tolerance=100):
    """Return the interior vertices of a polyline that Douglas-Peucker simplification retains."""
    if len(polyline) < 3:
        return []
    if polyline[0] == polyline[-1]:
        dists = np.array([math.dist(polyline[0], vertex) for vertex in polyline[1:-1]])
    else:
        dists = distances([(polyline[0], polyline[-1])], polyline[1:-1])
    split = dists.argmax() + 1
    if dists.max() <= tolerance:
        return []
    return [
        *douglas_peucker(polyline[: split + 1]),
        polyline[split],
        *douglas_peucker(polyline[split:]),
    ]


@cache
def gaps(data):
    """Return each coverage gap's ``srid``, ``rings`` (exterior first), ``borders`` by code, and ``filled``."""
    result = []
    for srid, rows in group_rows(outlines(data).values(), "srid").items():
        if srid not in KNOWN_SRIDS:
            continue
        code_by_edge = {}
        for row in rows:
            for polygon in row["polygons"]:
                oriented_rings = [
                    r if (signed_area(r) > 0) == (i > 0) else r[::-1]
                    for i, r in enumerate(polygon)
                ]
                code_by_edge.update(
                    dict.fromkeys(edges_of(oriented_rings), row["municipality_code"])
                )
        code_by_edge = {
            edge: code
            for edge, code in code_by_edge.items()
            if edge[::-1] not in code_by_edge
        }
        cycles = sorted(_faces(code_by_edge), key=signed_area)
        regions = [[cycle] for cycle in cycles if signed_area(cycle) > 0]
        for hole in (cycle for cycle in cycles if signed_area(cycle) < 0):
            midpoint = np.mean(hole[:2], axis=0)
            next(
                (rings for rings in regions if contains(rings[:1], midpoint)[0]), []
            ).append(hole)
        for rings in regions:
            border_lengths = defaultdict(float)
            for edge in edges_of(rings):
                border_lengths[code_by_edge[edge]] += math.dist(*edge)
            mercator_rings = [
                [to_web_mercator(*to_degrees(*vertex, srid)) for vertex in ring]
                for ring in rings
            ]
            result.append(
                {
                    "srid": srid,
                    "rings": rings,
                    "borders": border_lengths,
                    "filled": area([mercator_rings]) <= 1e6,
                }
            )
    return result


def _faces(edges):
    successors = defaultdict(list)
    unvisited = set(edges)
    for a, b in edges:
        successors[a].append(b)
    while unvisited:
        (a, b), cycle = min(unvisited), []
        while (a, b) in unvisited:
            unvisited.remove((a, b))
            cycle.append(a)
            heading = complex(*b) - complex(*a)
            a, b = b, max(
                successors[b],
                key=lambda c: np.angle((complex(*c) - complex(*b)) / heading),
            )
        yield cycle


def to_degrees(x, y, srid):
    return _from_lambert(x, y) if srid == 2154 else _from_utm(x, y, *UTM_ORIGINS[srid])


def to_web_mercator(longitude, latitude):
    isometric_latitude = math.log(math.tan(math.pi / 4 + math.radians(latitude) / 2))
    return RADIUS * math.radians(longitude), RADIUS * isometric_latitude


def true_area(ring, srid, pieces=8):
    """Compute a ring's signed ellipsoidal area by densifying it and using an equal-area projection."""
    e, densified = math.sqrt(E2), []
    for a, b in edges_of([ring]):
        for x, y in np.linspace(a, b, pieces, endpoint=False):
            longitude, latitude = map(math.radians, to_degrees(x, y, srid))
            sine = math.sin(latitude)
            q = sine / (1 - E2 * sine**2) - math.log(
                (1 - e * sine) / (1 + e * sine)
            ) / (2 * e)
            densified.append((RADIUS * longitude, RADIUS * (1 - E2) * q / 2))
    return signed_area(densified)


def _from_lambert(x, y):
    # Published Lambert-93 projection constants.
    cone_constant = 0.7256077650532670
    scale = 11754255.426096
    pole_y = 12655612.049876
    e = math.sqrt(E2)
    t = (math.hypot(x - 700_000, pole_y - y) / scale) ** (1 / cone_constant)
    latitude = 0.8
    for _ in range(8):
        e_sin_lat = e * math.sin(latitude)
        latitude = math.pi / 2 - 2 * math.atan(
            t * ((1 - e_sin_lat) / (1 + e_sin_lat)) ** (e / 2)
        )
    return 3 + math.degrees(
        math.atan2(x - 700_000, pole_y - y) / cone_constant
    ), math.degrees(latitude)


def _from_utm(x, y, meridian, false_northing):
    e1 = (1 - math.sqrt(1 - E2)) / (1 + math.sqrt(1 - E2))
    ep2 = E2 / (1 - E2)
    mu = (
        (y - false_northing)
        / 0.9996
        / (RADIUS * (1 - E2 / 4 - 3 * E2**2 / 64 - 5 * E2**3 / 256))
    )
    series = (
        3 * e1 / 2 - 27 * e1**3 / 32,
        21 * e1**2 / 16 - 55 * e1**4 / 32,
        151 * e1**3 / 96,
    )
    footpoint_lat = mu + sum(
        term * math.sin(2 * n * mu) for n, term in enumerate(series, start=1)
    )
    c = ep2 * math.cos(footpoint_lat) ** 2
    t = math.tan(footpoint_lat) ** 2
    w = 1 - E2 * math.sin(footpoint_lat) ** 2
    d = (x - 500_000) * math.sqrt(w) / (RADIUS * 0.9996)
    lat_series = d**2 / 2 - (5 + 3 * t + 10 * c - 4 * c**2 - 9 * ep2) * d**4 / 24
    lat_series += (
        (61 + 90 * t + 298 * c + 45 * t**2 - 252 * ep2 - 3 * c**2) * d**6 / 720
    )
    lon_series = d - (1 + 2 * t + c) * d**3 / 6
    lon_series += (5 - 2 * c + 28 * t - 3 * c**2 + 8 * ep2 + 24 * t**2) * d**5 / 120
    latitude = footpoint_lat - math.tan(footpoint_lat) * w / (1 - E2) * lat_series
    return meridian + math.degrees(lon_series / math.cos(footpoint_lat)), math.degrees(
        latitude
    )


def is_in_bounds(point):
    boxes = (
        SRID_BOXES.get(point["srid"], ())
        if None not in (point["x"], point["y"])
        else ()
    )
    return any(w <= point["x"] <= e and s <= point["y"] <= n for w, e, s, n in boxes)


def in_local_system(point):
    """Return the point in its local CRS, or None if out of bounds. Projects WGS 84 using Newton's method."""
    if point["srid"] != 4326:
        return point if is_in_bounds(point) else None
    target = np.array((point["x"], point["y"]))
    for srid, (box, *_) in SRID_BOXES.items():
        coord = np.reshape(box, (2, 2)).mean(axis=1)
        if abs(target - to_degrees(*coord, srid)).max() < 10:
            for _ in range(6):
                current = np.array(to_degrees(*coord, srid))
                derivatives = [
                    to_degrees(*coord + step, srid) - current for step in np.eye(2)
                ]
                coord += np.linalg.solve(np.transpose(derivatives), target - current)
            if is_in_bounds(
                projected := point | {"x": coord[0], "y": coord[1], "srid": srid}
            ):
                return projected
    return None
