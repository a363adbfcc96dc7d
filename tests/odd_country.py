"""Synthetic edge-case test data for a small fictional country.

Municipalities form a grid, which produces parallel edges and collinear or cocircular points. Labels
come from a tiny vocabulary to force ties in scores and counts. Corrupted text and files are deliberate.
"""

import bz2
import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

WEST, SOUTH = 650_000.0, 6_500_000.0
NAN, INF = float("nan"), float("inf")

NAMES = "MOULIN MOULINS MOLIN TILLEUL TILLEULS LAVOIR GARE GARES MARE PONT PORT FORT MI B".split()
PHRASES = {
    "": "",
    "DU": "A",
    "DE LA": "AA",
    "D ANNE": "AP",
    "JEAN": "P",
    "DE JEAN": "AN",
    "LE JEAN": "AN",
    "SAINT JEAN": "TP",
    "DU DOCTEUR ANNE": "ATP",
    "DU GRAND VENEUR JEAN DE LA": "ATTPAA",
    "DE LA COOPERATIVE ET DU DOCTEUR SAINT JEAN": "AANAATTP",
    "DU 8 MAI": "ACN",
    "DOC": "N",
}
TYPES = {
    "RUE": "R",
    "RUES": "RS",
    "AVENUE": "AV",
    "ZONE ARTISANALE": "ZA",
    "VENELLE": "VEN",
}
EDGE_CASE_STREETS = {
    "": "",
    "   ": "N",
    "DE LA": "AA",
    " RUE  DU PONT ": "VAN",
    "rue de l'Étoile": "VAN",
    'RUE "A;B"\nC': "VN",
    "RUE DU PONT PONT": "VANN",
    "RUE DE LA DE LA GARE": "VAAAAN",
    "RUE B B ST JEAN STE ANNE": "VNNTPTN",
    "RUE DU P0NT G4RE M4RE": "VANNN",
    "RUE JEAN IV": "VNC",
    "RUE JEAN IV PROLONGEE": "VPCE",
    "RUE DU GRAND VENEUR 7": "VATTC",
    "ZONE ARTISANALE 2 SUPERIEURE": "VVCE",
    "ROUTE D 12": "XNC",
    "RUE 🙂🙂 DU FORT": "VNAN",
    "INTERMINABLEMENT INTERMINABLEMENTS INDEFINIMENT": "NNN",
    "AVENUE 1111111111111111 2222222222222222": "VCC",
}
NOTES = (
    None,
    "",
    "[]",
    "7",
    '{"a":',
    '{"a": NaN}',
    "{}",
    '{"a": {}}',
    '{"a": null}',
    '{"a": 1.50}',
    '{"a": {"b": {"c": 1e3, "d": [1, [2]]}}, "a/b": "x", "~": true}',
    '{"a": {"b": -0, "": {"": ""}}, "k": 1, "k": {"z": "é"}}',
    '{"a": {"b": {"e": false}}}',
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    geometries = _municipality_polygons()
    areas = list(_areas(rng, geometries))
    streets = list(_streets(rng, areas))
    addresses = list(_addresses(rng, areas, streets))
    tables = {
        "areas": areas,
        "streets": streets,
        "addresses": addresses,
        "address_changes": _movements(rng, addresses),
        "delivery_points": _points(rng, areas, geometries),
        "client_addresses": _clients(rng, areas, streets),
        "territory_lists": _territory_lists(rng, geometries),
        "boundaries": _boundaries(rng, geometries),
        "code_events": _events(rng, list(geometries)),
        "load_log": _runs(rng),
        "downloads": _downloads(rng, list(geometries)),
        "lexicon": _lexicon(),
        "territory_overrides": _overrides(rng, list(geometries)),
    }
    write_tables(output_dir, tables)


def square(x: float, y: float, side: float) -> list[tuple[float, float]]:
    """Return a counterclockwise square ring, with long sides split about every 250 m.

    Vertical edges on odd kilometre grid lines are offset into a zigzag.
    """
    steps = [side * i / max(side // 250, 1) for i in range(int(max(side // 250, 1)))]
    ring = [(x + s, y) for s in steps] + [(x + side, y + s) for s in steps]
    ring += [(x + side - s, y + side) for s in steps] + [
        (x, y + side - s) for s in steps
    ]
    x_offsets = {250: 30, 500: 120}
    return [
        (WEST + a + (a % 2000 == 1000) * x_offsets.get(b % 1000, 0), SOUTH + b)
        for a, b in ring
    ]


def _municipality_polygons() -> dict[str, list]:
    geometries = {
        f"01{i}{j}0": [[square(1000 * i, 1000 * j, 1000)]]
        for i in range(5)
        for j in range(4)
    }
    # Two gaps in the grid that touch at a corner, one containing an island with a hole.
    del geometries["01110"], geometries["01220"]
    geometries["01000"].append([square(1400, 1400, 200), square(1450, 1450, 50)])
    # Nested exclaves, and an island in a boundary bend that simplification must not cut off.
    geometries["01300"][0].append(square(3300, 300, 400))
    geometries["01400"].append([square(3300, 300, 400), square(3400, 400, 100)])
    geometries["01410"].append([square(3400, 400, 100)])
    geometries["01420"].append([square(5005, 2900, 10)])
    geometries["01430"].append([square(5040, 3248, 4)])
    geometries["02000"] = [[square(-11000, 0, 11000)]]
    geometries["97501"] = [[square(0, 0, 1000)]]
    return geometries


def _value_or_null(
    rng: random.Random, value: object, non_null_rate: float = 0.85
) -> object:
    return value if rng.random() < non_null_rate else None


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2023, 12, 1) + timedelta(days=31 * rng.randrange(12))


def _flags(rng: random.Random) -> dict:
    flags = {"active": rng.random() < 0.92, "publishable": rng.random() < 0.95}
    return flags | {"reference_date": _random_timestamp(rng).date()}


def _areas(rng, geometries):
    towns = (
        "ST JEAN",
        "ST JEAN LE PONT",
        "MOULINS",
        "LES MOULINS",
        "PORT SAINT",
        "GARE DU FORT",
    )
    for code in [*geometries, "03000"]:
        for number in range(4 if code == "02000" else rng.choice((1, 1, 2, 3))):
            yield _flags(rng) | {
                "area_code": f"{code}Z{number}",
                "postcode": f"0{rng.randrange(1000, 1008)}",
                "municipality_code": code,
                "former_code": _value_or_null(rng, rng.choice(list(geometries)), 0.3),
                "town_name": rng.choice((*towns, f"BOURG {code}")),
                "former_name": _value_or_null(rng, rng.choice(towns), 0.3),
                "municipality_date": date(rng.choice((2015, 2023, 2024, 2025)), 1, 1),
            }


def _streets(rng, areas):
    labels = list(EDGE_CASE_STREETS.items()) * 2
    for _ in range(350):
        street_type = rng.choice(list(TYPES))
        phrase = rng.choice(list(PHRASES))
        tags = (
            "V" * len(street_type.split())
            + PHRASES[phrase]
            + rng.choice(["N"] * 20 + ["", "P", "NN"])
        )
        labels.append(
            (" ".join(filter(None, (street_type, phrase, rng.choice(NAMES)))), tags)
        )
    for index, (name, tags) in enumerate(labels):
        street_type = next(
            (prefix for prefix in TYPES if name.startswith(f"{prefix} ")), None
        )
        area_code = rng.choice(
            ["02000Z0", rng.choice(areas)["area_code"], rng.choice(areas)["area_code"]]
        )
        yield _flags(rng) | {
            "street_code": f"S{index}",
            "street_id": index - 10,
            "area_code": _value_or_null(rng, area_code, 0.98),
            "street_name": name,
            "short_name": " ".join(
                word[: rng.choice((0, 1, 3, 30, 30))] for word in name.split()
            ),
            "street_type": street_type,
            "type_short": _value_or_null(rng, TYPES.get(street_type, "R")),
            "descriptors": tags,
        }


def _building(rng):
    groups = [
        (1, "ENTREE", "ENT", "2", "IC"),
        (2, "BATIMENT", rng.choice(("BAT", None)), rng.choice("AB"), "HN"),
        (3, "RESIDENCE", "RES", f"DU {rng.choice(NAMES)}", "GAN"),
    ]
    edge_cases = (
        [],
        None,
        [None],
        [(4, "", None, None, None)],
        [(3, None, None, " ST  JEAN JEAN", "TPN")],
    )
    return rng.choice(edge_cases) if rng.random() < 0.1 else groups[rng.randrange(3) :]


def _addresses(rng, areas, streets):
    def make_address(code, level, parent, **fields):
        return (
            _flags(rng)
            | fields
            | {
                "address_code": code,
                "address_level": level,
                "parent_code": _value_or_null(rng, parent, 0.97),
                "x": rng.choice(
                    (WEST, WEST + 5, WEST + 9, WEST + 0.0005, 0.0, NAN, None)
                ),
                "y": rng.choice((SOUTH, SOUTH, SOUTH + 7, SOUTH + 7, -INF)),
                "geo_class": rng.choice((None, 0, 4, 5, 8, 9)),
                "site_code": rng.choice((None, "P1", "P2", "P3", "P9")),
            }
        )

    for area in areas:
        yield make_address(area["area_code"], "AREA", None, area_code=area["area_code"])
    for street in streets:
        code = street["street_code"]
        street_keys = {
            "area_code": street["area_code"] or "NOWHERE",
            "street_code": code,
        }
        yield make_address(code, "STREET", street_keys["area_code"], **street_keys)
        for i in range(rng.randrange(6)):
            extension, ext_short = rng.choice(
                [(None, None), ("", None), ("BIS", "B"), ("B", "B")]
            )
            house_number = rng.choice(
                (1, 1, 2, 2, 3, None, -(2**31), 2**31 - 1, rng.randrange(65500, 65600))
            )
            number_fields = {
                "housenumber": house_number,
                "number_ext": extension,
                "ext_short": ext_short,
            }
            yield make_address(
                f"{code}N{i}",
                "HOUSENUMBER",
                code,
                number_code=f"{code}N{i}",
                **street_keys,
                **number_fields,
            )
        for i in range(rng.randrange(4)):
            number_code = _value_or_null(rng, f"{code}N{rng.randrange(2)}")
            foreign_keys = street_keys | {
                "number_code": number_code,
                "street_code": rng.choice([code] * 9 + ["S1"]),
            }
            yield make_address(
                f"{code}C{i}",
                "COMPLEMENT",
                number_code or code,
                building=_building(rng),
                **foreign_keys,
            )


def _movements(rng, addresses):
    for change_id in range(300):
        change = rng.choice(addresses[:250]) | {
            "change_id": change_id,
            "movement": rng.choice("CMMS"),
            "changed_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
            "element_name": rng.choice((None, "", "RUE NEUVE")),
        }
        for column in rng.choice([(), (), ("address_code",), ("parent_code",)]):
            change[column] = rng.choice(
                (f"NEW{change_id % 5}", rng.choice(addresses)["address_code"])
            )
        yield from [change] * rng.choice((1, 1, 3))


def _points(rng, areas, geometries):
    points = [("01000Z0", WEST + 510, SOUTH + 510)] * 1001
    for area in areas:
        west, south = min(
            geometries.get(area["municipality_code"], geometries["01000"])[0][0]
        )
        step = 1100 if area["municipality_code"] == "02000" else 100
        for _ in range(rng.choice((0, 1, 12, 12))):
            x, y = west + 13 + step * rng.randrange(
                11
            ), south + 13 + step * rng.randrange(11)
            cluster = [
                (x + rng.randrange(12), y + rng.randrange(6))
                for _ in range(rng.choice((0, 0, 14)))
            ]
            points += [(area["area_code"], *point) for point in [(x, y), *cluster]]
        points += [
            (area["area_code"], NAN, SOUTH),
            (None, 0.0, 0.0),
            (area["area_code"], SOUTH, WEST),
        ]
    rng.shuffle(points)
    for point_id, (code, x, y) in enumerate(points):
        yield {
            "point_id": point_id,
            "address_code": code,
            "x": x,
            "y": y,
            "srid": 2154 if x == WEST + 510 else rng.choice([2154] * 20 + [2975, None]),
            "geo_class": rng.choice((None, 3, 4, 4, 8, 8, 8, 8, 8, 8)),
            "point_state": int(rng.random() < 0.95),
            "visible": rng.random() < 0.95,
            "boxes_standard": rng.choice((None, 1, 2**31 - 1)),
            "boxes_no_ads": _value_or_null(rng, 2),
            "modified_at": _random_timestamp(rng),
        }


def _add_typo(rng, text):
    position = rng.randrange(len(text) + 1)
    typos = (
        text.lower().replace("e", "é"),
        text[:position] + text[position + 1 :],
        f"\t{text}-{text[-4:]}",
    )
    return rng.choice((text, text, text, *typos))


def _clients(rng, areas, streets):
    areas_by_code = {area["area_code"]: area for area in areas}
    house_numbers = (
        "1",
        "2",
        " 01 ",
        "2bis",
        "1 B",
        "0",
        "1-3",
        "2147483647",
        "2147483648",
        "1\n",
        "",
    )
    complements = (
        "BATIMENT A RESIDENCE DU PONT",
        "RES MOULIN",
        "de la",
        "Œuvre straße",
        "B " * 400,
    )
    geo_texts = (
        f" point ( {WEST} {SOUTH} ) ",
        "POINT(1 2 3)",
        "45.5 , -1",
        "45,5,1",
        "[1, 2]",
        '{"coordinates": [1e2, -2], "type": "Point"}',
        '{"type": "Point", "coordinates": ["1", 2]}',
        '{"type": "Point", "coordinates": [1, null]}',
        '{"type": "Point", "coordinates": [1, 2]} and more',
        "{'type': 'Point', 'coordinates': [1, 2]}",
    )
    for row_id in range(700):
        street = rng.choice(streets)
        street_area = areas_by_code.get(street["area_code"], areas[0])
        name = street["street_name"].replace("AVENUE", rng.choice(("AVENUE", "Av.")))
        yield {
            "row_id": row_id,
            "file_name": rng.choice(("a.csv", "a.csv", 'b "c";d.csv')),
            "received_at": _random_timestamp(rng) - timedelta(1),
            "client_ref": rng.choice(("K1", "  ", "\t", None)),
            "complement": _value_or_null(
                rng, _add_typo(rng, rng.choice(complements)), 0.4
            ),
            "housenumber": _value_or_null(rng, rng.choice(house_numbers)),
            "number_ext": _value_or_null(rng, rng.choice(("bis", "b.", "?")), 0.15),
            "street": _value_or_null(
                rng, _add_typo(rng, rng.choice([name] * 9 + ["QWXZ", "rue du y"])), 0.95
            ),
            "postcode": _value_or_null(
                rng, rng.choice([street_area["postcode"]] * 6 + ["01000", "1000"]), 0.7
            ),
            "municipality_code": _value_or_null(
                rng, rng.choice([street_area["municipality_code"]] * 8 + ["1"]), 0.6
            ),
            "municipality_name": _value_or_null(
                rng,
                _add_typo(rng, street_area["town_name"].replace("ST ", "Saint-")),
                0.7,
            ),
            "municipality_old_name": _value_or_null(
                rng, _add_typo(rng, street_area["former_name"] or "?"), 0.3
            ),
            "geo_x": _value_or_null(
                rng, rng.choice(("650003,0", " 650000 ", "1e3", ".5")), 0.5
            ),
            "geo_y": _value_or_null(rng, "6500004", 0.5),
            "geo_srid": _value_or_null(
                rng, rng.choice((" 2154", "2975", "123456", "x")), 0.3
            ),
            "geo_text": _value_or_null(rng, rng.choice(geo_texts), 0.3),
        }


def _territory_lists(rng, geometries):
    names = (
        "Saint-Jean",
        "Port-Saint",
        "L'Haÿ ~*+ (1/2)",
        "--",
        "Sainte-Anne-Saint",
        "Moulins",
        None,
    )
    codes = {
        "COM": [*list(geometries)[1:], "09000"],
        "ARR": ["011"],
        "CV": ["011"],
        "CANOV": ["011", "012"],
        "DEP": ["01", "02"],
        "REG": ["01"],
        "EPCI": ["G1", "G2", "G3", "G4", "01000"],
        "SITE": ["P1", "P2", "P3", "H1", "D1"],
    }
    for vintage in (2022, 2023, 2024):
        for level, code in ((level, code) for level in codes for code in codes[level]):
            yield {
                "territory_code": code,
                "territory_level": level,
                "vintage": vintage,
                "territory_name": rng.choice(names),
                "city_code": _value_or_null(
                    rng, rng.choice(("09000", "01010", "08000", code)), 0.25
                ),
                "district_code": _value_or_null(rng, rng.choice(("011", "012"))),
                "canton_code": _value_or_null(rng, rng.choice(("011", "012", "013"))),
                "department_code": _value_or_null(rng, rng.choice(("01", "01", "02"))),
                "region_code": _value_or_null(rng, "01"),
                "legal_form": rng.choice(("CC", "CA", "METRO", "cc", None)),
                "member_codes": _value_or_null(
                    rng, rng.choices([*geometries, None, "09000", "07000"], k=9)
                ),
                "hub_code": _value_or_null(rng, rng.choice(("H1", "H2"))),
                "directorate_code": _value_or_null(rng, "D1"),
            }


def _boundaries(rng, geometries):
    def corrupt_ring(ring, jitter):
        ring = [
            (x + rng.choice((0, jitter)), y - rng.choice((0, jitter))) for x, y in ring
        ]
        ring = (ring[2:] + ring[:2])[:: rng.choice((1, -1))]
        return [
            ring[0],
            None,
            (NAN, 1.0),
            (None, 1.0),
            *ring,
            *ring[: rng.randrange(2)],
        ]

    degenerate_polygon = [
        [(0.0, 0.0), (1.0, 1.0), (0.0, 0.0), (1.0, 1.0)],
        square(0, 0, 10),
    ]
    self_intersecting = [[[(0.0, 0.0), (90.0, 90.0), (90.0, 0.0), (0.0, 70.0)]]]
    for vintage, jitter in ((2023, 0.6), (2024, 0.0)):
        outlines = {
            code: [degenerate_polygon, None]
            + [
                [corrupt_ring(ring, jitter) for ring in rings] + [[]]
                for rings in polygons
            ]
            for code, polygons in geometries.items()
        }
        outlines |= {
            "03000": self_intersecting if jitter else [degenerate_polygon],
            f"0{vintage}": None,
        }
        for code, outline in outlines.items():
            parity = sum(map(int, code)) % 2
            yield {
                "municipality_code": code,
                "vintage": vintage,
                "municipality_name": rng.choice(("¼uf-en-B½uf", "Oeuf-en-Boeuf", None)),
                "department_code": _value_or_null(rng, f"0{1 + parity}"),
                "region_code": _value_or_null(rng, "01"),
                "group_code": rng.choice(("G1", "G1/G2", "G2", "/", None)),
                "population": _value_or_null(rng, rng.choice((0, 100, 250))),
                "srid": 4467 if code == "97501" else 2154,
                "outline": outline,
            }


def _events(rng, codes):
    effective_dates = (
        "2009-01-01",
        "2016-01-01",
        "2023-06-30",
        "2024-02-29",
        "2025-01-01",
        "2025-01-02",
    )
    for _ in range(110):
        before_index = rng.randrange(len(codes))
        event = {
            "event_kind": rng.choice(
                "10 20 21 21 30 31 32 032 33 34 34 41 50".split() + ["3 ", None]
            ),
            "effective": rng.choice(
                effective_dates * 4 + ("2023-02-29", "2016-1-1", None)
            ),
        }
        for side, code in (
            ("before", codes[before_index]),
            ("after", codes[before_index - rng.randrange(3)]),
        ):
            event[f"type_{side}"] = rng.choice(["COM"] * 12 + ["COMD", None])
            event[f"code_{side}"] = rng.choice(
                [code] * 20 + [code[1:], "", "123456", None]
            )
            event[f"article_{side}"] = rng.choice(("0", "12345", None))
            event[f"name_{side}"] = rng.choice(
                ("Saint-Jean", "SAINT JEAN", "Moulins", None)
            )
        yield from [event] * rng.choice((1, 2))


def _runs(rng):
    day = datetime(2024, 1, 1)
    runs = [
        (f"CHAIN-{i}", "SUCCESS", day, [(f"CHAIN-{i - 1}", day)]) for i in range(60)
    ]
    runs += [
        (f"LOOP-{i}", "SUCCESS", day, [(f"LOOP-{1 - i}", day), None, (None, day)])
        for i in (0, 1)
    ]
    for _ in range(90):
        inputs = _value_or_null(
            rng,
            [(f"SET-{rng.randrange(22)}", _value_or_null(rng, _random_timestamp(rng)))],
        )
        status = rng.choice(("SUCCESS", "ERROR", "RUNNING", "LOST"))
        runs.append(
            (
                f"SET-{rng.randrange(20)}",
                status,
                rng.choice((day, _random_timestamp(rng))),
                inputs,
            )
        )
    for run_id, run in enumerate(runs):
        details = dict(zip(("dataset", "run_status", "data_end", "inputs"), run))
        timestamps = {"started_at": _random_timestamp(rng), "data_begin": day}
        yield details | timestamps | {"run_id": run_id, "run_notes": rng.choice(NOTES)}


def _downloads(rng, codes):
    csv_text = 'Libellé;"N°;1";Œuf\r\n"a;""b""\nc";; x \r\n\r\nragged\r\n"";é;€'
    files = [
        {"payload": csv_text.encode(encoding)}
        for encoding in ("utf-8", "utf-8-sig", "utf-16", "cp1252")
    ]
    files += [
        {"payload": gzip.compress(csv_text.encode()), "url": "a.csv.gz"},
        {"payload": gzip.compress(csv_text.encode())[:30], "url": "a.csv.gz"},
        {"payload": bz2.compress(b"title\n\na|b,c\n1,2\n3,\ntotal,4"), "url": "a.bz2"}
        | {"header_line": 3, "last_line": 5},
        {"payload": b"a,b\n1,2", "header_line": 9},
        *(
            {"payload": payload}
            for payload in (None, b"", b"one column\n1", b"a\tb\n", b'a:b\n1:"2')
        ),
    ]
    rows = [file | {"origin": "SURVEY"} for file in files]
    altitudes = ("12", "-3", "1 200", "1&#160;300", "1-2", "", "12345678901")
    releases = (
        "2024",
        "24",
        "01/01/2024",
        "2024-02-01",
        "31-02-2024",
        "2024-1-1",
        "",
        " 2024",
    )
    for _ in range(70):
        min_altitude, max_altitude = rng.choices(altitudes, (4, 4, 4, 4, 1, 1, 1), k=2)
        cells = f"Altitude maximum</td>\n<td>{max_altitude} m</td>Altitude minimum<td>{min_altitude}"
        page = {
            "html": _value_or_null(
                rng, f"min. 5 Min. {min_altitude} m Max.{max_altitude} Min. 7 {cells}"
            )
        }
        rows.append(
            page
            | {
                "origin": rng.choice(("ATLAS", "ENCYCLOPEDIA")),
                "subject": rng.choice(codes),
            }
        )
        links = " 2020-01-01 ".join(
            f'<a data-release="{value}">' for value in rng.sample(releases, 3)
        )
        subject = _value_or_null(rng, f"SET-{rng.randrange(22)}")
        rows.append(
            {
                "origin": "CATALOGUE",
                "subject": subject,
                "html": _value_or_null(rng, links),
            }
        )
    for download_id, row in enumerate(rows, start=-1):
        yield {
            "download_id": download_id,
            "url": "a",
            "fetched_at": _random_timestamp(rng),
        } | row


def _lexicon():
    lists = {
        "TITLE": "SAINT>ST,SAINTE>STE,SOCIETE>STE,DOCTEUR>DR,DOCTEUR>DOC,GRAND VENEUR>GD VEN,RUE, ",
        "NAME": "COOPERATIVE>COOP,8 MAI,DE  LA GARE>DE",
        "TYPE_SHORT": "VENELLE,AVENUE>AVE,QUAI>Q",
        "NOT_FIRSTNAME": "PONT",
        "TRUE_REPEAT": "PONT",
        "TRUE_DIGITS": "P0NT",
        "FIX_STREET": "RUE DE LA DE LA GARE>RUE DE LA GARE,RUE DU P0NT G4RE M4RE,RUE DU PONT>X",
        "FIX_COMPLEMENT": "ST JEAN JEAN>ST  JEAN",
        "DEP_NAME": "01>Premier,02",
        "ALTITUDE_MIN": "01020>-4,01030>9,01100>x",
        "ALTITUDE_MAX": "01020>7,01030>8,01100>5",
    }
    for name, entries in lists.items():
        for term, _, replacement in (
            entry.partition(">") for entry in entries.split(",")
        ):
            yield {"list_name": name, "term": term, "replacement": replacement or None}


def _overrides(rng, codes):
    subdivisions = ["7", "71", "711Z", "7111111", "01", "", None]
    for override_id in rng.sample(range(500), 70):
        kind = rng.choice(("PARENT", "NAME"))
        extra_codes = subdivisions if kind == "NAME" else ["1020", "", None]
        values = (
            subdivisions if kind == "PARENT" else [f"Île {override_id}", " ", "", None]
        )
        yield {
            "override_id": override_id,
            "override_kind": kind,
            "territory_code": rng.choice(codes[:8] + extra_codes),
            "imposed": rng.choice(values),
        }
