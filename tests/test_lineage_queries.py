"""Test lineage queries against a reference implementation that traverses each path recursively."""

from collections import Counter
from datetime import date

import pandas as pd

from tests.brute_force.labels import clean
from tests.brute_force.lineage import FIRST_DAY, LAST_DAY, History, ends
from tests.support import assert_same_rows, group_rows
from waymark.queries import lineage
from waymark.queries.territory_sql import level_rows_sql


def postal_form(name):
    words = clean(name or "").split()
    abbreviations = (
        {}
        if words[-1:] in (["SAINT"], ["SAINTE"])
        else {"SAINT": "ST", "SAINTE": "STE"}
    )
    return " ".join(abbreviations.get(word, word) for word in words)


def test_codes_forward(data):
    history = History(data)
    codes = group_rows(history.events, "code_before")
    expected = [
        (code, *end) for code in codes for end in ends(history.forward(code, FIRST_DAY))
    ]
    assert_same_rows(data.result(lineage.codes_forward), expected)


def test_codes_backward(data):
    history = History(data)
    codes = group_rows(history.events, "code_after")
    expected = [(code, *end) for code in codes for end in ends(history.backward(code))]
    assert_same_rows(data.result(lineage.codes_backward), expected)


def merger_list(data):
    return [
        (event["effective"], event["code_after"], event["code_before"])
        for event in History(data).events
        if event["event_kind"] in (31, 32, 33)
        and FIRST_DAY < event["effective"] <= LAST_DAY
    ]


def follow(mergers, code, since, steps=0):
    later = [merger for merger in mergers if merger[2] == code and merger[0] > since]
    return (
        follow(mergers, min(later)[1], min(later)[0], steps + 1)
        if later
        else (code, steps, since)
    )


def test_codes_by_merger_list(data):
    mergers = merger_list(data)
    expected = [
        (code, *follow(mergers, code, FIRST_DAY))
        for code in {old_code for *_, old_code in mergers}
    ]
    assert_same_rows(data.result(lineage.codes_by_merger_list), expected)


def test_chain_code_feeds(data):
    official_history = History(data, until=date(2020, 1, 1))
    mergers = merger_list(data)
    cutoff_date = max(group_rows(official_history.events, "effective"))
    territories = data.table("territory_lists")
    overrides = {
        code: (code, 0.0) for code in ("99999", *group_rows(territories, "city_code"))
    }
    overrides |= {"97123": ("97701", 1.0), "97127": ("97801", 1.0)}
    codes = {
        row["territory_code"] for row in territories if row["territory_level"] == "COM"
    }
    codes |= group_rows(History(data).events, "code_before").keys()

    expected = [
        (code, *overrides[code], 0, 0, True) for code in codes & overrides.keys()
    ]
    for code in codes - overrides.keys():
        paths = []
        for path in official_history.forward(code, date(2000, 1, 1)):
            end_code, steps, _ = follow(
                mergers if path.weight else [], path.code, cutoff_date
            )
            paths.append((end_code, path.weight, len(path.used), steps))
        for end_code, path_group in group_rows(paths, 0).items():
            _, weights, *steps = zip(*path_group)
            expected.append((code, end_code, sum(weights), *map(max, steps), False))
    assert_same_rows(data.result(lineage.chain_code_feeds), expected)


def test_resolve_client_codes(data):
    history = History(data)
    current_codes = group_rows(data.sql(level_rows_sql("COM", 2024)), "territory_code")

    def resolve(code, received_date):
        for months in range(13):
            paths = history.forward(
                code, (received_date - pd.DateOffset(months=months)).date()
            )
            if paths[0].used:
                status = "RETRIED" if months else "FOLLOWED"
                return [
                    (end_code, weight, status, months)
                    for end_code, weight, _ in ends(paths)
                ]
            if code in current_codes:
                return [(code, 1.0, "CURRENT", 0)]
        return [(code, 0.0, "UNKNOWN", None)]

    rows = data.sql("FROM client_addresses WHERE municipality_code IS NOT NULL")
    requests = {(row["municipality_code"], row["received_at"].date()) for row in rows}
    expected = [
        (*request, *result) for request in requests for result in resolve(*request)
    ]
    assert_same_rows(data.result(lineage.resolve_codes), expected)


def test_update_zones_to_date(data):
    history = History(data)
    counts_by_area = [
        Counter(row["area_code"] for row in data.table(t))
        for t in ("streets", "addresses")
    ]

    def update_zone(zone):
        fields = ("municipality_code", "former_code", "town_name", "former_name")
        code, former_code, name, former_name = original_values = [
            zone[field] for field in fields
        ]
        paths = history.forward(code, zone["municipality_date"], former_code or code)
        skip_reasons = {
            "INACTIVE": not zone["active"],
            "SAME": not paths[0].used,
            "DELETED": any(path.weight == 0 for path in paths),
            "SPLIT": len(paths) > 1,
        }
        if any(skip_reasons.values()):
            return max(skip_reasons, key=skip_reasons.get), *original_values, 0, 0
        (path,) = paths
        if path.remembered not in (None, path.code):
            former_code = former_code or code
            former_name = name
        moved_counts = [
            counts[zone["area_code"]] * (path.code != code) for counts in counts_by_area
        ]
        return (
            "UPDATED",
            path.code,
            former_code,
            postal_form(path.name) or name,
            former_name,
            *moved_counts,
        )

    expected = [(zone["area_code"], *update_zone(zone)) for zone in data.table("areas")]
    assert_same_rows(data.result(lineage.update_zones_to_date), expected)


def test_restated_population(data):
    history, shares_by_territory = History(data), {}
    for row in data.sql(
        "SELECT municipality_code, population FROM boundaries WHERE vintage = 2023"
    ):
        source_code, population = row.values()
        for code, weight, _ in ends(history.forward(source_code, date(2023, 1, 1))):
            department = code[: 3 if code[:2] in ("97", "98") else 2]
            for key in (
                (("COM", code), ("DEP", department), ("PAYS", "FR")) if weight else ()
            ):
                shares_by_territory.setdefault(key, []).append(
                    (source_code, None if population is None else population * weight)
                )
    expected = []
    for key, shares in shares_by_territory.items():
        non_null = [share for _, share in shares if share is not None]
        expected.append(
            (*key, sum(non_null) if non_null else None, len(dict(shares)), LAST_DAY)
        )
    assert_same_rows(data.result(lineage.restate_measures), expected)
