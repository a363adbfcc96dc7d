"""Test matching queries against a brute-force search over all candidates."""

import math

import numpy as np

from tests.brute_force import geometry, labels
from tests.brute_force.matching import Matcher, matched_rows, row_results
from tests.support import assert_same_rows, group_rows
from waymark.operators.matching.standardize import AREA_FIELDS
from waymark.queries import matching
from waymark.queries.common_sql import clean_label_sql, local_srid
from waymark.queries.dictionary_sql import STREET_ROLES
from waymark.queries.matching_sql import PIVOT_WORDS
from waymark.queries.spatial_sql import PARSE_CLIENT_POINTS

# For each match level: the required field, and the fields appended to the area key.
KEY_FIELDS = {
    "AREA": ("area_status", ()),
    "STREET": ("street", ("street",)),
    "HOUSENUMBER": ("housenumber", ("street", "housenumber", "number_ext")),
    "COMPLEMENT": ("complement", ("street", "housenumber", "number_ext", "complement")),
}


def distinct_keys(rows, level):
    required_field, extra_fields = KEY_FIELDS[level]
    return {
        tuple(row[name] for name in AREA_FIELDS + extra_fields)
        for row in rows
        if row[required_field]
    }


def rows_with_exact_street_match(rows, required_field):
    return [row for row in rows if row["at_street"].is_exact and row[required_field]]


def test_match_streets(data):
    street_matches = [
        (row["row_id"], row["at_street"]) for row in matched_rows(data) if row["street"]
    ]
    expected = [
        (row_id, match.is_exact, *match.columns, match.score)
        for row_id, match in street_matches
    ]
    assert_same_rows(data.result(matching.match_streets), expected)


def test_fuzzy_match_is_ambiguous_when_runner_up_is_close(data):
    matcher, expected = Matcher(data), []
    street_ids = {row["street_code"]: row["street_id"] for row in data.table("streets")}
    for row in matched_rows(data):
        if row["at_street"].status == "OK_2":
            (best,), score = row["at_street"][1:]
            scores = matcher.near_scores(row["at_area"].codes, row["street"])
            alternatives = [
                item
                for item in scores.items()
                if street_ids[item[0]] != street_ids[best]
            ]
            runner_up = min(
                alternatives,
                key=lambda item: (-round(item[1], 6), item[0]),
                default=None,
            )
            is_ambiguous = runner_up and round(score, 6) <= round(
                1.15 * runner_up[1], 6
            )
            outcome = (
                ("KO_12", best, score, *runner_up)
                if is_ambiguous
                else ("OK_2", best, score, None, None)
            )
            expected.append((row["row_id"], *outcome))
    assert_same_rows(data.result(matching.match_ambiguous_streets), expected)


def test_reverse_geocoding_returns_nearest_house_number(data):
    house_numbers = data.sql(
        f"""SELECT address_code, municipality_code, x, y, {local_srid("municipality_code")} AS srid
            FROM addresses a JOIN areas USING (area_code)
            WHERE a.active AND publishable AND address_level = 'HOUSENUMBER' ORDER BY address_code"""
    )
    house_numbers = group_rows(
        (row for row in house_numbers if geometry.is_in_bounds(row)), "srid"
    )
    coords_by_srid = {
        srid: geometry.point_coordinates(rows) for srid, rows in house_numbers.items()
    }
    expected = []
    for point in filter(
        None, map(geometry.in_local_system, data.sql(PARSE_CLIENT_POINTS))
    ):
        match = None, None, None
        if point["srid"] in coords_by_srid:
            distances = np.hypot(
                *(coords_by_srid[point["srid"]] - (point["x"], point["y"])).T
            )
            nearest = distances.round(3).argmin()
            match = *list(house_numbers[point["srid"]][nearest].values())[:2], float(
                distances[nearest]
            )
        expected.append((point["row_id"], point["srid"], *match))
    assert_same_rows(
        data.result(matching.reverse_geocode_points), expected, tolerance=0.05
    )


def test_match_housenumbers(data):
    rows = rows_with_exact_street_match(matched_rows(data), "housenumber")
    expected = [(row["row_id"], *row["at_number"].columns) for row in rows]
    assert_same_rows(data.result(matching.match_housenumbers), expected)


def test_match_complements(data):
    rows = rows_with_exact_street_match(matched_rows(data), "complement")
    expected = [
        (r["row_id"], *r["at_complement"].columns, r["at_complement"].score)
        for r in rows
    ]
    assert_same_rows(data.result(matching.match_complements), expected)


def test_match_addresses_at_all_levels(data):
    assert_same_rows(data.result(matching.match_addresses), row_results(data))


def test_match_keys_are_distinct_address_prefixes(data):
    rows = data.result(matching.match_keys)
    assert len(group_rows(rows, "match_key")) == len(rows)
    for level, keys in group_rows(rows, "match_level").items():
        fields = AREA_FIELDS + KEY_FIELDS[level][1]
        prefixes = distinct_keys(matched_rows(data), level)
        assert_same_rows(keys, [dict(zip(fields, prefix)) for prefix in prefixes])


def test_match_report(data):
    expected = []
    for file_name, rows in group_rows(matched_rows(data), "file_name").items():
        street_rows = [row for row in rows if row["area_status"] and row["street"]]
        exact_matches = rows_with_exact_street_match(rows, "street")
        expected.append(
            (
                file_name,
                len(rows),
                sum(row["missing_ref"] for row in rows),
                *(
                    len(distinct_keys(rows if level == "AREA" else street_rows, level))
                    for level in KEY_FIELDS
                ),
                sum(bool(row["at_area"].codes) for row in rows),
                len(exact_matches),
                sum(bool(row["at_number"].codes) for row in exact_matches),
                sum(bool(row["at_complement"].codes) for row in exact_matches),
            )
        )
    assert_same_rows(data.result(matching.match_report), expected)


def test_geocode_client_addresses(data):
    geocoded_addresses = data.sql(
        f"""SELECT address_code, x, y, geo_class, {local_srid("municipality_code")} AS srid
            FROM addresses LEFT JOIN areas USING (area_code) WHERE isfinite(x) AND isfinite(y)"""
    )
    reference_points = {row["address_code"]: row for row in geocoded_addresses}
    client_points = {
        row["row_id"]: row for row in data.sql(PARSE_CLIENT_POINTS) if row["in_bounds"]
    }

    def geocode(row):
        for level, match in (
            ("HOUSENUMBER", row["at_number"]),
            ("STREET", row["at_street"]),
        ):
            if (
                row["at_street"].is_exact
                and match.codes
                and match.codes[0] in reference_points
            ):
                code, x, y, precision, srid = reference_points[match.codes[0]].values()
                client_point = client_points.get(row["row_id"])
                is_comparable = client_point and client_point["srid"] == srid
                offset = (
                    math.dist((x, y), (client_point["x"], client_point["y"]))
                    if is_comparable
                    else None
                )
                return level, code, x, y, precision, offset
        return "NONE", None, None, None, None, None

    expected = [(row["row_id"], *geocode(row)) for row in matched_rows(data)]
    assert_same_rows(data.result(matching.geocode_client_addresses), expected)


def test_ranking_returns_top_four_street_candidates(data):
    roles = {row["word"]: row["default_role"] for row in data.sql(STREET_ROLES)}
    postings = data.sql("""SELECT DISTINCT municipality_code, street_name,
                  unnest(string_split(street_name, ' ')) AS word
           FROM streets s JOIN areas z USING (area_code)
           WHERE s.active AND publishable AND z.active""")
    inverted_index = group_rows(postings, "municipality_code", "word")
    expected = []
    for code, street, pivot, _ in (row.values() for row in data.sql(PIVOT_WORDS)):
        names = [row["street_name"] for row in inverted_index[code, pivot]]
        scores = {name: labels.label_score(street, name) for name in names}
        names.sort(key=lambda name: (-round(scores[name], 6), name))
        threshold = labels.threshold(street, roles)
        for rank, name in enumerate(names[:4], start=1):
            score = round(scores[name], 6)
            passes = score >= round(threshold, 6)
            is_ambiguous = (
                rank == 1
                and len(names) > 1
                and score <= round(1.15 * scores[names[1]], 6)
            )
            expected.append(
                (
                    code,
                    street,
                    rank,
                    name,
                    scores[name],
                    threshold,
                    passes,
                    passes and is_ambiguous,
                )
            )
    assert_same_rows(data.result(matching.rank_street_candidates), expected)


def test_place_name_similarity_scores(data):
    pairs = data.sql(
        f"""SELECT DISTINCT {clean_label_sql("municipality_name")} AS a, {clean_label_sql("name")} AS b
            FROM client_addresses JOIN (
                SELECT postcode, unnest([town_name, former_name]) AS name FROM areas WHERE active
            ) USING (postcode) WHERE a != '' AND b != ''"""
    )
    metrics = {
        "trigram": labels.trigram,
        "edits": labels.edits,
        "spelling": labels.spelling,
    }
    expected = [
        {"label_a": a, "label_b": b}
        | {name: metric(a, b) for name, metric in metrics.items()}
        for a, b in (pair.values() for pair in pairs)
    ]
    rows = data.result(matching.score_label_pairs)
    assert_same_rows(rows, expected)
    for row in rows:
        assert (row["label_a"] == row["label_b"]) <= row["sound"] <= 1
        assert row["similarity"] == max(
            row["spelling"], (row["spelling"] + row["sound"]) / 2
        )


def test_label_phonetic_key_concatenates_word_keys(data):
    rows_by_kind = group_rows(data.result(matching.phonetic_keys), "kind")
    name_counts = data.sql(
        "SELECT street_name AS text, count(*) AS occurs FROM streets WHERE active GROUP BY 1"
    )
    assert_same_rows(rows_by_kind["LABEL"], name_counts)
    word_keys = {row["text"]: row["sound_key"] for row in rows_by_kind["WORD"]}
    for row in rows_by_kind["LABEL"]:
        assert row["sound_key"] == "".join(
            word_keys[word] for word in labels.words(row["text"])
        )
