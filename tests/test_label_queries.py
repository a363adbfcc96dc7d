"""Tests for tagging, shortening and vocabulary queries against brute force and invariants."""

from collections import Counter
from functools import cache
from itertools import groupby

from tests.brute_force import labels as expected
from tests.support import assert_same_rows, group_rows
from waymark.queries import dictionary, dictionary_sql, labels, labels_sql, quality
from waymark.queries.common_sql import REGISTER_LABELS, TAGGED_WORDS, number_label


@cache
def street_tags(data):
    word_classes = {row["word"]: row for row in data.sql(dictionary_sql.CLASSIFY_WORDS)}
    default_roles = {
        row["word"]: row["default_role"]
        for row in data.sql(dictionary_sql.STREET_ROLES)
    }
    keywords = {
        (row["keyword_group"], tuple(expected.words(row["keyword"])))
        for row in data.sql(dictionary_sql.STREET_KEYWORDS)
    }
    exceptions = {
        (row["word"], row["followed_by"]): row["exception_role"]
        for row in data.sql(dictionary_sql.MINE_CONTEXT_EXCEPTIONS)
    }
    names = {row["street_name"] for row in data.table("streets") if row["active"]}
    return {
        name: expected.tag_street(
            name, word_classes, default_roles, keywords, exceptions
        )
        for name in filter(expected.words, names)
    }


def long_streets(data):
    segments = group_rows(data.sql(labels_sql.SPLIT_BY_ROLE), "street_name")
    return {
        name: expected.items_of(rows)
        for name, rows in segments.items()
        if len(" ".join(expected.words(name))) > 32
    }


def abbreviations(data):
    roles = {"TYPE": "V", "TITLE": "T", "NAME": "N"}
    keywords = data.sql(dictionary_sql.STREET_KEYWORDS)
    return {
        (roles[row["keyword_group"]], row["keyword"]): row["abbreviation"]
        for row in keywords
    }


def test_street_tags_match_brute_force(data):
    assert_same_rows(data.result(labels.tag_streets), street_tags(data).items())


def test_tag_audit_reports_all_mismatches(data):
    mismatches = []
    for street in data.sql("FROM streets WHERE active"):
        code = street["street_code"]
        stored_tags = street["descriptors"]
        computed_tags = street_tags(data).get(street["street_name"], stored_tags)
        if len(stored_tags) != len(computed_tags):
            mismatches.append(
                (
                    code,
                    0,
                    "LEN_GT" if len(stored_tags) > len(computed_tags) else "LEN_LT",
                    None,
                    None,
                )
            )
        for word_no, (a, b) in enumerate(zip(stored_tags, computed_tags), start=1):
            if a != b:
                mismatches.append(
                    (code, word_no, "WRONG" if a == "N" else "MISS", a, b)
                )
    assert_same_rows(data.result(quality.audit_tags), mismatches)


def test_abbreviation_plans_match_exhaustive_search(data):
    plans, abbreviation_map = [], abbreviations(data)
    for name, items in long_streets(data).items():
        edited_indices, chars_saved, score = expected.best_plan(items, abbreviation_map)
        plans.append(
            (name, ",".join(str(i + 1) for i in edited_indices), chars_saved, score)
        )
    assert_same_rows(data.result(labels.rank_abbreviation_plans), plans)


def test_shorten_labels_applies_abbreviation_plans(data):
    abbreviation_map = abbreviations(data)
    short_labels = [
        (name, *expected.shorten(items, abbreviation_map))
        for name, items in long_streets(data).items()
    ]
    assert_same_rows(data.result(labels.shorten_labels), short_labels)


def test_short_labels_split_into_segments_by_role(data):
    abbreviation_map = abbreviations(data)
    segments = []
    for name, items in long_streets(data).items():
        label, roles, _ = expected.shorten(items, abbreviation_map)
        runs = groupby(zip(roles, expected.words(label)), key=lambda pair: pair[0])
        for segment_no, (role, run) in enumerate(runs, start=1):
            segments.append((name, segment_no, role, " ".join(word for _, word in run)))
    columns = ("street_name", "segment_no", "word_role", "segment_text")
    expected_rows = [dict(zip(columns, segment)) for segment in segments]
    assert_same_rows(data.result(labels.split_short_labels), expected_rows)


def test_each_row_references_the_unique_entry_for_its_label(data):
    expected_rows = data.sql(
        f"""SELECT element, address_code, area_code, entry FROM ({REGISTER_LABELS})
            UNION ALL
            SELECT address_level, address_code, area_code,
                   {number_label("housenumber", "number_ext")} AS entry
            FROM addresses WHERE active AND address_level = 'HOUSENUMBER' AND entry IS NOT NULL"""
    )
    rows = data.result(dictionary.dictionary_references)
    assert_same_rows(rows, expected_rows)
    rows_by_entry = group_rows(rows, "entry_id", "element", "entry", "occurs")
    assert (
        len(rows_by_entry)
        == len(group_rows(rows, "entry_id"))
        == len(group_rows(rows, "element", "entry"))
    )
    assert all(
        occurs == len(references) for (*_, occurs), references in rows_by_entry.items()
    )


def test_short_forms_are_aligned_with_their_items(data):
    abbreviation_map = abbreviations(data)
    items_by_street = long_streets(data)
    expected_rows = []
    for street in data.sql("FROM streets WHERE active"):
        if items := items_by_street.get(street["street_name"]):
            stored_edits = expected.fates(items, abbreviation_map, street["short_name"])
            computed_edits = expected.fates(
                items, abbreviation_map, expected.shorten(items, abbreviation_map)[0]
            )
            for item_no, ((text, _), a, b) in enumerate(
                zip(items, stored_edits, computed_edits), start=1
            ):
                expected_rows.append(
                    (street["street_code"], item_no, text, a, b, a != b)
                )
    assert_same_rows(data.result(quality.align_short_labels), expected_rows)


def test_complement_groups_reconstruct_the_label(data):
    rows = data.result(labels.tag_complements)
    complements = data.sql(
        f"SELECT DISTINCT entry FROM ({REGISTER_LABELS}) WHERE element = 'COMPLEMENT'"
    )
    non_empty_complements = [
        {"complement": row["entry"]}
        for row in complements
        if expected.words(row["entry"])
    ]
    assert_same_rows(rows, non_empty_complements)
    for row in rows:
        groups = [name for name in ("entrance", "building", "estate") if row[name]]
        reconstructions = (
            (
                " ".join(row[name] for name in order),
                "".join(row[f"{name}_tags"] for name in order),
            )
            for order in (groups, groups[-1:] + groups[:-1])
        )
        assert (
            " ".join(expected.words(row["complement"])),
            row["tags"],
        ) in reconstructions
        assert len(row["tags"]) == len(expected.words(row["complement"]))
        assert row["tags"][-1] in "CENV"


def test_complement_tags_mostly_match_the_register(data):
    tags = {
        row["complement"]: row["tags"] for row in data.result(labels.tag_complements)
    }
    register_words = data.sql(f"FROM ({TAGGED_WORDS}) WHERE element = 'COMPLEMENT'")
    match_count = sum(
        tags[row["entry"]][row["word_no"] - 1] == row["word_role"]
        for row in register_words
    )
    assert match_count >= 0.9 * len(register_words)


def test_complement_audit_reports_all_mismatches(data):
    rows_by_complement = group_rows(data.result(labels.tag_complements), "complement")
    mismatches = []
    for address in data.sql(
        "FROM addresses WHERE active AND address_level = 'COMPLEMENT'"
    ):
        groups = [group for group in address["building"] or [] if group]
        parts = [
            (g["group_no"], g[k])
            for g in groups
            for k in ("kind", "wording")
            if g[k] is not None
        ]
        for row in rows_by_complement[" ".join(text for _, text in parts)]:
            stored_tags, computed_tags, row_mismatches = (
                "".join(g["descriptors"] or "" for g in groups),
                row["tags"],
                [],
            )
            if len(stored_tags) != len(computed_tags):
                row_mismatches.append(
                    (
                        0,
                        "LEN_GT" if len(stored_tags) > len(computed_tags) else "LEN_LT",
                        None,
                        None,
                    )
                )
            role_pairs = enumerate(zip(stored_tags, computed_tags), start=1)
            row_mismatches += [
                (n, "WRONG" if a == "N" else "MISS", a, b)
                for n, (a, b) in role_pairs
                if a != b
            ]
            stored_group_numbers = (
                group_no for group_no, text in parts for _ in expected.words(text)
            )
            group_pairs = enumerate(
                zip(stored_group_numbers, computed_group_numbers(row)), start=1
            )
            row_mismatches += [
                (n, "GROUP", str(a), str(b))
                for n, (a, b) in group_pairs
                if a not in (None, b)
            ]
            mismatches += [
                (address["address_code"], *mismatch) for mismatch in row_mismatches
            ]
    assert_same_rows(data.result(quality.audit_complement_tags), mismatches)


def computed_group_numbers(row):
    """Return the group number of each word, trying the estate at the end, then at the start."""
    group_texts = {1: row["entrance"], 2: row["building"], 3: row["estate"]}
    for order in ((1, 2, 3), (3, 1, 2)):
        numbered_words = [
            (n, word) for n in order for word in expected.words(group_texts[n] or "")
        ]
        if [word for _, word in numbered_words] == expected.words(row["complement"]):
            return [n for n, _ in numbered_words]
    raise AssertionError(f"the groups do not spell {row['complement']}")


def test_readable_short_forms_mostly_fit_limit_and_have_one_role_per_word(data):
    rows = data.result(labels.shorten_readably)
    long_names = [
        name for name in street_tags(data) if len(" ".join(expected.words(name))) > 32
    ]
    assert sorted(row["street_name"] for row in rows) == sorted(long_names)
    for row in rows:
        assert row["fits"] == (len(row["short_label"]) <= 32)
        assert len(row["short_descriptors"]) == len(expected.words(row["short_label"]))
    assert sum(row["fits"] for row in rows) >= 0.9 * len(rows)


def test_long_complements_are_shortened(data):
    rows = data.result(labels.shorten_complements)
    names = [row["complement"] for row in data.result(labels.tag_complements)]
    long_complements = [
        {"complement": name}
        for name in names
        if len(" ".join(expected.words(name))) > 38
    ]
    assert_same_rows(rows, long_complements)
    for row in rows:
        assert row["fits"] == (len(row["short_label"]) <= 38)
        assert len(row["short_label"]) < len(row["complement"])
        assert len(row["short_descriptors"]) == len(expected.words(row["short_label"]))
    assert sum(row["fits"] for row in rows) >= 0.9 * len(rows)


def test_trained_tagger_beats_most_frequent_role_baseline_on_holdout(data):
    words = data.sql(f"""SELECT *, (SELECT min(street_id) % 5 = 0 FROM streets
                       WHERE active AND street_name = entry) AS held_out
            FROM ({TAGGED_WORDS}) WHERE element = 'STREET'""")
    training_rows_by_word = group_rows(
        (row for row in words if not row["held_out"]), "word"
    )

    @cache
    def get_most_frequent_role(word):
        counts = Counter(row["word_role"] for row in training_rows_by_word[word])
        return min(counts, key=lambda role: (-counts[role], role), default="N")

    rows = data.result(labels.learn_street_tagger)
    holdout_rows = [
        {
            "street_name": row["entry"],
            "word_no": row["word_no"],
            "word": row["word"],
            "true_role": row["word_role"],
            "baseline_role": get_most_frequent_role(row["word"]),
        }
        for row in words
        if row["held_out"]
    ]
    assert_same_rows(rows, holdout_rows)
    model_errors = sum(row["predicted_role"] != row["true_role"] for row in rows)
    baseline_errors = sum(row["baseline_role"] != row["true_role"] for row in rows)
    assert model_errors < baseline_errors or len(rows) < 500


def test_vocabulary_estimates_are_within_tolerance(data):
    names_by_territory = {}
    for row in data.sql(
        "FROM streets s JOIN areas z USING (area_code) WHERE s.active AND publishable AND z.active"
    ):
        code = row["municipality_code"]
        department = code[: 3 if code[:2] in ("97", "98") else 2]
        for key in (
            ("COM", code),
            ("CP", row["postcode"]),
            ("DEP", department),
            ("PAYS", "FR"),
        ):
            names_by_territory.setdefault(key, []).append(row["street_name"])
    rows = data.result(dictionary.approx_vocabulary)
    assert len(rows) == len(names_by_territory)
    for row in rows:
        street_names = names_by_territory[row["territory_level"], row["territory_code"]]
        vocabulary = {
            word for name in street_names for word in expected.content_words(name)
        }
        assert row["streets"] == len(street_names)
        for estimate, distinct_values in (
            (row["approx_names"], set(street_names)),
            (row["approx_words"], vocabulary),
        ):
            assert abs(estimate - len(distinct_values)) <= max(
                2, 0.05 * len(distinct_values)
            )
