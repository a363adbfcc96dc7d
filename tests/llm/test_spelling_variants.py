"""Tests for grouping spelling variants. The words and their misspellings are synthetic."""

import random
from itertools import permutations

import pytest

from tests.llm import brute_force
from tests.support import (
    assert_same_rows,
    executed_plans,
    collect_dicts,
    collect_sorted_tuples,
)
from waymark.llm.spelling_variants import (
    group_variants,
    extract_letter_runs,
    find_one_edit_pairs,
)


@pytest.fixture
def occurrences(spark):
    return lambda words: spark.createDataFrame(
        [(word,) for word in words], "word string"
    ).coalesce(2)


def test_variant_chains_resolve_to_root_form(occurrences):
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 9,
        "kolor": 6,
        "kolar": 3,
        "dolor": 7,
        "rarer": 2,
        "alone": 3,
    }
    grouped_df = group_variants(
        occurrences(word for word, n in counts.items() for _ in range(n))
    )
    assert set(collect_sorted_tuples(grouped_df)) == {
        ("colour", None, "colour", 24, 1, None),
        ("color", "colour", "colour", 12, 3, 24),
        ("kolor", "color", "colour", 6, 3, 12),
        ("kolar", "kolor", "colour", 3, 1, 6),
        ("dolor", None, "dolor", 7, 2, None),
        ("alone", None, "alone", 3, 0, None),
    }


def test_dense_vocabulary_matches_brute_force(occurrences):
    rng = random.Random(3)
    spellings = [
        "".join(rng.choices("abgé😀", k=rng.randint(1, 7))) for _ in range(900)
    ]
    words = [word for word in spellings for _ in range(rng.choice([1, 2, 2, 4, 9]))]
    grouped_df = group_variants(occurrences(words), min_length=1, min_count=2, crowd=20)
    assert_same_rows(
        collect_dicts(grouped_df), brute_force.spelling_variants(words, 1, 2)
    )


@pytest.mark.parametrize(("parts", "crowd"), [(3, 1), (6, 50), (9, 10_000)])
def test_anagram_signature_collisions_yield_only_one_edit_pairs(
    occurrences, parts, crowd
):
    padding = "x" * 124
    words = {
        "".join(chars)
        for letters in ("abcde", "abcdf", "abcd")
        for chars in permutations(letters)
    }
    words |= {
        padding[:offset] + word + padding[offset:]
        for word in words
        for offset in (0, 13, 124)
    }
    pairs = collect_sorted_tuples(
        find_one_edit_pairs(occurrences(words), parts, crowd), "a.word", "b.word"
    )
    expected = [
        (a, b)
        for a in words
        for b in words
        if a < b and brute_force.one_edit_apart(a, b)
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == sorted(expected)


def test_handles_edge_case_rows(documents):
    long_word = "ab" * 60_000
    texts = [
        None,
        "",
        "12 ...",
        f"{long_word} " * 6 + f"{long_word}c " * 3,
        "ÉTAGE×2 Étage× étage× " * 3,
    ]
    rows = [
        *enumerate(texts),
        *[(None, "bbbbb aabbb, abbbb")] * 3,
        (9, "bbbbb aabbb " * 3),
    ]
    words_df = extract_letter_runs(
        documents(rows).selectExpr("*", "1 word", "2 n")
    ).selectExpr("*", "3 form", "4 entry")
    assert set(
        collect_sorted_tuples(group_variants(words_df), "word", "form", "n")
    ) == {
        (long_word, None, 6),
        (long_word + "c", long_word, 3),
        ("Étage×", None, 6),
        ("étage×", "Étage×", 3),
        ("aabbb", None, 6),
        ("bbbbb", None, 6),
        ("abbbb", "aabbb", 3),
    }
    assert group_variants(extract_letter_runs(documents([]))).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_variants(words_df, ratio=1)


def test_plan_uses_signature_equi_join_without_python_udfs(occurrences):
    plan = "".join(executed_plans(group_variants, occurrences(["words", None] * 3)))
    assert (
        "SortMergeJoin [key" in plan
        and "Python" not in plan
        and "NestedLoop" not in plan
    )
