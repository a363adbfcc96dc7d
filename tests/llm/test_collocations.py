"""Tests for phrase mining (sampling with a negative border) and collocation ranking. All texts are synthetic."""

import random

import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from waymark.llm import collocations, phrase_counts
from waymark.llm.collocations import mine_collocations
from waymark.llm.phrase_counts import SamplingConfig, frequent_phrases


@pytest.fixture
def texts(spark):
    return lambda rows: spark.createDataFrame(
        rows, "lang string, text string"
    ).coalesce(3)


@pytest.fixture(scope="module")
def chatter():
    rng = random.Random(2)
    terms = [
        *"abcdefg",
        "É",
        "New York",
        "as a matter of fact",
        "x\ty",
        "ha ha ha",
        ".",
        ",",
        "\r",
        "q r",
    ]
    return [
        (rng.choice(["en", "fr", None]), " ".join(rng.choices(terms, k=60)))
        for _ in range(150)
    ]


@pytest.mark.parametrize(
    ("sampling", "passes"),
    [
        (SamplingConfig(fraction=1.0), {1}),
        (SamplingConfig(fraction=0.3, lowering=1.5), {2, 3, 4}),
        (SamplingConfig(fraction=0.0), {4}),
        (SamplingConfig(fraction=0.2, max_cells=8), {1, 2, 3, 4}),
    ],
)
def test_counts_are_exact_regardless_of_sampling_and_filter_size(
    texts, chatter, sampling, passes
):
    result_df = frequent_phrases(texts(chatter), 8, 4, sampling)
    counts = brute_force.phrase_counts(chatter, 4).items()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts
        if count >= 8
    ]
    assert collect_sorted_tuples(result_df, "lang", "phrase", "words", "f") == sorted(
        expected
    )
    assert max(collect_sorted_tuples(result_df, "pass_no"))[0] in passes


@pytest.mark.parametrize("limit", [3, 2000])
def test_ranking_matches_brute_force(texts, chatter, limit):
    result_df = mine_collocations(texts(chatter), min_count=6, limit=limit)
    assert_same_rows(
        collect_dicts(result_df), brute_force.collocations(chatter, 6, limit)
    )


def test_aggregates_partial_counts_across_batches(
    texts, chatter, set_option, monkeypatch
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(phrase_counts, "OCCURRENCES_PER_SHARE", 5_000)
    counts = brute_force.phrase_counts(chatter, 2).items()
    expected = [
        (lang, " ".join(words), count) for (lang, words), count in counts if count >= 8
    ]
    assert collect_sorted_tuples(
        frequent_phrases(texts(chatter), 8, 2), "lang", "phrase", "f"
    ) == sorted(expected)


def test_count_products_beyond_64_bits_do_not_overflow(spark, texts, monkeypatch):
    count = 2 * 10**18
    counts = [
        ("en", "", 0, 4 * count),
        ("en", "a", 1, count + 1),
        ("en", "b", 1, count),
        ("en", "a b", 2, count),
    ]
    counts = spark.createDataFrame(
        counts, "lang string, phrase string, words int, f bigint"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts)
    assert collect_sorted_tuples(mine_collocations(texts([])), "phrase", "score") == [
        ("a b", 999_999)
    ]


def test_handles_edge_case_rows(texts):
    rows = [
        ("en", None),
        ("de", ""),
        ("de", " . "),
        ("", "la " * 800_000),
        *[(None, "b B; é z, a z")] * 30,
    ]
    result_df = mine_collocations(
        texts(rows).selectExpr("*", "1 phrase", "2 f", "3 hash")
    )
    assert collect_sorted_tuples(result_df) == [
        ("", 1, "la la la la", 799_997, 800_000, 799_998, 800_000, 999_997),
        ("und", 1, "a z", 30, 30, 60, 180, 666_666),
        ("und", 2, "é z", 30, 30, 60, 180, 666_666),
        ("und", 3, "b b", 30, 60, 60, 180, 500_000),
    ]
    assert mine_collocations(texts([])).isEmpty()
