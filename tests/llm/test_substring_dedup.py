"""Tests for substring deduplication and recompression-based window anchors."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import collect_dicts, collect_sorted_tuples
from waymark import execution
from waymark.llm import substring_dedup
from waymark.llm.recompression import anchored_stretches, recompress
from waymark.llm.substring_dedup import remove_repeated_passages
from waymark.llm.symbol_rounds import high_symbols


def generate_texts_with_repeats(seed, vocab_size, count=40):
    """Generate texts mixing random words, single-word runs, periodic spans and copies of earlier passages."""
    rng = random.Random(seed)
    texts = []
    history = ["w0"]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            random_words = [
                f"w{rng.randrange(vocab_size)}" for _ in range(rng.randrange(1, 30))
            ]
            start = rng.randrange(len(history))
            copied = history[start : start + rng.randrange(60)]
            words += rng.choice(
                [
                    random_words,
                    copied,
                    copied,
                    random_words[:3] * rng.randrange(20),
                    random_words[:1] * 25,
                ]
            )
            history += words[-60:]
        texts.append(" ".join(words))
    return texts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(),
    st.sampled_from([1, 2, 3, 10, 1000]),
    st.sampled_from([1, 2, 5, 20, 50]),
)
def test_each_window_has_one_content_defined_anchor(seed, vocab_size, window):
    texts = generate_texts_with_repeats(seed, vocab_size)
    anchors = {}
    # Parse in two batches, then in one reversed batch, to vary the context around each text.
    for batch in (texts[:7], texts[7:], texts[::-1]):
        for text, spans in zip(
            batch, anchored_stretches(pa.array(batch), window).to_pylist()
        ):
            words = text.split()
            window_anchors = [
                (s["start"] + n, s["anchor"])
                for s in spans
                for n in range(s["windows"])
            ]
            assert [start for start, _ in window_anchors] == list(
                range(len(words) - window + 1)
            )
            for start, anchor in window_anchors:
                assert (
                    anchors.setdefault(tuple(words[start : start + window]), anchor)
                    == anchor
                )


def test_symbols_expand_consistently_and_runs_collapse_to_one_symbol():
    word_hashes = np.random.default_rng(3).integers(1 << 63, size=4, dtype=np.uint64)
    sequence = np.concatenate(
        (np.random.default_rng(4).integers(1, 4, 5_000), [0] * 30, [1])
    )
    symbols = recompress(word_hashes[sequence], rounds=6)
    expansions = {}
    for symbol_id, start, end in zip(symbols.name, symbols.start, symbols.end):
        assert (
            expansions.setdefault(symbol_id, sequence[start:end].tolist())
            == sequence[start:end].tolist()
        )
    assert [0] * 30 in expansions.values()


def test_anchors_are_far_fewer_than_windows():
    text = " ".join(map(str, range(50_000)))
    assert len(anchored_stretches(pa.array([text]), 20)[0]) < 50_000 / 6


@pytest.mark.parametrize(
    ("vocabulary", "window"), [(2, 20), (500, 20), (30, 3), (500, 50)]
)
def test_deduplication_matches_brute_force(documents, vocabulary, window):
    texts = generate_texts_with_repeats(window, vocabulary, count=120)
    result_df = remove_repeated_passages(documents(texts), window)
    expected = [
        " ".join(words) for words in brute_force.remove_repeated_spans(texts, window)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "kept_text") == list(
        enumerate(expected)
    )


def test_spark_rounds_give_equal_passages_the_same_interior_symbols(spark):
    rng = random.Random(5)
    passage = rng.choices(range(1, 6), k=2_000)
    # None marks a gap between symbols.
    sequences = [
        [7, 8, *passage, 9],
        [*passage[:40], 6, *passage],
        [*[0] * 30, None, *[0] * 30, None, 0],
    ]
    rows = [
        (doc_id, pos, pos + 1, name)
        for doc_id, sequence in enumerate(sequences)
        for pos, name in enumerate(sequence)
        if name is not None
    ]
    symbols = collect_dicts(
        high_symbols(
            spark.createDataFrame(rows, "document int, start int, end int, name long")
        )
    )

    expansions = {}
    for symbol in symbols:
        expansion = sequences[symbol["document"]][symbol["start"] : symbol["end"]]
        assert expansions.setdefault(symbol["name"], expansion) == expansion
    assert sorted((s["start"], s["end"]) for s in symbols if s["document"] == 2) == [
        (0, 30),
        (31, 61),
    ]
    interior = {
        s["name"]
        for s in symbols
        if s["document"] == 0 and 400 < s["start"] and s["end"] < 1_600
    }
    assert interior <= {s["name"] for s in symbols if s["document"] == 1}
    assert max(len(expansions[name]) for name in interior) > 30


def test_long_duplicate_requires_few_window_comparisons(documents, monkeypatch):
    original_first_windows = substring_dedup._first_windows
    compared_lengths = []

    def spy_first_windows(variants, window):
        compared_lengths.extend(
            end - start
            for start, end in collect_sorted_tuples(
                variants, "first.start", "first.end"
            )
        )
        return original_first_windows(variants, window)

    monkeypatch.setattr(substring_dedup, "_first_windows", spy_first_windows)
    passage = " ".join(map(str, range(20_000)))
    result_df = remove_repeated_passages(
        documents([f"a b {passage} c", f"d {passage} e f"])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 20_000),
    ]
    assert sum(compared_lengths) < 1_000


def test_hash_collisions_and_key_salting_do_not_affect_results(documents, monkeypatch):
    def high_symbols_with_collisions(spans):
        return high_symbols(spans).withColumn("name", F.col("name") % 3)

    monkeypatch.setattr(substring_dedup, "high_symbols", high_symbols_with_collisions)
    monkeypatch.setattr(execution, "LANE_SAMPLE", 0.5)
    monkeypatch.setattr(execution, "ROWS_PER_LANE", 2)
    texts = generate_texts_with_repeats(11, 50, count=60) * 2
    expected = [
        " ".join(words) for words in brute_force.remove_repeated_spans(texts, 20)
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(texts)), "doc_id", "kept_text"
    ) == list(enumerate(expected))


def test_handles_edge_case_rows(documents):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "x\ta  b\nc y A b c"),
        (3, None),
        (4, ""),
        (5, "q q q q"),
        (6, f"{long_text} {long_text}"),
        (None, "b c d e"),
    ]
    df = documents(rows).selectExpr("*", "1 marks", "2 document", "'old' n_words")
    actual = collect_dicts(remove_repeated_passages(df, window=3).orderBy("doc_id"))

    assert [row["kept_text"] for row in actual[:7]] == [
        "e",
        *["a b c d"] * 2,
        "x y A b c",
        "",
        "",
        "q",
    ]
    assert actual[3]["removed"] == [{"start": 1, "end": 4}]
    assert (actual[7]["n_words"], actual[7]["kept_text"] == long_text) == (
        200_000,
        True,
    )
    assert {(row["marks"], row["document"]) for row in actual} == {(1, 2)}


def test_handles_empty_input(documents):
    assert remove_repeated_passages(documents([])).isEmpty()
