"""Tests that dissimilar anagram pairs are pruned before the shuffle."""

from itertools import permutations, product

from tests.brute_force import labels
from tests.support import collect_sorted_tuples
from waymark.operators.matching import joins


def test_dissimilar_anagram_pairs_are_pruned_before_shuffle(spark, monkeypatch):
    shuffled_row_counts = []
    original_spread = joins.spread

    def spread_spy(df, *keys, **options):
        if {"word", "known_word"} <= set(df.columns):
            shuffled_row_counts.append(df.count())
        return original_spread(df, *keys, **options)

    monkeypatch.setattr(joins, "spread", spread_spy)
    words = ["".join(letters) for letters in permutations("ABCDEFG")][::25]
    probes_df = spark.createDataFrame(
        [("here", word) for word in words], ["scope", "word"]
    )
    matches_df = joins.close_words(
        probes_df, probes_df.toDF("scope", "known_word"), "scope", 0.3
    )
    expected = [
        pair
        for pair in product(words, words)
        if round(labels.spelling(*pair), 6) >= 0.3
    ]
    assert collect_sorted_tuples(matches_df, "word", "known_word") == expected
    assert shuffled_row_counts[0] < len(words) ** 2 / 2
