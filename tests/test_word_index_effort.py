"""Test that indexing a large scope (a city) does not also index the small scopes (villages).

All words are synthetic.
"""

import random
from itertools import product

import pytest

from tests.brute_force import labels
from tests.support import collect_sorted_tuples
from waymark.operators.matching import joins


def test_small_scopes_bypass_index_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "DIRECT_PAIRS", 1_000)
    rng = random.Random(5)
    city_words = {"".join(rng.choices("ABCD", k=rng.randint(1, 9))) for _ in range(150)}
    # The first two match only on trigram similarity, and the last two only on edit distance.
    village_words = {"MONTAGNE", "MONTAGNEMONTAGNE", "PONT", "PORT"}
    scopes = {"city": city_words | village_words, "village": village_words}
    probes_df = spark.createDataFrame(
        [(scope, word) for scope in scopes for word in scopes[scope]], ["scope", "word"]
    )
    vocabulary_df = probes_df.toDF("scope", "known_word")

    candidate_counts = []
    original_word_candidates = joins.word_candidates

    def word_candidates_spy(*args):
        pairs, count = original_word_candidates(*args)
        candidate_counts.append(count)
        return pairs, count

    monkeypatch.setattr(joins, "word_candidates", word_candidates_spy)
    actual = collect_sorted_tuples(
        joins.close_words(probes_df, vocabulary_df, "scope", 0.5),
        "scope",
        "word",
        "known_word",
        "spelling",
    )
    scores = {
        (scope, *pair): labels.spelling(*pair)
        for scope in scopes
        for pair in product(scopes[scope], repeat=2)
    }
    expected = sorted(pair for pair, score in scores.items() if round(score, 6) >= 0.5)
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == pytest.approx(
        [scores[pair] for pair in expected]
    )
    assert candidate_counts == [
        original_word_candidates(
            probes_df.filter("scope = 'city'"), vocabulary_df, "scope", 0.5
        )[1]
    ]
