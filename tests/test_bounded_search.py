"""Tests that upper bounds and the segment index prune candidates without losing matches.

Street names and their misspellings are synthetic.
"""

import random
from itertools import product
from string import ascii_uppercase

import pytest
from waymark.operators.matching.segments import index_keys_sql, probe_keys_sql


def random_names(rng, count):
    return [
        "".join(rng.choices(ascii_uppercase, k=rng.randint(5, 9))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("share", "index_share"), [(0.3, 0.3), (0.2, 0.5), (0.5, 0.5), (0.999, 0.999)]
)
def test_words_within_edit_distance_share_a_segment_key(spark, share, index_share):
    words = [
        ("".join(letters),)
        for size in range(1, 9)
        for letters in product("AB", repeat=size)
    ]
    words += [(name,) for name in random_names(random.Random(4), 150)]
    words_df = spark.createDataFrame(words, ["word"])
    probe_sql = probe_keys_sql("word", "known_size", f"{share}D", f"{index_share}D")
    keys_df = words_df.selectExpr(
        "word",
        index_keys_sql("word", f"{index_share}D"),
        f"flatten(transform(sequence(1, 9), known_size -> {probe_sql}))",
    )
    keys = {
        word: (set(index_keys), set(probe_keys))
        for word, index_keys, probe_keys in keys_df.collect()
    }
    pairs_df = words_df.toDF("a").crossJoin(words_df.toDF("b"))
    similar_pairs = (
        pairs_df.filter(
            f"levenshtein(a, b) <= {share} * ((length(a) + length(b)) DIV 2)"
        )
        .toArrow()
        .to_pylist()
    )
    assert all(keys[pair["a"]][1] & keys[pair["b"]][0] for pair in similar_pairs)
    if share < 0.5:
        random_words = [word for (word,) in words[-150:]]
        assert (
            sum(
                bool(keys[a][1] & keys[b][0])
                for a, b in product(random_words, random_words)
            )
            < 0.1 * 150**2
        )
