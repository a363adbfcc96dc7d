"""Tests for exact deduplication and the Misra-Gries summary it uses."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plans, collect_sorted_tuples
from waymark.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from waymark.llm.frequent import misra_gries


def test_misra_gries_counts_are_within_error_bound(spark):
    rng = random.Random(1)
    values = [int(rng.paretovariate(0.7)) for _ in range(20_000)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value int")
    summary = dict(
        misra_gries(df, F.col("value"), F.col("id"), len(values), 9).collect()
    )

    assert len(summary) <= 9
    for value, count in Counter(values).items():
        assert count - len(values) / 10 <= summary.get(value, 0) <= count


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(documents):
    texts = [
        "ab",
        "a b",
        "a\tb",
        " a\n\v\f\rb",
        "Ab",
        "a\u00a0b",
        "é ",
        " é",
        None,
        "",
        " \n",
    ]
    actual = collect_sorted_tuples(find_exact_duplicates(documents(texts)))
    assert [row[1] for row in actual] == [3, 3, 3, 3, 4, 5, 6, 6, 10, 10, 10]
    assert [row[2] for row in actual] == [4, 4, 4, 4, 1, 1, 2, 2, 3, 3, 3]
    assert [row[0] for row in actual if row[3]] == [3, 4, 5, 6, 10]
    assert actual[6][4] == hashlib.sha256("é".encode()).hexdigest()


@pytest.mark.parametrize("counters", [1, 4, 4_096])
def test_hot_key_split_does_not_affect_results(documents, counters):
    texts = (
        ["hot"] * 400
        + ["warm"] * 250
        + [f"pair{n // 2}" for n in range(200)]
        + ["alone"]
    )
    random.Random(2).shuffle(texts)
    df = documents(texts)

    result_df = find_exact_duplicates(df, counters)
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "keep_id", "group_size") == expected
    )
    deduplicated_rows = collect_sorted_tuples(drop_exact_duplicates(df, counters))
    assert deduplicated_rows == sorted((texts.index(text), text) for text in set(texts))


def test_handles_duplicate_rows_null_ids_long_texts_and_column_name_collisions(
    documents,
):
    long_text = "word " * 400_000
    rows = [
        (1, "x"),
        (1, "x"),
        (None, "x"),
        (None, "y"),
        (2, long_text + "a"),
        (3, long_text + "b"),
    ]
    df = documents(rows).selectExpr(
        "*", "7 digest", "8 standing", "9 AS row", "0 winner"
    )

    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "digest") == [
        (1, 7),
        (2, 7),
        (3, 7),
        (None, 7),
    ]
    actual = collect_sorted_tuples(
        find_exact_duplicates(df), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual[:2] == [(1, 1, 3, True)] * 2
    assert actual[4:] == [(None, 1, 3, False), (None, None, 1, True)]


def test_handles_empty_input(documents):
    assert find_exact_duplicates(documents([])).isEmpty()
    assert drop_exact_duplicates(documents([])).isEmpty()


def test_plan_uses_broadcast_join_and_no_python_operators(spark, corpus_dir):
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for operator in (find_exact_duplicates, drop_exact_duplicates):
        plans = executed_plans(operator, df)
        assert not re.findall("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
        assert "BroadcastHashJoin" in plans[-1]
