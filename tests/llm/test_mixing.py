"""Tests for hierarchical token budget allocation and per-leaf sampling."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import (
    executed_plans,
    group_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from waymark.llm import mixing
from waymark.llm.mixing import MixLevel, MixRecipe, mix_sources, plan_budgets
from waymark.llm.queries import training_mix

SCHEMA = "doc_id bigint, domain string, lang string, source string, size int"
LEVELS = (
    MixLevel("domain", {"web": 3.0}),
    MixLevel("lang", {"en": 2.0, ("books", "en"): 0.5}),
    MixLevel("source", {"s0": 4.0, "s3": 0.0}),
)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)

    def sample_skewed(*values):
        return rng.choices(values, [4**-n for n in range(len(values))])[0]

    paths = [
        (
            sample_skewed("books", "web"),
            sample_skewed("en", "fr", None),
            sample_skewed("s1", "s2", "s3", "s0"),
        )
        for _ in range(3_000)
    ]
    return spark.createDataFrame(
        [(n, *p, rng.randrange(90)) for n, p in enumerate(paths)], SCHEMA
    )


def budgets_of(df, recipe):
    tokens_df = df.selectExpr("array(domain, lang, source) AS path", "size AS tokens")
    return {
        tuple(row["path"]): row["budget"]
        for row in collect_dicts(plan_budgets(tokens_df, recipe))
    }


@pytest.mark.parametrize(
    ("sibling", "expected"), [(900, [10, 190, 200]), (50, [10, 50, 340])]
)
def test_redistributes_unused_budget_to_siblings_before_other_subtrees(
    spark, sibling, expected
):
    rows = [
        (1, "a", "en", "x", 10),
        (2, "a", "en", "y", sibling),
        (3, "b", "en", "z", 900),
    ]
    budgets = budgets_of(
        spark.createDataFrame(rows, SCHEMA), MixRecipe(LEVELS, total_tokens=400)
    )
    assert [budgets[path] for path in sorted(budgets)] == expected


@pytest.mark.parametrize("total", [1_001, 150_000, 10**9])
def test_budgets_match_iterative_redistribution(corpus, total):
    leaves = group_rows(
        collect_dicts(corpus.where("source != 's3'")), "domain", "lang", "source"
    )
    capacities = {
        path: 2 * sum(row["size"] for row in rows) for path, rows in leaves.items()
    }
    expected = {(): total}
    for depth, level in enumerate(LEVELS, 1):
        parent_budgets, expected = expected, {}
        for parent, budget in parent_budgets.items():
            children = {
                node: (
                    level.weights.get(node, level.weights.get(node[-1], 1.0)),
                    sum(
                        capacity
                        for path, capacity in capacities.items()
                        if path[:depth] == node
                    ),
                )
                for node in {
                    path[:depth] for path in leaves if path[: depth - 1] == parent
                }
            }
            expected |= brute_force.allocate_budget(budget, children)

    actual = budgets_of(corpus, MixRecipe(LEVELS, total_tokens=total, max_epochs=2))
    assert actual == pytest.approx(expected, abs=3)
    assert sum(actual.values()) == min(total, sum(capacities.values()))


def test_fills_each_leaf_budget_in_seeded_epoch_order(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_BITS", 4)
    recipe = MixRecipe(LEVELS, corpus_share=1.2, max_epochs=3, seed=5)
    candidates = corpus.withColumn("epoch", F.explode(F.expr("sequence(0L, 2L)")))
    candidates = collect_dicts(
        candidates.orderBy("epoch", F.xxhash64(F.lit(5), "epoch", "doc_id"))
    )
    remaining_budgets = budgets_of(corpus, recipe)
    expected = []
    for row in candidates:
        path = row["domain"], row["lang"], row["source"]
        if remaining_budgets.get(path, 0) > 0 and row["size"]:
            remaining_budgets[path] -= row["size"]
            expected.append((row["doc_id"], row["epoch"]))

    def collect_mix(df, recipe):
        return collect_sorted_tuples(
            mix_sources(df, recipe, F.col("size")).where("size > 0"), "doc_id", "epoch"
        )

    assert collect_mix(corpus.repartition(5), recipe) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert collect_mix(corpus, replace(recipe, seed=6)) != sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", None), (2, None, "blank")]
    rows += [(3, "w " * 300_000, "long"), (4, "", "long")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    df = df.selectExpr("*", "'p' path", "'e' epoch", "'t' tokens")
    mixed_df = mix_sources(df, MixRecipe([MixLevel("source")]))
    assert collect_sorted_tuples(mixed_df, "doc_id", "n_tokens") == [
        (1, 2),
        (1, 2),
        (3, 300_000),
        (4, 0),
        (None, 1),
    ]
    assert set(collect_sorted_tuples(mixed_df, "path", "epoch", "tokens")) == {
        ("p", 0, "t")
    }
    assert mix_sources(df, MixRecipe([MixLevel("source")], total_tokens=0)).isEmpty()
    assert mix_sources(df.limit(0), MixRecipe([MixLevel("source")])).isEmpty()


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="not negative"):
        MixLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="one epoch"):
        MixRecipe(LEVELS, max_epochs=0)


def test_plan_has_no_python_operators_and_does_not_shuffle_texts(spark, corpus_dir):
    plans = executed_plans(training_mix, spark, str(corpus_dir))
    assert not re.findall("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
    assert "Exchange hashpartitioning" not in plans[-1]
