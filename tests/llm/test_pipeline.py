"""Tests for each corpus pipeline stage, using test rows injected among real documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.support import collect_dicts, scratch_tables, collect_sorted_tuples
from waymark.execution import materialize
from waymark.llm.queries import read_table


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return read_table(spark, str(corpus_dir), "documents")


def test_each_stage_removes_its_injected_rows(spark, corpus, corpus_dir):
    text_a, text_b = (
        row.text
        for row in corpus.dropDuplicates(["n_chars"]).orderBy("n_chars").tail(2)
    )
    benchmark_text = read_table(spark, str(corpus_dir), "benchmark").first().text
    injected_by_stage = {
        "language_id": [(-1, None), (-2, "12 34 ...")],
        "exact_dedup": [(-3, text_a.replace(" ", "", 1))],
        "near_dedup": [(10**9, text_b.replace("e", "E"))],
        "decontaminate": [(-4, f"{benchmark_text} {benchmark_text}")],
    }
    rows = [
        (*row, None, None, None)
        for stage_rows in injected_by_stage.values()
        for row in stage_rows
    ]
    df = corpus.union(spark.createDataFrame(rows * 2, corpus.schema)).selectExpr(
        "*", "1 digest"
    )

    remaining_ids = {doc_id for doc_id, *_ in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, df, str(corpus_dir)))
        assert result_df.dtypes == df.dtypes
        remaining_ids -= {doc_id for doc_id, _ in injected_by_stage[name]}
        assert {
            row["doc_id"] for row in collect_dicts(result_df.filter("source IS NULL"))
        } == remaining_ids
        assert (
            result_df.count() > (0.99 if name == "language_id" else 0.85) * df.count()
        )
        df = result_df

    fingerprints = [brute_force.simhash(row["text"]) for row in collect_dicts(df)]
    assert brute_force.components(fingerprints, 3) == list(range(len(fingerprints)))


def test_run_returns_training_mix_and_drops_intermediate_tables(
    spark, corpus, corpus_dir
):
    tables_before = scratch_tables(spark)
    mixed_df = corpus_pipeline.run(spark, str(corpus_dir))
    assert mixed_df.columns == [*corpus.columns, "domain", "n_tokens", "epoch"]
    assert set(collect_sorted_tuples(mixed_df, "epoch")) == {(0,), (1,)}
    assert len(scratch_tables(spark) - tables_before) == 1


def test_each_stage_handles_empty_input(spark, corpus, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus.limit(0), str(corpus_dir)).isEmpty()


def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus, corpus_dir):
    line = (
        corpus.filter("lang = 'en' AND NOT contains(text, '\\n') AND n_chars > 300")
        .first()
        .text[:60]
    )
    long_text = " ".join([line] * 30_000)
    dup_row = (4, line[::-1], "xx", None, None)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "src0", 0),
        (3, long_text, "en", "src0", 1),
        dup_row,
        dup_row,
    ]
    colliding_columns = [
        "1 row",
        "2 digest",
        "3 guess",
        "4 fingerprint",
        "5 n_hit",
        "6 domain",
        "7 epoch",
    ]
    df = materialize(
        spark.createDataFrame(rows, corpus.schema).selectExpr("*", *colliding_columns)
    )
    expected = [[3, 4, 4], [1, 3, 4], [1, 3, 4], [1, 2, 3, 4, 4]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        result_df = stage(spark, df, str(corpus_dir))
        assert result_df.dtypes == df.dtypes and collect_sorted_tuples(
            result_df, "doc_id", "row", "epoch"
        ) == [(n, 1, 7) for n in ids]
    mixed_df = corpus_pipeline.mix(spark, df, str(corpus_dir))
    assert sorted(mixed_df.columns) == sorted([*df.columns, "n_tokens"])
    assert (
        collect_sorted_tuples(mixed_df.filter("doc_id = 4"), "domain", "epoch")
        == [("other", 0)] * 2 + [("other", 1)] * 2
    )


def test_language_id_warns_and_keeps_all_rows_without_labels(spark, corpus, corpus_dir):
    unlabelled_df = corpus.withColumn("lang", F.lit(None).cast("string"))
    with pytest.warns(UserWarning, match="labelled"):
        assert (
            corpus_pipeline.language_id(spark, unlabelled_df, str(corpus_dir)).count()
            == corpus.count()
        )
