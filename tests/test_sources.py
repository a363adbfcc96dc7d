"""Test file storage, the warehouse and the run log."""

import csv
import gzip
import json
import random
from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import scratch_tables, collect_sorted_tuples
from waymark.execution import (
    materialize,
    materialize_all,
    release,
    stored_step,
    union_all,
)
from waymark.scratch import SHUFFLE_CLEANUP_SETTING, free_scratch, allocate_scratch_path
from waymark.session import CHECKPOINT_SETTING
from waymark.sources.warehouse import DELETED, MAX_CHANGE_SETS, LoadMode

DAY = date(2024, 1, 1)


def test_load_modes(spark, store):
    store.load("t", spark.sql("SELECT 1 AS a, 'x' AS b"), LoadMode.REPLACE_ROWS)
    assert collect_sorted_tuples(
        store.load("t", spark.sql("SELECT '2' AS a"), LoadMode.APPEND)
    ) == [(1, "x"), (2, None)]
    assert collect_sorted_tuples(
        store.load("t", spark.sql("SELECT '3' AS a"), LoadMode.REPLACE_ROWS)
    ) == [(3, None)]
    with pytest.raises(ValueError, match="no column"):
        store.load("t", spark.sql("SELECT 4 AS c"), LoadMode.REPLACE_ROWS)
    assert store.load(
        "t", spark.sql("SELECT 4 AS c"), LoadMode.REPLACE_TABLE
    ).columns == ["c"]


def test_compaction_preserves_merges_and_earlier_snapshots(spark, store):
    snapshot_df = store.replace("t", spark.range(20).selectExpr("id", "0 AS value"))
    num_merges = MAX_CHANGE_SETS + 2
    for number in range(1, num_merges + 1):
        changes_sql = f"VALUES (0, {number}, false), ({number}, 0, true) AS t(id, value, {DELETED})"
        store.merge("t", spark.sql(changes_sql), ["id"])
    store.append("t", spark.sql("SELECT 1 AS id, 5 AS value"))
    assert collect_sorted_tuples(store.read("t")) == [
        (0, num_merges),
        (1, 5),
        *((n, 0) for n in range(num_merges + 1, 20)),
    ]
    assert collect_sorted_tuples(snapshot_df) == [(n, 0) for n in range(20)]


def test_replayed_batch_is_overwritten_and_failed_write_leaves_table_unchanged(
    spark, store
):
    for number, batch_id in enumerate("aabb"):
        store.append("t", spark.range(number, number + 1), batch_id)
    version = store.version("t")
    with pytest.raises(Exception, match="made to fail"):
        store.replace(
            "t",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('made to fail')) id"),
        )
    assert (store.version("t"), collect_sorted_tuples(store.read("t"))) == (
        version,
        [(1,), (3,)],
    )


def test_up_to_date_runs_are_skipped_unless_forced(store):
    def run(dataset="built", edition=DAY, **options):
        return store.log.run(dataset, edition, lambda: 7, **options)

    assert run("source") and run(inputs=["source"])
    assert not run("source") and not run(inputs=["source"])
    assert run("source", force=True) and run(inputs=["source"])
    assert run(inputs=["source"], notes={"mode": "other"})
    assert run("source", date(2025, 1, 1))
    assert (
        collect_sorted_tuples(store.log.table(), "run_status", "rows_processed")
        == [("SUCCESS", 7)] * 6
    )


def test_failed_and_interrupted_runs_are_logged_and_retried(store, tmp_path):
    with pytest.raises(ZeroDivisionError):
        store.log.run("built", DAY, lambda: 1 // 0)
    assert store.log.run("built", DAY, lambda: None)
    # Delete the completion record to simulate a killed process.
    next(tmp_path.rglob("[0-9]*SUCCESS.json")).unlink()
    assert store.log.run("built", DAY, lambda: None)
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            store.log.table(), "run_id", "run_status"
        )
    ]
    assert statuses == ["ERROR", "ERROR", "SUCCESS"]


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in allocate_scratch_path(spark, "test")
    cluster_context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        allocate_scratch_path(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "test"
        )


def test_step_retains_only_its_result_and_cleanup_ignores_unmanaged_data(
    spark, tmp_path
):
    @stored_step
    def duplicate_rows(df):
        return union_all(materialize_all(df, df))

    source_df = materialize(spark.range(3))
    tables_before = scratch_tables(spark)
    result_df = duplicate_rows(source_df)
    assert result_df.count() == 6 and len(scratch_tables(spark) - tables_before) == 1
    release(result_df, spark.range(1))
    free_scratch(spark, str(tmp_path))
    assert scratch_tables(spark) == tables_before and tmp_path.exists()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
