"""Helpers for checkpointing DataFrames, controlling partitioning and handling skewed joins."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce, wraps
from typing import Any
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymark.scratch import (
    adopt_scratch,
    free_scratch,
    allocate_scratch_path,
    scratch_scope,
    shuffles_dropped,
)

ROWS_PER_BLOCK = 200_000
BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 10_000
ROWS_PER_TILE = 500
ROWS_PER_LANE = 20_000
# Fraction of rows sampled to detect the keys that need salting.
LANE_SAMPLE = 0.01

_materialized_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint directory and read it back, truncating its lineage.

    The checkpoint survives executor loss. It is stored as Parquet, so downstream steps benefit from
    column pruning and Spark chooses join strategies from its actual size. Upstream shuffle files
    are deleted, since they are no longer needed.
    """
    spark = frame.sparkSession
    path = allocate_scratch_path(spark, "step")
    with shuffles_dropped(spark):
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _materialized_locations[materialized_df] = path
    return materialized_df


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Materialize ``frame`` bucketed by ``key``, so later joins on that key do not reshuffle it.

    The bucket count is the larger of the input partition count and the shuffle partition count.
    """
    spark = frame.sparkSession
    get_conf = frame.sparkSession.conf.get
    path = allocate_scratch_path(spark, "step")
    table = f"waymark_step_{uuid.uuid4().hex}"
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    target_buckets = max(
        frame.rdd.getNumPartitions(),
        int(get_conf("spark.sql.shuffle.partitions")),
        int(initial_partitions or 1),
    )
    num_buckets = min(
        target_buckets, int(get_conf("spark.sql.sources.bucketing.maxBuckets"))
    )
    with shuffles_dropped(spark):
        frame.repartition(num_buckets, key).write.bucketBy(
            num_buckets, key
        ).saveAsTable(table, format="parquet", path=path)
    try:
        materialized_df = spark.table(table).select("*")
    finally:
        # Bucketing requires a catalog entry. The plan now has the bucket spec, and DROP keeps the files.
        spark.sql(f"DROP TABLE {table}")
    _materialized_locations[materialized_df] = path
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Free the checkpoint files of materialized DataFrames; other DataFrames are ignored."""
    for frame in frames:
        free_scratch(frame.sparkSession, _materialized_locations.pop(frame, None))


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and free its intermediate checkpoints."""

    @wraps(step)
    def wrapper(frame: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(frame.sparkSession) as paths:
            result = step(frame, *args, **kwargs)
            if _materialized_locations.get(result) not in paths:
                result = materialize(result)
            paths.remove(_materialized_locations[result])
        adopt_scratch(_materialized_locations[result])
        return result

    return wrapper


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def materialize_counted(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count the rows that satisfy the SQL ``condition``."""
    materialized_df, metrics = materialize_with_metrics(
        frame, rows=F.count_if(F.expr(condition))
    )
    return materialized_df, metrics["rows"]


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast if it is small enough."""
    materialized_df, row_count = materialize_counted(frame)
    lookup_df = broadcast_if_small(materialized_df, row_count)
    _materialized_locations[lookup_df] = _materialized_locations.pop(materialized_df)
    return lookup_df


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def spread(frame: DataFrame, *keys: str | Column, tasks: int = 0) -> DataFrame:
    """Repartition across all shuffle partitions before a compute-intensive step.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce such work into a
    few tasks. If the shuffle partition count is unset, the default parallelism is used. Callers that
    know their workload can request more ``tasks`` to keep task size bounded as the input grows.
    """
    spark = frame.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return frame.repartition(
        max(int(shuffle_partitions or spark.sparkContext.defaultParallelism), tasks),
        *keys,
    )


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition to one partition per core, but only if the input would use at most half the cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores)
        if 0 < 2 * frame.rdd.getNumPartitions() <= cores
        else frame
    )


def force_shuffle_join(frame: DataFrame) -> DataFrame:
    """Hint that the next join of ``frame`` should be a sort-merge join.

    Spark's size estimates ignore ``explode``, so it might otherwise broadcast a large exploded table.
    """
    return frame.hint("merge")


def broadcast_if_small(
    frame: DataFrame, rows: int, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow table if its row count is at most ``limit``; otherwise force a shuffle join."""
    return F.broadcast(frame) if rows <= limit else force_shuffle_join(frame)


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, total: int
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``key``, broadcasting the hot groups to avoid skew.

    ``total`` is the row count of ``rows``, and ``size`` names the column with each group's row count.
    A hot group has more than ``total / MAX_HOT_KEYS`` rows, so at most ``MAX_HOT_KEYS`` groups are
    broadcast. Only the rows of the remaining groups are shuffled. Both tables are read twice.
    """
    is_hot = F.col(size) > max(total // MAX_HOT_KEYS, 1)
    hot_groups_df = F.broadcast(groups.where(is_hot))
    shuffled_df = rows.join(hot_groups_df, key, "left_anti").join(
        groups.where(~is_hot), key
    )
    return rows.join(hot_groups_df, key).unionByName(shuffled_df)


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` skewed values of ``key``, with their salt bucket counts in ``_lanes``.

    Row counts are estimated from a sample and only affect partitioning. Every returned key has multiple rows.
    """
    sample_counts_df = rows.select(key).sample(LANE_SAMPLE, seed=0).groupBy(key).count()
    salt_counts_df = sample_counts_df.select(
        key,
        F.ceil(F.col("count") / max(LANE_SAMPLE * ROWS_PER_LANE, 1)).alias("_lanes"),
    )
    return (
        salt_counts_df.where("_lanes > 1")
        .orderBy(F.desc("_lanes"), key)
        .limit(MAX_HOT_KEYS)
    )


def add_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, spread_by: str = "*"
) -> DataFrame:
    """Add a salt ``_lane`` and its bucket count ``_lanes``. The salt is 0 for keys not in ``hot_keys``.

    Pass a high-cardinality column as ``spread_by``; the default hashes every column, which prevents pruning.
    """
    # Derive the salt from the row's content so that task retries are deterministic.
    row_hash = F.hash(F.struct(spread_by).cast("string"))
    salt = F.when(F.col("_lanes").isNull(), 0).otherwise(
        F.pmod(row_hash, F.col("_lanes"))
    )
    joined_df = rows.join(
        F.broadcast(hot_keys.toDF("_hot", "_lanes")),
        F.col(key) == F.col("_hot"),
        "left",
    )
    return joined_df.withColumn("_lane", salt).drop("_hot")


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: DataFrame,
    spread_by: str = "*",
) -> DataFrame:
    """Left join on a salted key, replicating ``table`` rows per salt. ``hot_keys`` must be materialized."""
    replicated_df = table.join(F.broadcast(hot_keys.toDF(key, "_lanes")), key, "left")
    replicated_df = replicated_df.selectExpr(
        "* EXCEPT (_lanes)", "explode(sequence(0, coalesce(_lanes, 1) - 1)) AS _lane"
    )
    salted_df = add_salt(rows, key, hot_keys, spread_by)
    return salted_df.join(
        force_shuffle_join(replicated_df), [key, "_lane"], "left"
    ).drop("_lanes", "_lane")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that are skewed on both sides. Both tables are read twice.

    Spark partitions a join by input bytes rather than output rows. This splits each key's cross
    product into tiles of about ``ROWS_PER_TILE`` rows per side and distributes them across all tasks.
    """
    tagged_keys_df = left.selectExpr(*keys, "1 AS a", "0 AS b").union(
        right.selectExpr(*keys, "0", "1")
    )
    salt_count_cols = (
        F.expr(f"ceil(sum({side}) / {ROWS_PER_TILE}) AS _{side}_lanes") for side in "ab"
    )
    hot_keys_df, num_hot_keys = materialize_counted(
        tagged_keys_df.groupBy(*keys)
        .agg(*salt_count_cols)
        .where("_a_lanes * _b_lanes > 1")
    )
    if not num_hot_keys:
        return left.join(right, list(keys))

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.hash(*rows.columns), F.expr(f"coalesce(_{side}_lanes, 1)"))
        other_salts = F.expr(
            f"explode(sequence(0, coalesce(_{other_side}_lanes, 1) - 1))"
        )
        salted_df = rows.join(
            broadcast_if_small(hot_keys_df, num_hot_keys), list(keys), "left"
        )
        salted_df = salted_df.select(
            *rows.columns, salt.alias(f"_{side}"), other_salts.alias(f"_{other_side}")
        )
        return spread(salted_df, *keys, "_a", "_b")

    joined_df = salt_and_replicate(left, "a", "b").join(
        force_shuffle_join(salt_and_replicate(right, "b", "a")), [*keys, "_a", "_b"]
    )
    return joined_df.drop("_a", "_b")


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on a string ``key`` that is null in many rows.

    Null keys would all hash to one partition, so each is replaced with a non-matching placeholder
    derived from the row's ``spread_by`` column.
    """
    placeholder_key = F.concat(
        F.lit("\0"), F.coalesce(F.col(spread_by).cast("string"), F.lit(""))
    )
    join_condition = F.coalesce(key, placeholder_key) == F.col("_key")
    return rows.join(table.withColumnRenamed(key, "_key"), join_condition, "left").drop(
        "_key"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_blocks(
    frame: DataFrame,
    rows: int,
    order: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Range-partition ``frame`` by ``order`` and apply ``func`` to each partition as one pandas DataFrame.

    Graph jobs use this to do all partition-local work in one pass, so only cross-partition work
    needs another. The number of partitions scales with ``rows``, the input row count.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition_batches = list(batches)
        if partition_batches:
            yield func(pd.concat(partition_batches, ignore_index=True))

    num_partitions = math.ceil(rows / rows_per_block)
    partitioned_df = (
        frame.repartitionByRange(num_partitions, *order)
        if num_partitions > 1
        else frame.repartition(1)
    )
    return partitioned_df.mapInPandas(process_partition, schema)
