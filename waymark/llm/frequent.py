"""Misra-Gries heavy-hitter summaries of a column, built and merged using only DataFrame operations.

See Misra and Gries, "Finding Repeated Elements" (1982), and for the merge, Agarwal et al.,
"Mergeable Summaries" (2012).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARIES_PER_MERGE = 256


def misra_gries(
    df: DataFrame, item: Column, spread_by: Column, rows: int, num_counters: int
) -> DataFrame:
    """Summarize ``rows`` values of ``item`` in at most ``num_counters`` rows of (item, counter).

    Every value that occurs more than ``rows / (num_counters + 1)`` times is included, and a counter
    underestimates the true count by at most that amount. Rows are hash-partitioned into blocks by
    ``spread_by``, which should be independent of ``item`` so that frequent values do not cause skew.
    """
    min_blocks = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(rows / (num_counters * SUMMARIES_PER_MERGE)), min_blocks)
    block = F.pmod(F.xxhash64(spread_by), F.lit(num_blocks))
    summary = df.select(
        block.alias("block"), item.alias("item"), F.lit(1).alias("counter")
    )
    summary = _decrement(summary, num_counters)
    while num_blocks > 1:
        num_blocks = math.ceil(num_blocks / SUMMARIES_PER_MERGE)
        summary = _decrement(
            summary.withColumn("block", F.col("block") % num_blocks), num_counters
        )
    return summary.drop("block")


def _decrement(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Sum each block's counters by item, then decrement them until at most ``num_counters`` are positive."""
    totals = (
        summaries.repartition("block")
        .groupBy("block", "item")
        .agg(F.sum("counter").alias("n"))
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n"))
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("n", num_counters + 1).over(block_window), F.lit(0)
    )
    decremented = totals.select(
        "block", "item", (F.col("n") - decrement).alias("counter")
    )
    return decremented.filter("counter > 0")
