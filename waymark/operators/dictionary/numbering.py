"""House numbering statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def find_largest_gap(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Find the largest gap between consecutive distinct values of an ``int`` column, per group.

    ``gap_after`` is the lower bound of that gap (the smallest on ties); both are null if the group
    has a single value. Gaps are computed within buckets of 2^16 values and then across buckets,
    so no task sorts more than 2^16 rows of one group.
    """
    values = (
        df.filter(f"{value_col} IS NOT NULL")
        .selectExpr(*keys, f"{value_col} AS value")
        .distinct()
    )
    values = values.withColumn("range", F.shiftright("value", RANGE_BITS))
    runs = values.selectExpr(
        *keys,
        "range",
        "1L AS numbers",
        "value AS lowest",
        "value AS highest",
        "CAST(NULL AS struct<gap: bigint, negated_start: bigint>) AS step",
    )
    return _merge_runs(_merge_runs(runs, [*keys, "range"]), keys).selectExpr(
        "* EXCEPT (step)",
        "step.gap AS greatest_gap",
        "int(-step.negated_start) AS gap_after",
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's disjoint runs of values, tracking the largest gap within or between runs."""
    gap = F.lead("lowest").over(Window.partitionBy(*keys).orderBy("lowest")) - F.expr(
        "bigint(highest)"
    )
    next_gap_sql = (
        "if(gap IS NULL, NULL, struct(gap, -bigint(highest) AS negated_start))"
    )
    return (
        runs.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.expr("sum(numbers) AS numbers"),
            F.expr("min(lowest) AS lowest"),
            F.expr("max(highest) AS highest"),
            F.expr(f"max(greatest(step, {next_gap_sql})) AS step"),
        )
    )
