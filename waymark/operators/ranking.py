"""Select, rank and number rows without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions import ColumnOrName

ROWS_PER_ID_BUCKET = 50_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
    rank_col: str | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    If ``with_ties`` is set, tied rows share a dense rank. Spark also applies the limit map-side,
    so a skewed group shuffles only its top rows from each task.
    """
    output_col = rank_col or "_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rank = (F.dense_rank() if with_ties else F.row_number()).over(window)
    return (
        df.withColumn(output_col, rank).filter(f"{output_col} <= {limit}").drop("_rank")
    )


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the mode of ``value_col`` per group, counting nulls. Ties go to the smallest non-null value."""
    value_counts = df.groupBy(*keys, value_col).count()
    return top_n_per_group(
        value_counts, keys, [F.desc("count"), F.asc_nulls_last(value_col)]
    ).drop("count")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Compute ``row_number`` for groups of any size. Keys must be non-null.

    Rows are range-partitioned, then sorted and numbered within each partition. Each number is
    then offset by the group's row count in the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _part", "monotonically_increasing_id() _place"
        )
    )
    partition_stats = indexed.groupBy(*keys, "_part").agg(
        F.expr("count(*) _rows"), F.expr("max(_place) _last")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets = partition_stats.select(
        *keys, "_part", (cumulative_count - F.col("_last")).alias("_shift")
    )
    with_offsets = indexed.join(offsets, [*keys, "_part"])
    input_columns = (f"`{column}`" for column in df.columns)
    return with_offsets.selectExpr(*input_columns, f"_place + _shift AS {output_col}")


def rank_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    dense: bool = False,
) -> DataFrame:
    """Rank rows within each group by a count column, descending. The rank is null if any key is null.

    Only distinct values are sorted: counts that sum to n have at most sqrt(2n) distinct values.
    Ranks are joined back with a shuffle hash join to avoid sorting the input rows.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    preceding_count = F.sum("count").over(window) - F.col("count")
    rank = F.row_number().over(window) if dense else preceding_count + 1
    ranks = (
        df.groupBy(*keys, value_col)
        .count()
        .select(*keys, value_col, rank.cast("int").alias(output_col))
    )
    return df.join(ranks.hint("shuffle_hash"), [*keys, value_col], "left").select(
        *df.columns, output_col
    )


def assign_ids(
    df: DataFrame, keys: Sequence[str], output_col: str, rows: int, above: int = 0
) -> DataFrame:
    """Assign unique ids greater than ``above`` based on ``keys``. ``rows`` is the estimated row count.

    Keys are hashed into buckets of bounded size, and ids are interleaved across buckets. This gives
    deterministic, nearly contiguous ids with one shuffle and no global sort.
    """
    num_buckets = rows // ROWS_PER_ID_BUCKET + 1
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("long") - 1
    )
    return bucketed.withColumn(
        output_col, index_in_bucket * num_buckets + F.col("_lane") + (above + 1)
    ).drop("_lane")
