"""Bounded, deterministic sampling for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize_counted

_SCALE = 1 << 53


def bounded_sample(df: DataFrame, limit: int, key: Column) -> DataFrame:
    """Return a materialized sample of at most ``limit`` rows with distinct keys, selected by key hash."""
    normalized_hash = F.pmod(F.xxhash64(key), F.lit(_SCALE)) / _SCALE
    fraction = limit / max(df.count(), 1)
    sample_df = df.select(F.struct("*").alias("row"), normalized_hash.alias("draw"))
    sample_df, num_rows = materialize_counted(
        sample_df.filter(F.col("draw") < fraction).dropDuplicates(["draw"])
    )
    if num_rows > limit:
        cutoff = (
            sample_df.select("draw")
            .orderBy("draw")
            .limit(limit)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample_df = sample_df.filter(F.col("draw") <= cutoff)
    return sample_df.select("row.*")
