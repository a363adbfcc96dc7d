"""The later rounds of recompression, run as Spark jobs on one row per symbol.

A symbol has a ``name`` and represents the windows ``start:end`` of a ``document``. Each round compresses runs
of equal symbols, then makes several passes merging pairs of a "left" and a "right" symbol. A name is a hash of the
symbol's parts and determines its side, so equal passages get the same interior symbols throughout the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import materialize, spread, union_all

SPAN_COLUMNS = ["document", "start", "end"]

# A pairing pass merges half the symbols. The passes in a round share one shuffle and triple the symbol length.
PAIRINGS_PER_ROUND = 4
# After this many rounds a symbol covers about thirty input symbols, and longer duplicates take only a few symbols.
ROUNDS = 3


def high_symbols(symbols: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Return the new symbols left at the end of each round. Non-adjacent symbols are never merged."""
    new_symbols = []
    for round_index in range(rounds):
        symbols = spread(symbols.select(*SPAN_COLUMNS, "name"), "document").distinct()
        symbols = _compress_runs(symbols.withColumn("former_end", F.col("end")))
        for pairing_index in range(PAIRINGS_PER_ROUND):
            symbols = _compress_pairs(
                symbols, round_index * PAIRINGS_PER_ROUND + pairing_index
            )
        symbols = materialize(
            symbols.selectExpr(*SPAN_COLUMNS, "name", "end > former_end AS is_new")
        )
        new_symbols.append(symbols.filter("is_new").drop("is_new"))
    return union_all(new_symbols)


def _compress_runs(symbols: DataFrame) -> DataFrame:
    """Merge each run into one symbol. Dropping its interior symbols leaves its first and last in adjacent rows."""
    name = F.col("name")
    start = F.col("start")
    end = F.col("end")
    merges_prev = _lag_in_document(name).eqNullSafe(name) & _lag_in_document(
        end
    ).eqNullSafe(start)
    merges_next = _after(name).eqNullSafe(name) & _after(start).eqNullSafe(end)
    endpoints = symbols.withColumns(
        {"continues": merges_prev, "goes_on": merges_next}
    ).filter("NOT (continues AND goes_on)")
    return _merge_adjacent_symbols(
        endpoints,
        F.xxhash64(name, _after(end) - start),
        F.col("continues"),
        F.col("goes_on"),
    )


def _compress_pairs(symbols: DataFrame, seed: int) -> DataFrame:
    """Merge each left symbol with the right symbol that follows it. Each ``seed`` reassigns the sides."""

    def is_pair(first: Column, second: Column) -> Column:
        return (F.hash(first, F.lit(seed)) < 0) & (F.hash(second, F.lit(seed)) >= 0)

    name = F.col("name")
    start = F.col("start")
    end = F.col("end")
    merges_prev = _lag_in_document(end).eqNullSafe(start) & is_pair(
        _lag_in_document(name), name
    )
    merges_next = _after(start).eqNullSafe(end) & is_pair(name, _after(name))
    return _merge_adjacent_symbols(
        symbols, F.xxhash64(name, _after(name)), merges_prev, merges_next
    )


def _merge_adjacent_symbols(
    symbols: DataFrame, name: Column, merges_prev: Column, merges_next: Column
) -> DataFrame:
    """Merge each ``merges_next`` symbol with the following ``merges_prev`` symbol, under a new ``name``."""
    return (
        symbols.select(
            *("document", "start", "former_end"),
            F.when(merges_next, _after(F.col("end")))
            .otherwise(F.col("end"))
            .alias("end"),
            F.when(merges_next, name).otherwise(F.col("name")).alias("name"),
            merges_prev.alias("is_taken"),
        )
        .filter("NOT is_taken")
        .drop("is_taken")
    )


def _lag_in_document(column: Column) -> Column:
    return F.lag(column).over(Window.partitionBy("document").orderBy("start"))


def _after(column: Column) -> Column:
    return F.lead(column).over(Window.partitionBy("document").orderBy("start"))
