"""Exact deduplication that avoids shuffling the most heavily duplicated texts.

Texts are duplicates if they are identical after removing whitespace. In each group, the text with
the most characters is kept, with ties broken by smallest id (nulls last).

A Misra-Gries summary finds candidate hot digests, which are then counted exactly. The winners of the
confirmed hot groups are broadcast, so their duplicates are resolved with a map-side join.
Only the remaining digests are shuffled, none with more than ``1 / (counters + 1)`` of the rows.
The result does not depend on ``counters``, and no Python UDFs are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, materialize_counted
from waymark.llm.columns import WHITE_SPACE, text_or_empty
from waymark.llm.frequent import misra_gries
from waymark.llm.winners import select_surviving_rows

COUNTERS = 4_096


def find_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Null, empty and whitespace-only texts form one group. Identical rows all count toward
    ``group_size`` and get the same result, so every copy of a winning row is marked as kept.
    """
    return _with_group_winners(documents, counters).select(
        F.col("standing.doc_id"),
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("standing") == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Keep exactly one full row per group of duplicate texts, even if rows or ids are duplicated."""
    with_winners = _with_group_winners(
        documents, counters, F.xxhash64(text_or_empty()).alias("text_hash")
    )
    doc_key = F.col("standing").dropFields("shortness").alias("document")
    return select_surviving_rows(
        documents, with_winners.select(doc_key, F.expr("standing = winner AS wins"))
    )


def _with_group_winners(
    documents: DataFrame, counters: int, *tie_breakers: Column
) -> DataFrame:
    """Return each row's ``digest`` and rank key (``standing``), with its group's ``winner`` and ``group_size``."""
    digests, row_count = materialize_counted(
        documents.select(_digest(), _rank_key(*tie_breakers))
    )
    frequent_groups = F.broadcast(_frequent_groups(digests, row_count, counters))
    infrequent = digests.join(frequent_groups, "digest", "left_anti")
    return digests.join(frequent_groups, "digest").unionByName(
        infrequent.join(_duplicate_groups(infrequent), "digest")
    )


def _digest() -> Column:
    stripped = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, text_or_empty()
    )
    return F.coalesce(F.unhex(F.sha2(stripped, 256)), F.lit(b"")).alias("digest")


def _rank_key(*tie_breakers: Column) -> Column:
    """Build the key that ranks rows within a duplicate group. The row with the smallest key is kept."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        *tie_breakers,
    ).alias("standing")


def _duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("standing").alias("winner"), F.count("*").alias("group_size")
    )


def _frequent_groups(digests: DataFrame, rows: int, counters: int) -> DataFrame:
    """Return the duplicate groups with over ``1 / (counters + 1)`` of the rows (at most ``counters``).

    The summary only selects candidate digests, by a short hash; sizes and winners come from an exact
    pass. It is therefore safe for a retried task to assign its rows to different blocks.
    """
    short_hash = F.xxhash64("digest")
    summary = misra_gries(
        digests, short_hash, F.monotonically_increasing_id(), rows, counters
    )
    candidates = digests.join(
        F.broadcast(materialize(summary)), short_hash == F.col("item"), "left_semi"
    )
    return materialize(
        _duplicate_groups(candidates).filter(
            F.col("group_size") > max(rows // (counters + 1), 1)
        )
    )
