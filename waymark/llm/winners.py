"""Select the rows that survive deduplication, without shuffling the texts of unaffected rows."""

from pyspark.sql import DataFrame

from waymark.execution import broadcast_if_small, materialize_counted
from waymark.llm.columns import document_key, pack_row, unpack_row


def select_surviving_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row per ``document`` key where ``wins`` is true. Expects a decision for every input row."""
    counts = decisions.groupBy("document", "wins").count()
    affected_keys, key_count = materialize_counted(
        counts.filter("NOT wins OR count > 1").drop("count")
    )

    rows = pack_row(documents, document=document_key())
    survivors = rows.join(
        broadcast_if_small(affected_keys, key_count), "document", "left_anti"
    )
    keys_to_deduplicate = affected_keys.filter("wins")
    if not keys_to_deduplicate.isEmpty():
        deduplicated = rows.join(
            keys_to_deduplicate, "document", "left_semi"
        ).dropDuplicates(["document"])
        survivors = survivors.unionByName(deduplicated)
    return unpack_row(survivors)
