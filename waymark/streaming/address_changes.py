"""Maintain the latest state of each address from late, duplicate and out-of-order change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waymark.sources.warehouse import Warehouse
from waymark.streaming.files import start

STATE_TABLE = "address_states"

_STATE_COLUMNS = (
    "address_level, parent_code, area_code, element_name, housenumber, number_ext, x, y"
)


def get_latest_states(changes_df: DataFrame) -> DataFrame:
    """Return each address's latest change and distinct ``changes`` count, in batch or streaming.

    There is no watermark because changes may arrive arbitrarily late. A ``deleted`` address is
    kept as a tombstone so that an older, late-arriving change cannot restore it.
    """
    latest_change_expr = f"max(struct(changed_at, change_id, movement, struct({_STATE_COLUMNS}) AS state)) AS winner"
    return (
        changes_df.dropDuplicates(["change_id"])
        .groupBy("address_code")
        .agg(F.expr(latest_change_expr), F.expr("count(*) AS changes"))
        .selectExpr(
            "address_code",
            "winner.change_id",
            "winner.changed_at",
            "winner.movement",
            "winner.movement = 'S' AS deleted",
            "winner.state.*",
            "changes",
        )
    )


def track_addresses(
    store: Warehouse, changes_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated states into ``address_states``."""

    def upsert(states_df: DataFrame, _: str) -> None:
        # Spark commits its state store as the batch is consumed, so replays are also written in full.
        store.merge(STATE_TABLE, states_df, ["address_code"])

    return start(
        store, STATE_TABLE, get_latest_states(changes_df), upsert, trigger_interval
    )
