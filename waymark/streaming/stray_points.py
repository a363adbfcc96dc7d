"""Monitor modified delivery points for outliers that fall outside their municipality's outline.

A cluster of outliers indicates that the municipality's outline or zones need rebuilding.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waymark.execution import run_concurrently, materialize
from waymark.operators.addresses import usable_points
from waymark.operators.spatial.locating import OUTLINE_KEYS, flag_strays, index_outlines
from waymark.scratch import scratch_scope
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse
from waymark.streaming.files import start

OUTLIERS_TABLE = "stray_points"
COUNTS_TABLE = "stray_counts"


def monitor_outlier_points(
    store: Warehouse,
    points_df: DataFrame,
    tables: Tables,
    outlines_df: DataFrame,
    since: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that detects outliers among the usable points modified after ``since``.

    Each micro-batch appends its outliers to ``stray_points`` and its counts to ``stray_counts``.
    """
    spatial_index = index_outlines(outlines_df)

    @scratch_scope(store.spark)
    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        recent_df = batch_df.filter(f"modified_at > TIMESTAMP_NTZ '{since}'")
        usable_df = usable_points(recent_df, tables.addresses, tables.areas)
        usable_df = materialize(
            usable_df.select("point_id", *OUTLINE_KEYS, "x", "y", "modified_at")
        )
        flagged_df = materialize(flag_strays(usable_df, spatial_index))
        counts_df = flagged_df.selectExpr(
            "municipality_code",
            "trunc(date(modified_at), 'month') AS month_start",
            "1 AS points",
            "int(is_stray) AS strays",
            "if(is_stray, modified_at, NULL) AS last_stray_at",
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                OUTLIERS_TABLE, flagged_df.filter("is_stray").drop("is_stray"), batch_id
            ),
            lambda: store.append(
                COUNTS_TABLE, _aggregate_monthly_counts(counts_df), batch_id
            ),
        )

    return start(store, OUTLIERS_TABLE, points_df, process_batch, trigger_interval)


def get_monthly_outlier_counts(store: Warehouse) -> DataFrame:
    """Return the total ``points`` checked and outliers (``strays``) per municipality and month."""
    return _aggregate_monthly_counts(store.read(COUNTS_TABLE))


def _aggregate_monthly_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("municipality_code", "month_start").agg(
        F.expr("sum(points) AS points"),
        F.expr("sum(strays) AS strays"),
        F.expr("max(last_stray_at) AS last_stray_at"),
    )
