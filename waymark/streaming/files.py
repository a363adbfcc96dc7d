"""Read a folder of Parquet files as a stream and process it with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waymark.sources.tables import SCHEMAS, nullify_non_finite_coordinates
from waymark.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession, table: str, folder: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    df = reader.parquet(folder)
    return nullify_non_finite_coordinates(df) if "x" in df.columns else df


def start(
    store: Warehouse,
    job_name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from the job's checkpoint.

    An interrupted batch is replayed with the same ID. The query stops after processing all
    available data, unless a ``trigger_interval`` such as ``"1 minute"`` is given for polling.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{job_name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, epoch_id: process_batch(batch_df, f"{job_name} {epoch_id}")
        )
        .start()
    )
