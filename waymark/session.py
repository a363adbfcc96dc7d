"""Spark session settings."""

import sys

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A capital city can account for a third of all rows, so split skewed join partitions even if
    # that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text and geometry cost much more per byte than Spark assumes when coalescing partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Base broadcast join decisions on a Parquet table's approximate in-memory size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many short plans: cache their compiled code, and skip per-column call-site capture.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The address change stream keeps state for every address, which does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# For small datasets on a single machine, where per-stage overhead outweighs processing time.
SINGLE_MACHINE_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
        # Without its native library, Hadoop spawns a process to set each local file's permissions.
        + (
            " -Djdk.lang.Process.launchMechanism=VFORK"
            if sys.platform == "linux"
            else ""
        )
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("waymark")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
