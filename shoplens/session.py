"""Spark session setup and the settings the library needs for correctness and scalability."""

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Windows, dates and data lake partitions are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Accept events with duplicate JSON keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PREFERRED_SETTINGS = {
    # One customer or product may account for a third of the rows, so split skewed join partitions
    # even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress very well, so shuffle bytes understate a skewed partition's size.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Spread small shuffles across all cores, since the next stage often parses data or writes files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Unlike Spark's default encoding, this one has statistics that enable data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state spills to disk instead of filling the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint in every batch, so have Spark delete unreferenced checkpoint files.
    CLEAN_CHECKPOINTS_KEY: "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Preferred settings do not override explicitly set values."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(CLEAN_CHECKPOINTS_KEY, "false") != "true":
        warnings.warn(
            f"checkpoints pile up unless the session is started with {CLEAN_CHECKPOINTS_KEY}=true",
            stacklevel=1,
        )
    return spark


def build_session(
    app_name: str = "shoplens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Master, memory and shuffle partition count come from the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())
