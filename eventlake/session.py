"""Helpers for building a Spark session and reading its settings. Jobs never modify these settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# List a batch of landing files on the driver without a Spark job, and cap the task count for longer path lists.
LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Streaming queries rerun the same short plans. These settings cache generated code across micro-batches and
    # query restarts, and avoid several JVM calls per column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **LISTING_SETTINGS,
    # Skip the sort when writing to a few partitions, and still use all cores when writing many small ones.
    "spark.sql.maxConcurrentOutputFileWriters": "9",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# On a local file system, the default checkpoint file manager spawns a process for every file it renames.
LOCAL_MODE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Library-specific settings and their defaults. They affect plan selection only, never results.
BROADCAST_BYTES_KEY = "spark.eventlake.broadcastBytes"
GROUP_VALUES_KEY = "spark.eventlake.groupValues"
TASK_ROWS_KEY = "spark.eventlake.taskRows"
_DEFAULT_LIMITS = {
    BROADCAST_BYTES_KEY: 64 * 1024 * 1024,
    GROUP_VALUES_KEY: 200_000,
    TASK_ROWS_KEY: 500_000,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("eventlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        for key, value in LOCAL_MODE_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Return a new session with the tables and settings of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process and therefore share its local file system."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_LIMITS[BROADCAST_BYTES_KEY]))
    )


def get_group_size_limit(spark: SparkSession) -> int:
    """Return the maximum number of values per group that a task may hold in memory."""
    return int(spark.conf.get(GROUP_VALUES_KEY, str(_DEFAULT_LIMITS[GROUP_VALUES_KEY])))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the approximate number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(_DEFAULT_LIMITS[TASK_ROWS_KEY])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
