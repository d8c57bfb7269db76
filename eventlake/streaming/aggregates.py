"""Streaming queries that incrementally maintain aggregate tables.

None sets a watermark, because a single future-dated event would make Spark drop subsequent on-time rows.
Low-cardinality groups (assets, windows) are kept in Spark's state store. For unbounded groups (asset-hour
pairs), each micro-batch's totals are merged into the table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.clock import SECONDS_PER_HOUR, hours_since_epoch, period_start
from eventlake.operators.events import filter_measured_readings, filter_valid_readings
from eventlake.streaming.runner import StreamConfig, stream_to_tables
from eventlake.tables.changes import merge, upsert
from eventlake.tables.pinned import CommitMetadata, SnapshotTable


def keep_hourly_averages(
    readings: DataFrame, location: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain the count and sum of readings per asset and hour, including arbitrarily late data.

    The table is partitioned by hour, so each micro-batch reads and rewrites only the affected partitions.
    """
    keys = ["asset_number", "event_date_hour"]
    increments = filter_valid_readings(readings).select(
        "asset_number",
        period_start(col("ts"), SECONDS_PER_HOUR).alias("event_date_hour"),
        lit(1).cast("bigint").alias("reading_count"),
        col("sensor_value").alias("value_sum"),
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("value_sum").alias("value_sum"),
            hours_since_epoch(unix_seconds("event_date_hour")).alias("hour_no"),
        )

    def merge_batch(
        table: SnapshotTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        merge(
            table,
            aggregate_totals(batch),
            keys,
            lambda existing, updates: aggregate_totals(existing.unionByName(updates)),
            metadata,
        )

    table = SnapshotTable.create(
        readings.sparkSession,
        location,
        aggregate_totals(increments).schema,
        ["hour_no"],
    )
    return stream_to_tables(increments, run, {table: merge_batch})


def read_hourly_averages(spark: SparkSession, location: str) -> DataFrame:
    """Read hourly averages from the table maintained by `keep_hourly_averages`."""
    average = (col("value_sum") / col("reading_count")).alias("average_value")
    return (
        SnapshotTable(spark, location)
        .read()
        .select("asset_number", "event_date_hour", "reading_count", average)
    )


def keep_closed_windows(
    readings: DataFrame,
    location: str,
    run: StreamConfig,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
    grace_seconds: int = 2 * SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Maintain fleet-wide sliding-window averages that close ``grace_seconds`` after window end, and count late rows.

    Lateness is based on each row's ``landed_at``, so a replay produces the same windows as the live run.
    """
    is_on_time = unix_seconds("landed_at") < unix_seconds("window.end") + grace_seconds
    window_stats = (
        filter_valid_readings(readings)
        .withColumn("window", window(timestamp_seconds("ts"), length, slide))
        .select(
            col("window.start").alias("window_start"),
            when(is_on_time, col("sensor_value")).alias("value"),
        )
        .groupBy("window_start")
        .agg(
            count("value").alias("reading_count"),
            avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
            count_if(col("value").isNull()).alias("late_count"),
        )
    )
    return _start_aggregate_upsert(window_stats, "window_start", location, run)


def keep_latest_state(
    readings: DataFrame, location: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain each asset's latest reading and note by event time. Readings timestamped after arrival are ignored."""
    latest_reading = F.max(struct("ts", "landed_at", "sensor_value"))
    latest_note = F.max(
        when(col("description").isNotNull(), struct("ts", "landed_at", "description"))
    )
    asset_states = (
        filter_measured_readings(readings)
        .filter(col("ts") <= unix_seconds("landed_at"))
        .groupBy("asset_number")
        .agg(
            latest_reading["ts"].alias("last_ts"),
            latest_reading["sensor_value"].alias("last_reading"),
            latest_note["description"].alias("last_note"),
            count("*").alias("reading_count"),
        )
    )
    return _start_aggregate_upsert(asset_states, "asset_number", location, run)


def _start_aggregate_upsert(
    aggregates: DataFrame, key: str, location: str, run: StreamConfig
) -> StreamingQuery:
    def upsert_batch(
        table: SnapshotTable, updates: DataFrame, metadata: CommitMetadata
    ) -> None:
        upsert(table, updates, [key], metadata)

    table = SnapshotTable.create(aggregates.sparkSession, location, aggregates.schema)
    return stream_to_tables(aggregates, run, {table: upsert_batch}, "update")
