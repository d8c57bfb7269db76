"""Clean readings into events and run common queries on the events table.

*Readings* are the rows returned by the landing reader. *Events* are cleaned rows with nine columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from eventlake.functions.assets import matches_asset_number, whole_number
from eventlake.functions.clock import (
    SECONDS_PER_HOUR,
    date_key,
    is_valid_epoch,
    epoch_to_timestamp,
    period_start,
    epoch_to_utc_date,
)
from eventlake.functions.numbers import is_finite
from eventlake.operators.comparison import stacked


def clean_events(
    readings: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each reading to an event, appending ``passthrough_cols``. Supports batch and streaming input.

    The ingest date comes from the reading's folder, not the processing date.
    """
    ts = col("ts")
    return readings.select(
        "asset_number",
        ts.alias("event_ts"),
        epoch_to_timestamp(ts).alias("event_date"),
        date_key(epoch_to_utc_date(ts)).alias("date_key"),
        "sensor_value",
        "description",
        col("folder_year").alias("ingest_year"),
        col("folder_month").alias("ingest_month"),
        col("folder_day").alias("ingest_day"),
        *passthrough_cols,
    )


def filter_measured_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null asset and a finite value."""
    return readings.filter(
        col("asset_number").isNotNull() & is_finite(col("sensor_value"))
    )


def filter_dated_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null asset and a valid timestamp."""
    return readings.filter(col("asset_number").isNotNull() & is_valid_epoch(col("ts")))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null asset, a finite value and a valid timestamp."""
    return filter_dated_readings(filter_measured_readings(readings))


def filter_in_range_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings whose value is in the normal sensor range, ``[0, 1)``."""
    return filter_dated_readings(readings).filter(
        (col("sensor_value") >= 0) & (col("sensor_value") < 1)
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by asset and timestamp, keeping the latest arrival. Break ties by highest value, then description."""
    latest_reading = F.max(struct("landed_at", "sensor_value", "description")).alias(
        "winner"
    )
    return (
        readings.groupBy("asset_number", "ts")
        .agg(latest_reading)
        .select(
            "asset_number",
            "ts",
            "winner.sensor_value",
            "winner.description",
            "winner.landed_at",
        )
    )


def daily_averages(events: DataFrame) -> DataFrame:
    """Return each asset's mean value per UTC day, ordered by day, then asset. Null keys form their own groups."""
    return (
        events.groupBy(
            "asset_number", epoch_to_utc_date(col("event_ts")).alias("event_day")
        )
        .agg(avg("sensor_value").alias("avg_value"))
        .orderBy("event_day", "asset_number")
    )


def hourly_averages(events: DataFrame) -> DataFrame:
    """Return each asset's mean value per UTC hour, ordered by hour, then asset."""
    return (
        events.groupBy(
            "asset_number",
            period_start(col("event_ts"), SECONDS_PER_HOUR).alias("event_date_hour"),
        )
        .agg(avg("sensor_value").alias("average_value"))
        .orderBy("event_date_hour", "asset_number")
    )


def get_any_asset(df: DataFrame) -> str | None:
    """Return an arbitrary non-null ``asset_number``, or None if there is none."""
    row = df.select("asset_number").dropna().first()
    return row[0] if row else None


def filter_by_asset(df: DataFrame, asset: str | None) -> DataFrame:
    """Return rows whose ``asset_number`` is an exact string match for ``asset``."""
    return df.filter(col("asset_number") == lit(asset))


def filter_by_asset_number(df: DataFrame, asset_id: int) -> DataFrame:
    """Return rows whose ``asset_number`` is numerically equal to ``asset_id``, regardless of formatting."""
    return df.filter(matches_asset_number(col("asset_number"), lit(asset_id)))


def filter_by_max_asset(events: DataFrame) -> DataFrame:
    """Return events for the lexicographically largest asset ('9' > '10'), including numerically equal variants.

    The maximum is collected first because filtering on a literal lets Parquet skip non-matching row groups.
    """
    asset = col("asset_number")
    max_asset, asset_id = events.agg(F.max(asset), whole_number(F.max(asset))).first()
    return (
        filter_by_asset(events, max_asset)
        if asset_id is None
        else filter_by_asset_number(events, asset_id)
    )


def compare_daily_fleet_stats(source_df: DataFrame, clone_df: DataFrame) -> DataFrame:
    """Compare the fleet-wide row count and mean value per UTC day between an events table and its clone."""
    value = col("sensor_value")
    is_source = col("side") == "source"
    return (
        stacked("side", source=source_df, clone=clone_df)
        .groupBy(epoch_to_utc_date(col("event_ts")).alias("event_day"))
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(~is_source).alias("clone_rows"),
            avg(when(is_source, value)).alias("source_avg"),
            avg(when(~is_source, value)).alias("clone_avg"),
        )
    )
