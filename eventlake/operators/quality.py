"""Data quality checks on loaded readings: nulls, late arrivals, bad timestamps and inconsistent asset formats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    datediff,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from eventlake.functions.assets import whole_number
from eventlake.functions.clock import (
    is_plausible_event_time,
    try_make_date,
    epoch_to_utc_date,
)
from eventlake.functions.numbers import floor_div
from eventlake.schemas import FOLDER_DATE_COLUMNS


def profile_readings(readings: DataFrame) -> DataFrame:
    """Return a single-row profile with the row count, asset statistics, timestamp range and null counts."""
    asset_stats_df = readings.groupBy("asset_number").agg(
        count("*").alias("rows"),
        count("ts").alias("times"),
        count("sensor_value").alias("values"),
        count("description").alias("notes"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    asset = col("asset_number")
    row_count = col("rows")
    return asset_stats_df.agg(
        zeroifnull(F.sum(row_count)).alias("row_count"),
        count(asset).alias("asset_count"),
        F.max(asset).alias("greatest_asset"),
        F.max(whole_number(asset)).alias("greatest_number"),
        zeroifnull(F.sum(when(asset.isNull(), row_count))).alias("null_assets"),
        zeroifnull(F.sum(row_count - col("times"))).alias("null_times"),
        zeroifnull(F.sum(row_count - col("values"))).alias("null_values"),
        zeroifnull(F.sum("notes")).alias("described_rows"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Count rows by event day and arrival delay in days, with the cumulative share of that day's rows received."""
    counts_df = readings.groupBy(
        *FOLDER_DATE_COLUMNS,
        epoch_to_utc_date(col("ts")).alias("event_day"),
        "asset_number",
    ).count()
    days_late = datediff(try_make_date(*map(col, FOLDER_DATE_COLUMNS)), "event_day")
    day_window = Window.partitionBy("event_day")
    cumulative_share = F.sum("row_count").over(day_window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(day_window)
    return (
        counts_df.groupBy("event_day", days_late.alias("days_late"))
        .agg(
            F.sum(when(days_late.isNotNull(), col("count"))).alias("row_count"),
            countDistinct("asset_number").alias("asset_count"),
        )
        # Filter on the aggregate so Spark does not push the date predicate down to every input row.
        .filter(col("row_count").isNotNull())
        .withColumn("share_arrived", cumulative_share)
    )


def diagnose_timestamps(readings: DataFrame) -> DataFrame:
    """Add each reading's timestamp ``fault`` (null if valid), and a ``repaired_ts`` for timestamps in milliseconds."""
    ts, landed_at = col("ts"), col("landed_at")
    ts_seconds = floor_div(ts, 1_000)
    fault = (
        when(is_plausible_event_time(ts, landed_at), None)
        .when(ts.isNull(), "missing")
        .when(is_plausible_event_time(ts_seconds, landed_at), "milliseconds")
        .when(ts > unix_seconds(landed_at), "future")
        .otherwise("stale")
    )
    repaired_ts = when(col("fault") == "milliseconds", ts_seconds)
    return readings.withColumn("fault", fault).withColumn("repaired_ts", repaired_ts)


def find_spelling_variants(readings: DataFrame) -> DataFrame:
    """For asset numbers with multiple spellings, return each variant, its row share and the most frequent variant."""
    # Give each non-numeric value its own window partition to avoid one large, skewed null partition.
    asset_window = Window.partitionBy(
        "asset_id", when(col("asset_id").isNull(), col("asset_number"))
    )
    most_frequent = F.min(struct(-col("row_count"), "asset_number")).over(asset_window)
    return (
        readings.groupBy("asset_number")
        .agg(count("*").alias("row_count"))
        .select(
            "asset_number",
            whole_number(col("asset_number")).alias("asset_id"),
            "row_count",
        )
        .withColumns(
            {
                "main_spelling": most_frequent["asset_number"],
                "row_share": col("row_count") / F.sum("row_count").over(asset_window),
                "spellings": count("asset_id").over(asset_window),
            }
        )
        .filter(col("spellings") > 1)
        .drop("spellings")
    )
