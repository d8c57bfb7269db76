"""Summaries of readings by hour, day and asset.

All summaries pre-aggregate before shuffling. Window functions then run on one row per asset and period, so
partition size scales with the time range rather than the number of readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    grouping_id,
    lag,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from eventlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_key,
    local_day,
    period_start,
    epoch_to_utc_date,
)
from eventlake.functions.numbers import floor_div
from eventlake.operators.events import filter_valid_readings
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize

# A series whose range (max - min) is below this is treated as constant, and its correlation is null.
FLAT_SPAN = 1e-9


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute ``reading_count`` and ``mean`` per asset and ``hour`` (hours since the epoch)."""
    return readings.groupBy(
        "asset_number", floor_div(col("ts"), SECONDS_PER_HOUR).alias("hour")
    ).agg(count("*").alias("reading_count"), avg("sensor_value").alias("mean"))


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute ``reading_count`` and ``mean`` per asset and UTC ``event_day``."""
    return readings.groupBy(
        "asset_number", epoch_to_utc_date(col("ts")).alias("event_day")
    ).agg(count("*").alias("reading_count"), avg("sensor_value").alias("mean"))


def local_daily_averages(readings: DataFrame, time_zone: str) -> DataFrame:
    """Compute daily averages per asset in ``time_zone``, and count readings whose local and UTC dates differ."""
    ts, day = col("ts"), col("local_day")
    return (
        filter_valid_readings(readings)
        .withColumn("local_day", local_day(ts, time_zone))
        .groupBy("asset_number", day)
        .agg(
            date_key(day).alias("date_key"),
            count("*").alias("reading_count"),
            count_if(epoch_to_utc_date(ts) != day).alias("shifted_count"),
            avg("sensor_value").alias("avg_value"),
        )
    )


def time_rollup(readings: DataFrame) -> DataFrame:
    """Roll up hourly aggregates into count, mean, min and max at the 'hour', 'day', 'asset' and 'fleet' grains."""
    hourly_stats = (
        filter_valid_readings(readings)
        .groupBy(
            "asset_number", period_start(col("ts"), SECONDS_PER_HOUR).alias("hour")
        )
        .agg(
            count("*").alias("rows"),
            F.sum("sensor_value").alias("total"),
            F.min("sensor_value").alias("low"),
            F.max("sensor_value").alias("high"),
        )
        .withColumn("day", period_start(unix_seconds("hour"), SECONDS_PER_DAY))
    )
    return (
        hourly_stats.rollup("asset_number", "day", "hour")
        .agg(
            lit(["hour", "day", "asset", "fleet"])[bit_count(grouping_id())].alias(
                "grain"
            ),
            F.sum("rows").alias("reading_count"),
            (F.sum("total") / F.sum("rows")).alias("avg_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
        .withColumn("period_start", coalesce("hour", "day"))
        .select(
            "grain",
            "asset_number",
            "period_start",
            "reading_count",
            "avg_value",
            "min_value",
            "max_value",
        )
    )


def downsample_m4(
    readings: DataFrame, period_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum point per asset and period (M4), preserving spikes."""
    ts = col("ts")
    value = col("sensor_value").alias("reading")
    points = {
        "first": F.min(struct(ts, value)),
        "last": F.max(struct(ts, value)),
        "low": F.min(struct(value, ts)),
        "high": F.min(struct(-col("sensor_value"), ts, value)),
    }
    return (
        filter_valid_readings(readings)
        .groupBy("asset_number", period_start(ts, period_seconds).alias("period_start"))
        .agg(
            *(
                point[field].alias(f"{prefix}_{field}")
                for prefix, point in points.items()
                for field in ("ts", "reading")
            )
        )
    )


def top_movers(
    readings: DataFrame, top_n: int = 10, min_readings: int = 5
) -> DataFrame:
    """Return each day's ``top_n`` assets by absolute change in daily average from the previous calendar day."""
    asset_window = Window.partitionBy("asset_number").orderBy("event_day")
    is_consecutive_day = datediff("event_day", lag("event_day").over(asset_window)) == 1
    # Round so that floating-point error from summation order does not break ties.
    abs_change = F.round(F.abs(col("mean") - col("previous_avg")), 9)
    rank = row_number().over(
        Window.partitionBy("event_day").orderBy(abs_change.desc(), "asset_number")
    )
    return (
        daily_means(filter_valid_readings(readings))
        .filter(col("reading_count") >= min_readings)
        .withColumn(
            "previous_avg", when(is_consecutive_day, lag("mean").over(asset_window))
        )
        .filter(col("previous_avg").isNotNull())
        .select(
            "event_day",
            rank.alias("place"),
            "asset_number",
            col("mean").alias("avg_value"),
            "previous_avg",
        )
        .filter(col("place") <= top_n)
    )


def fleet_correlation(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Correlate each asset's hourly means with the mean of all other assets in the same hours.

    The leave-one-out mean is derived by subtracting the asset's value from the hourly total, avoiding a self-join.
    """
    asset_means = materialize(
        hourly_means(filter_valid_readings(readings)).drop("reading_count")
    )
    fleet_totals = asset_means.groupBy("hour").agg(
        F.sum("mean").alias("fleet_total"), count("*").alias("fleet_size")
    )
    asset_mean = col("mean")
    peer_mean = (col("fleet_total") - asset_mean) / (col("fleet_size") - 1)
    both_vary = (
        least(
            F.max(asset_mean) - F.min(asset_mean), F.max(peer_mean) - F.min(peer_mean)
        )
        >= FLAT_SPAN
    )
    correlation = try_divide(
        covar_pop(asset_mean, peer_mean), stddev_pop(asset_mean) * stddev_pop(peer_mean)
    )
    return (
        SkewAwareLookup(fleet_totals.filter(col("fleet_size") > 1), ["hour"])
        .join(asset_means)
        .groupBy("asset_number")
        .agg(
            count("*").alias("hour_count"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("hour_count") >= min_hours)
    )
