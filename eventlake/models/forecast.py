"""Forecast each asset's hourly average as its recent level plus daily seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    zeroifnull,
)

from eventlake.functions.clock import SECONDS_PER_HOUR, HOURS_PER_DAY
from eventlake.operators.events import filter_in_range_readings
from eventlake.operators.summaries import hourly_means

# Half-life of the exponential weights, which let the level track drift and step changes.
LEVEL_HALF_LIFE_HOURS = 36

# Pseudo-count added to each hour of the day. It shrinks rarely observed hours towards the asset's mean.
CYCLE_PRIOR = 0.5


def forecast_hours(
    readings_df: DataFrame,
    start: datetime,
    horizon_hours: int = 48,
    min_readings: int = 100,
) -> DataFrame:
    """Forecast ``horizon_hours`` from ``start``, using only readings whose event and ingestion times precede it."""
    if start.tzinfo is None or start.timestamp() % SECONDS_PER_HOUR:
        raise ValueError("start must be a whole hour with a time zone")
    start_ts = int(start.timestamp())
    history_df = filter_in_range_readings(readings_df).filter(
        (col("ts") < start_ts) & (col("landed_at") < start)
    )
    hour = col("hour")
    prediction = col("level") + zeroifnull(
        try_element_at("cycle", pmod(hour, lit(HOURS_PER_DAY)))
    )
    start_hour = lit(start_ts // SECONDS_PER_HOUR).cast("bigint")
    return (
        _fit_level_and_seasonality(hourly_means(history_df))
        .filter(col("reading_count") >= min_readings)
        .withColumn(
            "hour", explode(sequence(start_hour, start_hour + (horizon_hours - 1)))
        )
        .select(
            "asset_number",
            timestamp_seconds(hour * SECONDS_PER_HOUR).alias("forecast_hour"),
            least(greatest(prediction, lit(0.0)), lit(1.0)).alias("forecast_value"),
        )
    )


def backtest(
    readings_df: DataFrame, start: datetime, horizon_hours: int = 48
) -> DataFrame:
    """Join the output of `forecast_hours` to each hour's ``actual_value``, which is null for hours without readings."""
    start_ts = int(start.timestamp())
    in_horizon = col("ts").between(
        start_ts, start_ts + horizon_hours * SECONDS_PER_HOUR - 1
    )
    actuals_df = hourly_means(
        filter_in_range_readings(readings_df).filter(in_horizon)
    ).select(
        "asset_number",
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("forecast_hour"),
        col("mean").alias("actual_value"),
    )
    return forecast_hours(readings_df, start, horizon_hours).join(
        actuals_df, ["asset_number", "forecast_hour"], "left"
    )


def _fit_level_and_seasonality(hourly_df: DataFrame) -> DataFrame:
    """Fit each asset's seasonal offsets by hour of day (``cycle``) and its recent seasonally adjusted ``level``."""
    asset_window = Window.partitionBy("asset_number")
    weight = F.pow(
        0.5, (F.max("hour").over(asset_window) - col("hour")) / LEVEL_HALF_LIFE_HOURS
    )
    seasonal_df = (
        hourly_df.withColumns(
            {
                "weight": weight,
                "deviation": col("mean") - avg("mean").over(asset_window),
            }
        )
        .groupBy("asset_number", pmod("hour", lit(HOURS_PER_DAY)).alias("hour_of_day"))
        .agg(
            F.sum("reading_count").alias("reading_count"),
            (F.sum("deviation") / (count("*") + CYCLE_PRIOR)).alias("offset"),
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("mean")).alias("weighted_total"),
        )
    )
    level = F.sum(col("weighted_total") - col("weight") * col("offset")) / F.sum(
        "weight"
    )
    return seasonal_df.groupBy("asset_number").agg(
        F.sum("reading_count").alias("reading_count"),
        map_from_entries(collect_list(struct("hour_of_day", "offset"))).alias("cycle"),
        level.alias("level"),
    )
