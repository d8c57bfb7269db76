"""Sensor fault detection: outages, stuck values, drift and level shifts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    lag,
    least,
    lit,
    min_by,
    nullif,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    var_pop,
    when,
)

from eventlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_plausible_event_time,
)
from eventlake.functions.numbers import floor_div
from eventlake.operators.events import filter_in_range_readings, filter_valid_readings
from eventlake.operators.summaries import daily_means
from eventlake.session import get_task_row_limit

# Candidate splits whose squared errors differ by at most this much are treated as ties.
SPLIT_TOLERANCE = 1e-12


def detect_outages(
    readings: DataFrame, max_silence_seconds: int = 4 * SECONDS_PER_HOUR
) -> DataFrame:
    """Return gaps longer than ``max_silence_seconds`` between an asset's consecutive readings.

    An outage cannot fit inside a time bucket of that size, so only each bucket's first and last timestamps are compared.
    """
    ts = col("ts")
    asset_window = Window.partitionBy("asset_number").orderBy("resumed_ts")
    return (
        readings.filter(
            col("asset_number").isNotNull()
            & is_plausible_event_time(ts, col("landed_at"))
        )
        .groupBy("asset_number", floor_div(ts, max_silence_seconds))
        .agg(F.min(ts).alias("resumed_ts"), F.max(ts).alias("last_ts"))
        .select(
            "asset_number",
            lag("last_ts").over(asset_window).alias("last_seen_ts"),
            "resumed_ts",
        )
        .withColumn("silent_seconds", col("resumed_ts") - col("last_seen_ts"))
        .filter(col("silent_seconds") > max_silence_seconds)
        .withColumn("outage_no", row_number().over(asset_window))
    )


def detect_stuck_runs(readings: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs of at least ``min_points`` distinct readings with the same value, ordering by timestamp, then value.

    Runs are first detected per asset and day. Only a day's first and last runs can cross a day boundary, so only
    those are merged across days. The partition count scales with the number of readings, so per-task memory does
    not grow with the table.
    """
    if min_points < 2:
        raise ValueError("A run has at least two points")
    spark, ts = readings.sparkSession, col("ts")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(readings.count() / get_task_row_limit(spark)),
    )
    # Among distinct values with the same timestamp, only the minimum can end a run and only the maximum can start one.
    points_df = (
        filter_valid_readings(readings)
        .repartition(num_partitions, "asset_number", ts)
        .groupBy("asset_number", ts)
        .agg(
            F.min("sensor_value").alias("least"),
            F.max("sensor_value").alias("greatest"),
        )
        .select(
            "asset_number",
            floor_div(ts, SECONDS_PER_DAY).alias("scope"),
            ts.alias("start_ts"),
            ts.alias("end_ts"),
            explode(array("least", nullif("greatest", "least"))).alias("stuck_value"),
            lit(1).alias("point_count"),
        )
        .filter(col("stuck_value").isNotNull())
    )
    run_no = col("run_no")
    has_min_points = col("point_count") >= min_points
    is_interior_run = (run_no > 1) & (
        run_no < F.max(run_no).over(Window.partitionBy("scope", "asset_number"))
    )
    daily_runs_df = _merge_adjacent_runs(
        points_df, lit(True), num_partitions
    ).withColumn("scope", when(is_interior_run, col("scope")))
    runs_df = _merge_adjacent_runs(
        daily_runs_df.filter(col("scope").isNull() | has_min_points),
        run_no == 1,
        num_partitions,
    )
    return runs_df.filter(has_min_points).drop("scope", "run_no")


def fit_drift_trend(readings: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Fit a least-squares trend line for each asset with at least ``min_timestamps`` distinct timestamps.

    Uses a single aggregation. A theta sketch is exact until it reaches capacity, so a small one can check the
    distinct count threshold without shuffling the timestamps.
    """
    ts, value = col("ts"), col("sensor_value")
    sketch_bits = max(4, min_timestamps.bit_length())
    moments_df = (
        filter_in_range_readings(readings)
        .filter(is_plausible_event_time(ts, col("landed_at")))
        .groupBy("asset_number")
        .agg(
            count("*").alias("reading_count"),
            theta_sketch_estimate(theta_sketch_agg(ts, sketch_bits)).alias("times"),
            (avg(ts) - F.min(ts)).alias("mean_age"),
            avg(value).alias("mean_value"),
            var_pop(ts).alias("time_variance"),
            when(F.min(value) < F.max(value), var_pop(value)).alias("value_variance"),
            covar_pop(ts, value).alias("covariance"),
        )
    )
    has_variance = col("value_variance").isNotNull()
    slope = when(has_variance, try_divide("covariance", "time_variance")).otherwise(0.0)
    return moments_df.filter(col("times") >= min_timestamps).select(
        "asset_number",
        "reading_count",
        (col("mean_value") - slope * col("mean_age")).alias("start_level"),
        (slope * SECONDS_PER_DAY).alias("slope_per_day"),
        try_divide(slope * col("covariance"), "value_variance").alias("r_squared"),
    )


def detect_level_shift(readings: DataFrame, min_segment_days: int = 3) -> DataFrame:
    """Find the change point that splits each asset's daily means into two segments with minimum squared error.

    This is equivalent to maximising explained variance, which running aggregates give for all splits at once.
    """
    asset_window = Window.partitionBy("asset_number")
    preceding_window = asset_window.orderBy("event_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_count = col("day_count")
    days_before = col("days_before")
    mean_diff = col("mean_after") - col("mean_before")
    splits_df = (
        daily_means(filter_in_range_readings(readings))
        .select(
            "asset_number",
            count("*").over(asset_window).alias("day_count"),
            col("event_day").alias("shift_day"),
            count("*").over(preceding_window).alias("days_before"),
            avg("mean").over(preceding_window).alias("mean_before"),
            avg("mean")
            .over(asset_window.orderBy(desc("event_day")))
            .alias("mean_after"),
        )
        .filter(least(days_before, day_count - days_before) >= min_segment_days)
        .withColumn(
            "explained",
            mean_diff * mean_diff * days_before * (day_count - days_before) / day_count,
        )
    )
    output_cols = ["day_count", "shift_day", "mean_before", "mean_after"]
    return (
        splits_df.withColumn("best", F.max("explained").over(asset_window))
        .filter(col("explained") >= col("best") - SPLIT_TOLERANCE)
        .groupBy("asset_number")
        .agg(*(min_by(name, "shift_day").alias(name) for name in output_cols))
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, is_adjacent_to_previous: Column, num_partitions: int
) -> DataFrame:
    """Merge consecutive runs with the same value within each asset and ``scope``, numbering the results from 1."""
    run_window = Window.partitionBy("scope", "asset_number").orderBy(
        "start_ts", "stuck_value"
    )
    is_run_start = ~(
        is_adjacent_to_previous
        & lag("stuck_value").over(run_window).eqNullSafe(col("stuck_value"))
    )
    return (
        runs_df.repartition(num_partitions, "scope", "asset_number")
        .withColumn("begins", is_run_start.cast("int"))
        .withColumn(
            "run_no",
            F.sum("begins").over(run_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("asset_number", "scope", "run_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("point_count").alias("point_count"),
        )
    )
