"""Compute daily anomaly scores for each asset.

Each day has five features, all relative to the asset's own median:

- *level*: the mean offset of the values from the asset's baseline daily cycle;
- *cycle*: how strongly the values follow that cycle;
- *noise*: the residual variation around it;
- *rate*: the number of readings;
- *invalid*: the excess of missing or out-of-range values. The first three features exclude these values.

The scales and correlations of the features are estimated from typical days across the fleet. A day's score is its
Mahalanobis distance from that distribution.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    median,
    percentile_approx,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from eventlake.functions.clock import (
    hour_of_day,
    is_plausible_event_time,
    epoch_to_utc_date,
)
from eventlake.operators.events import filter_dated_readings
from eventlake.storage.scratch import materialize

FEATURES = ("level", "cycle", "noise", "rate", "invalid")

# Days with fewer readings than this are less reliable, so their features are shrunk towards zero.
FULL_CONFIDENCE_READINGS = 48

# A standard deviation below this is effectively zero and indicates a stuck sensor.
NOISE_FLOOR = 0.001

# 90% of a normal distribution lies within this many standard deviations of the mean.
_NORMAL_P90 = 1.645

# "invalid" is already scaled by its sampling error. A floor of 1 avoids inflating it when invalid values are rare.
_MIN_SCALE = dict.fromkeys(FEATURES, 1e-6) | {"invalid": 1.0}

# A day is an inlier if no feature's absolute z-score exceeds this.
_MAX_INLIER_Z = 3.0

# Fraction by which correlations are shrunk towards zero.
_RIDGE = 0.05


def score_asset_days(readings_df: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each asset for every day from its first to the fleet's last, including days without readings.

    Returns each feature's z-score, the ``anomaly_score``, the feature with the largest absolute z-score as
    ``main_cause``, and an ``is_anomaly`` flag for scores above ``threshold``.
    """
    daily_df = materialize(
        _with_relative_features(
            _fill_missing_days(materialize(_compute_daily_stats(readings_df)))
        )
    )
    scales = daily_df.agg(
        *(percentile_approx(F.abs(feature), 0.9) / _NORMAL_P90 for feature in FEATURES)
    ).first()
    z_scores = {
        f"{feature}_z": zeroifnull(feature) / max(scale or 0.0, _MIN_SCALE[feature])
        for feature, scale in zip(FEATURES, scales, strict=True)
    }
    daily_df = daily_df.select(
        "asset_number",
        "event_day",
        "reading_count",
        *(z.alias(n) for n, z in z_scores.items()),
    )

    whitening = np.linalg.inv(
        np.linalg.cholesky(_estimate_inlier_correlations(daily_df, list(z_scores)))
    ).tolist()
    whitened_cols = [
        sum(col(z) * weight for z, weight in zip(z_scores, row, strict=True))
        for row in whitening
    ]
    causes = (
        struct(F.abs(f"{feature}_z").alias("size"), lit(feature).alias("trait"))
        for feature in FEATURES
    )
    return (
        daily_df.withColumn(
            "anomaly_score", sqrt(sum(component**2 for component in whitened_cols))
        )
        .withColumn("main_cause", greatest(*causes)["trait"])
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
    )


def _compute_daily_stats(readings_df: DataFrame) -> DataFrame:
    """Regress each day's values on the asset's baseline daily cycle, using hourly moments."""
    ts = col("ts")
    valid_count = col("rows")
    mean = col("mean")
    baseline = col("usual")
    valid_value = when(
        (col("sensor_value") >= 0) & (col("sensor_value") < 1), col("sensor_value")
    )
    moments = (
        count(valid_value).alias("rows"),
        avg(valid_value).alias("mean"),
        var_pop(valid_value).alias("var"),
    )
    hourly_df = (
        filter_dated_readings(readings_df)
        .filter(is_plausible_event_time(ts, col("landed_at")))
        .groupBy(
            "asset_number",
            epoch_to_utc_date(ts).alias("event_day"),
            hour_of_day(ts).alias("hour"),
        )
        .agg(count("*").alias("readings"), *moments)
        .withColumn(
            "usual", median(mean).over(Window.partitionBy("asset_number", "hour"))
        )
    )

    def weighted_avg(value: Column) -> Column:
        return try_divide(F.sum(valid_count * value), F.sum(valid_count))

    variance = weighted_avg(col("var") + mean * mean) - weighted_avg(mean) ** 2
    covariance = weighted_avg(mean * baseline) - weighted_avg(mean) * weighted_avg(
        baseline
    )
    cycle = covariance / sqrt(
        weighted_avg(baseline * baseline) - weighted_avg(baseline) ** 2 + NOISE_FLOOR**2
    )
    residual_var = try_divide(
        greatest(variance - cycle**2, lit(0.0)) * F.sum(valid_count),
        F.sum(valid_count) - 2,
    )
    return hourly_df.groupBy("asset_number", "event_day").agg(
        F.sum("readings").alias("reading_count"),
        (1 - F.sum(valid_count) / F.sum("readings")).alias("invalid"),
        weighted_avg(mean - baseline).alias("level"),
        when(F.sum(valid_count) > 2, cycle).alias("cycle"),
        when(F.sum(valid_count) > 2, log(sqrt(residual_var) + NOISE_FLOOR)).alias(
            "noise"
        ),
    )


def _fill_missing_days(daily_df: DataFrame) -> DataFrame:
    next_day = lead("event_day").over(
        Window.partitionBy("asset_number").orderBy("event_day")
    )
    day_after_last = date_add(daily_df.agg(F.max("event_day")).scalar(), 1)
    is_observed = col("step") == 0
    return (
        daily_df.withColumn(
            "steps", datediff(coalesce(next_day, day_after_last), "event_day")
        )
        .withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            "asset_number",
            date_add("event_day", "step").alias("event_day"),
            when(is_observed, col("reading_count")).otherwise(0).alias("reading_count"),
            *(
                when(is_observed, col(feature)).alias(feature)
                for feature in FEATURES
                if feature != "rate"
            ),
        )
    )


def _with_relative_features(daily_df: DataFrame) -> DataFrame:
    asset_window = Window.partitionBy("asset_number")
    reading_count = col("reading_count")
    daily_df = daily_df.withColumn("rate", log(reading_count + 1))
    sample_sizes = dict.fromkeys(
        ("level", "cycle", "noise"), reading_count * (1 - col("invalid"))
    )
    # A low count is still strong evidence of a rate change if the asset normally has many readings.
    sample_sizes["rate"] = greatest(
        reading_count, median(reading_count).over(asset_window)
    )
    features = {
        name: (col(name) - median(name).over(asset_window))
        * sqrt(least(size / FULL_CONFIDENCE_READINGS, lit(1.0)))
        for name, size in sample_sizes.items()
    }
    expected_invalid = reading_count * median("invalid").over(asset_window)
    excess_invalid = greatest(
        reading_count * col("invalid") - expected_invalid, lit(0.0)
    )
    return daily_df.withColumns(
        {**features, "invalid": excess_invalid / sqrt(expected_invalid + 1)}
    )


def _estimate_inlier_correlations(
    daily_df: DataFrame, columns: list[str]
) -> np.ndarray:
    """Estimate the correlation matrix from inlier days, with shrinkage to keep it invertible."""
    inliers_df = daily_df.filter(greatest(*map(F.abs, columns)) <= _MAX_INLIER_Z)
    corr_exprs = (
        try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        for a, b in combinations(columns, 2)
    )
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns), 1)] = [
        value or 0.0 for value in inliers_df.agg(*corr_exprs).first()
    ]
    return np.eye(len(columns)) + (1 - _RIDGE) * (upper + upper.T)
