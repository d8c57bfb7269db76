"""Per-asset baseline statistics and outlier detection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from eventlake.operators.events import filter_measured_readings, filter_valid_readings
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.median import exact_medians
from eventlake.storage.scratch import materialize_as_parquet

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745

_ASSET_KEY = ["asset_number"]


def compute_baselines(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute each asset's mean and sample standard deviation, skipping assets with too few or constant readings."""
    value = col("sensor_value")
    return (
        filter_valid_readings(readings)
        .groupBy("asset_number")
        .agg(
            count("*").alias("reading_count"),
            avg(value).alias("baseline_mean"),
            stddev_samp(value).alias("baseline_stddev"),
            ((count("*") >= min_readings) & (F.min(value) < F.max(value))).alias(
                "is_informative"
            ),
        )
        .filter("is_informative")
        .drop("is_informative")
    )


def find_robust_outliers(readings: DataFrame, max_score: float = 3.5) -> DataFrame:
    """Return readings whose absolute modified z-score exceeds ``max_score``, using each asset's exact median and MAD.

    The input is scanned once. The medians need several passes, which run over a materialized three-column copy.
    """
    values_df = materialize_as_parquet(
        filter_valid_readings(readings).select("asset_number", "ts", "sensor_value")
    )
    residual = col("sensor_value") - col("median_value")
    medians = exact_medians(values_df, _ASSET_KEY, "sensor_value").withColumnRenamed(
        "median", "median_value"
    )
    medians = SkewAwareLookup(medians, _ASSET_KEY, weight="value_count")
    deviations_df = medians.join(values_df).withColumn("deviation", F.abs(residual))
    mad_df = exact_medians(
        deviations_df, _ASSET_KEY, "deviation", sizes=medians.rows
    ).withColumnRenamed("median", "mad")
    stats_df = medians.rows.join(
        mad_df.filter(col("mad") > 0).drop("value_count"), _ASSET_KEY
    )
    scored_df = (
        SkewAwareLookup(stats_df, _ASSET_KEY, weight="value_count", sizes=medians.rows)
        .join(values_df)
        .drop("value_count")
    )
    return scored_df.withColumn(
        "score", try_divide(NORMAL_MAD * residual, "mad")
    ).filter(F.abs("score") > max_score)


def compute_sigma_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Compute each asset's mean and standard deviation after iterative sigma clipping at ``num_stddevs``.

    The retained values always form an interval, so each iteration is one aggregation that updates its bounds.
    An asset's values stay distributed across tasks, however many it has.
    """
    values_df = materialize_as_parquet(
        filter_measured_readings(readings).select("asset_number", "sensor_value")
    )
    value = col("sensor_value")
    mean = col("baseline_mean")
    max_deviation = num_stddevs * col("baseline_stddev")
    has_outliers = (max_deviation > 0) & (
        (col("low") < mean - max_deviation) | (col("high") > mean + max_deviation)
    )
    clipped_bounds = [
        greatest("low", mean - max_deviation).alias("low"),
        least("high", mean + max_deviation).alias("high"),
    ]
    retained_df = values_df
    result_dfs = []
    sizes_df = None
    for iteration in range(max_iterations + 1):
        stats_df = materialize_as_parquet(
            retained_df.groupBy("asset_number").agg(
                (F.max("reading_count") if iteration else count("*")).alias(
                    "reading_count"
                ),
                count("*").alias("kept_count"),
                lit(iteration).alias("rounds"),
                avg(value).alias("baseline_mean"),
                when(F.min(value) < F.max(value), stddev_samp(value))
                .otherwise(0.0)
                .alias("baseline_stddev"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        sizes_df = sizes_df if iteration else stats_df
        should_continue = has_outliers & lit(iteration < max_iterations)
        result_dfs.append(stats_df.filter(~should_continue).drop("low", "high"))
        unconverged_df = stats_df.filter(should_continue).select(
            "asset_number", "reading_count", *clipped_bounds
        )
        bounds_lookup = SkewAwareLookup(
            unconverged_df, _ASSET_KEY, weight="reading_count", sizes=sizes_df
        )
        if not bounds_lookup.count:
            break
        retained_df = bounds_lookup.join(values_df).filter(
            value.between(col("low"), col("high"))
        )
    return reduce(DataFrame.unionByName, result_dfs)
