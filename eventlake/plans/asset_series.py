"""Jobs that summarise and smooth each asset's time series in ``sensor_readings``."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import series, summaries
from eventlake.plans.common import sensor_readings


def daily_average_local_time(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Compute daily averages in a site's local time zone, where DST can make a day 23 or 25 hours long."""
    return summaries.local_daily_averages(sensor_readings(spark, data_dir), zone)


def asset_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard rollup table with aggregates per asset and hour, per asset and day, per asset and overall."""
    return summaries.time_rollup(sensor_readings(spark, data_dir))


def asset_chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each asset's series to four points per six hours, preserving spikes for charting."""
    return summaries.downsample_m4(sensor_readings(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten assets by absolute day-over-day change in average value."""
    return summaries.top_movers(sensor_readings(spark, data_dir))


def asset_fleet_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset's hourly means with those of the rest of the fleet."""
    return summaries.fleet_correlation(sensor_readings(spark, data_dir))


def asset_hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's series to hourly intervals for charts and models, interpolating gaps of up to a day."""
    return series.fill_hourly_gaps(sensor_readings(spark, data_dir))


def asset_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum over the trailing hour for each asset and timestamp."""
    return series.rolling_average(sensor_readings(spark, data_dir))


def asset_time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average per asset, so that bursts of readings do not dominate."""
    return series.time_weighted_average(sensor_readings(spark, data_dir))


def asset_smoothed_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each asset's irregular series, with a half-life of one hour."""
    return series.exponential_moving_average(sensor_readings(spark, data_dir))


def comment_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readings in the hour before and after each note to assess the effect of the operator's action."""
    return series.summarise_around_notes(sensor_readings(spark, data_dir))
