"""Fleet statistics, clustering and forecasting jobs on ``sensor_readings``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.models import daily_cycles, forecast
from eventlake.operators import fleet
from eventlake.plans.common import sensor_readings


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active assets per day and over a trailing seven-day window."""
    return fleet.estimate_active_assets(sensor_readings(spark, data_dir))


def approx_heavy_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: assets that account for at least 5% of a landing day's rows."""
    return fleet.find_heavy_hitters(sensor_readings(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's operating range as four quantiles of its values."""
    return fleet.estimate_value_quantiles(sensor_readings(spark, data_dir))


def approx_similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five nearest neighbours by daily profile similarity."""
    return daily_cycles.find_similar_assets(sensor_readings(spark, data_dir))


def asset_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five operating patterns by the shape of their daily profile."""
    return daily_cycles.cluster_profiles(sensor_readings(spark, data_dir))


def asset_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of assets linked by mentions in operator notes."""
    return fleet.group_linked_assets(sensor_readings(spark, data_dir))


def asset_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 11, 4, tzinfo=UTC),
) -> DataFrame:
    """Backtest a two-day forecast of each asset's hourly average from ``start``, returning forecasts and actuals."""
    return forecast.backtest(sensor_readings(spark, data_dir), start)
