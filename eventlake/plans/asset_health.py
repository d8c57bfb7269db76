"""Jobs that detect asset faults and anomalies in ``sensor_readings``."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.models.anomalies import score_asset_days
from eventlake.operators import baselines, faults
from eventlake.plans.common import sensor_readings


def asset_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than four hours in each asset's readings."""
    return faults.detect_outages(sensor_readings(spark, data_dir))


def asset_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors from runs of five or more consecutive readings with identical values."""
    return faults.detect_stuck_runs(sensor_readings(spark, data_dir))


def asset_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor drift by fitting a linear regression to each asset's values over time."""
    return faults.fit_drift_trend(sensor_readings(spark, data_dir))


def asset_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each asset's daily means."""
    return faults.detect_level_shift(sensor_readings(spark, data_dir))


def asset_robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using each asset's median and median absolute deviation (MAD), which are robust to spikes."""
    return baselines.find_robust_outliers(sensor_readings(spark, data_dir))


def asset_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's baseline mean and standard deviation by iterative sigma clipping."""
    return baselines.compute_sigma_clipped_baselines(sensor_readings(spark, data_dir))


def asset_day_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per asset and day from its level, cycle, noise, reporting rate and invalid values."""
    return score_asset_days(sensor_readings(spark, data_dir))
