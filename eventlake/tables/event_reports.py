"""Common reports on an events table in the catalog, for use from notebooks and clients."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.events import (
    daily_averages,
    filter_by_max_asset,
    hourly_averages,
)
from eventlake.tables.catalog import read_table

PREVIEW_ROWS = 20


def count_events(spark: SparkSession, table: str) -> int:
    """Return the current number of events in the table."""
    return read_table(spark, table).count()


def daily_report(spark: SparkSession, table: str) -> DataFrame:
    """Return the daily average value for each asset."""
    return daily_averages(read_table(spark, table))


def greatest_asset_report(spark: SparkSession, table: str) -> DataFrame:
    """Return all events for the maximum asset number."""
    return filter_by_max_asset(read_table(spark, table))


def greatest_asset_hours(spark: SparkSession, table: str) -> DataFrame:
    """Return the hourly average value for the maximum asset number, ordered by time."""
    return hourly_averages(greatest_asset_report(spark, table))


def greatest_asset_chart(spark: SparkSession, table: str) -> pd.DataFrame:
    """Collect `greatest_asset_hours` into a pandas DataFrame for plotting. It has one row per hour, not per event."""
    return greatest_asset_hours(spark, table).toPandas()


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> pd.DataFrame:
    """Return the first ``limit`` rows as a pandas DataFrame."""
    return df.limit(limit).toPandas()
