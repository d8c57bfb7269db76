"""Shared job helpers for loading the default input and managing run-scoped storage."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.sources.datasets import read_dataset
from eventlake.storage.scratch import RunFolder, register_cleanup
from eventlake.streaming.runner import StreamConfig
from eventlake.tables import catalog

# Defaults for incremental load jobs and for jobs that filter on a single asset.
INCREMENTAL_LOAD_CUTOFF = datetime(2023, 11, 1, tzinfo=UTC)
BUSIEST_ASSET = "40117"


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sensor_readings`` dataset from ``data_dir``."""
    return read_dataset(spark, data_dir, "sensor_readings")


def split_by_arrival(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that landed before ``cutoff`` and those that landed at or after it."""
    return df.filter(col("landed_at") < cutoff), df.filter(col("landed_at") >= cutoff)


def create_run_database(spark: SparkSession, run_folder: RunFolder) -> str:
    """Create a run-scoped database to avoid table name collisions between runs, and return its name."""
    catalog.create_database(spark, run_folder.name, run_folder / "database")
    register_cleanup(
        lambda: spark.sql(
            "DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE",
            {"name": run_folder.name},
        )
    )
    return run_folder.name


def save_run_table(
    df: DataFrame, run_folder: RunFolder, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Save a DataFrame as a table in the run's database and return its qualified name."""
    qualified_name = f"{create_run_database(df.sparkSession, run_folder)}.{name}"
    catalog.save_table(df, qualified_name, run_folder / name, partition_by)
    return qualified_name


def available_now_config(run_folder: RunFolder) -> StreamConfig:
    """Return a stream config that processes all available input and stops, checkpointing to the run folder."""
    return StreamConfig(name=run_folder.name, progress=run_folder / "progress")
