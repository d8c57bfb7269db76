"""Jobs that run a streaming query over a table to completion and return its sink table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.comparison import stacked
from eventlake.plans.common import (
    create_run_database,
    available_now_config,
    sensor_readings,
    split_by_arrival,
)
from eventlake.schemas import ALERT_SCHEMA, READING_SCHEMA
from eventlake.sources.datasets import stream_dataset
from eventlake.storage.scratch import RunFolder
from eventlake.streaming import aggregates, alarms, appends, episodes, sale_history
from eventlake.tables.pinned import SnapshotTable


def stream_route_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the readings to current, late and rejected tables without dropping any."""
    folder = RunFolder(spark, "routes")
    readings = _readings(spark, data_dir)
    appends.route_readings(
        readings, folder / "routes", available_now_config(folder)
    ).awaitTermination()
    table_names = appends.name_routes(
        spark,
        folder / "routes",
        readings.schema,
        f"{create_run_database(spark, folder)}.readings",
    )
    return stacked(
        "route", **{route: spark.table(name) for route, name in table_names.items()}
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings, regardless of how often or how late duplicates arrive."""
    folder = RunFolder(spark, "dedup")
    appends.deduplicate_readings(
        _readings(spark, data_dir), folder / "table", available_now_config(folder)
    ).awaitTermination()
    return SnapshotTable(spark, folder / "table").read().select(*READING_SCHEMA.names)


def stream_baseline_alerts(
    spark: SparkSession,
    data_dir: str,
    live_from: datetime = datetime(2023, 10, 30, tzinfo=UTC),
) -> DataFrame:
    """Alert on outliers against per-asset baselines built from readings that arrived before ``live_from``."""
    folder = RunFolder(spark, "alerts")
    history, _ = split_by_arrival(sensor_readings(spark, data_dir), live_from)
    _, live_stream = split_by_arrival(_readings(spark, data_dir), live_from)
    appends.alert_on_baselines(
        live_stream, history, folder.path, available_now_config(folder)
    ).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(folder / "alerts")


def stream_hourly_average_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each asset's hourly average, updating earlier hours when late data arrives."""
    folder = RunFolder(spark, "hourly")
    query = aggregates.keep_hourly_averages(
        _readings(spark, data_dir), folder / "table", available_now_config(folder)
    )
    query.awaitTermination()
    return aggregates.read_hourly_averages(spark, folder / "table")


def stream_closed_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all assets over one-hour sliding windows with two hours of allowed lateness, and count late rows."""
    folder = RunFolder(spark, "windows")
    query = aggregates.keep_closed_windows(
        _readings(spark, data_dir), folder / "table", available_now_config(folder)
    )
    query.awaitTermination()
    return SnapshotTable(spark, folder / "table").read()


def stream_asset_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each asset's latest reading and note. Out-of-order and future-dated rows do not overwrite them."""
    folder = RunFolder(spark, "latest")
    query = aggregates.keep_latest_state(
        _readings(spark, data_dir), folder / "table", available_now_config(folder)
    )
    query.awaitTermination()
    return SnapshotTable(spark, folder / "table").read()


def stream_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each asset's overload readings into episodes with a start time, end time and peak value."""
    folder = RunFolder(spark, "episodes")
    query = episodes.keep_overload_episodes(
        _readings(spark, data_dir), folder / "table", available_now_config(folder)
    )
    query.awaitTermination()
    return SnapshotTable(spark, folder / "table").read().drop("first_day", "last_day")


def stream_alarm_comment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each out-of-range alarm to the operator note that followed it, keeping unmatched alarms."""
    folder = RunFolder(spark, "alarms")
    alarms.match_alarms(
        _readings(spark, data_dir), folder.path, available_now_config(folder)
    ).awaitTermination()
    return alarms.read_alarms(spark, folder.path)


def stream_property_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of amended sales, with a validity period for each version."""
    folder = RunFolder(spark, "history")
    changes = stream_dataset(spark, data_dir, "property_changes")
    sale_history.keep_sale_history(
        changes, folder / "table", available_now_config(folder)
    ).awaitTermination()
    return SnapshotTable(spark, folder / "table").read().drop("bucket")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "sensor_readings")
