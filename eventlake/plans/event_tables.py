"""Jobs that build, query and maintain event tables from ``sensor_readings``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from eventlake.operators.comparison import stacked
from eventlake.operators.events import (
    clean_events,
    daily_averages,
    filter_by_max_asset,
    filter_by_asset_number,
    hourly_averages,
)
from eventlake.operators.quality import (
    diagnose_timestamps,
    profile_readings,
    find_spelling_variants,
)
from eventlake.plans.common import (
    BUSIEST_ASSET,
    INCREMENTAL_LOAD_CUTOFF,
    create_run_database,
    sensor_readings,
    split_by_arrival,
)
from eventlake.schemas import EVENT_SCHEMA, READING_SCHEMA
from eventlake.storage.scratch import RunFolder
from eventlake.tables import catalog, event_upkeep
from eventlake.tables.changes import append
from eventlake.tables.pinned import SnapshotTable
from eventlake.tables.quarantine import write_with_quarantine


def clean_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load cleaned readings into a new events table and read it back from the catalog."""
    run_folder = RunFolder(spark, "clean")
    table_name = f"{create_run_database(spark, run_folder)}.events"
    catalog.create_table(spark, table_name, EVENT_SCHEMA, run_folder / "events")
    catalog.append_rows(clean_events(sensor_readings(spark, data_dir)), table_name)
    return catalog.read_table(spark, table_name)


def daily_asset_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every asset's mean value per UTC day, ordered by day, then asset."""
    return daily_averages(clean_events(sensor_readings(spark, data_dir)))


def greatest_asset_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for the asset with the lexicographically largest asset number."""
    return filter_by_max_asset(clean_events(sensor_readings(spark, data_dir)))


def greatest_asset_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages for the lexicographically largest asset number, sorted for a line chart."""
    return hourly_averages(greatest_asset_events(spark, data_dir))


def asset_lookup(
    spark: SparkSession, data_dir: str, number: int = int(BUSIEST_ASSET)
) -> DataFrame:
    """Return readings whose asset number numerically equals ``number``, flagging exact string matches."""
    matched_df = filter_by_asset_number(sensor_readings(spark, data_dir), number)
    return matched_df.select(
        *READING_SCHEMA.names, (col("asset_number") == str(number)).alias("text_match")
    )


def asset_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that are split in reports because their asset number is formatted inconsistently."""
    return find_spelling_variants(sensor_readings(spark, data_dir))


def event_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings' row count, assets, timestamp range and null counts as a post-load check."""
    return profile_readings(sensor_readings(spark, data_dir))


def event_timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings with valid or repairable timestamps, quarantine the rest, and return all timestamp errors."""
    diagnosed_df = diagnose_timestamps(sensor_readings(spark, data_dir))
    invalid_ts = when(isnotnull("fault"), col("ts"))
    repaired_df = diagnosed_df.withColumns(
        {"ts": coalesce("repaired_ts", "ts"), "sent_ts": invalid_ts}
    )
    is_valid = isnull("fault") | isnotnull("repaired_ts")
    valid_df, quarantine_df = write_with_quarantine(
        repaired_df, is_valid, RunFolder(spark, "clock_check") / "readings"
    )
    return (
        valid_df.filter(isnotnull("fault"))
        .unionByName(quarantine_df)
        .select(
            "asset_number",
            col("sent_ts").alias("ts"),
            "sensor_value",
            "landed_at",
            "fault",
            "repaired_ts",
        )
    )


def event_table_compaction(
    spark: SparkSession,
    data_dir: str,
    max_rows_per_file: int = event_upkeep.DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Compact cleaned events into a table partitioned by event date and return per-partition statistics."""
    run_folder = RunFolder(spark, "curated")
    table_name = f"{create_run_database(spark, run_folder)}.events"
    events_df = clean_events(sensor_readings(spark, data_dir))
    event_upkeep.compact_events(
        events_df, table_name, run_folder / "events", max_rows_per_file
    )
    folder_date = struct("ingest_year", "ingest_month", "ingest_day").alias(
        "folder_date"
    )
    # Pre-aggregate so the three distinct counts do not expand every event into three rows.
    partial_agg_df = (
        catalog.read_table(spark, table_name)
        .groupBy(
            "date_key",
            "asset_number",
            folder_date,
            col("_metadata.file_path").alias("file"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("event_ts").alias("min_ts"),
            F.max("event_ts").alias("max_ts"),
        )
    )
    return partial_agg_df.groupBy("date_key").agg(
        F.sum("rows").alias("row_count"),
        countDistinct("asset_number").alias("asset_count"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        countDistinct("folder_date").alias("folder_dates"),
        countDistinct("file").alias("file_count"),
    )


def event_retention_archive(
    spark: SparkSession,
    data_dir: str,
    keep_from: datetime = datetime(2023, 10, 23, tzinfo=UTC),
) -> DataFrame:
    """Archive readings older than ``keep_from`` (twice, to exercise idempotency) and report row counts per asset."""
    run_folder = RunFolder(spark, "retention")
    readings_df = sensor_readings(spark, data_dir)
    live_table = SnapshotTable.create(spark, run_folder / "live", readings_df.schema)
    append(live_table, readings_df)
    cutoff_ts = int(keep_from.timestamp())
    event_upkeep.archive_before(live_table, run_folder / "archive", cutoff_ts)
    archive_table = event_upkeep.archive_before(
        live_table, run_folder / "archive", cutoff_ts
    )
    is_live = col("table") == "live"
    return (
        stacked("table", live=live_table.read(), archive=archive_table.read())
        .groupBy("asset_number")
        .agg(
            count_if(is_live).alias("live_rows"),
            count_if(~is_live).alias("archived_rows"),
            F.min(when(is_live, col("ts"))).alias("oldest_live_ts"),
            F.max(when(~is_live, col("ts"))).alias("newest_archived_ts"),
        )
    )


def event_upsert_latest(
    spark: SparkSession, data_dir: str, cut: datetime = INCREMENTAL_LOAD_CUTOFF
) -> DataFrame:
    """Load the latest row per asset and timestamp, then upsert the readings that landed at or after ``cut``."""
    table_path = RunFolder(spark, "current").path
    initial_df, incremental_df = split_by_arrival(sensor_readings(spark, data_dir), cut)
    event_upkeep.upsert_readings(initial_df, table_path)
    return (
        event_upkeep.upsert_readings(incremental_df, table_path)
        .read()
        .drop("event_day")
    )


def daily_average_incremental_merge(
    spark: SparkSession, data_dir: str, cut: datetime = INCREMENTAL_LOAD_CUTOFF
) -> DataFrame:
    """Build the daily averages table, merge readings that landed at or after ``cut``, and report the changes."""
    table_path = RunFolder(spark, "daily").path
    initial_df, incremental_df = split_by_arrival(sensor_readings(spark, data_dir), cut)
    event_upkeep.merge_daily_averages(
        initial_df, table_path, f"before {cut.isoformat()}"
    )
    table = event_upkeep.merge_daily_averages(
        incremental_df, table_path, f"from {cut.isoformat()}"
    )
    return event_upkeep.read_daily_averages(table)
