"""Batch jobs that load and maintain sensor event tables. Rerunning a job never duplicates rows."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from eventlake.functions.clock import epoch_to_utc_date
from eventlake.operators.delete_requests import DeleteRequestQueue
from eventlake.operators.events import get_latest_readings, filter_valid_readings
from eventlake.schemas import FOLDER_DATE_COLUMNS, READING_SCHEMA
from eventlake.sources.landing import read_landing
from eventlake.tables import catalog
from eventlake.tables.changes import merge, overwrite_table, rewrite_files
from eventlake.tables.pinned import DataFile, SnapshotTable

DEFAULT_ROWS_PER_FILE = 10_000_000

_DAILY_TOTALS_SCHEMA = (
    "asset_number string, event_day date, reading_count bigint, value_sum double, "
    "previous_avg double, changed_by string"
)


def load_landing(
    spark: SparkSession, landing_path: str, location: str
) -> SnapshotTable:
    """Load an entire landing zone into a table partitioned by directory date, keeping each row's source file."""
    readings = read_landing(spark, landing_path)
    table = SnapshotTable.create(spark, location, readings.schema, FOLDER_DATE_COLUMNS)
    overwrite_table(table, readings)
    return table


def backfill_day(table: SnapshotTable, landing_path: str, day: date) -> None:
    """Overwrite one date partition from its landing directory. No other partition is read or written."""
    partition = (str(day.year), str(day.month), str(day.day))
    new_files = table.write(read_landing(table.spark, landing_path, day))
    table.commit(
        add=new_files,
        remove=[file for file in table.files if file.partition == partition],
    )


def compact_events(
    events: DataFrame,
    name: str,
    root: str,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> str:
    """Publish events as table ``name`` in compacted, sorted files partitioned by date key. Return its location."""
    if max_rows_per_file < 1:
        raise ValueError("max_rows_per_file must be at least 1")
    sorted_df = events.hint("rebalance", "date_key").sortWithinPartitions(
        "date_key", "asset_number", "event_ts"
    )
    return catalog.publish_table(sorted_df, name, root, "date_key", max_rows_per_file)


def archive_before(
    source: SnapshotTable, archive_location: str, cutoff_ts: int
) -> SnapshotTable:
    """Move readings with ``ts`` before the cutoff from ``source`` to its archive, and return the archive table.

    A commit cannot span two tables, so the archive files are written first and recorded in the source table's
    delete commit. That is the commit point: a run that fails before it changes nothing, and a run that fails
    after it is completed by the next run.
    """
    archive = SnapshotTable.create(
        source.spark, archive_location, source.schema, source.partition_by
    )
    _commit_pending_archive(source, archive)
    is_expired = col("ts") < cutoff_ts
    if affected_files := source.files_holding(source.scan().filter(is_expired)):
        staged_files = archive.write(source.read(affected_files).filter(is_expired))
        marks = {
            f"move to {archive.location}": {
                "version": source.version,
                "files": list(map(asdict, staged_files)),
            }
        }
        rewrite_files(
            source,
            affected_files,
            lambda df: df.filter(~is_expired.eqNullSafe(True)),
            marks,
        )
        _commit_pending_archive(source, archive)
    return archive


def apply_delete_requests(table: SnapshotTable, requests: DataFrame) -> DataFrame:
    """Apply a queue of delete requests in one rewrite, and report row counts as if they had run sequentially."""
    initial_row_count = table.row_count
    queue = DeleteRequestQueue(table.read(), requests)
    is_retained = col("_request").isNull()
    affected_files = table.files_holding(
        queue.assign(table.scan(), "_request").filter(~is_retained)
    )
    rewrite_files(
        table,
        affected_files,
        lambda df: queue.assign(df, "_request").filter(is_retained),
    )
    remaining_rows = initial_row_count - col("removed_before") - col("removed_rows")
    return queue.report().select(
        "request_id", "removed_rows", remaining_rows.alias("remaining_rows")
    )


def upsert_readings(readings: DataFrame, location: str) -> SnapshotTable:
    """Upsert readings into the table at ``location``, keeping the latest row per asset and timestamp."""
    keys = ["asset_number", "ts"]
    changes = _with_event_day(
        readings.dropna(subset=keys).select(*READING_SCHEMA.names, "landed_at")
    )

    def keep_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return _with_event_day(get_latest_readings(existing_df.unionByName(new_df)))

    table = SnapshotTable.create(
        readings.sparkSession, location, changes.schema, ["event_day"]
    )
    merge(table, changes, keys, keep_latest)
    return table


def merge_daily_averages(
    readings: DataFrame, location: str, increment_id: str
) -> SnapshotTable:
    """Merge new readings into the daily aggregates at ``location``, unless ``increment_id`` was already merged.

    The table stores sums and counts, so late readings can update a day without rescanning its earlier events.
    """
    keys = ["asset_number", "event_day"]
    totals = _with_event_day(filter_valid_readings(readings)).groupBy(*keys)
    totals = totals.agg(
        count("*").alias("reading_count"), F.sum("sensor_value").alias("value_sum")
    )

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        previous_totals = existing_df.select(
            *new_df.columns,
            (col("value_sum") / col("reading_count")).alias("previous_avg"),
        )
        return (
            previous_totals.unionByName(new_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.sum("reading_count").alias("reading_count"),
                F.sum("value_sum").alias("value_sum"),
                F.max("previous_avg").alias("previous_avg"),
                lit(increment_id).alias("changed_by"),
            )
        )

    table = SnapshotTable.create(
        readings.sparkSession,
        location,
        StructType.fromDDL(_DAILY_TOTALS_SCHEMA),
        ["event_day"],
    )
    merged_increments = table.marks.get("increments", [])
    if increment_id not in merged_increments:
        merge(
            table,
            totals,
            keys,
            merge_totals,
            marks={"increments": [*merged_increments, increment_id]},
        )
    return table


def read_daily_averages(table: SnapshotTable) -> DataFrame:
    """Return each daily average with the action taken by the latest merge and the average before that merge."""
    average = col("value_sum") / col("reading_count")
    is_unchanged = col("changed_by") != table.marks["increments"][-1]
    merge_action = (
        when(is_unchanged, "kept")
        .when(col("previous_avg").isNull(), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        "asset_number",
        "event_day",
        "reading_count",
        average.alias("avg_value"),
        when(is_unchanged, average)
        .otherwise(col("previous_avg"))
        .alias("previous_avg"),
        merge_action.alias("merge_action"),
    )


def _with_event_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_day", epoch_to_utc_date(col("ts")))


def _commit_pending_archive(source: SnapshotTable, archive: SnapshotTable) -> None:
    last_move = source.marks.get(f"move to {archive.location}")
    version_key = f"move from {source.location}"
    if last_move and archive.marks.get(version_key) != last_move["version"]:
        archive.commit(
            add=[DataFile.from_record(file) for file in last_move["files"]],
            marks={version_key: last_move["version"]},
        )
