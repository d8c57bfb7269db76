"""Tests that streaming output matches the batch result regardless of micro-batching, restarts and failures."""

import shutil
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from eventlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventlake.plans import streams_sql
from eventlake.plans.common import sensor_readings
from eventlake.schemas import DATASET_SCHEMAS
from eventlake.streaming import aggregates, alarms, episodes, sale_history
from eventlake.streaming.runner import StreamConfig
from eventlake.tables.pinned import SnapshotTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.failures import failing_commit, delete_last_checkpoint_commit
from tests.made_up import START_TS, at, create_dataframe, reading, sale


def read_table(spark, location):
    table = SnapshotTable(spark, location)
    return table.read().drop(*table.partition_by)


class StreamHarness:
    """Runs a streaming query over an input directory, restarting it for each batch of input."""

    def __init__(self, spark, base_dir, start, table="sensor_readings"):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.table = table
        self.output = str(base_dir / "output")
        (base_dir / "inbox").mkdir()

    def run(self, progress="progress"):
        stream_df = self.spark.readStream.schema(DATASET_SCHEMAS[self.table]).parquet(
            str(self.folder / "inbox")
        )
        config = StreamConfig(name="feed", progress=str(self.folder / progress))
        self.start(stream_df, self.output, config).awaitTermination()

    def deliver(self, *rows):
        create_dataframe(self.spark, self.table, rows).write.mode("append").parquet(
            str(self.folder / "inbox")
        )
        self.run()

    def failing_tasks(self):
        """Return a context manager that makes micro-batch tasks fail."""
        original_start = self.start
        failing_predicate = raise_error("storage went away").isNull()
        return patch.object(
            self,
            "start",
            lambda stream_df, *args: original_start(
                stream_df.filter(failing_predicate), *args
            ),
        )

    def deliver_with_failures(self, data_dir, failure_context):
        """Process three input files, replaying the first micro-batch and injecting one failure in the second run."""
        first_file, second_file, third_file = sorted(
            (Path(data_dir) / f"{self.table}.parquet").iterdir()
        )
        shutil.copy(first_file, self.folder / "inbox")
        self.run()
        delete_last_checkpoint_commit(self.folder / "progress")
        shutil.copy(second_file, self.folder / "inbox")
        with failure_context, pytest.raises(
            StreamingQueryException, match="storage went away"
        ):
            self.run()
        shutil.copy(third_file, self.folder / "inbox")
        self.run()


def test_sale_history_recovers_from_restarts_and_failures(spark, awkward_dir, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, sale_history.keep_sale_history, "property_changes"
    )
    harness.deliver_with_failures(awkward_dir, failing_commit(1))
    assert_matches_sql(
        read_table(spark, harness.output),
        awkward_dir,
        streams_sql.STREAM_PROPERTY_CHANGE_HISTORY,
    )


def count_stored_rows_scanned(harness, *batch_rows):
    """Process a batch and return the row count of the table files it scans, which include all files it rewrites."""
    scanned_files = set()
    original_scan = SnapshotTable.scan

    def scan_spy(table, files=None):
        files = list(table.files if files is None else files)
        scanned_files.update(files)
        return original_scan(table, files)

    with patch.object(SnapshotTable, "scan", scan_spy):
        harness.deliver(*batch_rows)
    return sum(file.row_count for file in scanned_files)


def test_sale_history_update_scans_only_affected_bucket(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        partial(sale_history.keep_sale_history, buckets=20),
        "property_changes",
    )
    harness.deliver(
        *((i, at(START_TS), "A", *sale(str(i), 1, None)) for i in range(400))
    )
    harness.start = sale_history.keep_sale_history
    assert (
        0
        < count_stored_rows_scanned(
            harness, (400, at(START_TS + 1), "C", *sale("7", 2, None))
        )
        <= 40
    )
    assert_same_rows(
        read_table(spark, harness.output).filter("id = '7'").select("version_no"),
        [(1,), (2,)],
    )


def test_late_reading_updates_multi_day_episode(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, episodes.keep_overload_episodes)
    harness.deliver(
        *(reading("7", ts, 0.91) for ts in range(0, 5 * SECONDS_PER_DAY + 1, 1_800))
    )
    harness.deliver(reading("7", 2 * SECONDS_PER_DAY + 9 * SECONDS_PER_HOUR, 0.99))
    assert_same_rows(
        read_table(spark, harness.output), [("7", 0, 5 * SECONDS_PER_DAY, 242, 0.99)]
    )


def test_late_reading_merges_two_episodes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, episodes.keep_overload_episodes)
    harness.deliver(
        reading("7", 0, 0.91), reading("7", 3_600, 0.92), reading("7", 5_401, 0.93)
    )
    assert read_table(spark, harness.output).count() == 3
    harness.deliver(reading("7", 1_800, 0.99))
    assert_same_rows(
        read_table(spark, harness.output),
        [("7", 0, 3_600, 3, 0.99), ("7", 5_401, 5_401, 1, 0.93)],
    )


def test_alarms_join_notes_across_midnight_in_either_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, alarms.match_alarms)
    harness.deliver(
        reading("7", START_TS - 1, 2.0),
        reading("8", START_TS + 3_599, note="just in time"),
    )
    harness.deliver(
        reading("8", START_TS - 1, -1.0),
        reading("8", START_TS - 2, 1.0),
        reading("7", START_TS + 9, note="later"),
    )
    harness.deliver(
        reading("7", START_TS, note="sooner"),
        reading("7", START_TS - 1, note="same second"),
    )
    expected = [
        ("7", START_TS - 1, START_TS, "sooner"),
        ("8", START_TS - 1, START_TS + 3_599, "just in time"),
    ]
    assert_same_rows(
        alarms.read_alarms(spark, harness.output),
        [*expected, ("8", START_TS - 2, None, None)],
    )


def test_populated_table_rejects_stream_with_missing_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, aggregates.keep_hourly_averages)
    harness.deliver(reading("7", START_TS))
    with pytest.raises(ValueError, match="Restore the one that was lost"):
        harness.run(progress="new")
