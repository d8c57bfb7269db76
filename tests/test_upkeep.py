"""Tests that table maintenance jobs are idempotent and safe to retry after a failure."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, trim

from eventlake.functions.clock import SECONDS_PER_DAY
from eventlake.operators.deliveries import audit_files, validate_lines
from eventlake.operators.events import clean_events
from eventlake.operators.sales_cleaning import validate_download
from eventlake.plans.event_tables import event_table_compaction
from eventlake.plans.event_tables_sql import EVENTS_PER_DATE_KEY
from eventlake.schemas import DATASET_SCHEMAS, SALE_SCHEMA
from eventlake.sources.datasets import read_dataset
from eventlake.tables import event_upkeep, sales_upkeep
from eventlake.tables.changes import append, pack_small_files
from eventlake.tables.pinned import SnapshotTable
from eventlake.tables.quarantine import quarantine_lines
from tests.comparing import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.failures import failing_commit
from tests.made_up import (
    START_TS,
    at,
    create_dataframe,
    write_landing_file,
    reading,
    sale,
)


def create_table(spark, location, dataset_name, rows):
    table = SnapshotTable.create(spark, str(location), DATASET_SCHEMAS[dataset_name])
    append(table, create_dataframe(spark, dataset_name, rows))
    return table


def test_backfill_overwrites_only_target_day_partition(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "a.csv", "header\n1,1,1\n", day=5)
    write_landing_file(landing_dir, "b.csv", "header\n2,2,2\n", day=6)
    table = event_upkeep.load_landing(spark, str(landing_dir), str(tmp_path / "table"))
    other_day_files = {
        file for file in table.files if file.partition == ("2023", "10", "6")
    }
    write_landing_file(landing_dir, "c.csv", "header\n3,3,3\n", day=5)
    write_landing_file(landing_dir, "d.csv", "header\n4,4,4\n", day=6)
    for _ in range(2):
        event_upkeep.backfill_day(table, str(landing_dir), date(2023, 10, 5))
        assert_same_rows(table.read().select("ts"), [(1,), (2,), (3,)])
    assert other_day_files and other_day_files <= set(table.files)


def test_compaction_respects_max_rows_per_file_and_replaces_previous_output(
    spark, tmp_path, database
):
    rows = [reading("7", START_TS + second) for second in range(10)] + [
        reading("7", None, landed=START_TS)
    ]
    events_df = clean_events(
        create_dataframe(spark, "sensor_readings", rows).repartition(5)
    )
    for _ in range(2):
        location = event_upkeep.compact_events(
            events_df, f"{database}.events", str(tmp_path), max_rows_per_file=4
        )
    for published_df in spark.newSession().table(
        f"{database}.events"
    ), spark.read.parquet(location):
        assert_same_rows(published_df.select(*events_df.columns), events_df)
    timestamps_by_file = {
        path: pq.ParquetFile(path).read()["event_ts"].to_pylist()
        for path in Path(location).rglob("*.parquet")
    }
    assert all(
        timestamps == sorted(timestamps) for timestamps in timestamps_by_file.values()
    )
    file_row_counts = sorted(
        (str(path.parent.relative_to(location)), len(timestamps))
        for path, timestamps in timestamps_by_file.items()
    )
    assert file_row_counts == [
        *(("date_key=20231020", row_count) for row_count in (2, 4, 4)),
        ("date_key=__HIVE_DEFAULT_PARTITION__", 1),
    ]


def test_pack_small_files_compacts_only_partitions_over_threshold_and_preserves_marks(
    spark, tmp_path
):
    df = spark.range(0, 8, 1, 8).withColumn("part", (col("id") < 6).cast("int"))
    table = SnapshotTable.create(spark, str(tmp_path), df.schema, ["part"])
    table.commit(add=table.write(df), marks={"batch": 7})
    pack_small_files(table, max_small_files=2)
    assert_same_rows(table.read(), df)
    assert_same_rows(
        table.inventory().select("part", "row_count"), [(1, 6), (0, 1), (0, 1)]
    )
    assert SnapshotTable(spark, str(tmp_path)).marks == {"batch": 7}


def test_compaction_reports_every_date(spark, awkward_dir):
    report_df = event_table_compaction(spark, awkward_dir)
    assert_matches_sql(report_df.drop("file_count"), awkward_dir, EVENTS_PER_DATE_KEY)
    assert {row.file_count for row in report_df.collect()} == {1}


@pytest.mark.parametrize("failed_commit", [1, 2])
def test_archive_retry_after_failed_commit_moves_rows_exactly_once(
    spark, tmp_path, failed_commit
):
    def make_readings(*timestamps):
        return [reading("7", ts, landed=0) for ts in timestamps]

    live_table = create_table(
        spark, tmp_path / "live", "sensor_readings", make_readings(1, 1, 9, 10, None)
    )
    with failing_commit(failed_commit), pytest.raises(ConnectionError):
        event_upkeep.archive_before(live_table, str(tmp_path / "archive"), 10)
    live_table = create_table(
        spark, tmp_path / "live", "sensor_readings", make_readings(2, 11)
    )
    for _ in range(2):
        archive_table = event_upkeep.archive_before(
            live_table, str(tmp_path / "archive"), 10
        )
        assert_same_rows(
            live_table.read(),
            create_dataframe(spark, "sensor_readings", make_readings(10, 11, None)),
        )
        assert_same_rows(
            archive_table.read(),
            create_dataframe(spark, "sensor_readings", make_readings(1, 1, 2, 9)),
        )


def test_out_of_order_upsert_keeps_latest_record_and_skips_other_partitions(
    spark, tmp_path
):
    def upsert(*rows):
        return event_upkeep.upsert_readings(
            create_dataframe(spark, "sensor_readings", rows), str(tmp_path)
        )

    original = reading("7", START_TS, 0.9)
    correction = reading("7", START_TS, None, landed=START_TS + SECONDS_PER_DAY)
    initial_files = upsert(
        correction, reading("8", START_TS), reading("7", START_TS + SECONDS_PER_DAY)
    ).files
    for _ in range(2):
        table = upsert(original)
    current_df = table.read().select("asset_number", "ts", "sensor_value")
    assert_same_rows(
        current_df,
        [
            ("7", START_TS, None),
            ("8", START_TS, 0.5),
            ("7", START_TS + SECONDS_PER_DAY, 0.5),
        ],
    )
    assert [file.partition for file in set(initial_files) & set(table.files)] == [
        ("2023-10-21",)
    ]


def test_merge_daily_averages_applies_each_increment_once(spark, tmp_path):
    increments = {
        "first": [reading("7", START_TS, 0.2), reading("8", START_TS)],
        "late": [reading("7", START_TS, 0.4)],
    }
    for increment_id in ("first", "late", "late", "first"):
        readings_df = create_dataframe(
            spark, "sensor_readings", increments[increment_id]
        )
        table = event_upkeep.merge_daily_averages(
            readings_df, str(tmp_path), increment_id
        )
    averages_df = event_upkeep.read_daily_averages(table).drop("event_day")
    assert_same_rows(
        averages_df, [("7", 2, 0.3, 0.2, "updated"), ("8", 1, 0.5, 0.5, "kept")]
    )


def test_delete_requests_leave_exactly_the_unmatched_rows(
    spark, awkward_dir, tmp_path, either_size
):
    readings_df = read_dataset(spark, awkward_dir, "sensor_readings")
    requests_df = read_dataset(spark, awkward_dir, "sandbox_deletes")
    table = SnapshotTable.create(spark, str(tmp_path), readings_df.schema)
    append(table, readings_df)
    report_df = event_upkeep.apply_delete_requests(table, requests_df)

    expected_rows = to_row_tuples(readings_df)
    for _, _, asset, start, end in to_row_tuples(
        requests_df.dropna(subset="asset_number")
    ):
        expected_rows = [
            row
            for row in expected_rows
            if not (row[0] == asset and is_in_range(start, end, row[1]))
        ]
    assert_same_rows(table.read(), expected_rows)
    assert max(to_row_tuples(report_df))[2] == len(expected_rows)


def is_in_range(start, end, ts):
    if ts is None:
        return start is None and end is None
    return (start is None or start <= ts) and (end is None or ts < end)


def test_publish_by_year_replaces_table_atomically(spark, tmp_path, database):
    rows = [
        sale("a", 5, "2020-12-31"),
        sale("a", 4, "2021-01-01", street="WINNER"),
        sale("b", 3, "2019-06-01"),
    ]
    table_name = f"{database}.sales"
    sales_df = create_dataframe(spark, "property_sales", rows)
    sales_upkeep.publish_by_year(
        create_dataframe(spark, "property_sales", rows[:1]), table_name, str(tmp_path)
    )
    with pytest.raises(Exception, match="unreadable"):
        sales_upkeep.publish_by_year(
            sales_df.filter(raise_error("unreadable").isNull()),
            table_name,
            str(tmp_path),
        )
    assert_same_rows(spark.table(table_name).select("sale_year"), [(2020,)])
    location = sales_upkeep.publish_by_year(sales_df, table_name, str(tmp_path))
    assert_same_rows(
        spark.table(table_name).select(*SALE_SCHEMA.names),
        create_dataframe(spark, "property_sales", rows[1:]),
    )
    assert sorted(
        partition_dir.name for partition_dir in Path(location).glob("*=*")
    ) == ["sale_year=2019", "sale_year=2021"]


def test_apply_changes_is_atomic_and_idempotent(spark, tmp_path):
    initial_rows = [
        sale("a", 1, None),
        sale("a", 2, None),
        sale("b", 3, None),
        sale(None, 4, None),
    ]
    table = create_table(spark, tmp_path, "property_sales", initial_rows)
    changes = [
        ("C", "a", 5),
        ("D", "b", 3),
        ("A", "c", 6),
        ("X", "c", 7),
        ("D", None, 4),
    ]
    change_rows = [
        (seq_no, at(0), status, *sale(sale_id, price, None))
        for seq_no, (status, sale_id, price) in enumerate(changes)
    ]
    changes_df = create_dataframe(spark, "property_changes", change_rows)
    with failing_commit(1), pytest.raises(ConnectionError):
        sales_upkeep.apply_changes(table, changes_df)
    assert_same_rows(SnapshotTable(spark, str(tmp_path)).read(), initial_rows)
    for _ in range(2):
        sales_upkeep.apply_changes(table, changes_df)
        assert_same_rows(
            table.read().select("id", "price_paid"), [("a", 5), ("c", 6), (None, 4)]
        )


def test_valid_and_quarantined_landing_lines_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    files_df = read_dataset(spark, awkward_dir, "landing_files")
    valid_df, quarantined_df = quarantine_lines(
        validate_lines(files_df), str(tmp_path / "lines")
    )
    assert (
        valid_df.count() + quarantined_df.count()
        == audit_files(files_df).agg(F.sum("data_lines")).first()[0]
    )
    assert valid_df.drop("description").dropna().count() == valid_df.count() > 0


def test_valid_and_quarantined_download_lines_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    lines_df = read_dataset(spark, awkward_dir, "property_csv_lines")
    valid_df, quarantined_df = quarantine_lines(
        validate_download(lines_df), str(tmp_path / "lines")
    )
    assert (
        valid_df.count() + quarantined_df.count()
        == lines_df.filter(trim("csv_line") != "").count()
    )
    assert valid_df.drop("line_no").schema == SALE_SCHEMA
    assert valid_df.select("id").distinct().count() == valid_df.count() > 0
