"""Tests for landing file I/O, the sales download reader and synthetic data generation."""

import csv
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from eventlake.functions.clock import SECONDS_PER_HOUR, period_start
from eventlake.plans.deliveries import synthetic_twin_feed
from eventlake.plans.deliveries_sql import READINGS_PER_ASSET_HOUR
from eventlake.schemas import SALE_SCHEMA
from eventlake.sources.landing_export import export_hourly_files
from eventlake.sources.sales_download import read_sales_download
from eventlake.sources.synthetic import (
    NOTE_TEXT,
    generate_readings,
    generate_load_test_readings,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_row_tuples
from tests.made_up import START_TS, at, create_dataframe, reading
from tests.settings import overridden

FEED_START = datetime(2019, 10, 1, tzinfo=UTC)


def test_export_writes_one_plain_csv_file_per_hour(spark, tmp_path):
    note = ' say "é",\nor \\ '
    rows = [
        reading("7", 0, 0.5, note),
        reading(None, SECONDS_PER_HOUR - 1, None),
        reading("8", SECONDS_PER_HOUR),
        reading("9", 24 * SECONDS_PER_HOUR),
    ]
    export_hourly_files(create_dataframe(spark, "sensor_readings", rows), str(tmp_path))
    records_per_file = []
    for path in tmp_path.glob("year=1970/month=01/day=01/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["asset", "ts", "value", "comments"]
        records_per_file.append(sorted(records))
    assert sorted(records_per_file) == [
        [["", "3599", "", ""], ["7", "0", "0.5", note]],
        [["8", "3600", "0.5", ""]],
    ]


def test_read_sales_download_keeps_wide_short_and_malformed_rows(spark, tmp_path):
    address = [
        "QX1 2AB",
        "D",
        "N",
        "F",
        " 1",
        None,
        'THE "OLD" ROW',
        None,
        "T",
        "D",
        "C",
    ]
    quoted_fields = ",".join(
        '"' + (field or "").replace('"', '""') + '"' for field in [*address, "A", "A"]
    )
    (tmp_path / "sales.csv").write_text(
        f'"{{1}}","5","2001-02-03 00:00",{quoted_fields}\n\n{{2}},£5,03/02/2001\n'
    )
    sales_df = read_sales_download(spark, str(tmp_path / "sales.csv"))
    assert sales_df.schema == SALE_SCHEMA
    assert_same_rows(
        sales_df, [("{1}", 5, datetime(2001, 2, 3), *address), ("{2}", *[None] * 13)]
    )


def test_synthetic_feed_has_one_uniformly_distributed_reading_per_second(spark):
    readings_pdf = generate_readings(spark, FEED_START, 3).toPandas()
    assert list(readings_pdf.ts) == list(
        range(1_569_888_000, 1_569_888_000 + 3 * SECONDS_PER_HOUR)
    )
    assert set(readings_pdf.asset_number) == {
        str(asset) for asset in range(15820, 15960)
    }
    assert readings_pdf.sensor_value.between(0, 1, inclusive="left").all()
    assert readings_pdf.sensor_value.quantile(
        [0.1, 0.5, 0.9]
    ).tolist() == pytest.approx([0.1, 0.5, 0.9], abs=0.02)
    with_notes_pdf = readings_pdf.dropna()
    assert list(with_notes_pdf.ts % SECONDS_PER_HOUR) == 3 * list(
        range(0, SECONDS_PER_HOUR, 13)
    )
    assert all(
        row.description.endswith(f"asset: {row.asset_number}")
        for row in with_notes_pdf.itertuples()
    )


def test_synthetic_feed_depends_on_seed_but_not_on_parallelism(spark):
    with overridden(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        three_partition_rows = to_row_tuples(generate_readings(spark, FEED_START, 1))
    assert (
        to_row_tuples(generate_readings(spark, FEED_START, 1)) == three_partition_rows
    )
    assert (
        to_row_tuples(generate_readings(spark, FEED_START, 1, seed=1))
        != three_partition_rows
    )


def test_load_test_feed_matches_source_counts_per_asset_and_hour(spark, awkward_dir):
    hour = period_start(col("ts"), SECONDS_PER_HOUR).alias("event_hour")
    hourly_counts_df = (
        synthetic_twin_feed(spark, awkward_dir).groupBy("asset_number", hour).count()
    )
    assert_matches_sql(hourly_counts_df, awkward_dir, READINGS_PER_ASSET_HOUR)


def test_load_test_feed_splits_skewed_hour_across_partitions_and_leaks_no_source_values(
    spark,
):
    def generate_from_reading(*reading_args):
        return generate_load_test_readings(
            create_dataframe(spark, "sensor_readings", [reading("7", *reading_args)]),
            volume=65_000,
        )

    readings_pdf = (
        generate_from_reading(START_TS, 5.0, "real note")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert readings_pdf.task.nunique() > 1
    assert set(readings_pdf.ts) == set(range(START_TS, START_TS + SECONDS_PER_HOUR))
    assert (
        readings_pdf.sensor_value.nunique() == 65_000
        and readings_pdf.sensor_value.between(0, 1, inclusive="left").all()
    )
    assert readings_pdf.description.value_counts().to_dict() == {f"{NOTE_TEXT}7": 5_000}
    assert set(generate_from_reading(START_TS + 9, 0.1).toPandas().sensor_value) == set(
        readings_pdf.sensor_value
    )
