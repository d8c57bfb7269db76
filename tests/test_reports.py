"""Tests for the standard reports: results on small inputs, sort order and physical plans."""

import math
import re
from datetime import date

import pytest

from eventlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventlake.operators import events
from eventlake.operators.deliveries import audit_files
from eventlake.plans import asset_health, asset_series, event_tables, sales_market
from eventlake.plans.common import sensor_readings
from eventlake.schemas import EVENT_SCHEMA
from eventlake.sources.datasets import read_dataset
from eventlake.tables import catalog, event_reports
from tests.comparing import get_physical_plan, to_row_tuples
from tests.made_up import START_TS, create_dataframe, reading


@pytest.fixture
def store(spark, database, tmp_path):
    def create_events_table(rows):
        catalog.create_table(spark, f"{database}.events", EVENT_SCHEMA, str(tmp_path))
        catalog.append_rows(
            events.clean_events(create_dataframe(spark, "sensor_readings", rows)),
            f"{database}.events",
        )
        return f"{database}.events"

    return create_events_table


def test_daily_averages_skip_nulls_and_sort_by_day_then_asset_string(spark, store):
    rows = [reading("9", SECONDS_PER_DAY, value) for value in (1.0, None, 3.0)]
    rows += [
        reading("10", SECONDS_PER_DAY, None),
        reading(None, SECONDS_PER_DAY),
        reading("9", 0),
        reading("9", None, math.nan, landed=0),
    ]
    report = to_row_tuples(event_reports.daily_report(spark, store(rows)))
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    assert report[0][:2] == ("9", None) and math.isnan(report[0][2])
    assert report[1:] == [
        ("9", first_day, 0.5),
        (None, second_day, 0.5),
        ("10", second_day, None),
        ("9", second_day, 2.0),
    ]


@pytest.mark.parametrize(
    ("assets", "found"),
    [
        (["10", "7", "07", " 7", "6.9", None], [" 7", "07", "7"]),
        (["7", "7.0", "7.0"], ["7.0", "7.0"]),
        ([None], []),
    ],
)
def test_greatest_asset_is_selected_lexicographically_and_matched_numerically(
    spark, store, assets, found
):
    report_df = event_reports.greatest_asset_report(
        spark, store([reading(asset, 0) for asset in assets])
    )
    assert sorted(row.asset_number for row in report_df.collect()) == found


def test_chart_is_sorted_by_time_and_preview_limits_rows(spark, store):
    table = store(
        [
            reading("7", START_TS + hour * SECONDS_PER_HOUR, hour / 100)
            for hour in reversed(range(30))
        ]
    )
    assert list(event_reports.greatest_asset_chart(spark, table).average_value) == [
        hour / 100 for hour in range(30)
    ]
    assert (
        len(event_reports.preview(event_reports.greatest_asset_report(spark, table)))
        == 20
    )
    assert event_reports.count_events(spark, table) == 30


def test_lookup_predicates_are_pushed_down_to_parquet_scan(spark, sample_dir):
    assert "EqualTo(asset_number,7)" in get_physical_plan(
        events.filter_by_asset(sensor_readings(spark, sample_dir), "7")
    )
    assert "StringContains(asset_number,40117)" in get_physical_plan(
        event_tables.asset_lookup(spark, sample_dir)
    )


def test_daily_averages_use_column_pruning_and_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(event_tables.daily_asset_average(spark, sample_dir))
    assert (
        "ReadSchema: struct<asset_number:string,ts:bigint,sensor_value:double>" in plan
    )
    assert "partial_avg" in plan


def test_smoothing_reuses_scan_and_shuffle_across_branches(spark, sample_dir):
    smoothed_df = asset_series.asset_smoothed_level(spark, sample_dir)
    smoothed_df.toArrow()
    assert (
        get_physical_plan(smoothed_df)
        .partition("Initial Plan")[0]
        .count("Scan parquet")
        == 1
    )


def test_file_audit_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        audit_files(read_dataset(spark, sample_dir, "landing_files"))
    )


@pytest.mark.parametrize(
    "job", [asset_series.daily_top_movers, sales_market.property_top_sales]
)
def test_rankings_apply_partial_top_n_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        asset_series.asset_rolling_average,
        asset_series.asset_time_weighted_average,
        asset_health.asset_stuck_runs,
    ],
)
def test_per_second_windows_avoid_whole_asset_partitions(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "Python" not in plan
    assert not re.search(
        r"hashpartitioning\(asset_number#\d+, \d+\)|SinglePartition", plan
    )
