"""Test each report's thresholds, ties and null groups against hand-computed results. All input is synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from eventlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventlake.operators import (
    baselines,
    deliveries,
    faults,
    quality,
    sales_cleaning,
    sales_reports,
    series,
    summaries,
)
from eventlake.operators.delete_requests import compute_delete_impact_per_user
from eventlake.operators.events import clean_events
from eventlake.operators.sales_revisions import compute_release_revisions
from tests.comparing import assert_same_rows
from tests.made_up import START_TS, at, create_dataframe, reading, sale

HEADER = "asset,ts,value,comments\n"


def hour(epoch_hour):
    return datetime(1970, 1, 1) + timedelta(hours=epoch_hour)


def day(epoch_day):
    return hour(24 * epoch_day).date()


def path(file_hour, suffix="-s1"):
    return f"year=1970/month=01/day=01/events-19700101_{file_hour:02}0000{suffix}.csv"


@pytest.fixture
def readings(spark):
    return lambda *rows: create_dataframe(
        spark, "sensor_readings", [reading(*row) for row in rows]
    )


@pytest.fixture
def sales(spark):
    return lambda *rows: create_dataframe(spark, "property_sales", rows)


@pytest.fixture
def files(spark):
    return lambda *rows: create_dataframe(
        spark,
        "landing_files",
        [(name, at(landed), text) for name, landed, text in rows],
    )


def test_missing_hours_use_time_range_across_all_senders(files):
    names = [
        path(0),
        path(3, "-s1-r1"),
        path(5),
        path(2, "-s2"),
        path(0, ""),
        path(5, "-p1"),
        "stray.csv",
    ]
    expected = [
        ("s1", hour(1), hour(2), 2),
        ("s1", hour(4), hour(4), 1),
        (None, hour(1), hour(4), 4),
    ]
    expected += [("s2", hour(0), hour(1), 2), ("s2", hour(3), hour(5), 3)]
    assert_same_rows(
        deliveries.missing_hours(files(*((name, 0, "") for name in names))), expected
    )


def test_valid_file_name_requires_hour_but_not_sender(files):
    text = HEADER + "7,3599\n7,3600\n7,7199\n7,7200\n7,soon\n"
    audit_df = deliveries.audit_files(
        files((path(1, ""), 0, text), ("stray.csv", 0, text))
    )
    actual_df = audit_df.select(
        "file_hour", "name_ok", "untimed_lines", "outside_lines"
    )
    assert_same_rows(actual_df, [(hour(1), True, 1, 2), (None, False, 1, 4)])


def test_resent_files_select_original_by_landing_time_then_path(files):
    text = HEADER + "7,1\n7,1\n"
    file_rows = [
        ("a", 2, text),
        ("b", 1, text),
        ("c", 1, text),
        ("d", 3, text.replace("\n", "\r\n")),
    ]
    resent_df = deliveries.resent_files(
        files(*file_rows, ("e", 1, HEADER), ("f", 2, HEADER))
    )
    assert_same_rows(resent_df, [("c", "b", 1, 2), ("a", "b", 2, 2)])


def test_scorecard_marks_file_late_only_when_delay_exceeds_one_hour(files):
    text = HEADER + "7,1\n"
    file_rows = [
        (path(0), 2 * SECONDS_PER_HOUR, text),
        (path(0, "-s1-r1"), 2 * SECONDS_PER_HOUR + 1, text),
        (path(2, "-s2"), 0, HEADER + "7,"),
    ]
    expected = [
        ("s1", 2, 1, 0, 2, 0, 1, 2),
        ("s2", 1, 0, 1, 1, 1, 0, 2),
        (None, 1, 0, 1, 0, 0, 0, 0),
    ]
    assert_same_rows(
        deliveries.build_sender_scorecard(files(*file_rows, ("stray.csv", 0, HEADER))),
        expected,
    )


def test_reconciliation_reports_missing_and_changed_rows_gaps_and_invalid_file_names(
    readings, files
):
    source_df = readings(
        ("7", 0, math.nan, ""), ("7", 1), ("7", 1), ("8", 5 * SECONDS_PER_HOUR, 0.1)
    )
    stored_df = clean_events(
        readings(("7", 0, math.nan, None), ("7", 1), ("8", 5 * SECONDS_PER_HOUR, 0.2))
    )
    files_df = files(
        *(
            (name, 0, "")
            for name in (path(0, ""), path(0, "-p1"), path(5, ""), "stray.csv")
        )
    )
    expected = [
        (hour(0), path(0, ""), 3, 2, 1, 1, 0),
        (hour(5), path(5, ""), 1, 1, 2, 1, 4),
    ]
    assert_same_rows(
        deliveries.reconcile_export(source_df, files_df, stored_df),
        [*expected, (None, "stray.csv", 0, 0, 0, 0, 0)],
    )


def test_arrival_delays_count_early_rows_and_null_assets(readings):
    rows = [
        ("7", SECONDS_PER_DAY, 0.5, None, landed)
        for landed in (
            SECONDS_PER_DAY - 1,
            2 * SECONDS_PER_DAY - 1,
            2 * SECONDS_PER_DAY,
        )
    ] + [(None, SECONDS_PER_DAY, None)]
    expected = [
        (day(1), -1, 1, 1, 0.25),
        (day(1), 0, 2, 1, 0.75),
        (day(1), 1, 1, 1, 1.0),
    ]
    assert_same_rows(quality.compute_arrival_delays(readings(*rows)), expected)


def test_timestamp_is_valid_up_to_30_days_before_landing(readings):
    min_valid_ts = START_TS - 30 * SECONDS_PER_DAY
    expected = [
        (None, "missing", None),
        (START_TS + 1, "future", None),
        (min_valid_ts - 1, "stale", None),
    ]
    expected += [
        (START_TS * 1_000 + 999, "milliseconds", START_TS),
        (START_TS * 1_000 + 1_000, "future", None),
    ]
    expected += [(-(2**63), "stale", None)]
    readings_df = readings(
        *(
            ("7", ts, 0.5, None, START_TS + 0.9)
            for ts in [START_TS, min_valid_ts, *(row[0] for row in expected)]
        )
    )
    invalid_df = quality.diagnose_timestamps(readings_df).dropna(subset="fault")
    assert_same_rows(invalid_df.select("ts", "fault", "repaired_ts"), expected)


def test_spelling_variants_break_ties_lexicographically(readings):
    readings_df = readings(
        *((asset, 0) for asset in ["7", "7", "07", "07", "7 ", "7.0", "8", None])
    )
    expected = [
        ("7", 7, 2, "07", 0.4),
        ("07", 7, 2, "07", 0.4),
        ("7 ", 7, 1, "07", 0.2),
    ]
    assert_same_rows(quality.find_spelling_variants(readings_df), expected)


def test_profile_distinguishes_text_from_numbers_and_nan_from_null(readings):
    readings_df = readings(
        ("9", -1, math.nan, ""), (" 10", 5, None), ("", 5), (None, None, 0.5, None, 0)
    )
    assert_same_rows(
        quality.profile_readings(readings_df), [(4, 3, "9", 10, 1, 1, 1, 1, -1, 5)]
    )


def test_fills_24_hour_gap_but_not_25_hour_gap(readings):
    readings_df = readings(
        ("7", SECONDS_PER_HOUR - 1, 0.0),
        ("7", 25 * SECONDS_PER_HOUR, 0.25),
        ("7", 51 * SECONDS_PER_HOUR, 0.9),
    )
    expected = [("7", hour(n), int(n in (0, 25)), n / 100) for n in range(26)] + [
        ("7", hour(51), 1, 0.9)
    ]
    assert_same_rows(series.fill_hourly_gaps(readings_df), expected)


def test_time_rollup_weights_means_by_reading_count(readings):
    readings_df = readings(
        ("7", 0, 0.1),
        ("7", SECONDS_PER_HOUR - 1, 0.1),
        ("7", SECONDS_PER_HOUR, 0.7),
        ("8", SECONDS_PER_DAY, 0.5),
        (None, 0, 9.0),
    )
    asset_7_stats = (3, 0.3, 0.1, 0.7)
    asset_8_stats = (1, 0.5, 0.5, 0.5)
    expected = [
        ("hour", "7", hour(0), 2, 0.1, 0.1, 0.1),
        ("hour", "7", hour(1), 1, 0.7, 0.7, 0.7),
    ]
    expected += [
        ("day", "7", hour(0), *asset_7_stats),
        ("asset", "7", None, *asset_7_stats),
        ("asset", "8", None, *asset_8_stats),
    ]
    expected += [
        ("hour", "8", hour(24), *asset_8_stats),
        ("day", "8", hour(24), *asset_8_stats),
    ]
    assert_same_rows(
        summaries.time_rollup(readings_df),
        [*expected, ("fleet", None, None, 4, 0.35, 0.1, 0.7)],
    )


def test_m4_downsampling_selects_earliest_extrema_and_excludes_window_end(readings):
    points = [
        (0, 0.5),
        (0, 0.4),
        (1, 0.9),
        (2, 0.1),
        (3, 0.9),
        (3, 0.1),
        (6 * SECONDS_PER_HOUR, 0.2),
    ]
    expected = [
        ("7", hour(0), 0, 0.4, 3, 0.9, 2, 0.1, 1, 0.9),
        ("7", hour(6), *(6 * SECONDS_PER_HOUR, 0.2) * 4),
    ]
    assert_same_rows(
        summaries.downsample_m4(readings(*(("7", *point) for point in points))),
        expected,
    )


def test_top_movers_require_five_readings_on_consecutive_days_and_break_ties_lexicographically(
    readings,
):
    daily_specs = [
        ("9", 0, 0.1, 5),
        ("9", 1, 0.4, 5),
        ("10", 0, 0.6, 5),
        ("10", 1, 0.3, 5),
    ]
    daily_specs += [
        ("few", 0, 0.0, 4),
        ("few", 1, 0.9, 5),
        ("gap", 0, 0.0, 5),
        ("gap", 2, 0.9, 5),
    ]
    readings_df = readings(
        *(
            (asset, n * SECONDS_PER_DAY, value)
            for asset, n, value, count in daily_specs
            for _ in range(count)
        )
    )
    assert_same_rows(
        summaries.top_movers(readings_df),
        [(day(1), 1, "10", 0.3, 0.6), (day(1), 2, "9", 0.4, 0.1)],
    )


def test_correlation_requires_24_overlapping_hours_and_nonzero_variance(readings):
    rows = [
        (asset, n * SECONDS_PER_HOUR, value)
        for n in range(24)
        for asset, value in [("up", n / 50), ("down", 1 - n / 25)]
    ]
    rows += [
        (asset, (50 + n) * SECONDS_PER_HOUR, value)
        for n in range(24)
        for asset, value in [("flat", 0.5), ("other", n / 50)]
    ]
    rows += [
        (asset, (100 + n) * SECONDS_PER_HOUR, n / 50)
        for n in range(23)
        for asset in "ab"
    ] + [("a", 200 * SECONDS_PER_HOUR, 0.1)]
    expected = [
        ("up", 24, -1.0),
        ("down", 24, -1.0),
        ("flat", 24, None),
        ("other", 24, None),
    ]
    assert_same_rows(summaries.fleet_correlation(readings(*rows)), expected)


def test_level_shift_requires_six_days_and_breaks_ties_by_earliest_day(readings):
    levels = {
        "step": [0.1] * 4 + [0.5] * 3,
        "flat": [0.3] * 7,
        "six": [0.0] + [0.6] * 5,
        "five": [0.1] * 5,
    }
    readings_df = readings(
        *(
            (asset, n * SECONDS_PER_DAY, value)
            for asset in levels
            for n, value in enumerate(levels[asset])
        )
    )
    expected = [
        ("step", 7, day(4), 0.1, 0.5),
        ("flat", 7, day(3), 0.3, 0.3),
        ("six", 6, day(3), 0.4, 0.6),
    ]
    assert_same_rows(faults.detect_level_shift(readings_df), expected)


def test_outlier_detection_applies_threshold_and_scans_source_once(
    spark, readings, as_if_large
):
    values = [-5.18, 5.19, *[-1.0, 0.0, 1.0] * 20]
    readings_df = readings(
        *(("7", n, value) for n, value in enumerate(values)),
        *[("8", 0, 0.5)] * 2,
        ("8", 0, 99.0),
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    outliers_df = baselines.find_robust_outliers(
        readings_df.mapInArrow(count_rows, readings_df.schema)
    )
    assert_same_rows(outliers_df, [("7", 1, 5.19, 0.0, 1.0, 0.6745 * 5.19)])
    assert rows_read.value == readings_df.count()


def test_overlapping_delete_requests_count_each_reading_once_per_user(spark, readings):
    readings_df = readings(
        ("7", 9), ("7", 10), ("7", 10), ("7", 20), ("7", None, 0.5, None, 0), (None, 10)
    )
    request_rows = [
        (1, "7", 10, 20),
        (1, "7", 10, 11),
        (2, "7", None, None),
        (3, None, None, None),
        (3, "7", 20, 10),
    ]
    requests_df = create_dataframe(
        spark,
        "sandbox_deletes",
        [(n, *row) for n, row in enumerate([*request_rows, (99, "7", 0, 99)])],
    )
    users_df = create_dataframe(
        spark, "workspace_users", [(n, "someone") for n in range(1, 5)]
    )
    expected = [(1, 2, 2, 1, 4), (2, 1, 5, 1, 1), (3, 2, 0, 0, 6), (4, 0, 0, 0, 6)]
    assert_same_rows(
        compute_delete_impact_per_user(readings_df, requests_df, users_df), expected
    )


def test_column_profile_breaks_ties_and_measures_length_in_code_points(sales):
    profile_df = sales_cleaning.profile_columns(
        sales(sale("b", 5, None), sale("aé🔧", 5, None), sale(None, 6, None))
    )
    expected = [("id", 3, 1, 2, 1, "aé🔧", 3), ("price_paid", 3, 0, 2, 2, None, None)]
    expected += [("county", 3, 3, 0, 0, None, None)]
    assert_same_rows(
        profile_df.filter(col("column_name").isin("id", "price_paid", "county")),
        expected,
    )


def test_duplicate_registration_requires_distinct_ids_with_same_date_and_normalized_address(
    sales,
):
    address = {"postcode": "Q1 1AA", "paon": "1A"}
    rows = [
        sale("b", 5, "2020-01-01", **address),
        sale("a", 5, "2020-01-01 23:59", postcode="q11aa", paon=" 1a", saon=""),
    ]
    rows += [sale("c", 5, "2020-01-02", **address)] * 2 + [
        sale(sale_id, 5, "2020-01-01", paon="1A") for sale_id in "de"
    ]
    expected = [("Q11AA", "1A", "", "", date(2020, 1, 1), 5, 2, "a", "b")]
    assert_same_rows(
        sales_cleaning.find_duplicate_registrations(sales(*rows)), expected
    )


def test_prior_median_uses_same_month_of_previous_year_even_for_null_county(sales):
    rows = [sale("a", 10, "2020-01-31")] * 2 + [
        sale("a", 15, "2020-01-01"),
        sale("z", 0, "2020-01-01"),
    ]
    rows += [sale("b", 25, "2021-01-01"), sale("c", 7, "2021-02-01")]
    expected = [
        (date(2020, 1, 1), 2, 12.5, None, None),
        (date(2021, 1, 1), 1, 25.0, 12.5, 2.0),
    ]
    expected += [(date(2021, 2, 1), 1, 7.0, None, None)]
    assert_same_rows(
        sales_reports.monthly_medians(sales(*rows)), [(None, *row) for row in expected]
    )


def test_area_rollup_distinguishes_null_keys_from_totals(sales):
    max_price = 2**31 - 1
    flat_sale = sale(
        "a", max_price, "2020-01-01", county="C", property_type="F", estate_type="L"
    )
    sales_df = sales(
        flat_sale, flat_sale, sale("b", max_price, "2020-01-01", new_build="Y")
    )
    category_counts = {"C": (0, 0, 0, 1, 0, 0, 1), None: (0, 0, 0, 0, 1, 1, 0)}
    grains = ("town", "district", "county")
    expected = [
        (
            grain,
            county,
            None,
            None,
            1,
            max_price,
            float(max_price),
            *category_counts[county],
        )
        for grain in grains
        for county in category_counts
    ]
    expected += [
        (
            "all",
            None,
            None,
            None,
            2,
            2 * max_price,
            float(max_price),
            0,
            0,
            0,
            1,
            1,
            1,
            1,
        )
    ]
    assert_same_rows(sales_reports.area_rollup(sales_df), expected)


def test_top_sales_rank_each_id_once_and_break_ties_by_lowest_id(sales):
    id_price_pairs = [
        ("z", 9),
        ("z", 8),
        *((sale_id, 5) for sale_id in "edcba"),
        (None, 99),
    ]
    top_sales_df = sales_reports.top_sales(
        sales(*(sale(*pair, "2020-12-31 23:59", county="C") for pair in id_price_pairs))
    )
    assert_same_rows(
        top_sales_df,
        [
            ("C", 2020, rank, sale_id, 9 if sale_id == "z" else 5)
            for rank, sale_id in enumerate("zabcd", 1)
        ],
    )


def test_comparables_are_1_to_365_days_older(sales):
    market = {"county": "C", "town_city": "T", "property_type": "D"}
    rows = [
        ("a", 10, "2021-01-01"),
        ("b", 30, "2021-01-01 12:00"),
        ("c", 40, "2022-01-01"),
        (None, 10, "2022-01-02"),
    ]
    comparison_df = sales_reports.compare_to_recent_sales(
        sales(*(sale(*row, **market) for row in rows))
    ).drop("transaction_date")
    expected = [
        ("a", 10, 0, None, None),
        ("b", 30, 0, None, None),
        ("c", 40, 2, 20.0, 2.0),
        (None, 10, 1, 40.0, 0.25),
    ]
    assert_same_rows(comparison_df, expected)


def test_release_replaces_all_rows_for_id_and_reports_emptied_groups(spark, sales):
    sales_df = sales(
        *(
            sale(sale_id, price, "2020-01-01")
            for sale_id, price in [("a", 1), ("a", 2), (None, 9), (None, 9)]
        )
    )
    changes = [(2, 0, "C", 7), (1, 0, "D", 0), (0, 40, "D", 7), (3, 99, "X", 7)]
    change_rows = [
        (
            n,
            at(d * SECONDS_PER_DAY),
            status,
            *sale("a", price, "2020-01-01", county="C"),
        )
        for n, d, status, price in changes
    ]
    expected = [
        (day(0), None, 2020, 1, 9.0, 3, 2.0),
        (day(0), "C", 2020, 1, 7.0, 0, None),
    ]
    expected += [
        (day(31), None, 2020, 1, 9.0, 1, 9.0),
        (day(31), "C", 2020, 0, None, 1, 7.0),
    ]
    assert_same_rows(
        compute_release_revisions(
            sales_df, create_dataframe(spark, "property_changes", change_rows)
        ),
        expected,
    )
