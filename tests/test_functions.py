"""Tests for column expressions on boundary and invalid values."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, isnan, lit

from eventlake.functions import assets, clock, csv_text, identifiers, numbers, sales
from tests.comparing import to_row_tuples
from tests.made_up import csv_line


def assert_column_mapping(spark, column_fn, data_type, cases):
    input_df = spark.range(1).select(
        explode(array(*(lit(value).cast(data_type) for value in cases)))
    )
    assert [
        row[0] for row in to_row_tuples(input_df.select(column_fn(col("col"))))
    ] == list(cases.values())


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = [0, 1, -1, 999, 1_000, -1_000, -1_001, 2**63 - 1, -(2**63)]
    assert_column_mapping(
        spark,
        lambda n: numbers.floor_div(n, 1_000),
        "bigint",
        {n: n // 1_000 for n in values},
    )


def test_is_finite(spark):
    cases = {
        1e308: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
        None: None,
    }
    assert_column_mapping(spark, numbers.is_finite, "double", cases)


def test_parse_double_accepts_only_export_formats(spark):
    cases = {"-.5": -0.5, "5.": 5.0, "+1E2": 100.0, "-Infinity": -math.inf}
    cases |= dict.fromkeys(["nan", "5F", "1d", "0x1p3", " 1", "0,5", ".", ""])
    assert_column_mapping(spark, numbers.parse_double, "string", cases)
    assert_column_mapping(
        spark, lambda text: isnan(numbers.parse_double(text)), "string", {"NaN": True}
    )


def test_date_key_is_utc_and_null_when_out_of_range(spark):
    cases = {1698796799: 20231031, 1698796800: 20231101, -1: 19691231}
    cases |= {clock.MIN_EPOCH_SECONDS: 10101, clock.MAX_EPOCH_SECONDS: 99991231}
    cases |= dict.fromkeys(
        [
            clock.MIN_EPOCH_SECONDS - 1,
            clock.MAX_EPOCH_SECONDS + 1,
            1698796799000,
            2**63 - 1,
            None,
        ]
    )
    assert_column_mapping(
        spark, lambda ts: clock.date_key(clock.epoch_to_utc_date(ts)), "bigint", cases
    )


def test_period_start_before_and_after_epoch(spark):
    cases = {
        -1: datetime(1969, 12, 31, 23),
        3_599: datetime(1970, 1, 1),
        3_600: datetime(1970, 1, 1, 1),
    }
    assert_column_mapping(
        spark,
        lambda ts: clock.period_start(ts, clock.SECONDS_PER_HOUR),
        "bigint",
        cases | {-(2**63): None},
    )


def test_local_day_has_25_hours_when_dst_ends(spark):
    midnight = 1_699_156_800
    days = {
        midnight - 1: 4,
        midnight: 5,
        midnight + 25 * clock.SECONDS_PER_HOUR - 1: 5,
        midnight + 25 * clock.SECONDS_PER_HOUR: 6,
    }
    cases = {ts: date(2023, 11, day) for ts, day in days.items()}
    assert_column_mapping(
        spark, lambda ts: clock.local_day(ts, "America/New_York"), "bigint", cases
    )


def test_whole_number(spark):
    cases = {
        "07": 7,
        " 7 ": 7,
        "+7": 7,
        "-7": -7,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= dict.fromkeys(
        ["7.0", "7-b", "7\n", "\t7", "+ 7", "٧", "", str(2**63), None]
    )
    assert_column_mapping(spark, assets.whole_number, "string", cases)


def test_mentions_ignore_ascii_case_only(spark):
    cases = {
        "From ASSET: 12 to asset: 007x": ["12", "007"],
        "asset:  1, asset:2, aſset: 3": [],
    }
    assert_column_mapping(spark, assets.mentioned_assets, "string", cases)


@pytest.mark.parametrize(("ascii_only", "accented"), [(False, "é_a_b"), (True, "_a_b")])
def test_identifiers_collapse_separators(spark, ascii_only, accented):
    # Synthetic logins.
    cases = {"é._a@b": accented, "@@": "_", "_A__b_": "_A_b_", accented: accented}
    assert_column_mapping(
        spark,
        lambda login: identifiers.to_identifier(login, ascii_only=ascii_only),
        "string",
        cases,
    )


def test_parse_sale_time_is_strict_and_utc(spark):
    cases = {
        text: datetime.fromisoformat(text)
        for text in ["2020-02-29", "2020-09-27 02:50", "1500-01-01 23:59:59"]
    }
    cases |= dict.fromkeys(
        [
            "2021-02-29",
            "2020",
            "2020-1-1",
            "01/02/2020",
            "2020-01-01 24:00",
            "0000-01-01",
        ]
    )
    assert_column_mapping(spark, sales.parse_sale_time, "string", cases)


def test_standard_postcode(spark):
    cases = {" qx1d3 ab": "QX1D 3AB", "Q11AB": "Q1 1AB"} | dict.fromkeys(
        ["QX12", "QXX1 3AB", "ÉX1 3AB", "", None]
    )
    assert_column_mapping(spark, sales.standard_postcode, "string", cases)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é🔧', max_size=5), min_size=1, max_size=5),
        min_size=1,
        max_size=20,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    assert_column_mapping(
        spark,
        csv_text.split_fields,
        "string",
        {csv_line(fields): fields for fields in records},
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    fields = ['",' * 50_000, "end"]
    assert_column_mapping(
        spark, csv_text.split_fields, "string", {csv_line(fields): fields}
    )
