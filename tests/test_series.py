"""Tests for block-wise time series operators against row-by-row references, with parameters the jobs do not use."""

import random
import re
from collections import defaultdict
from itertools import groupby, pairwise
from statistics import fmean, stdev

import pytest

from eventlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventlake.operators import baselines, faults, series
from eventlake.plans.common import sensor_readings
from eventlake.session import TASK_ROWS_KEY
from tests.comparing import assert_same_rows, get_physical_plan, to_row_tuples
from tests.made_up import at, create_dataframe, reading
from tests.settings import overridden


def generate_bursty_series():
    """Generate dense readings around three midnights (including the epoch), followed by 60 sparse readings."""
    rng = random.Random(7)
    timestamps = [
        midnight + rng.randint(-40, 40)
        for midnight in (-SECONDS_PER_DAY, 0, SECONDS_PER_DAY)
        for _ in range(50)
    ]
    return [
        (ts, rng.choice([0.25, 0.25, 0.5, 0.75]))
        for ts in [
            *timestamps,
            *range(2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 6_000, 100),
        ]
    ]


SERIES = generate_bursty_series()
TIMESTAMPS = sorted({ts for ts, _ in SERIES})


def get_values_in_range(start_ts, end_ts):
    return [value for ts, value in SERIES if start_ts <= ts <= end_ts]


@pytest.fixture
def readings(spark):
    rows = [
        reading("7", ts, value, "note" if ts % 3 else None, landed=3 * SECONDS_PER_DAY)
        for ts, value in SERIES
    ]
    return create_dataframe(spark, "sensor_readings", rows)


@pytest.mark.parametrize("seconds", [1, 7])
def test_rolling_average(readings, seconds):
    windows = {ts: get_values_in_range(ts - seconds + 1, ts) for ts in TIMESTAMPS}
    expected = [
        ("7", ts, len(values), fmean(values), max(values))
        for ts, values in windows.items()
    ]
    assert_same_rows(series.rolling_average(readings, seconds), expected)


@pytest.mark.parametrize("seconds", [1, 7])
def test_summarise_around_notes(readings, seconds):
    def summarise_range(start_ts, end_ts):
        values = get_values_in_range(start_ts, end_ts)
        return len(values), fmean(values) if values else None

    expected = [
        (
            "7",
            ts,
            "note",
            *summarise_range(ts - seconds, ts - 1),
            *summarise_range(ts + 1, ts + seconds),
        )
        for ts in TIMESTAMPS
        if ts % 3
    ]
    assert_same_rows(series.summarise_around_notes(readings, seconds), expected)


@pytest.mark.parametrize("hold", [3, 2 * SECONDS_PER_DAY])
def test_time_weighted_average(readings, hold):
    filled_values_by_day = defaultdict(list)
    for ts, next_ts in pairwise([*TIMESTAMPS, TIMESTAMPS[-1] + hold]):
        value = fmean(get_values_in_range(ts, ts))
        for second in range(ts, min(next_ts, ts + hold)):
            filled_values_by_day[second // SECONDS_PER_DAY].append(value)
    expected = [
        ("7", at(day * SECONDS_PER_DAY).date(), len(values), fmean(values))
        for day, values in filled_values_by_day.items()
    ]
    assert_same_rows(series.time_weighted_average(readings, hold), expected)


@pytest.mark.parametrize("half_life", [1, 20, SECONDS_PER_DAY])
def test_ema_matches_recurrence_after_extreme_spike(spark, readings, half_life):
    spike = (-45, 1e250)
    points = sorted(
        [spike, *((ts, fmean(get_values_in_range(ts, ts))) for ts in TIMESTAMPS)]
    )
    expected, (previous_ts, level) = [], points[0]
    for ts, value in points:
        weight = 0.5 ** ((ts - previous_ts) / half_life)
        previous_ts = ts
        level = weight * level + (1 - weight) * value
        expected.append(("7", ts, value, level))
    with_spike_df = readings.union(
        create_dataframe(spark, "sensor_readings", [reading("7", *spike)])
    )
    assert_same_rows(
        series.exponential_moving_average(with_spike_df, half_life), expected
    )


@pytest.mark.parametrize("min_points", [2, 4])
def test_detect_stuck_runs(readings, min_points):
    runs = [
        list(run) for _, run in groupby(sorted(set(SERIES)), key=lambda point: point[1])
    ]
    expected = [
        ("7", run[0][0], *run[-1], len(run)) for run in runs if len(run) >= min_points
    ]
    assert_same_rows(faults.detect_stuck_runs(readings, min_points), expected)


def test_stuck_runs_shuffle_partitions_scale_with_input_size(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    rows = [
        reading(str(asset), ts, 0.5)
        for asset in range(num_partitions)
        for ts in range(SECONDS_PER_DAY - 3, SECONDS_PER_DAY + 3)
    ]
    with overridden(spark, {TASK_ROWS_KEY: "6"}):
        runs_df = faults.detect_stuck_runs(
            create_dataframe(spark, "sensor_readings", rows)
        )
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(runs_df))
        == [str(num_partitions)] * 3
    )
    assert runs_df.rdd.getNumPartitions() == num_partitions
    assert_same_rows(
        runs_df,
        [
            (str(asset), SECONDS_PER_DAY - 3, SECONDS_PER_DAY + 2, 0.5, 6)
            for asset in range(num_partitions)
        ],
    )


def test_detect_outages(readings):
    gaps = [
        (start_ts, end_ts)
        for start_ts, end_ts in pairwise(TIMESTAMPS)
        if end_ts - start_ts > 3
    ]
    expected = [
        ("7", start_ts, end_ts, end_ts - start_ts, outage_number)
        for outage_number, (start_ts, end_ts) in enumerate(gaps, start=1)
    ]
    assert_same_rows(faults.detect_outages(readings, max_silence_seconds=3), expected)


def test_drift_trend_requires_ten_distinct_timestamps(spark):
    rows = [
        reading(str(num_timestamps), step * SECONDS_PER_DAY, 0.1 + step / 50)
        for num_timestamps in (9, 10)
        for step in range(num_timestamps)
    ]
    assert_same_rows(
        faults.fit_drift_trend(create_dataframe(spark, "sensor_readings", rows * 3)),
        [("10", 30, 0.1, 0.02, 1.0)],
    )


@pytest.mark.parametrize(("max_passes", "passes"), [(2, 2), (20, 3)])
def test_sigma_clipping_stops_at_convergence_or_max_passes(
    spark, either_size, max_passes, passes
):
    values = [0.4, 0.6] * 30 + [10.0, 1e3, 1e5]
    rows = [reading("7", 0, value) for value in values] + [reading("8", 0, 0.1)] * 50
    inliers = values[:-passes]
    expected = [
        ("7", len(values), len(inliers), passes, fmean(inliers), stdev(inliers)),
        ("8", 50, 50, 0, 0.1, 0.0),
    ]
    assert_same_rows(
        baselines.compute_sigma_clipped_baselines(
            create_dataframe(spark, "sensor_readings", rows), 3, max_passes
        ),
        expected,
    )


@pytest.mark.parametrize("half_life", [60, SECONDS_PER_HOUR])
def test_ema_matches_recurrence_on_edge_case_data(spark, awkward_dir, half_life):
    smoothed_rows = sorted(
        to_row_tuples(
            series.exponential_moving_average(
                sensor_readings(spark, awkward_dir), half_life
            )
        )
    )
    expected, state_by_asset = [], {}
    for asset, ts, value, _ in smoothed_rows:
        previous_ts, level = state_by_asset.get(asset, (ts, value))
        weight = 0.5 ** ((ts - previous_ts) / half_life)
        state_by_asset[asset] = ts, weight * level + (1 - weight) * value
        expected.append((asset, ts, value, state_by_asset[asset][1]))
    assert_same_rows(smoothed_rows, expected)
