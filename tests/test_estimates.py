"""Tests for sketches, samples and models against exact results and holdout data."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from eventlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventlake.models import price_index
from eventlake.models.anomalies import score_asset_days
from eventlake.models.daily_cycles import cluster_profiles
from eventlake.models.forecast import forecast_hours
from eventlake.models.price_index import repeat_sales_index
from eventlake.models.prices import value_recent_sales
from eventlake.models.property_types import predict_types
from eventlake.plans import asset_health, fleet, sales_market, sandboxes
from eventlake.plans.common_sql import READINGS_CTE, SALES_CTE
from eventlake.plans.fleet_sql import (
    EXACT_ACTIVE_ASSETS,
    FORECAST_ACTUALS,
    TRAINING_MEANS,
)
from eventlake.plans.sales_market_sql import (
    PROPERTY_REPEAT_SALES,
    SALES_TO_CLASSIFY,
    SALES_TO_VALUE,
)
from eventlake.sources.datasets import read_dataset
from tests.comparing import assert_matches_sql, assert_same_rows, to_row_tuples, run_sql
from tests.made_up import START_TS, at, create_dataframe, reading, sale


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, query):
    return run_sql(data_dir, f"WITH {READINGS_CTE}, {SALES_CTE} {query}").to_pandas()


def compute_exact_profiles(data_dir):
    readings_pdf = run_query(
        data_dir,
        "SELECT asset_number, hour(moment) AS hour, sensor_value FROM in_range",
    )
    hourly_means = readings_pdf.pivot_table(
        "sensor_value", "asset_number", "hour"
    ).dropna()
    return hourly_means.sub(hourly_means.mean(axis=1), axis=0)


def test_approx_active_assets_are_close_to_exact_counts(spark, data_dir):
    estimated_rows = sorted(to_row_tuples(fleet.approx_active_assets(spark, data_dir)))
    for estimate, exact in zip(
        estimated_rows,
        sorted(to_row_tuples(run_sql(data_dir, EXACT_ACTIVE_ASSETS))),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_asset = (
        run_query(data_dir, "SELECT asset_number, sensor_value FROM measured")
        .groupby("asset_number")
        .sensor_value
    )
    estimated_rows = to_row_tuples(fleet.approx_value_quantiles(spark, data_dir))
    assert {
        row[0]: row[1] for row in estimated_rows
    } == values_by_asset.size().to_dict()
    for asset, count, *estimates in estimated_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.05, 0.5, 0.95, 0.99], estimates, strict=True):
            ranks = (
                np.flatnonzero(np.sort(values_by_asset.get_group(asset)) == estimate)
                + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_similar_assets_reach_90_percent_recall_at_5(spark, data_dir):
    profiles = compute_exact_profiles(data_dir)
    similar_pdf = fleet.approx_similar_assets(spark, data_dir).toPandas()
    assert set(similar_pdf.asset_number) == set(profiles.index)
    hits = 0
    for asset, neighbours in similar_pdf.groupby("asset_number"):
        distances = np.sqrt(
            ((profiles.drop(asset) - profiles.loc[asset]) ** 2).sum(axis=1)
        )
        assert list(neighbours.distance) == pytest.approx(
            list(distances[neighbours.similar_asset])
        )
        assert (
            neighbours.similar_asset.nunique()
            == len(neighbours)
            == min(5, len(distances))
        )
        hits += (neighbours.distance <= distances.nsmallest(5).max() + 1e-12).sum()
    assert hits >= 0.9 * len(similar_pdf)


def test_clusters_are_compact_and_assign_assets_to_nearest_centroid(spark, sample_dir):
    profiles = compute_exact_profiles(sample_dir)
    clusters_pdf = (
        fleet.asset_profile_clusters(spark, sample_dir)
        .toPandas()
        .set_index("asset_number")
        .loc[profiles.index]
    )
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(clusters_pdf.cluster_id) == list(distances.argmin(axis=1))
    assert list(clusters_pdf.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (clusters_pdf.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, shapes):
    peaks = [0.5] * 20 + [0.5, 0.51, 0.52, 0.53, 0.99][:shapes]
    rows = [
        reading(str(asset), hour * SECONDS_PER_HOUR, peak if hour else 0.5)
        for asset, peak in enumerate(peaks)
        for hour in range(24)
    ]
    clusters_pdf = cluster_profiles(
        create_dataframe(spark, "sensor_readings", rows)
    ).toPandas()
    assert set(clusters_pdf.cluster_id) == set(range(shapes))
    assert clusters_pdf.distance.max() == pytest.approx(0)


def test_sandbox_samples_ten_percent_per_asset(spark, data_dir):
    distinct_df = read_dataset(spark, data_dir, "sensor_readings").distinct()
    sample_df = sandboxes.sandbox_stratified_sample(spark, data_dir)
    assert sample_df.exceptAll(distinct_df).isEmpty()
    expected_counts_df = distinct_df.groupBy("asset_number").agg(
        ceil(F.count("*") / 10)
    )
    assert_same_rows(sample_df.groupBy("asset_number").count(), expected_counts_df)


def test_forecast_beats_asset_mean_baseline(spark, sample_dir):
    means_pdf = run_sql(sample_dir, TRAINING_MEANS).to_pandas()
    forecast_df = fleet.asset_hourly_forecast(spark, sample_dir)
    hourly_pdf = forecast_df.toPandas().merge(means_pdf, how="outer")
    assert Counter(hourly_pdf.asset_number) == dict.fromkeys(means_pdf.asset_number, 48)
    assert hourly_pdf.forecast_value.between(0, 1).all()
    mae = (
        hourly_pdf[["forecast_value", "training_mean"]]
        .sub(hourly_pdf.actual_value, axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_value"] < 0.45 * mae["training_mean"]
    assert_matches_sql(
        forecast_df.drop("forecast_value").dropna(), sample_dir, FORECAST_ACTUALS
    )


def test_forecast_ignores_future_and_late_arriving_readings(spark):
    cutoff_ts = START_TS + 5 * SECONDS_PER_DAY
    history = [
        reading("7", START_TS + hour * SECONDS_PER_HOUR, 0.2 + 0.6 * (hour % 2))
        for hour in range(120)
    ]
    excluded_rows = [
        reading("7", cutoff_ts - 1, 0.0, landed=cutoff_ts),
        reading("7", cutoff_ts, 0.0, landed=cutoff_ts - 1),
    ]
    input_dfs = (
        create_dataframe(spark, "sensor_readings", rows)
        for rows in (history, history + excluded_rows)
    )
    forecasts = [
        forecast_hours(readings_df, at(cutoff_ts)) for readings_df in input_dfs
    ]
    assert_same_rows(*forecasts)
    assert [row[2] for row in sorted(to_row_tuples(forecasts[0]))] == pytest.approx(
        [0.2, 0.8] * 24, abs=0.04
    )


def test_injected_faults_are_flagged_with_correct_cause(spark):
    rng, rows = random.Random(6), []
    faults = {
        (0, 3): "level",
        (1, 5): "cycle",
        (2, 7): "noise",
        (3, 9): "rate",
        (4, 4): "silence",
    }
    faults |= {(5, 6): "invalid", (6, 12): "silence", (6, 13): "silence"}
    for asset in range(12):
        for day in range(14):
            fault = faults.get((asset, day))
            for second in rng.sample(
                range(SECONDS_PER_DAY),
                {"rate": 30, "silence": 0}.get(fault, rng.randint(110, 130)),
            ):
                cycle = (
                    0.0
                    if fault == "cycle"
                    else 0.15 * math.sin(2 * math.pi * second / SECONDS_PER_DAY + asset)
                )
                level = 0.3 + asset / 40 + (0.1 if fault == "level" else 0.0)
                value = level + cycle + rng.gauss(0, 0.07 if fault == "noise" else 0.02)
                value = 50.0 if fault == "invalid" and second % 10 == 0 else value
                rows.append(
                    reading(
                        str(asset), START_TS + day * SECONDS_PER_DAY + second, value
                    )
                )
    scores_pdf = score_asset_days(
        create_dataframe(spark, "sensor_readings", rows)
    ).toPandas()
    assert len(scores_pdf) == 12 * 14
    anomalies = scores_pdf[scores_pdf.is_anomaly].itertuples()
    causes = {
        (
            int(row.asset_number),
            (row.event_day - at(START_TS).date()).days,
        ): row.main_cause
        for row in anomalies
    }
    assert causes == {
        asset_day: "rate" if fault == "silence" else fault
        for asset_day, fault in faults.items()
    }


def test_anomaly_scores_are_finite_and_few_days_are_flagged(spark, data_dir):
    scores_pdf = asset_health.asset_day_anomaly_model(spark, data_dir).toPandas()
    assert not scores_pdf.duplicated(["asset_number", "event_day"]).any()
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert scores_pdf.is_anomaly.mean() < 0.1


def test_price_index_matches_least_squares_on_all_pairs(spark, data_dir):
    pairs_pdf = run_sql(data_dir, PROPERTY_REPEAT_SALES).to_pandas()
    purchase_quarters, sale_quarters = (
        pd.PeriodIndex(pairs_pdf[date_col], freq="Q").start_time.date
        for date_col in ("previous_day", "sale_day")
    )
    design_matrix = (
        pd.get_dummies(sale_quarters, dtype=float)
        .sub(pd.get_dummies(purchase_quarters, dtype=float), fill_value=0)
        .sort_index(axis=1)
    )
    coefficients = np.linalg.lstsq(
        design_matrix.iloc[:, 1:], np.log(pairs_pdf.price_ratio)
    )[0]
    expected = zip(
        design_matrix.columns,
        (design_matrix != 0).sum(),
        (100 * np.exp([0, *coefficients])).tolist(),
        strict=True,
    )
    assert_same_rows(
        sales_market.property_repeat_sales_index(spark, data_dir), expected
    )


def test_price_index_excludes_quarters_disconnected_from_base(spark):
    transactions = [
        ("1", 100, "2020-01-05"),
        ("1", 120, "2020-08-01"),
        ("2", 50, "2020-05-01"),
        ("2", 100, "2020-09-30"),
    ]
    transactions += [
        ("3", 10, "2021-01-01"),
        ("3", 99, "2022-01-01"),
        ("4", 1, "2019-01-01"),
        ("4", 9, "2019-03-31"),
    ]
    sales = [
        sale(None, price, day, postcode="Q1 1AA", paon=paon)
        for paon, price, day in transactions
    ]
    expected = [
        (date(2020, 1, 1), 1, 100.0),
        (date(2020, 4, 1), 1, 60.0),
        (date(2020, 7, 1), 2, 120.0),
    ]
    assert_same_rows(
        repeat_sales_index(create_dataframe(spark, "property_sales", sales)), expected
    )


def test_price_index_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(price_index, "_STEPS_PER_QUARTER", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        sales_market.property_repeat_sales_index(spark, sample_dir)


def test_price_model_beats_prior_year_median_baseline(spark, sample_dir):
    predictions_pdf = sales_market.property_price_model(spark, sample_dir).toPandas()
    prior_year_median = run_query(
        sample_dir, "SELECT price_paid FROM priced WHERE year(sale_day) = 2022"
    ).price_paid.median()
    model_error = (
        np.log(predictions_pdf.predicted_price / predictions_pdf.price_paid)
        .abs()
        .median()
    )
    assert (
        model_error
        < 0.4 * np.log(prior_year_median / predictions_pdf.price_paid).abs().median()
    )


def test_price_model_covers_recent_sales_without_target_leakage(spark, awkward_dir):
    sales_df = read_dataset(spark, awkward_dir, "property_sales")
    predictions_df = value_recent_sales(sales_df, 2023)
    assert_matches_sql(
        predictions_df.drop("predicted_price"), awkward_dir, SALES_TO_VALUE
    )
    assert all(0 < row.predicted_price < math.inf for row in predictions_df.collect())
    outliers = [
        sale(f"dear {index}", 10**8, "2023-01-01", county="WEXT", town_city="ULVE")
        for index in range(200)
    ]
    with_outliers_df = value_recent_sales(
        sales_df.union(create_dataframe(spark, "property_sales", outliers)), 2023
    )
    assert_same_rows(with_outliers_df.where(col("price_paid") != 10**8), predictions_df)


def test_type_classifier_beats_majority_class_baseline(spark, sample_dir):
    labelled_pdf = (
        sales_market.property_type_classifier(spark, sample_dir)
        .toPandas()
        .dropna(subset="property_type")
    )
    accuracy = (labelled_pdf.predicted_type == labelled_pdf.property_type).mean()
    assert (
        accuracy > labelled_pdf.property_type.value_counts(normalize=True).max() + 0.4
    )


def test_type_classifier_covers_unlabelled_and_recent_sales_without_target_leakage(
    spark, awkward_dir
):
    probes = [
        sale(
            "probe",
            1_000,
            "2023-05-01",
            postcode="QX1 2AB",
            paon="1",
            property_type=code,
        )
        for code in "DSTFO"
    ]
    sales_df = read_dataset(spark, awkward_dir, "property_sales").union(
        create_dataframe(spark, "property_sales", probes)
    )
    predictions_df = predict_types(sales_df, 2023)
    is_probe = col("id").eqNullSafe("probe")
    assert {row.predicted_type for row in predictions_df.collect()} <= set("DSTFO")
    assert (
        predictions_df.where(is_probe).select("predicted_type").distinct().count() == 1
    )
    assert_matches_sql(
        predictions_df.where(~is_probe).drop("predicted_type"),
        awkward_dir,
        SALES_TO_CLASSIFY,
    )
