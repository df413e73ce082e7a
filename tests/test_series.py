"""Test daily series, trends, models and sketches using hand-computed cases, brute-force references and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from airshed.plans import episodes, models, trends
from airshed.plans.readings import compute_daily_means
from airshed.plans.series import (
    completeness,
    correlations,
    monthly_anomalies,
    rolling_means,
)
from airshed.queries import countries, stations
from airshed.queries.sql import build_statement
from airshed.schemas import SERIES_KEYS
from tests.build import make_archive, frame, reading, series, collect_sorted
from tests.compare import run_sql, within_rank_error


def build_daily_means(spark, readings):
    return make_archive(spark, readings).daily.union()


@pytest.fixture(scope="module")
def clean(odd):
    return run_sql(build_statement("clean_measurements"), odd).to_pandas()


@pytest.fixture(scope="module")
def daily(odd):
    return run_sql(build_statement("station_daily_means"), odd).to_pandas(
        date_as_object=False
    )


def test_daily_mean_equal_to_guideline_is_not_an_exceedance(spark):
    readings_df = frame(
        spark,
        "measurements_daily",
        [reading(value) for value in (12.0, 12.1, 12.3, 23.6)],
    )
    row = compute_daily_means(readings_df.coalesce(1)).first()
    assert 15 < row.daily_mean < 15.000001 and row.above_who == 0


def test_episodes_span_year_boundary_but_end_at_gap_or_non_exceedance(spark):
    daily_df = build_daily_means(
        spark, series([20, 30, 30, None, 20, 15, 16], start=date(2022, 12, 30))
    )
    assert collect_sorted(
        episodes.station_episodes(daily_df), "start_date", "days", "peak_date"
    ) == [
        (date(2022, 12, 30), 3, date(2022, 12, 31)),
        (date(2023, 1, 3), 1, date(2023, 1, 3)),
        (date(2023, 1, 5), 1, date(2023, 1, 5)),
    ]


def test_rolling_windows_and_gaps_use_calendar_days(spark):
    daily_df = build_daily_means(
        spark, series([10, *[None] * 5, 20, 30, *[None] * 5, 40])
    )
    assert collect_sorted(rolling_means(daily_df), "mean_7d", "days_7d") == [
        (10, 1),
        (15, 2),
        (25, 2),
        (35, 2),
    ]
    gaps = collect_sorted(
        completeness(daily_df), "gaps", "longest_gap_days", "longest_gap_start"
    )
    assert gaps == [(2, 5, date(2023, 1, 2))]


def test_stuck_sensor_is_treated_as_constant_despite_duplicate_rows(spark):
    daily_df = build_daily_means(
        spark,
        series([0.1] * 400)
        + series([0.1] * 20) * 2
        + series(range(40), parameter="no2"),
    )
    stuck_trend = trends.linear_trends(daily_df).where("parameter = 'pm25'").first()
    assert (stuck_trend.slope_per_year, stuck_trend.r_squared) == (0, None)
    assert collect_sorted(correlations(daily_df), "shared_days", "correlation") == [
        (40, None)
    ]
    assert trends.seasonal_fits(daily_df).isEmpty()


def test_stuck_run_requires_same_value_for_seven_consecutive_days(spark):
    clean_df = make_archive(
        spark, series([*[8] * 7, *[9] * 6, None, 9, *[20] * 8])
    ).clean.union()
    assert collect_sorted(
        episodes.stuck_runs(clean_df), "value", "days", "above_who"
    ) == [(8, 7, 0), (20, 8, 1)]


def test_anomaly_baseline_excludes_current_month(spark):
    daily_df = build_daily_means(
        spark, [reading(0.0, date="2022-06-01"), reading(0.3, date="2024-06-01")]
    )
    anomalies = collect_sorted(
        monthly_anomalies(daily_df), "year", "usual_mean", "anomaly_ratio"
    )
    assert anomalies == [(2022, 0.3, 0), (2024, 0, None)]
    assert trends.robust_trends(daily_df).first().slope_per_year == 0.15


def test_seasonal_model_matches_least_squares(spark, odd, daily):
    expected = {}
    for key, group in daily.groupby(SERIES_KEYS):
        if group.date.dt.month.nunique() == 12 and group.daily_mean.nunique() > 1:
            t = (group.date - pd.Timestamp("2022-01-01")).dt.days.to_numpy() / 365.25
            design = np.column_stack(
                [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
            )
            (intercept, slope, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
                design, group.daily_mean
            )
            expected[key] = (
                len(t),
                intercept + slope * t.mean(),
                slope,
                np.hypot(cos_coef, sin_coef),
                np.sqrt(rss / len(t)),
            )
    actual = {
        row[:2]: row[2:] for row in stations.seasonal_trend_model(spark, odd).collect()
    }
    assert actual.keys() == expected.keys()
    assert np.array([actual[key] for key in expected]) == pytest.approx(
        np.array(list(expected.values())), rel=1e-8
    )


def test_pm25_estimate_falls_back_from_country_to_pooled_to_none(spark):
    columns = [
        "id AS location_id",
        "'XA' AS country_code",
        "double(id) AS pm10",
        "2D * id - 4 AS pm25",
    ]
    paired_df = spark.range(30).selectExpr(*columns)
    missing_pm25_df = spark.sql(
        "VALUES (1, 'XA', 1, NULL), (2, 'XB', 10, NULL), (3, NULL, 20, NULL)"
    )

    def collect_estimates(training_df):
        particulates_df = training_df.union(missing_pm25_df).selectExpr(
            "*", "DATE '2023-01-01' AS date"
        )
        estimates_df = models.estimate_pm25(particulates_df).selectExpr(
            "model", "round(pm25_estimate, 6) AS estimate"
        )
        return collect_sorted(estimates_df, "model", "estimate")

    assert collect_estimates(paired_df) == [
        ("country", 0),
        ("pooled", 16),
        ("pooled", 36),
    ]
    assert collect_estimates(paired_df.limit(29)) == [("none", None)] * 3


def test_forecast_scores_every_holdout_sample_in_edge_case_data(spark, odd, daily):
    samples = daily.merge(
        daily[SERIES_KEYS].assign(date=daily.date + pd.Timedelta(days=1))
    ).query("date.dt.year == 2025")
    expected = zip(
        samples.location_id,
        samples.parameter,
        samples.date.dt.date,
        samples.above_who,
        strict=True,
    )
    forecasts = stations.next_day_exceedance_forecast(spark, odd).collect()
    assert sorted(row[:4] for row in forecasts) == sorted(expected)
    assert forecasts and all(0 <= row.probability <= 1 for row in forecasts)


def test_forecast_features_have_no_target_leakage(spark):
    compliant_df, exceedance_df = (
        models.build_forecast_samples(
            build_daily_means(spark, series([5, 20, 10, last_value]))
        )
        for last_value in (3, 25)
    )
    input_columns = [name for name in compliant_df.columns if name != "actual"]
    assert collect_sorted(compliant_df, *input_columns) == collect_sorted(
        exceedance_df, *input_columns
    )
    assert collect_sorted(compliant_df, "actual") != collect_sorted(
        exceedance_df, "actual"
    )


def test_forecast_probability_defaults_to_half_without_training_samples(spark):
    samples_df = models.build_forecast_samples(
        build_daily_means(spark, series([5, 20], start=date(2025, 3, 1)))
    )
    assert collect_sorted(
        models.fit_exceedance_model(samples_df, date(2025, 1, 1)).predict(samples_df),
        "probability",
    ) == [0.5]


def rollup_by_period(readings, keys):
    stacked = pd.concat(
        [readings, readings.assign(month=0), readings.assign(year=0, month=0)]
    )
    return dict(list(stacked.groupby([*keys, "year", "month"])))


def test_approx_pollutant_quantiles_are_within_rank_error(spark, odd, clean):
    actual = countries.approx_pollutant_quantiles(spark, odd).collect()
    assert len(actual) == 20
    for parameter, percentile, row_count, estimate in actual:
        values = clean.value[clean.parameter == parameter]
        assert row_count == len(values) and within_rank_error(
            estimate, values, percentile / 100, 0.001
        )


def test_approx_monthly_quartiles_are_within_rank_error(spark, odd, clean):
    groups = rollup_by_period(clean, ["country_code", "parameter"])
    actual = {
        row[:4]: row[4:]
        for row in countries.approx_monthly_quartiles(spark, odd).collect()
    }
    assert actual.keys() == groups.keys()
    for key, (row_count, *quartiles) in actual.items():
        assert row_count == len(groups[key]) and quartiles == sorted(quartiles)
        assert all(
            within_rank_error(q, groups[key].value, (n + 1) / 4, 0.01)
            for n, q in enumerate(quartiles)
        )


def test_approx_station_counts_are_within_tolerance(spark, odd, clean):
    groups = rollup_by_period(clean, ["parameter"])
    actual = {
        row[:3]: row[3:]
        for row in countries.approx_station_counts(spark, odd).collect()
    }
    assert actual.keys() == groups.keys()
    for key, (row_count, station_count, station_days) in actual.items():
        rows = groups[key]
        assert (row_count, station_days) == (
            len(rows),
            len(rows.drop_duplicates(["location_id", "date"])),
        )
        assert station_count == pytest.approx(
            rows.location_id.nunique(), rel=0.03, abs=1
        )
