"""Test network-adjusted levels and the persisted profile model against NumPy reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from airshed.queries import countries, profiles
from airshed.queries.sql import build_statement
from tests.build import reading, make_station, collect_sorted, write_folder
from tests.compare import run_sql


def test_adjusted_levels_match_least_squares_with_station_fixed_effects(spark, sample):
    daily_means = run_sql(build_statement("station_daily_means"), sample).to_pandas(
        date_as_object=False
    )
    month_keys = ["country_code", "parameter", "year", "month"]
    with_year_month = daily_means.assign(
        year=daily_means.date.dt.year, month=daily_means.date.dt.month
    )
    monthly_means = (
        with_year_month.groupby([*month_keys, "location_id"])
        .daily_mean.mean()
        .reset_index()
    )
    joined = monthly_means.merge(
        countries.network_adjusted_levels(spark, sample).toPandas(),
        how="outer",
        on=month_keys,
    )
    assert not joined.isna().any(axis=None)
    for _, rows in joined.groupby(["country_code", "parameter", "segment_start"]):
        months, stations = (
            pd.get_dummies(key, dtype=float)
            for key in (rows.year * 12 + rows.month, rows.location_id)
        )
        design = np.vstack(
            [
                np.hstack([months, stations]),
                np.repeat([0, 1], [months.shape[1], stations.shape[1]]),
            ]
        )
        solution, _, rank, _ = np.linalg.lstsq(design, [*rows.daily_mean, 0])
        assert rank == design.shape[1]
        assert rows.level.to_numpy() == pytest.approx(
            months.to_numpy() @ solution[: months.shape[1]], abs=1e-8
        )


def test_months_without_shared_stations_are_fitted_as_separate_segments(
    spark, tmp_path
):
    monthly_means = [
        (1, 1, 10.0),
        (1, 2, 12.0),
        (2, 2, 20.0),
        (2, 3, 17.0),
        (3, 4, 50.0),
    ]
    rows = [
        reading(value, location_id=location_id, date=f"2023-0{month}-09")
        for location_id, month, value in monthly_means
    ]
    folder = write_folder(
        tmp_path,
        stations=[make_station(location_id=n) for n in (1, 2, 3)],
        measurements_daily=rows,
    )
    actual = collect_sorted(
        countries.network_adjusted_levels(spark, folder),
        "month",
        "segment_start",
        "level",
    )
    assert [start for _, start, _ in actual] == [date(2023, 1, 1)] * 3 + [
        date(2023, 4, 1)
    ]
    assert [level for *_, level in actual] == pytest.approx([14, 16, 13, 50])


def test_yearly_profiles_are_scored_with_model_fitted_on_all_years(spark, odd):
    def run_reference_query(name):
        return run_sql(build_statement(name), odd).to_pandas()

    standardized = run_reference_query("standardized_profiles")
    clean = run_reference_query("clean_measurements")
    values, z_scores = (
        standardized.pivot(index="location_id", columns="feature", values=name)
        for name in ("value", "z")
    )
    audit = (
        run_reference_query("profile_repair_audit")
        .query("profile == 'extended'")
        .set_index("feature")
    )
    loadings = np.array(
        [
            row * np.sign(row[np.abs(row).argmax()])
            for row in np.linalg.svd(z_scores.to_numpy())[2][:3]
        ]
    )

    def aggregate_features(prefix, rows, statistic):
        return (
            rows.groupby(["location_id", "year", "parameter"])
            .value.agg(statistic)
            .unstack()
            .add_prefix(f"{prefix}_")
        )

    seasonal_features = [
        aggregate_features(prefix, clean[clean.season == season], "mean")
        for prefix, season in (("winter", "Zima"), ("summer", "Lato"))
    ]
    yearly_profiles = pd.concat(
        [
            aggregate_features("mean", clean, "mean"),
            aggregate_features("std", clean, "std"),
            *seasonal_features,
        ],
        axis=1,
    )
    yearly_profiles = (
        yearly_profiles.reindex(columns=z_scores.columns)
        .loc[z_scores.index]
        .sort_index()
    )
    repaired = yearly_profiles.fillna(audit.fill_value).clip(
        upper=audit.cap_value, axis=1
    )
    expected = ((repaired - values.mean()) / values.std(ddof=0)).fillna(
        0
    ).to_numpy() @ loadings.T

    actual = (
        profiles.profile_model_scoring(spark, odd)
        .toPandas()
        .set_index(["location_id", "year"])
        .sort_index()
    )
    assert list(actual.index) == list(yearly_profiles.index) and list(
        actual.measured
    ) == list(yearly_profiles.count(axis=1))
    assert actual[["pc1", "pc2", "pc3"]].to_numpy() == pytest.approx(expected)
