"""Test profile building and repair against hand-computed results."""

from datetime import date

import pytest

from airshed.plans import profiles
from tests.build import make_archive, frame, reading, series, collect_sorted

ALL = ["no2", "o3", "pm10", "pm25"]


def make_seasonal_readings(location_id, pollutants, **overrides):
    """Return two winter and two summer readings for each pollutant."""
    seasonal_series = (
        series(
            [10, 12], start, location_id=location_id, parameter=pollutant, **overrides
        )
        for pollutant in pollutants
        for start in (date(2023, 1, 1), date(2023, 7, 1))
    )
    return [row for rows in seasonal_series for row in rows]


def build_simple_profiles(spark, readings):
    return profiles.build_raw_profiles(frame(spark, "measurements_daily", readings))


def build_extended_profiles(spark, readings):
    stats_df = profiles.series_statistics(make_archive(spark, readings).clean.union())
    return profiles.build_extended_profile_repair(stats_df).repaired()


def test_only_extended_profiles_allow_half_pollutant_coverage_or_null_city(spark):
    readings = (
        make_seasonal_readings(1, ALL)
        + make_seasonal_readings(2, ALL[:2])
        + make_seasonal_readings(3, ALL[:1])
        + make_seasonal_readings(4, ALL, city=None)
    )
    assert collect_sorted(build_simple_profiles(spark, readings), "location_id") == [1]
    assert collect_sorted(build_extended_profiles(spark, readings), "location_id") == [
        1,
        2,
        4,
    ]


def test_pollutant_missing_from_all_stations_is_not_required_and_stays_null(spark):
    readings = make_seasonal_readings(1, ALL[:3]) + make_seasonal_readings(2, ALL[:2])
    assert collect_sorted(
        build_simple_profiles(spark, readings), "location_id", "pm25"
    ) == [(1, None), (2, None)]
    assert collect_sorted(
        build_extended_profiles(spark, readings), "mean_pm10", "mean_pm25"
    ) == [(11, None), (11, None)]


def test_all_null_stddev_still_counts_toward_total_features(spark):
    april_readings = [
        reading(location_id=n, parameter=pollutant, date="2023-04-01")
        for n in (3, 4)
        for pollutant in ALL[:n]
    ]
    assert collect_sorted(
        build_extended_profiles(spark, april_readings), "location_id", "std_no2"
    ) == [(4, None)]


def test_simple_profiles_use_raw_readings_and_extended_use_cleaned(spark):
    readings = series([5, 5, 5, 5, 105])
    assert build_simple_profiles(spark, readings).first().pm25 == 25
    assert collect_sorted(
        build_extended_profiles(spark, readings), "mean_pm25", "std_pm25"
    ) == [(5, 0)]


def test_nulls_are_imputed_before_cap_is_computed(spark):
    rows = [
        (n, value, 1.0, 1.0) for n, value in enumerate([1.0, 2.0, 3.0, 100.0, None])
    ]
    rows += [(5, 900.0, None, None), (99, 900.0, 1.0, 1.0)]
    raw_df = spark.createDataFrame(
        rows, "Location_ID bigint, ` PM25 ` double, NO2 double, o3 double"
    )
    repair = profiles.build_simple_profile_repair(
        raw_df, spark.range(6).toDF("location_id")
    )
    assert collect_sorted(repair.repaired(), "pm25") == pytest.approx(
        [1, 2, 2.5, 3, 98.06]
    )
    assert repair.audit().filter("feature = 'pm25'").first()[1:] == pytest.approx(
        (5, 1, 2.5, 1, 98.06)
    )


def test_rejects_column_names_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="differ only in case"):
        profiles.build_simple_profile_repair(
            spark.sql("SELECT 1 AS pm25, 2 AS ` pm25`"), spark.range(1)
        )
