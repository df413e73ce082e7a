"""Cleaning rules, checked against manually computed results."""

from dataclasses import replace
from datetime import date
from math import nan

import pytest

from airshed.config import BASIC, FULL
from airshed.plans.audits import cleaning_funnel, find_metadata_conflicts
from airshed.plans.countries import compute_monthly_aggregates
from airshed.plans.stations import clean_stations, get_rejected_stations
from airshed.plans.units import convert_to_mass_units
from tests.build import (
    make_archive,
    frame,
    reading,
    series,
    make_station,
    collect_sorted,
)


def clean(spark, readings, **options):
    return make_archive(spark, readings, **options).clean.union()


def test_station_dedup_uses_first_record_with_coordinates_and_bounding_box_is_inclusive(
    spark,
):
    records = [(1, 10, 10), (1, 50, 10), (2, nan, 10), (2, 51, 10), (2, 52, 10)]
    records += [(3, 34, -25), (4, 72, 45), (5, 33.99, 0)]
    raw_df = frame(
        spark,
        "stations",
        [
            make_station(location_id=n, latitude=lat, longitude=lon)
            for n, lat, lon in records
        ],
    )
    raw_df = raw_df.orderBy("ingest_seq", ascending=False)
    assert collect_sorted(clean_stations(raw_df), "location_id", "latitude") == [
        (2, 51),
        (3, 34),
        (4, 72),
    ]
    assert collect_sorted(
        get_rejected_stations(raw_df), "ingest_seq", "latitude", "reason"
    ) == [
        (0, 10, "outside_box"),
        (1, 50, "repeat"),
        (2, None, "no_coordinates"),
        (4, 52, "repeat"),
        (7, 33.99, "outside_box"),
    ]


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 4, 10], [1, 2, 3, 4, 10]),
        ([1, 2, 3, 4, 10.25], [1, 2, 3, 4]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
        ([7], [7]),
        ([5, 5, 5, 5, 6, 5000, 5000, 5000, nan], [5, 5, 5, 5]),
    ],
    ids=[
        "on the fence",
        "over the fence",
        "flat series",
        "one reading",
        "impossible values shape no fence",
    ],
)
def test_iqr_outlier_bounds(spark, values, kept):
    assert collect_sorted(clean(spark, series(values)), "value") == kept


def test_outlier_removal_can_be_disabled(spark):
    archive = make_archive(
        spark, series([5, 5, 5, 5, 600]), preset=replace(FULL, drop_outliers=False)
    )
    assert (archive.clean.union().count(), archive.rejected().count()) == (5, 0)


def test_valid_range_is_inclusive_and_guideline_threshold_is_exclusive(spark):
    assert collect_sorted(
        clean(spark, series([0, 500, 500.25], parameter="o3")), "value"
    ) == [0, 500]
    assert collect_sorted(clean(spark, series([15, 15.25])), "value", "above_who") == [
        (15, 0),
        (15.25, 1),
    ]


def test_other_columns_pass_through_with_nan_as_null(spark):
    row = clean(
        spark,
        [
            reading(
                0.05,
                parameter="no2",
                unit="ppm",
                latitude=nan,
                date="2023-12-31T23:00:00Z",
            )
        ],
    ).first()
    assert (row.value, row.unit, row.above_who, row.latitude) == (0.05, "ppm", 0, None)
    assert (row.date, row.year, row.month, row.season) == (
        date(2023, 12, 31),
        2023,
        12,
        "Zima",
    )


def test_unit_conversion_applies_only_to_gases_in_ppm(spark):
    parameter_units = [(" NO2", "ppm"), ("o3", "ppm"), ("o3", None), ("pm25", "ppm")]
    raw_df = frame(
        spark,
        "measurements_daily",
        [reading(1.0, parameter=name, unit=unit) for name, unit in parameter_units],
    )
    converted = [
        (round(value), unit)
        for value, unit in collect_sorted(
            convert_to_mass_units(raw_df), "value", "unit"
        )
    ]
    assert converted == [(1, None), (1, "ppm"), (1913, "µg/m³"), (1995, "µg/m³")]


def test_presets_differ_in_name_normalization_date_window_and_exceedance_flag(spark):
    readings = [reading(1.0, parameter=" PM25 "), reading(2.0, date="2021-12-31")]
    full_df = clean(spark, readings)
    basic_df = clean(spark, readings, preset=BASIC)
    assert collect_sorted(full_df, "parameter", "value") == [("pm25", 1.0)]
    assert collect_sorted(basic_df, "parameter", "value") == [("pm25", 2.0)]
    assert "above_who" not in basic_df.columns


def test_rejection_reason_is_first_failed_rule(spark):
    invalid_by_reason = {
        "bad_date": reading(None, date="2023-02-30"),
        "missing_value": reading(nan, parameter="so2"),
        "unknown_parameter": reading(parameter=None, date="1999-01-01"),
        "out_of_window": reading(-1.0, date="2026-01-01"),
        "negative": reading(-1.0, location_id=None),
        "above_ceiling": reading(1000.5, location_id=None),
        "no_station_id": reading(location_id=None),
        "outlier": reading(900.0, location_id=2),
    }
    readings = [{**row, "unit": reason} for reason, row in invalid_by_reason.items()]
    readings += [
        *series([5, 5, 5, 5], location_id=2, unit="invalid_station"),
        reading(),
    ]
    archive = make_archive(spark, readings, stations=[make_station()])
    assert all(
        expected == reason
        for expected, reason in collect_sorted(archive.rejected(), "unit", "reason")
    )
    steps = collect_sorted(
        cleaning_funnel(archive), "step", "rows_in", "rows_removed", "rows_out"
    )
    assert steps == [(n + 1, 13 - n, 1, 12 - n) for n in range(8)] + [(9, 5, 4, 1)]


def test_monthly_aggregates_combine_sensors_and_drop_null_countries(spark):
    readings_df = clean(
        spark,
        [
            *(reading(value) for value in (10.0, 20.0, 30.0, 40.0)),
            reading(country_name=None),
        ],
    )
    metric_columns = ["p25", "median", "p75", "max", "count", "pct_above_who"]
    assert collect_sorted(compute_monthly_aggregates(readings_df), *metric_columns) == [
        (17.5, 25.0, 32.5, 40.0, 4, 75.0)
    ]
    assert collect_sorted(
        compute_monthly_aggregates(readings_df, replace(FULL, drop_null_keys=False)),
        "count",
    ) == [1, 4]


def test_station_columns_are_compared_exactly_with_nan_as_null(spark):
    readings = [
        reading(city=None),
        reading(city=""),
        reading(location_id=2),
        reading(location_id=None),
    ]
    readings += [
        reading(location_id=3, latitude=nan),
        reading(location_id=3, latitude=None),
    ]
    stations = [
        make_station(city=None),
        make_station(location_id=2, latitude=0.0),
        make_station(location_id=9),
    ]
    conflicts_df = find_metadata_conflicts(make_archive(spark, readings, stations))
    assert collect_sorted(conflicts_df, *conflicts_df.columns) == [
        (1, "valid", 2, 2, 1),
        (2, "rejected", 1, 1, None),
        (3, "unknown", 2, 1, None),
    ]
