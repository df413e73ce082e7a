"""Check queries against hand-calculated results for a small station network.

Station 1 (XA) reports pm25 values of 10, 20, 30 on 1-3 January 2023 (the 20 is duplicated), an outlier of 900 on the
4th, and 30 a year later. Station 2 (XA, 11 km north) reports 16, 18, 2, 20 on 1-4 January. Station 3 (XB) reports o3
in July, once with a unit and once without. Station 4 has no readings, and station 5 is outside Europe.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from airshed.plans.episodes import stuck_runs
from airshed.queries import catalog
from tests.build import (
    make_archive,
    delivery,
    location,
    make_location_page,
    reading,
    series,
    make_station,
    collect_sorted,
    write_folder,
)

SECOND_STATION = {"location_id": 2, "latitude": 50.1}
THIRD_STATION = {
    "location_id": 3,
    "country_code": "XB",
    "country_name": "Borea",
    "longitude": -0.5,
}
XA, XB = ("XA", "Avaria"), ("XB", "Borea")
REQUEST = ("2022-01-01T00:00:00Z", "2025-12-31T23:59:59Z", 1000)

INPUT_TABLES = {
    "stations": [
        make_station(**overrides)
        for overrides in (
            {},
            SECOND_STATION,
            THIRD_STATION,
            {"location_id": 4},
            {"location_id": 5, "latitude": 9},
        )
    ],
    "measurements_daily": [
        *series([10, 20, 30, 900]),
        *series([None, 20]),
        *series([30], date(2024, 1, 1)),
        *series([16, 18, 2, 20], **SECOND_STATION),
        reading(90.0, date="2023-07-01", parameter="o3", **THIRD_STATION),
        reading(120.0, date="2023-07-01", parameter="O3", unit=None, **THIRD_STATION),
        reading(7.0, date="2021-05-05", parameter="no2"),
        reading(-1.0),
    ],
    "country_config": [
        {
            "country_code": code,
            "country_name": name,
            "in_europe": True,
            "in_global": False,
        }
        for code, name in (XA, ("XC", "Cimmeria"))
    ],
    "api_countries": [{"list_pos": 0, "countries_id": 5, "code": "XA"}],
    "location_pages": [
        make_location_page(
            1,
            [location(1, {11: 2, 12: 10}), location(8, {13: 1, 14: 2, 15: 2})],
            found=2,
        ),
        make_location_page(2, [location(1, {11: 2, 12: 10})], found=">7", page=3),
        make_location_page(3, [], page=4, http_status=500),
    ],
    "reading_feed": [
        delivery(1, 31, 5.0),
        delivery(1, 31, 5.0),
        delivery(2, 31, 6.0, minute=120),
    ],
}

# The clean pm25 values of XA are 2, 10, 16, 18, 20, 20, 20, 30 in 2023, and 30 in 2024.
PM25 = (9, 166 / 9, 16, 20, 20, 700 / 9)
O3 = (2, 105, 97.5, 105, 112.5, 50)
EXPECTED_ROWS = {
    "year_over_year_change": [
        (*XA, 2023, 1, "pm25", 17, None, None, 75, None),
        (*XA, 2024, 1, "pm25", 30, 17, 30 / 17, 100, 75),
        (*XB, 2023, 7, "o3", 105, None, None, 50, None),
    ],
    "seasonality_heatmap": [
        ("XA", "pm25", 166 / 9, *[None] * 11, 166 / 9, 9),
        ("XB", "o3", *[None] * 6, 105, *[None] * 5, 105, 2),
    ],
    "seasonal_rollups": [
        *[("country", "XA", "ALL", "pm25", *PM25), ("country", "XB", "ALL", "o3", *O3)],
        *[
            ("country_season", "XA", "Zima", "pm25", *PM25),
            ("country_season", "XB", "Lato", "o3", *O3),
        ],
        *[
            ("overall", "ALL", "ALL", "pm25", *PM25),
            ("overall", "ALL", "ALL", "o3", *O3),
        ],
        *[
            ("season", "ALL", "Zima", "pm25", *PM25),
            ("season", "ALL", "Lato", "o3", *O3),
        ],
    ],
    "country_daily_series": [
        ("XA", "pm25", date(2023, 1, 1), 2, 1, 13, 13, 16),
        ("XA", "pm25", date(2023, 1, 2), 2, 2, 19, 19, 20),
        ("XA", "pm25", date(2023, 1, 3), 2, 1, 16, 16, 30),
        ("XA", "pm25", date(2023, 1, 4), 1, 1, 20, 20, 20),
        ("XA", "pm25", date(2024, 1, 1), 1, 1, 30, 30, 30),
        ("XB", "o3", date(2023, 7, 1), 1, 1, 105, 105, 105),
    ],
    "country_episodes": [
        ("XA", "pm25", date(2023, 1, 2), date(2023, 1, 2), 1, 19, 2),
        ("XA", "pm25", date(2023, 1, 4), date(2023, 1, 4), 1, 20, 1),
        ("XA", "pm25", date(2024, 1, 1), date(2024, 1, 1), 1, 30, 1),
        ("XB", "o3", date(2023, 7, 1), date(2023, 7, 1), 1, 105, 1),
    ],
    "annual_exceedance_days": [
        (1, "pm25", 2023, "XA", 3, 2, 200 / 3, 20, 29.8),
        (1, "pm25", 2024, "XA", 1, 1, 100, 30, 30),
        (2, "pm25", 2023, "XA", 4, 3, 75, 14, 19.94),
        (3, "o3", 2023, "XB", 1, 1, 100, 105, 105),
    ],
    "map_grid_cells": [
        (50, 10, "pm25", 2023, 2, 17, 20, 7, 500 / 7),
        (50, 10, "pm25", 2024, 1, 30, 30, 1, 100),
        (50, -1, "o3", 2023, 1, 105, 105, 1, 100),
    ],
    "network_adjusted_levels": [
        ("XA", "pm25", 2023, 1, date(2023, 1, 1), 2, 17, 17),
        ("XA", "pm25", 2024, 1, date(2023, 1, 1), 1, 30, 27),
        ("XB", "o3", 2023, 7, date(2023, 7, 1), 1, 105, 105),
    ],
    "station_map_layer": [
        (
            *make_station().values(),
            5,
            1,
            date(2023, 1, 1),
            date(2024, 1, 1),
            None,
            None,
            None,
            22,
            80,
        ),
        (
            *make_station(**SECOND_STATION).values(),
            4,
            1,
            date(2023, 1, 1),
            date(2023, 1, 4),
            None,
            None,
            None,
            14,
            75,
        ),
        (
            *make_station(**THIRD_STATION).values(),
            2,
            1,
            date(2023, 7, 1),
            date(2023, 7, 1),
            None,
            105,
            None,
            None,
            50,
        ),
        (*make_station(location_id=4).values(), 0, 0, *[None] * 7),
    ],
    "seasonal_station_types": [
        (1, 22, None, "smog"),
        (2, 14, None, "neither"),
        (3, None, 105, "neither"),
    ],
    "unit_mix_audit": [
        ("pm25", "µg/m³", 9, 2, 0, 166 / 9, 30, 700 / 9),
        ("o3", "µg/m³", 1, 1, 1, 90, 90, 0),
        ("o3", "", 1, 1, 1, 120, 120, 100),
    ],
    "repeated_reading_audit": [
        (1, "pm25", 5, 4, 1, 0, 1, 0),
        (2, "pm25", 4, 4, 0, 0, 0, 0),
        (3, "o3", 2, 1, 1, 1, 0, 30),
    ],
    "outlier_filter_impact": [
        ("XA", 2023, "pm25", 9, 8, 7, 6, 1036 / 9, 17, 900, 30),
        ("XA", 2024, "pm25", 1, 1, 1, 1, 30, 30, 30, 30),
        ("XB", 2023, "o3", 2, 2, 1, 1, 105, 105, 120, 120),
    ],
    "outlier_neighbour_review": [
        (1, "pm25", date(2023, 1, 4), 1, 900, 1, 1, "confirmed")
    ],
    "preset_difference": [
        (*XA, 2021, 5, "no2", 1, 0, -1, 7, None, 7, None),
        (*XA, 2023, 1, "pm25", 8, 8, 0, 17, 17, 19, 19),
        (*XA, 2024, 1, "pm25", 1, 1, 0, 30, 30, 30, 30),
        (*XB, 2023, 7, "o3", 1, 2, 1, 90, 105, 90, 105),
    ],
    "dataset_summary": [
        *[("countries", "", 2, None, None), ("stations", "", 3, None, None)],
        *[
            ("first_date", "", None, date(2023, 1, 1), None),
            ("last_date", "", None, date(2024, 1, 1), None),
        ],
        *[
            ("readings", "pm25", 9, None, 1),
            ("median", "pm25", 20, None, None),
            ("who_limit", "pm25", 15, None, None),
        ],
        *[
            ("readings", "o3", 2, None, 2),
            ("median", "o3", 105, None, None),
            ("who_limit", "o3", 100, None, None),
        ],
        *[("top_country", "Avaria", 9, None, 1), ("top_country", "Borea", 2, None, 2)],
    ],
    "quality_report": [
        *[
            ("load", "stations", 5),
            ("load", "measurements", 14),
            ("load", "profiles", 1),
        ],
        *[("stations", "outside_box", 1), ("stations", "kept", 4)],
        *[
            ("measurements", "out_of_window", 1),
            ("measurements", "negative", 1),
            ("measurements", "above_ceiling", 0),
        ],
        *[
            ("measurements", "kept", 11),
            ("measurements", "removed", 3),
            ("measurements", "removed_pct", 300 / 14),
        ],
        *[
            ("profiles", "kept", 1),
            ("profiles", "imputed", 0),
            ("profiles", "capped", 0),
        ],
        *[("extended", "kept", 3), ("monthly", "rows", 3)],
    ],
    "country_coverage": [
        (False, *XA, 4, 12),
        (False, "XC", "Cimmeria", 0, 0),
        (True, "TOTAL", "TOTAL", 5, 14),
    ],
    "station_pollutant_sets": [("XA", "2,10", 1, 2, 1), ("XA", "1,2", 2, 1, 1)],
    "location_page_completeness": [(5, True, 3, 2, 2, 3, 2, 7)],
    "sensor_request_manifest": [
        (11, "sensors/11/days", *REQUEST, 1, 2, 2),
        (13, "sensors/13/days", *REQUEST, 8, 1, 1),
        (14, "sensors/14/days", *REQUEST, 8, 2, 1),
        (15, "sensors/15/days", *REQUEST, 8, 2, 1),
    ],
    "station_registry_upsert": [
        (*make_station(station_name="Site 1").values(), "updated"),
        *(
            (*make_station(**overrides).values(), "untouched")
            for overrides in (SECOND_STATION, THIRD_STATION, {"location_id": 4})
        ),
        (*make_station(location_id=8, station_name="Site 8").values(), "inserted"),
    ],
    # The measurement period ended on 1 November at 23:00, which is 1,453 hours before noon on 1 January.
    "feed_delivery_audit": [(7, 2, 1, 1, 2, 1454, 1455, date(2026, 1, 1))],
}


def normalize_rows(rows) -> list:
    rounded_rows = (
        tuple(round(float(x), 8) if isinstance(x, int | float) else x for x in row)
        for row in rows
    )
    return sorted(rounded_rows, key=repr)


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    """Yield futures keyed by query name. Queries run concurrently because a single query leaves most cores idle."""
    input_dir = write_folder(tmp_path_factory.mktemp("network"), **INPUT_TABLES)
    queries = catalog()
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda name: queries[name](spark, input_dir).collect(), name
            )
            for name in EXPECTED_ROWS
        }


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(running, name):
    assert normalize_rows(running[name].result()) == normalize_rows(EXPECTED_ROWS[name])


def test_station_ranking_requires_thirty_days_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    values_by_station = {
        1: [9] * 30,
        2: [99] * 29,
        3: [20] * 30,
        4: [20] * 31,
        5: [10] * 30,
    }
    input_dir = write_folder(
        tmp_path,
        stations=[
            make_station(location_id=location_id) for location_id in values_by_station
        ],
        measurements_daily=[
            row
            for location_id, values in values_by_station.items()
            for row in series(values, location_id=location_id)
        ],
    )
    ranking_df = catalog()["most_polluted_stations"](spark, input_dir)
    assert collect_sorted(
        ranking_df, "place", "location_id", "annual_mean", "days_above"
    ) == [
        (1, 3, 20, 30),
        (2, 4, 20, 31),
        (3, 5, 10, 0),
    ]


def test_detects_stuck_sensor_when_station_also_has_working_sensor(spark):
    rows = (
        series([5] * 10)
        + series(range(10, 20))
        + series([8] * 6 + [None, 8], location_id=2)
    )
    runs_df = make_archive(spark, rows).clean.map(stuck_runs).union()
    assert collect_sorted(
        runs_df, "location_id", "value", "days", "readings_per_day"
    ) == [(1, 5, 10, 2)]


def test_interpolation_weights_stations_by_inverse_squared_distance(spark, tmp_path):
    input_dir = write_folder(tmp_path, **INPUT_TABLES)
    surface_df = catalog()["interpolated_pollution_surface"](spark, input_dir).filter(
        "grid_lon = 10 AND year = 2023"
    )
    # Distances from stations 1 and 2 in degrees (111.195 km per degree), clamped to a minimum of 1 km.
    distances_by_lat = {
        49.75: (0.25, 0.35),
        50.0: (1 / 111.195, 0.1),
        50.25: (0.25, 0.15),
    }
    expected = {
        lat: (20 / d1**2 + 14 / d2**2) / (1 / d1**2 + 1 / d2**2)
        for lat, (d1, d2) in distances_by_lat.items()
    }
    assert dict(collect_sorted(surface_df, "grid_lat", "estimate")) == pytest.approx(
        {**expected, 50.5: 14}
    )
