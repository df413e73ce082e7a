"""Test physical plan properties that affect scalability."""

import re

import pytest

from airshed.queries import catalog
from airshed.session import session_settings
from tests.compare import get_physical_plan

PER_SERIES_QUERIES = [
    "station_completeness",
    "rolling_station_means",
    "annual_exceedance_days",
    "pollution_episodes",
    "monthly_anomalies",
    "station_trends",
    "robust_station_trends",
    "seasonal_trend_model",
    "repeated_reading_audit",
    "station_pollutant_stats",
]


@pytest.fixture
def plan(spark, tiny):
    def explain(name, **settings):
        with session_settings(
            spark, {"spark.sql.maxMetadataStringLength": 2000, **settings}
        ):
            return get_physical_plan(catalog()[name](spark, tiny))

    return explain


@pytest.mark.parametrize("name", PER_SERIES_QUERIES)
def test_cleaning_and_per_series_query_share_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(location_id#\w+, parameter", plan_text
            )
        )
        == 1
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_station_join_reuses_series_shuffle_when_broadcast_is_disabled(plan):
    plan_text = plan(
        "rolling_station_means", **{"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert plan_text.count("Exchange") == 2


def test_scan_prunes_columns_and_pushes_down_date_filter(plan):
    scan = next(
        line
        for line in plan("station_trends").splitlines()
        if "measurements_daily" in line
    )
    assert (
        "ReadSchema: struct<date:string,location_id:bigint,parameter:string,value:double>"
        in scan
    )
    assert "GreaterThanOrEqual(date,2022-01-01)" in scan


def test_expensive_parsing_runs_once_per_row(plan):
    assert plan("clean_measurements").count("regexp_replace") == 1
    assert plan("ingest_stations").count("from_json") == 1


def test_top_n_queries_apply_partial_limit_before_shuffle(plan):
    assert "row_number(), 3, Partial" in plan("most_polluted_stations")
    assert "row_number(), 50, Partial" in plan("first_stations_per_country")
