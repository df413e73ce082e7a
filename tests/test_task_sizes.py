"""Task count scales with table size, keeping rows per task bounded without changing results."""

import uuid
from contextlib import contextmanager

import pytest

from airshed.operators.skew import split_skewed_keys
from airshed.plans.episodes import regional_episodes
from airshed.queries import catalog
from airshed.queries.sql import build_statement
from airshed.session import MAX_GROUP_ROWS, ROWS_PER_TASK, session_settings
from tests.build import collect_sorted
from tests.compare import assert_same_rows, get_physical_plan, run_sql

QUERIES_WITH_SQL = [
    "stuck_sensor_runs",
    "repeated_reading_audit",
    "monthly_aggregates_refresh",
    "pollutant_correlations",
    "rolling_station_means",
    "pm25_estimation",
    "measurement_upsert",
    "bi_csv_export",
    "pollution_episodes",
    "annual_exceedance_days",
    "country_daily_series",
    "outlier_neighbour_review",
    "station_daily_means",
    "country_episodes",
    "preprocess_full_run",
    "robust_station_trends",
    "monthly_anomalies",
]
QUERIES_WITHOUT_SQL = [
    "next_day_exceedance_forecast",
    "regional_episodes",
    "network_adjusted_levels",
]
QUERIES_PARTITIONED_BY_VALUE = [
    "stuck_sensor_runs",
    "repeated_reading_audit",
]


@contextmanager
def stage_widths(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    task_counts.extend(stage.numTasks for stage in stages)


@pytest.mark.parametrize("name", QUERIES_PARTITIONED_BY_VALUE)
def test_skewed_stations_are_also_repartitioned(spark, tiny, name):
    with session_settings(spark, {ROWS_PER_TASK: 500, MAX_GROUP_ROWS: 1000}):
        result_df = catalog()[name](spark, tiny)
        assert get_physical_plan(result_df).count("REPARTITION_BY_NUM") == 2
        assert_same_rows(result_df, run_sql(build_statement(name), tiny))


@pytest.mark.parametrize("size", [2000, 8000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_shuffle_join_keeps_partition_sizes_bounded(spark, small_broadcasts, size, how):
    left_df = spark.range(size).selectExpr("id DIV 4 AS key", "id")
    right_df = spark.range(10, size // 4).selectExpr("id AS key", "-id AS other")
    with session_settings(spark, {ROWS_PER_TASK: 250}):
        joined_df = (
            split_skewed_keys(left_df, "key").join(right_df, how).gathered().union()
        )
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_sizes_df.selectExpr("max(count)").first()[0] < 500


def test_cell_day_aggregation_scales_task_count_with_input_size(spark):
    daily_df = spark.range(0, 200, 1, 2).selectExpr(
        "'pm25' AS parameter",
        "date_add(DATE '2023-03-30', int(id % 4)) AS date",
        "50.5D AS latitude",
        "double(2 * (id DIV 8)) AS longitude",
        "20D AS daily_mean",
        "1 AS above_who",
    )
    with session_settings(spark, {ROWS_PER_TASK: 10}), stage_widths(
        spark
    ) as task_counts:
        assert collect_sorted(
            regional_episodes(daily_df, 200), "origin_lon", "cell_days"
        ) == [(2 * n, 4) for n in range(25)]
    assert max(task_counts) >= 20
