"""Task size stays bounded as the table grows when aggregating the equations for the adjusted levels."""

import re

import pytest

from airshed.operators.skew import spread_by
from airshed.plans.levels import fit_adjusted_levels, station_months
from airshed.session import ROWS_PER_TASK, session_settings
from airshed.sources.scratch import stage_to_parquet
from tests.build import collect_sorted
from tests.compare import get_physical_plan


def test_month_pattern_aggregation_scales_partition_count(spark):
    # The station id is a bitmask of the months it reports in (out of six), so every station has a unique pattern.
    slots_df = spark.range(64 * 6).selectExpr(
        "id DIV 6 AS location_id", "int(id % 6) AS slot"
    )
    daily_df = slots_df.filter("bit_get(location_id, slot) = 1").selectExpr(
        "location_id",
        "'pm25' AS parameter",
        "make_date(2023, slot + 1, 1) AS date",
        "double(10 * slot + location_id) AS daily_mean",
    )
    # Stage to Parquet to prevent Spark from constant-folding the keys.
    monthly_df = stage_to_parquet(
        station_months(daily_df).selectExpr("*", "'PL' AS country_code")
    )
    with session_settings(spark, {ROWS_PER_TASK: 2}):
        levels_df = fit_adjusted_levels(monthly_df, 192)
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(.*start#.*, (\d+)\), ",
        get_physical_plan(levels_df),
    )
    assert int(num_partitions) >= 96
    assert collect_sorted(levels_df, "level") == pytest.approx([32, 42, 52, 62, 72, 82])


def test_skewed_country_month_is_split_across_partitions(spark, monkeypatch):
    # All 1,024 ids are odd, so every station reports in January, plus a unique subset of ten other months.
    slots_df = spark.range(1024 * 11).selectExpr(
        "2 * (id DIV 11) + 1 AS location_id", "int(id % 11) AS slot"
    )
    daily_df = slots_df.filter("bit_get(location_id, slot) = 1").selectExpr(
        "location_id",
        "'pm25' AS parameter",
        "make_date(2023, slot + 1, 1) AS date",
        "double(10 * slot + location_id) AS daily_mean",
    )
    monthly_df = stage_to_parquet(
        station_months(daily_df).selectExpr("*", "'PL' AS country_code")
    )
    captured_dfs = []

    def spread_by_spy(*args):
        captured_dfs.append(spread_by(*args))
        return captured_dfs[-1]

    monkeypatch.setattr("airshed.plans.levels.spread_by", spread_by_spy)
    with session_settings(spark, {ROWS_PER_TASK: 48}):
        levels_df = fit_adjusted_levels(monthly_df, monthly_df.count())
    [repartitioned_df] = captured_dfs
    partition_sizes_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.selectExpr("max(count)").first()[0] < 512
    actual = collect_sorted(levels_df, "month", "stations", "level")
    assert actual == [
        (slot + 1, 512 if slot else 1024, pytest.approx(1024 + 10 * slot))
        for slot in range(11)
    ]
