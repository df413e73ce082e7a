"""Detect pollution episodes per station, per country and across neighbouring grid cells."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from airshed.functions.sql import aliased_columns, explode_records
from airshed.operators.components import connected_components
from airshed.operators.frames import with_columns, with_streak_id
from airshed.operators.skew import lookup_join, spread_by
from airshed.plans.maps import CELL_KEYS, with_grid_cell
from airshed.plans.series import SERIES_PARTITION
from airshed.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from airshed.sources.scratch import checkpoint, create_snapshot, stage_to_parquet

_SPAN_AGGREGATES = {
    "start_date": "min(date)",
    "end_date": "max(date)",
    "days": "int(count(*))",
}
_MAJORITY_ABOVE_GUIDELINE = "2 * sum(above_who) > count(*)"
# Partition by the hash of the value, because a window on a floating-point key would trigger another shuffle.
_SERIES_BUCKET_KEYS = [*SERIES_KEYS, "lane"]


def station_episodes(days: DataFrame) -> DataFrame:
    """Find runs of consecutive days above the guideline in each series. A missing day ends a run."""
    runs = with_streak_id(days.filter("above_who = 1"), SERIES_KEYS).groupBy(
        *SERIES_KEYS, "run"
    )
    aggregates = aliased_columns(
        **_SPAN_AGGREGATES,
        mean_value="avg(daily_mean)",
        peak_value="max(daily_mean)",
        peak_date="min(struct(-daily_mean AS lowness, date)).date",
    )
    return runs.agg(*aggregates).drop("run")


def stuck_runs(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs where a series reported the same value on at least ``min_days`` consecutive days.

    Other sensors may report different values during a run. If ``readings_per_day`` is high, a run may be coincidental.
    """
    daily_count = f"sum(readings) OVER ({SERIES_PARTITION}, date)"
    return _find_long_runs(
        with_columns(
            _aggregate_daily_values(_with_value_bucket(readings)),
            day_readings=daily_count,
        ),
        min_days,
    )


def crowded_stuck_runs(readings: DataFrame, size: int, min_days: int = 7) -> DataFrame:
    """Compute :func:`stuck_runs` for about ``size`` readings from skewed series, partitioning each series by value."""
    daily_counts = create_snapshot(
        readings.groupBy(*SERIES_DAY_KEYS).agg(
            *aliased_columns(day_readings="count(*)")
        )
    )
    bucketed = _with_value_bucket(lookup_join(readings, daily_counts, SERIES_DAY_KEYS))
    return _find_long_runs(
        _aggregate_daily_values(
            spread_by(bucketed, _SERIES_BUCKET_KEYS, size), "day_readings"
        ),
        min_days,
    )


def _with_value_bucket(readings: DataFrame) -> DataFrame:
    return with_columns(readings, lane="hash(value)")


def _aggregate_daily_values(readings: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = readings.groupBy(*_SERIES_BUCKET_KEYS, "value", "date", *extra_keys)
    return grouped.agg(
        *aliased_columns(readings="count(*)", above_who="max(above_who)")
    )


def _find_long_runs(daily_values: DataFrame, min_days: int) -> DataFrame:
    run_keys = [*_SERIES_BUCKET_KEYS, "value"]
    aggregates = aliased_columns(
        **_SPAN_AGGREGATES,
        above_who="max(above_who)",
        readings_per_day="avg(day_readings)",
    )
    runs = (
        with_streak_id(daily_values, run_keys)
        .groupBy(*run_keys, "run")
        .agg(*aggregates)
    )
    return runs.filter(f"days >= {min_days}").select(
        *SERIES_KEYS, *_SPAN_AGGREGATES, "value", "above_who", "readings_per_day"
    )


def country_episodes(station_days: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which most of a country's reporting stations exceeded the guideline."""
    series_keys = ["country_code", "parameter"]
    with_country = station_days.filter("country_code IS NOT NULL")
    staged = stage_to_parquet(
        with_country.select(
            *series_keys, "date", "location_id", "daily_mean", "above_who"
        )
    )
    country_days = staged.groupBy(*series_keys, "date").agg(
        *aliased_columns(
            polluted=_MAJORITY_ABOVE_GUIDELINE, mean_value="avg(daily_mean)"
        )
    )
    runs = with_streak_id(country_days.filter("polluted"), series_keys).groupBy(
        *series_keys, "run"
    )
    episodes = runs.agg(
        *aliased_columns(**_SPAN_AGGREGATES, peak_mean="max(mean_value)")
    ).drop("run")
    episode_days = create_snapshot(
        with_columns(episodes, date="explode(sequence(start_date, end_date))")
    )
    exceedances = lookup_join(
        staged.filter("above_who = 1"), episode_days, [*series_keys, "date"]
    )
    return exceedances.groupBy(*episodes.columns).agg(
        *aliased_columns(stations_affected="count(DISTINCT location_id)")
    )


def regional_episodes(station_days: DataFrame, size: int = 0) -> DataFrame:
    """Find connected components of polluted grid cell-days, from up to about ``size`` station-days with coordinates.

    A cell-day is polluted if most of its stations exceeded the guideline. Two cell-days are adjacent
    if they differ by at most one step in each of date, latitude and longitude.
    """
    cell_day_keys = ["parameter", "date", *CELL_KEYS]
    gridded = with_grid_cell(station_days).selectExpr(
        *cell_day_keys, "daily_mean", "above_who", "trunc(date, 'quarter') AS quarter"
    )
    # Few stations in a task share a cell, so a map-side aggregation would buffer an extra copy of nearly every row.
    # Partition each cell's rows by quarter, because consecutive days compress well in the shuffle.
    by_cell_day = spread_by(
        gridded, ["parameter", "quarter", *CELL_KEYS], size
    ).groupBy(*cell_day_keys, "quarter")
    cell_days = by_cell_day.agg(
        *aliased_columns(polluted=_MAJORITY_ABOVE_GUIDELINE, peak="max(daily_mean)")
    ).drop("quarter")
    nodes = checkpoint(
        with_columns(cell_days.filter("polluted"), node="monotonically_increasing_id()")
    )

    # Edges are undirected, so only half of the 26 neighbour offsets are needed.
    offsets = [offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)]
    neighbours_expr = explode_records(
        {
            "date": f"date_add(date, {day_offset})",
            "cell_lat": f"cell_lat + {lat_offset}",
            "cell_lon": f"cell_lon + {lon_offset}",
        }
        for day_offset, lat_offset, lon_offset in offsets
    )
    edges = nodes.selectExpr("node AS a", "parameter", neighbours_expr).join(
        nodes.selectExpr("node AS b", *cell_day_keys), cell_day_keys
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    episodes = labelled.groupBy(
        "parameter", *aliased_columns(episode="coalesce(component, node)")
    ).agg(
        *aliased_columns(
            origin="min(struct(date AS start_date, cell_lat AS origin_lat, cell_lon AS origin_lon))",
            end_date="max(date)",
            cell_days="count(*)",
            cells="count(DISTINCT cell_lat, cell_lon)",
            peak_value="max(peak)",
        )
    )
    return episodes.select(
        "parameter", "origin.*", "end_date", "cell_days", "cells", "peak_value"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert intervals per series, summing ``alerts`` and keeping the highest ``peak_value``."""
    window_prefix = f"{SERIES_PARTITION} ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_new_episode = f"(datediff(start_date, max(end_date) OVER ({window_prefix} 1 PRECEDING)) <= 1) IS NOT TRUE"
    with_episode_starts = with_columns(
        spans, opens=f"IF({is_new_episode}, start_date, NULL)"
    )
    episodes = with_columns(
        with_episode_starts,
        start_date=f"max(opens) OVER ({SERIES_PARTITION} ORDER BY start_date)",
    )
    return episodes.groupBy(*SERIES_KEYS, "start_date").agg(
        *aliased_columns(
            end_date="max(end_date)",
            days="datediff(max(end_date), start_date) + 1",
            alerts="sum(alerts)",
            peak_value="max(peak_value)",
        )
    )
