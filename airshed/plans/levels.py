"""Monthly pollutant levels per country, adjusted for stations opening and closing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airshed.functions.sql import aliased_columns
from airshed.operators.frames import with_columns
from airshed.operators.skew import spread_by, estimate_num_tasks
from airshed.plans.series import SERIES_PARTITION, compute_monthly_means

_LEVEL_EPSILON = 1e-9
# Fewer salt buckets than tasks suffice: months already split a country's rows, and each bucket emits its own partial sums.
_TASKS_PER_SLICE = 16
_LEVELS_SCHEMA = """country_code string, parameter string, start date, segment_start date,
    stations bigint, plain_mean double, level double"""


def station_months(days: DataFrame) -> DataFrame:
    """Return each series' monthly means, with their average (``usual``) and its sorted months (``reported``)."""
    monthly_means = with_columns(
        compute_monthly_means(days), start="make_date(year, month, 1)"
    )
    series_window = f"OVER ({SERIES_PARTITION})"
    return with_columns(
        monthly_means,
        usual=f"avg(month_mean) {series_window}",
        reported=f"sort_array(collect_list(start) {series_window})",
    )


def fit_adjusted_levels(monthly_means: DataFrame, size: int = 0) -> DataFrame:
    """Fit each monthly mean as the month's level plus the station's offset, by least squares.

    Expects the output of :func:`station_months` with ``country_code``. The offsets are eliminated, so Spark
    aggregates only month-by-month normal equations, and each system's size is bounded by the number of months.
    Months linked through shared stations form connected components (segments), each with offsets summing to 0.
    ``size`` is an upper bound on the number of station-months and determines the aggregation's task count.
    """
    group_keys = ["country_code", "parameter"]
    sum_terms = {"stations": "1", "total": "month_mean", "excess": "month_mean - usual"}
    sum_terms |= {"weight": "1 / size(reported)", "anchor": "usual / size(reported)"}
    sum_aggregates = aliased_columns(**{name: f"sum({name})" for name in sum_terms})
    # The number of reporting patterns grows with the station count, so salt each country and month by pattern.
    num_salt_buckets = math.ceil(
        estimate_num_tasks(monthly_means.sparkSession, size) / _TASKS_PER_SLICE
    )
    salted = with_columns(
        monthly_means,
        slice=(
            f"pmod(xxhash64(reported), {num_salt_buckets})"
            if num_salt_buckets > 1
            else "0"
        ),
    )
    partition_keys = [*group_keys, "start", "slice"]
    # After this single shuffle, each bucket is aggregated within its partition to one row per pair of months.
    partitioned = spread_by(
        salted.where("country_code IS NOT NULL"), partition_keys, size
    )
    # Pre-aggregate stations that report in the same months before exploding into pairs of months.
    by_pattern = partitioned.groupBy(*partition_keys, "reported")
    pattern_sums = by_pattern.agg(
        *aliased_columns(**{name: f"sum({term})" for name, term in sum_terms.items()})
    )
    pairs = (
        with_columns(pattern_sums, other="explode(reported)")
        .groupBy(*partition_keys, "other")
        .agg(*sum_aggregates)
    )
    equations = (
        pairs.repartition(*group_keys)
        .groupBy(*group_keys, "start", "other")
        .agg(*sum_aggregates)
    )
    fitted_levels = equations.groupBy(*group_keys).applyInPandas(
        _solve_levels, _LEVELS_SCHEMA
    )
    level_sql = f"IF(abs(level) <= {_LEVEL_EPSILON}, 0, level) AS level"
    date_columns = ["year(start) AS year", "month(start) AS month", "segment_start"]
    return fitted_levels.selectExpr(
        *group_keys, *date_columns, "stations", "plain_mean", level_sql
    )


def _solve_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    months = pairs[pairs["start"] == pairs["other"]].sort_values("start")
    overlap_weights = (
        pairs.pivot(index="start", columns="other", values="weight")
        .fillna(0)
        .to_numpy()
    )
    reachability = np.linalg.matrix_power(overlap_weights > 0, len(months))
    # The normal equations determine each segment only up to a constant; add its constraint for a unique solution.
    coefficients = (
        np.diag(months["stations"])
        - overlap_weights
        + reachability * months["weight"].to_numpy()
    )
    level = np.linalg.solve(
        coefficients,
        months["excess"].to_numpy() + reachability @ months["anchor"].to_numpy(),
    )
    return months[["country_code", "parameter", "start", "stations"]].assign(
        segment_start=months["start"].to_numpy()[reachability.argmax(axis=1)],
        plain_mean=months["total"] / months["stations"],
        level=level,
    )
