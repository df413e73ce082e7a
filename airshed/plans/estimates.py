"""Approximate dashboard metrics, computed with sketches in one pass and fixed memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.group import GroupedData

from airshed.functions.sql import format_literals, aliased_columns, explode_records
from airshed.plans.countries import QUARTILES
from airshed.schemas import SERIES_KEYS

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _rollup_by_period(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.groupingSets(
        [[*keys, "year", "month"], [*keys, "year"], list(keys)], *keys, "year", "month"
    )


def estimate_pollutant_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each pollutant's ``percentiles`` with a relative rank error of at most ``1 / accuracy``."""
    quantiles_sql = f"percentile_approx(value, array({format_literals(p / 100 for p in percentiles)}), {accuracy})"
    quantiles = readings.groupBy("parameter").agg(
        *aliased_columns(rows="count(*)", estimates=quantiles_sql)
    )
    records = (
        {"percentile": str(p), "readings": "rows", "estimate": f"estimates[{index}]"}
        for index, p in enumerate(percentiles)
    )
    return quantiles.selectExpr("parameter", explode_records(records))


def estimate_country_quartiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quartiles per country and pollutant by month, by year (month 0) and overall (year 0)."""
    keys = ["country_code", "parameter"]
    quantiles_sql = f"percentile_approx(value, array({format_literals(QUARTILES.values())}), {accuracy})"
    quartiles = {
        name: f"{quantiles_sql}[{index}]" for index, name in enumerate(QUARTILES)
    }
    grouped = _rollup_by_period(readings.filter("country_code IS NOT NULL"), keys)
    return grouped.agg(*aliased_columns(readings="count(*)", **quartiles)).fillna(
        0, ["year", "month"]
    )


def station_months(readings: DataFrame) -> DataFrame:
    """Count ``rows`` and distinct ``days`` per series and month, using a 31-bit mask for the days."""
    distinct_days_sql = "bit_count(bit_or(shiftleft(1L, day(date))))"
    return readings.groupBy(*SERIES_KEYS, "year", "month").agg(
        *aliased_columns(rows="count(*)", days=distinct_days_sql)
    )


def estimate_station_counts(monthly_counts: DataFrame) -> DataFrame:
    """Count stations and station-days per pollutant by month, by year (month 0) and overall (year 0).

    Expects the output of :func:`station_months`. Station-days are additive and exact. Distinct station
    counts are not additive, so monthly HyperLogLog sketches are merged into yearly and overall estimates.
    """
    monthly_sketches = monthly_counts.groupBy("parameter", "year", "month").agg(
        *aliased_columns(
            rows="sum(rows)",
            days="sum(days)",
            sketch=f"hll_sketch_agg(location_id, {_SKETCH_BITS})",
        )
    )
    aggregates = aliased_columns(
        readings="sum(rows)",
        stations="hll_sketch_estimate(hll_union_agg(sketch))",
        station_days="sum(days)",
    )
    return (
        _rollup_by_period(monthly_sketches, ["parameter"])
        .agg(*aggregates)
        .fillna(0, ["year", "month"])
    )
