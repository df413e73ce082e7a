"""Time series analyses per station and pollutant.

All take daily station means (see :func:`airshed.plans.readings.compute_daily_means`). A series has one
row per date, so window and array sizes are bounded by the date range, regardless of the sensor count.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from airshed.config import FULL, STUDY_PERIOD, CleaningPreset, Period
from airshed.functions.numbers import (
    correlation,
    percent,
    quantile_from_sorted,
    value_where,
)
from airshed.functions.sql import literal, aliased_columns, explode_records
from airshed.operators.frames import with_columns
from airshed.schemas import SERIES_KEYS, SERIES_DAY_KEYS

MIN_DAYS = 30

SERIES_PARTITION = "PARTITION BY location_id, parameter"


def trailing_days_window(days: int) -> str:
    """Return a SQL window clause over the last ``days`` calendar days of a series, including the current day."""
    return f"OVER ({SERIES_PARTITION} ORDER BY date RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"


def rolling_means(days: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Compute trailing means over calendar days, with the number of observed days in each window."""
    columns = {}
    for span in spans:
        columns[f"mean_{span}d"] = f"avg(daily_mean) {trailing_days_window(span)}"
        columns[f"days_{span}d"] = f"int(count(*) {trailing_days_window(span)})"
    return days.select(*SERIES_DAY_KEYS, "daily_mean", *aliased_columns(**columns))


def completeness(days: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Compute each series' coverage of ``period`` and find its longest gap."""
    gaps_df = with_columns(
        days,
        gap=f"coalesce(datediff(date, lag(date) OVER ({SERIES_PARTITION} ORDER BY date)) - 1, 0)",
    )
    longest_gap = "min(IF(gap > 0, struct(-gap AS shortness, date_sub(date, gap) AS start), NULL))"
    return gaps_df.groupBy(*SERIES_KEYS).agg(
        *aliased_columns(
            first_date="min(date)",
            last_date="max(date)",
            days_observed="count(*)",
            coverage_pct=percent("count(*)", str(period.days)),
            gaps="count_if(gap > 0)",
            longest_gap_days="max(gap)",
            longest_gap_start=f"{longest_gap}.start",
        )
    )


def annual_summary(days: DataFrame) -> DataFrame:
    """Compute observed days, guideline exceedance days, the mean and the 99th percentile per series and year."""
    return days.groupBy(*SERIES_KEYS, *aliased_columns(year="year(date)")).agg(
        *aliased_columns(
            days_observed="count(*)",
            days_above="sum(above_who)",
            pct_days_above=percent("sum(above_who)", "count(*)"),
            annual_mean="avg(daily_mean)",
            p99=quantile_from_sorted("sort_array(collect_list(daily_mean))", 0.99),
        )
    )


def compute_monthly_means(days: DataFrame) -> DataFrame:
    """Compute the observed ``days`` and ``month_mean`` per series, year and month."""
    by_month = days.groupBy(
        *SERIES_KEYS, *aliased_columns(year="year(date)", month="month(date)")
    )
    return by_month.agg(*aliased_columns(days="count(*)", month_mean="avg(daily_mean)"))


def monthly_anomalies(days: DataFrame) -> DataFrame:
    """Compare each monthly mean with the mean of the same calendar month in all other years."""
    month_window = f"{SERIES_PARTITION}, month ORDER BY year"
    # Sum the preceding and following rows instead of subtracting from the total, so a zero baseline is exactly 0.
    other_years_sum = " + ".join(
        f"coalesce(sum(month_mean) OVER ({month_window} ROWS BETWEEN {frame}), 0)"
        for frame in (
            "UNBOUNDED PRECEDING AND 1 PRECEDING",
            "1 FOLLOWING AND UNBOUNDED FOLLOWING",
        )
    )
    year_count = f"count(*) OVER ({month_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    monthly_df = with_columns(
        compute_monthly_means(days),
        other_years=f"int({year_count} - 1)",
        usual_mean=f"try_divide({other_years_sum}, {year_count} - 1)",
    )
    return with_columns(monthly_df, anomaly_ratio="try_divide(month_mean, usual_mean)")


def pivot_pollutants(days: DataFrame, pollutants: list[str]) -> DataFrame:
    """Pivot to one row per station and date, with each pollutant's daily mean and ``<name>_above`` flag."""
    columns = {}
    for name in pollutants:
        columns[name] = value_where("daily_mean", f"parameter = {literal(name)}")
        columns[f"{name}_above"] = value_where(
            "above_who", f"parameter = {literal(name)}"
        )
    return days.groupBy("location_id", "date").agg(*aliased_columns(**columns))


def correlations(
    days: DataFrame, preset: CleaningPreset = FULL, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute pairwise pollutant correlations per station, using the dates on which both have a value."""
    pairs_expr = explode_records(
        {
            "parameter_a": literal(a),
            "parameter_b": literal(b),
            "a": a,
            "b": b,
            "both_above": f"{a}_above * {b}_above",
        }
        for a, b in combinations(preset.pollutant_names, 2)
    )
    pairs_df = pivot_pollutants(days, preset.pollutant_names).selectExpr(
        "location_id", pairs_expr
    )
    return (
        pairs_df.filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("location_id", "parameter_a", "parameter_b")
        .agg(
            *aliased_columns(
                shared_days="count(*)",
                correlation=correlation("a", "b"),
                both_above_days="sum(both_above)",
            )
        )
        .filter(f"shared_days >= {min_days}")
    )
