"""Monthly, seasonal and daily statistics per country."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import FULL, CleaningPreset
from airshed.functions.dates import month_to_season
from airshed.functions.numbers import mean_where, percent
from airshed.functions.sql import literal, aliased_columns, explode_records
from airshed.operators.frames import with_columns
from airshed.operators.quantiles import aggregate_with_quantiles, select_quantiles
from airshed.schemas import COUNTRY_MONTH_KEYS, MONTHLY_SCHEMA
from airshed.sources.scratch import stage_to_parquet

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
PCT_ABOVE_GUIDELINE = "100 * avg(above_who)"
HAS_COUNTRY = "country_code IS NOT NULL AND country_name IS NOT NULL"


def compute_monthly_aggregates(
    readings: DataFrame, preset: CleaningPreset = FULL, materialized: bool = False
) -> DataFrame:
    """Compute summary statistics of pooled cleaned readings per country, month and pollutant.

    Exact quartiles require several scans, so the readings are staged unless already ``materialized``.
    """
    input_cols = ["value"]
    aggregates = {"mean": "avg(value)", "count": "count(*)"}
    if preset.flag_exceedances:
        input_cols.append("above_who")
        aggregates |= {"max": "max(value)", "pct_above_who": PCT_ABOVE_GUIDELINE}
    df = (
        readings.filter(HAS_COUNTRY) if preset.drop_null_keys else readings
    ).selectExpr(*COUNTRY_MONTH_KEYS, *input_cols)
    monthly = aggregate_with_quantiles(
        df if materialized else stage_to_parquet(df),
        COUNTRY_MONTH_KEYS,
        "value",
        QUARTILES,
        aggregates,
    )
    monthly = with_columns(monthly, season=month_to_season("month"))
    return monthly.selectExpr(
        *(name for name in MONTHLY_SCHEMA if name in monthly.columns)
    )


def compare_year_over_year(monthly: DataFrame) -> DataFrame:
    """Compare each month with the same month of the immediately preceding year."""
    month_window = (
        "OVER (PARTITION BY country_code, country_name, month, parameter ORDER BY year)"
    )

    def lag_one_year(column: str) -> str:
        return f"IF(lag(year) {month_window} = year - 1, lag({column}) {month_window}, NULL)"

    with_previous = with_columns(
        monthly,
        previous_mean=lag_one_year("mean"),
        previous_pct_above_who=lag_one_year("pct_above_who"),
    )
    ratio_expr = "try_divide(mean, previous_mean) AS mean_ratio"
    exceedance_cols = ["pct_above_who", "previous_pct_above_who"]
    return with_previous.selectExpr(
        *COUNTRY_MONTH_KEYS, "mean", "previous_mean", ratio_expr, *exceedance_cols
    )


def compare_presets(basic: DataFrame, full: DataFrame) -> DataFrame:
    """Compare the monthly aggregates of two presets using a full outer join."""

    def prefix_metrics(monthly: DataFrame, prefix: str) -> DataFrame:
        return monthly.selectExpr(
            *COUNTRY_MONTH_KEYS,
            *(f"{name} AS {prefix}_{name}" for name in ("count", "mean", "median")),
        )

    joined = prefix_metrics(basic, "basic").join(
        prefix_metrics(full, "full"), COUNTRY_MONTH_KEYS, "full"
    )
    return joined.fillna(0, ["basic_count", "full_count"]).selectExpr(
        *COUNTRY_MONTH_KEYS,
        "basic_count",
        "full_count",
        "full_count - basic_count AS count_change",
        "basic_mean",
        "full_mean",
        "basic_median",
        "full_median",
    )


def build_seasonality_matrix(readings: DataFrame) -> DataFrame:
    """Pivot calendar-month means into columns ``m01`` to ``m12``, per country and pollutant."""
    monthly_means = {
        f"m{month:02d}": mean_where("value", f"month = {month}")
        for month in range(1, 13)
    }
    by_country = readings.filter("country_code IS NOT NULL").groupBy(
        "country_code", "parameter"
    )
    return by_country.agg(
        *aliased_columns(
            **monthly_means, overall_mean="avg(value)", readings="count(*)"
        )
    )


def compute_seasonal_distributions(readings: DataFrame) -> DataFrame:
    """Compute exact distributions per pollutant at four levels: country and season, country, season, and overall."""
    grouping_sets = {
        "country_season": ("own_country", "own_season"),
        "country": ("own_country", "'ALL'"),
        "season": ("'ALL'", "own_season"),
        "overall": ("'ALL'", "'ALL'"),
    }
    grouping_expr = explode_records(
        {"level": literal(name), "country_code": c, "season": s}
        for name, (c, s) in grouping_sets.items()
    )
    keys = ["level", "country_code", "season", "parameter"]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", grouping_expr).filter("country_code IS NOT NULL")

    dimension_cols = aliased_columns(own_country="country_code", own_season="season")
    staged = stage_to_parquet(
        readings.select(*dimension_cols, "parameter", "value", "above_who")
    )
    subtotals = staged.groupBy("own_country", "own_season", "parameter").agg(
        *aliased_columns(rows="count(*)", total="sum(value)", above="sum(above_who)")
    )
    aggregates = aliased_columns(
        readings="sum(rows)",
        mean="sum(total) / sum(rows)",
        pct_above_who=percent("sum(above)", "sum(rows)"),
    )
    quartiles = select_quantiles(expand_grouping_sets(staged), keys, "value", QUARTILES)
    result = (
        expand_grouping_sets(subtotals)
        .groupBy(*keys)
        .agg(*aggregates)
        .join(quartiles, keys)
    )
    return result.selectExpr(*keys, "readings", "mean", *QUARTILES, "pct_above_who")


def compute_daily_series(station_days: DataFrame) -> DataFrame:
    """Aggregate station-days into a daily series per ``country_code`` and pollutant, weighting stations equally."""
    keys = ["country_code", "parameter", "date"]
    staged = stage_to_parquet(
        station_days.filter("country_code IS NOT NULL").selectExpr(
            *keys, "daily_mean", "above_who"
        )
    )
    aggregates = {
        "stations": "count(*)",
        "stations_above": "sum(above_who)",
        "mean_value": "avg(daily_mean)",
        "max_value": "max(daily_mean)",
    }
    daily_stats = aggregate_with_quantiles(
        staged, keys, "daily_mean", {"median_value": 0.5}, aggregates
    )
    return daily_stats.selectExpr(
        *keys, "stations", "stations_above", "mean_value", "median_value", "max_value"
    )
