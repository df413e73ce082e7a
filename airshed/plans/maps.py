"""Tables for station maps, gridded maps and station rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import FULL, CleaningPreset
from airshed.functions.numbers import mean_where, percent
from airshed.functions.sql import literal, aliased_columns
from airshed.operators.frames import with_columns, top_per_group
from airshed.plans.countries import PCT_ABOVE_GUIDELINE
from airshed.plans.series import MIN_DAYS
from airshed.schemas import STATION_COLUMNS

CELL_KEYS = ["cell_lat", "cell_lon"]

# Round means to this precision when ranking so that floating-point error cannot break ties.
_RANKING_DECIMALS = 8


def with_grid_cell(df: DataFrame) -> DataFrame:
    """Add the one-degree grid cell containing ``latitude`` and ``longitude``."""
    return with_columns(
        df, cell_lat="int(floor(latitude))", cell_lon="int(floor(longitude))"
    )


def build_station_layer(
    stations: DataFrame, readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Return every clean station with its active date range, pollutant means and exceedance percentage."""
    pollutants = preset.pollutant_names
    means = {
        name: mean_where("value", f"parameter = {literal(name)}") for name in pollutants
    }
    station_stats = readings.groupBy("location_id").agg(
        *aliased_columns(
            readings="count(*)", first_date="min(date)", last_date="max(date)"
        ),
        *aliased_columns(**means, pct_above_who=PCT_ABOVE_GUIDELINE),
    )
    counts = aliased_columns(
        readings="coalesce(readings, 0)",
        pollutants=" + ".join(f"int(`{n}` IS NOT NULL)" for n in pollutants),
    )
    return stations.join(station_stats, "location_id", "left").select(
        *STATION_COLUMNS,
        *counts,
        "first_date",
        "last_date",
        *pollutants,
        "pct_above_who",
    )


def aggregate_grid_cells(station_years: DataFrame) -> DataFrame:
    """Aggregate annual station summaries with coordinates by grid cell, weighting stations equally in the mean."""
    by_cell = with_grid_cell(station_years).groupBy(*CELL_KEYS, "parameter", "year")
    return by_cell.agg(
        *aliased_columns(
            stations="count(*)",
            mean_value="avg(annual_mean)",
            max_station_mean="max(annual_mean)",
            station_days="sum(days_observed)",
            pct_days_above=percent("sum(days_above)", "sum(days_observed)"),
        )
    )


def rank_most_polluted(
    station_years: DataFrame, top_n: int = 3, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return the ``top_n`` stations by annual mean for each country, pollutant and year."""
    group_keys = ["country_code", "parameter", "year"]
    eligible = station_years.filter(
        f"country_code IS NOT NULL AND days_observed >= {min_days}"
    )
    ranked = top_per_group(
        eligible,
        group_keys,
        f"round(annual_mean, {_RANKING_DECIMALS}) DESC, location_id",
        top_n,
    )
    return ranked.select(
        *group_keys,
        "place",
        "location_id",
        "station_name",
        "annual_mean",
        "days_observed",
        "days_above",
    )
