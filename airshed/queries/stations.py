"""Station-level queries over daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.exports import forecast_exceedances
from airshed.plans import episodes, maps, models, series, similarity, trends
from airshed.plans.archive import Archive
from airshed.plans.stations import clean_stations
from airshed.schemas import SERIES_DAY_KEYS
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import create_scratch_folder


def station_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned daily means per station and pollutant, the input to all trend and episode queries."""
    archive = Archive.open(spark, folder)
    daily_df = archive.with_station_columns(archive.daily, "country_code")
    return daily_df.select(
        *SERIES_DAY_KEYS,
        "country_code",
        "readings",
        "daily_mean",
        "daily_min",
        "daily_max",
        "above_who",
    )


def station_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completeness and longest gap of each series, as a quality check before fitting trends."""
    return Archive.open(spark, folder).daily.map(series.completeness).union()


def rolling_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 7-day and 30-day means for each series."""
    return Archive.open(spark, folder).daily.map(series.rolling_means).union()


def annual_exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute guideline exceedance days, the mean and the 99th percentile per station, pollutant and year."""
    archive = Archive.open(spark, folder)
    annual_df = archive.with_station_columns(
        archive.daily.map(series.annual_summary), "country_code"
    )
    metric_columns = [
        "days_observed",
        "days_above",
        "pct_days_above",
        "annual_mean",
        "p99",
    ]
    return annual_df.select(
        "location_id", "parameter", "year", "country_code", *metric_columns
    )


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days above the guideline for each station."""
    return Archive.open(spark, folder).daily.map(episodes.station_episodes).union()


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's monthly deviation from its seasonal baseline."""
    return Archive.open(spark, folder).daily.map(series.monthly_anomalies).union()


def pollutant_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation and joint exceedance frequency of each pollutant pair per station."""
    return Archive.open(spark, folder).daily.map(series.correlations).union()


def station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each series, expressed as change per year."""
    return Archive.open(spark, folder).daily.map(trends.linear_trends).union()


def robust_station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trends that are robust to seasonality and outlier months."""
    return Archive.open(spark, folder).daily.map(trends.robust_trends).union()


def seasonal_trend_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per series that separates the long-term trend from annual seasonality."""
    return Archive.open(spark, folder).daily.map(trends.seasonal_fits).union()


def station_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station map layer with coordinates, activity, mean levels and exceedances."""
    archive = Archive.open(spark, folder)
    return maps.build_station_layer(archive.stations, archive.clean.union())


def colocated_station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group station IDs that share a physical site, which deduplicating by ID cannot detect."""
    return similarity.group_colocated_stations(
        clean_stations(DataFolder(spark, folder).stations())
    )


def pm25_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing PM2.5 values from PM10 as an alternative to median imputation."""
    archive = Archive.open(spark, folder)
    return models.estimate_pm25(
        archive.with_station_columns(
            archive.daily.map(models.particle_days), "country_code"
        )
    )


def next_day_exceedance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the day-ahead guideline exceedance probability for each station and day in 2025."""
    return forecast_exceedances(spark, folder, create_scratch_folder(spark))
