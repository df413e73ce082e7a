"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.scratch import create_scratch_folder
from airshed.streaming import feed, pages, readings


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten incoming day pages into readings, replacing a page's rows when it is refetched."""
    return pages.PageIngest(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and deduplicate live feed records and flag guideline exceedances."""
    return feed.CleanFeed(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_reading_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest reading per sensor and day, handling out-of-order revisions."""
    return feed.CurrentReadings(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_weekly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sliding 7-day means per station and pollutant, updating them as revisions arrive."""
    return feed.WeeklyMeans(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_exceedance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect live alert episodes: consecutive days on which a station reported an exceedance."""
    return feed.AlertEpisodes(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_outlier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check each live feed record against outlier bounds derived from its station's history."""
    return feed.OutlierScreen(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_station_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading and its staleness per station and pollutant, for a live map."""
    return feed.LatestReadings(spark, folder, create_scratch_folder(spark)).catch_up()


def stream_monthly_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly means and exceedance rates per country as readings arrive."""
    return readings.MonthlyExceedance(
        spark, folder, create_scratch_folder(spark)
    ).catch_up()


def stream_station_features(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each series' level, variability and seasonal means without rescanning history."""
    return readings.StationFeatures(
        spark, folder, create_scratch_folder(spark)
    ).catch_up()
