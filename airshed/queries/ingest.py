"""Queries over stored API responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from airshed.config import EUROPE, FULL, GLOBAL, STATIONS_PER_COUNTRY
from airshed.jobs.end_to_end import run_end_to_end
from airshed.jobs.exports import export_sorted_readings
from airshed.jobs.ingest import READING_SORT_COLUMNS, run_ingest, validate_pages
from airshed.plans import download_audit, listings
from airshed.plans.download import Download
from airshed.plans.pages import LOCATIONS, get_latest_valid_pages, parse_pages
from airshed.schemas import STATION_COLUMNS
from airshed.sources.folder import DataFolder
from airshed.sources.ordered import with_sort_rank
from airshed.sources.scratch import create_scratch_folder


def ingest_europe_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Europe ingest and return the raw readings it writes as Parquet."""
    return run_ingest(spark, folder, create_scratch_folder(spark), EUROPE).readings


def ingest_global_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the global ingest and return the raw readings it writes as CSV (three countries, two years, gases in ppm)."""
    return run_ingest(spark, folder, create_scratch_folder(spark), GLOBAL).readings


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the Europe ingest's output per country and pollutant, and the number of invalid pages skipped."""
    return run_ingest(spark, folder, create_scratch_folder(spark), EUROPE).report


def pages_to_monthly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest and cleaning as one restartable job and return the monthly country statistics."""
    return run_end_to_end(
        spark,
        folder,
        create_scratch_folder(spark),
        EUROPE,
        replace(FULL, bi_exports=False),
    ).monthly()


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each fetch attempt as current, superseded, failed or corrupt, and quarantine the invalid ones."""
    return validate_pages(spark, folder, create_scratch_folder(spark))


def ingest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return official monitors that have coordinates and a configured pollutant, with their listing positions."""
    return Download.open(spark, folder).stations.drop("sensors")


def first_stations_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations selected when a download is limited to 50 per country."""
    selected_df = listings.limit_per_country(
        Download.open(spark, folder).stations, STATIONS_PER_COUNTRY
    )
    return selected_df.select("place", *STATION_COLUMNS)


def location_selection_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each configured country has an API id, and why its locations were excluded."""
    download = Download.open(spark, folder)
    latest_pages_df = get_latest_valid_pages(
        parse_pages(download.tables.table("location_pages"), LOCATIONS), LOCATIONS
    )
    return listings.build_selection_funnel(
        latest_pages_df, download.countries, download.preset
    )


def station_pollutant_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each country's stations by the combination of pollutants they measure."""
    download = Download.open(spark, folder)
    return listings.count_pollutant_sets(download.stations, download.preset)


def sensor_request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the daily-readings requests required for a complete Europe download."""
    return Download.open(spark, folder).manifest


def day_page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each sensor's API-reported total with the readings received, to detect silent truncation."""
    download = Download.open(spark, folder)
    return download_audit.audit_day_completeness(
        download.tables.table("day_pages"), download.manifest
    )


def location_page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing pages, duplicate locations and count shortfalls in each country's listing."""
    return download_audit.audit_location_completeness(
        DataFolder(spark, folder).table("location_pages")
    )


def download_resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page to resume from for each sensor with an incomplete download."""
    download = Download.open(spark, folder)
    return download_audit.build_resume_plan(
        download.tables.table("day_pages"), download.manifest
    )


def sorted_measurement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw readings sorted by country, station and date, and return them with their sort rank."""
    ranked_df = with_sort_rank(
        export_sorted_readings(spark, folder, create_scratch_folder(spark)),
        READING_SORT_COLUMNS,
    )
    return ranked_df.select("sort_rank", *READING_SORT_COLUMNS, "parameter", "value")
