"""Parse stored API pages into the raw station, reading and profile tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.config import EUROPE, IngestPreset
from airshed.operators.frames import union_all
from airshed.plans import pages
from airshed.plans.download import Download
from airshed.plans.listings import (
    LISTING_ORDER,
    limit_per_country,
    select_stations,
    build_station_readings,
)
from airshed.plans.pages import DAYS, LOCATIONS, PagedResource
from airshed.plans.profiles import build_raw_profiles
from airshed.plans.reports import ingest_report
from airshed.schemas import STATION_COLUMNS
from airshed.session import run_concurrently, once
from airshed.sources import files, responses
from airshed.sources.folder import DataFolder
from airshed.sources.ordered import sort_globally
from airshed.sources.output import OutputFolder
from airshed.sources.scratch import checkpoint, stage_to_parquet

READING_SORT_COLUMNS = ["country_code", "location_id", "date"]


@dataclass(frozen=True)
class RawTables:
    """The output tables of an ingest run, read back from storage."""

    stations: DataFrame
    readings: DataFrame
    profiles: DataFrame
    bad_pages: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class _ParsedPages:
    listings: DataFrame
    readings: DataFrame
    bad_pages: DataFrame


def _parse_pages(download: Download, station_limit: int | None) -> _ParsedPages:
    """Parse each response body exactly once and derive all outputs from the staged result."""

    def parse_and_stage(resource: PagedResource) -> DataFrame:
        return stage_to_parquet(
            pages.parse_pages(download.tables.table(resource.table), resource)
        )

    def parse_stations() -> tuple[DataFrame, DataFrame]:
        attempts = parse_and_stage(LOCATIONS)
        selected = select_stations(
            pages.get_latest_valid_pages(attempts, LOCATIONS),
            download.countries,
            download.preset,
        )
        return attempts, checkpoint(
            selected
            if station_limit is None
            else limit_per_country(selected, station_limit)
        )

    (location_pages, listings), day_pages = run_concurrently(
        download.tables.spark, parse_stations, lambda: parse_and_stage(DAYS)
    )
    return _ParsedPages(
        listings,
        build_station_readings(listings, day_pages, download.preset),
        union_all(
            [
                pages.bad_pages(location_pages, LOCATIONS),
                pages.bad_pages(day_pages, DAYS),
            ]
        ),
    )


def run_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    preset: IngestPreset = EUROPE,
    station_limit: int | None = None,
    run_id: str | None = None,
) -> RawTables:
    """Overwrite ``stations``, ``measurements_daily`` and ``station_profiles`` in the preset's format.

    Bad pages never fail the job: they are written to ``quarantine_pages`` and counted in
    ``ingest_report``. Stations are stored in listing order so that cleaning can keep the first
    occurrence when deduplicating.

    Args:
        station_limit: Keep only the first N stations per country.
        run_id: Reuse the tables completed by an earlier attempt with this id.
    """
    download = Download.open(spark, source, preset)
    output = OutputFolder(spark, target, run_id)
    write_table = {"parquet": output.parquet, "csv": output.csv}[preset.file_format]
    get_parsed = once(lambda: _parse_pages(download, station_limit))

    stations, readings, bad_pages = run_concurrently(
        spark,
        lambda: write_table(
            "stations",
            lambda: sort_globally(get_parsed().listings, LISTING_ORDER).select(
                *STATION_COLUMNS
            ),
        ),
        lambda: write_table(
            "measurements_daily",
            lambda: sort_globally(get_parsed().readings, READING_SORT_COLUMNS),
        ),
        lambda: output.parquet("quarantine_pages", lambda: get_parsed().bad_pages),
    )

    def build_profiles() -> DataFrame:
        # CSV reads empty strings back as null, which would drop the affected stations from the profiles.
        return build_raw_profiles(
            readings if preset.file_format == "parquet" else get_parsed().readings
        )

    def build_report() -> DataFrame:
        return ingest_report(download.countries.frame, stations, readings, bad_pages)

    profiles, report = run_concurrently(
        spark,
        lambda: write_table("station_profiles", build_profiles),
        lambda: output.parquet("ingest_report", build_report),
    )
    return RawTables(stations, readings, profiles, bad_pages, report)


def import_responses(spark: SparkSession, source: str, target: str) -> None:
    """Convert a folder of saved response files and its ``country_config`` into the ingest input tables."""
    files.require_distinct_paths(spark, source, target)
    builders = {
        "country_config": lambda: DataFolder(spark, source).table("country_config"),
        "api_countries": lambda: responses.read_countries(spark, source),
        "location_pages": lambda: responses.read_location_pages(spark, source).hint(
            "rebalance"
        ),
        "day_pages": lambda: responses.read_day_pages(spark, source).hint("rebalance"),
    }
    output = OutputFolder(spark, target)
    run_concurrently(
        spark,
        *(partial(output.parquet, name, build) for name, build in builders.items()),
    )


def validate_pages(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Classify every stored fetch attempt, and overwrite ``quarantine_pages`` with the failed and corrupt ones."""
    data_folder = DataFolder(spark, source)
    resources = (LOCATIONS, DAYS)

    def parse_with_counts(resource: PagedResource) -> DataFrame:
        return checkpoint(
            pages.with_result_count(
                pages.parse_pages(
                    data_folder.table(resource.table), resource.reading_only()
                )
            )
        )

    attempts = run_concurrently(
        spark, lambda: parse_with_counts(LOCATIONS), lambda: parse_with_counts(DAYS)
    )
    OutputFolder(spark, target).parquet(
        "quarantine_pages", lambda: union_all(map(pages.bad_pages, attempts, resources))
    )
    return union_all(map(pages.page_states, attempts, resources))
