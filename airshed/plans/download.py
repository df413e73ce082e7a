"""Ingestion stages for a folder of stored API responses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.config import EUROPE, IngestPreset
from airshed.plans import listings
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import Snapshot


@dataclass(frozen=True)
class Download:
    """The countries, stations and requests that an ingest preset selects from stored pages."""

    tables: DataFolder
    preset: IngestPreset = EUROPE

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, preset: IngestPreset = EUROPE
    ) -> Download:
        """Load a download from a folder containing the country and page tables."""
        return cls(DataFolder(spark, folder), preset)

    @cached_property
    def countries(self) -> Snapshot:
        """The preset's countries with their API IDs."""
        country_config = self.tables.table("country_config")
        api_countries = self.tables.table("api_countries")
        return listings.resolve_countries(country_config, api_countries, self.preset)

    @cached_property
    def stations(self) -> DataFrame:
        """The selected stations with their sensors."""
        return listings.select_stations_from_pages(
            self.tables.table("location_pages"), self.countries, self.preset
        )

    @cached_property
    def manifest(self) -> DataFrame:
        """The request manifest, with one daily-readings request per selected sensor."""
        return listings.build_request_manifest(self.stations, self.preset)
