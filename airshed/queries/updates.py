"""Queries that write a table, merge changes into it and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import merges
from airshed.sources.scratch import create_scratch_folder


def station_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a new download into the cleaned stations and return each station with its change status."""
    return merges.merge_stations(spark, folder, create_scratch_folder(spark))


def measurement_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late and revised feed records into the stored readings and return the result."""
    return merges.merge_readings(spark, folder, create_scratch_folder(spark))


def monthly_aggregates_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored monthly statistics from the feed. The result matches a full rebuild."""
    return merges.refresh_monthly(spark, folder, create_scratch_folder(spark))
