"""Run ingest and cleaning as a single pipeline that can resume after an interruption at any point."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from airshed import __version__
from airshed.config import EUROPE, FULL, CleaningPreset, IngestPreset
from airshed.jobs.ingest import run_ingest
from airshed.jobs.preprocess import CleaningRun, run_preprocess
from airshed.sources import files
from airshed.sources.folder import DataFolder

_INPUT_TABLES = ("country_config", "api_countries", "location_pages", "day_pages")


def run_end_to_end(
    spark: SparkSession,
    source: str,
    target: str,
    ingest_preset: IngestPreset = EUROPE,
    cleaning_preset: CleaningPreset = FULL,
    station_limit: int | None = None,
) -> CleaningRun:
    """Write the raw tables to ``target/raw_<format>``, then clean them into ``target/clean``.

    The run id is a hash of the package version, settings and input file signatures. A rerun with
    the same id skips completed tables; if the id has changed, all tables are rewritten.
    """
    input_paths = [DataFolder(spark, source).locate(name) for name in _INPUT_TABLES]
    fingerprint = (
        __version__,
        ingest_preset,
        cleaning_preset,
        station_limit,
        [(path, files.get_path_signature(spark, path)) for path in input_paths],
    )
    run_id = hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]
    raw_path = files.join_path(target, f"raw_{ingest_preset.file_format}")
    run_ingest(spark, source, raw_path, ingest_preset, station_limit, run_id)
    return run_preprocess(
        spark, raw_path, files.join_path(target, "clean"), cleaning_preset, run_id
    )
