"""Read saved API responses, one per file, as input tables for ingestion.

The folder path encodes the request parameters, and the file name is the fetch attempt number::

    countries/0.json
    locations/countries_id=7/monitor=true/page=1/41.json
    days/sensor_id=3917/page=1/42.json

Every request and page has its own folder, so executors list and read them, bypassing Spark's file index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from airshed.config import DAYS_PER_PAGE, LOCATIONS_PER_PAGE
from airshed.functions.sql import literal
from airshed.functions.text import days_endpoint
from airshed.operators.frames import with_columns
from airshed.schemas import COUNTRY_ENTRY_SCHEMA, TABLE_SCHEMAS
from airshed.sources import files
from airshed.sources.task_storage import locate

_ATTEMPT_FILE_PATTERN = r"/(\d+)\.json$"
_FILES_PER_BATCH = 256


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest countries response as ``api_countries``, including each entry's list position."""
    paths = files.glob_paths(spark, folder, "countries/*.json")
    paths_by_attempt = {
        int(match[1]): path
        for path in paths
        if (match := re.search(_ATTEMPT_FILE_PATTERN, path))
    }
    if not paths_by_attempt:
        raise FileNotFoundError(f"{folder} has no country dictionary.")
    reader = spark.read.schema(f"results array<{COUNTRY_ENTRY_SCHEMA}>")
    response_df = reader.json(
        files.escape_glob(paths_by_attempt[max(paths_by_attempt)]),
        multiLine=True,
        mode="FAILFAST",
    )
    entries_df = response_df.selectExpr("posexplode(results) AS (place, entry)")
    return entries_df.selectExpr(
        "bigint(place) AS list_pos",
        "entry.id AS countries_id",
        "entry.code",
        "entry.name",
    )


def read_location_pages(
    spark: SparkSession, folder: str, page_limit: int = LOCATIONS_PER_PAGE
) -> DataFrame:
    """Read saved location responses as the ``location_pages`` table."""
    request_schema = {"countries_id": "bigint", "monitor": "boolean"}
    return _read_attempts(
        spark, files.join_path(folder, "locations"), request_schema, page_limit
    ).select(*TABLE_SCHEMAS["location_pages"])


def read_day_pages(
    spark: SparkSession, folder: str, page_limit: int = DAYS_PER_PAGE
) -> DataFrame:
    """Read saved daily measurement responses as the ``day_pages`` table."""
    attempts_df = _read_attempts(
        spark, files.join_path(folder, "days"), {"sensor_id": "bigint"}, page_limit
    )
    return with_columns(attempts_df, endpoint=days_endpoint("sensor_id")).select(
        *TABLE_SCHEMAS["day_pages"]
    )


def _read_attempts(
    spark: SparkSession, path: str, request_schema: Mapping[str, str], page_limit: int
) -> DataFrame:
    """Read one row per saved response, assuming HTTP 200. Bodies are left unparsed for downstream page validation."""
    patterns = {
        name: (f"/{name}=([^/]+)", dtype)
        for name, dtype in {**request_schema, "page": "int"}.items()
    }
    path_columns = {
        name: f"CAST(regexp_extract(path, {literal(pattern)}) AS {dtype})"
        for name, (pattern, dtype) in {
            **patterns,
            "fetch_id": (_ATTEMPT_FILE_PATTERN, "bigint"),
        }.items()
    }
    responses_df = _read_response_files(spark, files.qualify_path(spark, path))
    return with_columns(
        responses_df,
        **path_columns,
        page_limit=str(page_limit),
        http_status="200",
        body="string(body)",
    )


def _read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each response's root-relative ``path``, ``fetched_at`` and ``body``, distributing request folders across tasks."""

    def list_request_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = locate(root)
        folders = [
            entry.path
            for entry in fs.get_file_info(FileSelector(root_path))
            if not entry.is_file
        ]
        yield pa.record_batch({"folder": pa.array(folders, pa.string())})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = locate(root)

        def read_response(entry) -> dict:
            with fs.open_input_stream(entry.path) as stream:
                return {
                    "path": entry.path.removeprefix(root_path),
                    "fetched_at": entry.mtime,
                    "body": stream.read(),
                }

        selectors = (
            FileSelector(folder, recursive=True)
            for batch in batches
            for folder in batch["folder"].to_pylist()
        )
        entries = (
            entry for selector in selectors for entry in fs.get_file_info(selector)
        )
        responses = (
            read_response(entry)
            for entry in entries
            if re.search(_ATTEMPT_FILE_PATTERN, entry.path)
        )
        while response_batch := list(islice(responses, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(response_batch)

    folders_df = spark.range(1, numPartitions=1).mapInArrow(
        list_request_folders, "folder string"
    )
    repartitioned_df = folders_df.repartition(
        2 * spark.sparkContext.defaultParallelism, "folder"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "path string, fetched_at timestamp, body binary"
    )
