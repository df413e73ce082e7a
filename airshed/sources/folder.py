"""Readers and schema validation for the input tables in a data folder."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airshed.functions.dates import NANOS_PER_DAY, epoch_ticks_to_date, utc_date
from airshed.operators.frames import union_all
from airshed.schemas import (
    READING_SCHEMA,
    READING_COLUMNS,
    STATION_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)
from airshed.session import session_settings
from airshed.sources import files
from airshed.sources.footers import TIMESTAMP_NANOS, read_file_schemas
from airshed.sources.formats import CSV_READ_OPTIONS

# File suffix -> (Spark format name, read options).
_FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", CSV_READ_OPTIONS),
    "jsonl": ("json", {"mode": "FAILFAST"}),
}

# Stored type of the readings' date column -> SQL conversion. Strings are validated during cleaning.
_DATE_CONVERSIONS = {
    "string": "date",
    "date": "date",
    "timestamp": utc_date("date"),
    "timestamp_ntz": "date(date)",
    TIMESTAMP_NANOS: epoch_ticks_to_date("date", NANOS_PER_DAY),
}
_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_TYPE_WIDENING = {"int": "bigint", "float": "double"}
_LOAD_ORDER_SCHEMA = {"ingest_seq": "bigint"}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class DataFolder:
    """A folder of tables named ``<table>.parquet``, ``<table>.csv`` or ``<table>.jsonl``.

    Each table is a single file or a folder of files. Every file is validated against the expected schema.
    """

    spark: SparkSession
    path: str
    stream_options: Mapping[str, Any] | None = None

    def as_streams(self, **options: Any) -> DataFolder:
        """Return a copy that reads its tables as file streams."""
        return replace(self, stream_options=options)

    def find(self, name: str) -> str | None:
        """Return a table's path, or ``None`` if it does not exist."""
        candidates = (
            files.join_path(self.path, f"{name}.{suffix}") for suffix in _FORMATS
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def locate(self, name: str) -> str:
        """Return a table's path, raising ``FileNotFoundError`` if it does not exist."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.path} has no table {name} as {', '.join(_FORMATS)}"
            )
        return path

    def table(self, name: str) -> DataFrame:
        """Validate and read a table using its schema from :data:`airshed.schemas.TABLE_SCHEMAS`."""
        path = self.locate(name)
        self._checked_types(path, TABLE_SCHEMAS[name])
        return self._read(path, TABLE_SCHEMAS[name])

    def stations(self) -> DataFrame:
        """Read the raw stations with ``ingest_seq``, which orders duplicate station records.

        JSON Lines input and files without that column are ordered by file path, then by row position.
        """
        path = self.locate("stations")
        if all(
            "ingest_seq" in file_schema
            for file_schema in self._checked_types(path, STATION_SCHEMA)
        ):
            return self._read(path, _LOAD_ORDER_SCHEMA | STATION_SCHEMA)
        text_position_sql = (
            "_metadata.file_block_start, monotonically_increasing_id() AS row_index"
        )
        position_sql = (
            "_metadata.row_index" if path.endswith(".parquet") else text_position_sql
        )
        return self._read(path, STATION_SCHEMA).selectExpr(
            f"struct(_metadata.file_path, {position_sql}) AS ingest_seq", "*"
        )

    def readings(self) -> DataFrame:
        """Read the raw daily readings. ``date`` is a string if any file stores it as one, otherwise a date.

        Batch reads support mixed date types across files and convert each separately. Streams require a single type.
        """
        path = self.locate("measurements_daily")
        date_types = sorted(
            {
                file_schema["date"]
                for file_schema in self._checked_types(
                    path, READING_SCHEMA, any_date=True
                )
            }
        )
        if len(date_types) == 1:
            return _convert_date_column(
                self._read(path, _stored_reading_schema(*date_types)), *date_types
            )
        if self.stream_options is not None:
            raise SchemaMismatch(
                f"{path}: a stream needs one type of date, not {' and '.join(date_types)}"
            )

        # The reader needs the file list on the driver, where Spark already keeps one for every table.
        file_date_types = (
            read_file_schemas(self.spark, path, READING_SCHEMA)
            .selectExpr("path", "get_json_object(types, '$.date')")
            .collect()
        )
        dfs = []
        for date_type in date_types:
            reader = self.spark.read.schema(
                to_ddl(_stored_reading_schema(date_type))
            ).option("basePath", path)
            df = reader.parquet(
                *(
                    files.escape_glob(file)
                    for file, file_date_type in file_date_types
                    if file_date_type == date_type
                )
            )
            dfs.append(
                _convert_date_column(
                    df, date_type, "string({})" if "string" in date_types else "{}"
                )
            )
        return union_all(dfs)

    def profiles(self) -> DataFrame | None:
        """Read the simple station profiles with their stored column names, or return ``None`` if absent."""
        path = self.find("station_profiles")
        return None if path is None else self._read_as_stored(path)

    def _read(self, path: str, schema: Mapping[str, str]) -> DataFrame:
        file_format, options = _FORMATS[path.rpartition(".")[2]]
        if self.stream_options is None:
            return self.spark.read.load(path, file_format, to_ddl(schema), **options)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
        return self.spark.readStream.load(
            pattern, file_format, to_ddl(schema), **options, **self.stream_options
        )

    def _read_as_stored(self, path: str) -> DataFrame:
        file_format, options = _FORMATS[path.rpartition(".")[2]]
        return self.spark.read.load(path, file_format, **options)

    def _checked_types(
        self, path: str, expected_schema: Mapping[str, str], any_date: bool = False
    ) -> list[dict[str, str]]:
        """Validate the table's distinct file schemas against ``expected_schema`` and return them."""
        file_schemas = self._stored_types(path, expected_schema) or [
            dict(expected_schema)
        ]
        mismatches = [
            f"{name} is {file_schema.get(name, 'missing')}, not {dtype}"
            for file_schema in file_schemas
            for name, dtype in expected_schema.items()
            if dtype
            not in (file_schema.get(name), _TYPE_WIDENING.get(file_schema.get(name)))
            and not (
                any_date
                and name == "date"
                and file_schema.get(name) in _DATE_CONVERSIONS
            )
        ]
        if mismatches:
            raise SchemaMismatch(f"{path}: {'; '.join(dict.fromkeys(mismatches))}")
        return file_schemas

    def _stored_types(
        self, path: str, expected_schema: Mapping[str, str]
    ) -> list[dict[str, str]]:
        """Return the distinct file schemas. For text formats, types are applied and validated per file at read time."""
        if path.endswith(".jsonl"):
            return []
        if path.endswith(".parquet") and files.has_glob_match(self.spark, path, "*"):
            schemas_df = (
                read_file_schemas(
                    self.spark, path, _LOAD_ORDER_SCHEMA | expected_schema
                )
                .select("types")
                .distinct()
            )
            return [
                json.loads(schema_json)
                for (schema_json,) in sorted(schemas_df.collect())
            ]
        try:
            if path.endswith(".parquet"):
                return [self._parquet_types(path)]
            return [
                {
                    name: expected_schema.get(name, "string")
                    for name in self._read_as_stored(path).columns
                }
            ]
        except AnalysisException as error:
            if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                raise
            return []

    def _parquet_types(self, path: str) -> dict[str, str]:
        try:
            return dict(self.spark.read.parquet(path).dtypes)
        except AnalysisException as error:
            if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
                raise
        # pandas stores dates as nanosecond timestamps, which Spark can only read as longs.
        with session_settings(
            self.spark, {"spark.sql.legacy.parquet.nanosAsLong": True}
        ):
            file_schema = dict(self.spark.read.parquet(path).dtypes)
        return (
            {**file_schema, "date": TIMESTAMP_NANOS}
            if file_schema.get("date") == "bigint"
            else file_schema
        )


def _stored_reading_schema(date_type: str) -> dict[str, str]:
    return {
        **READING_SCHEMA,
        "date": "bigint" if date_type == TIMESTAMP_NANOS else date_type,
    }


def _convert_date_column(
    df: DataFrame, date_type: str, cast_template: str = "{}"
) -> DataFrame:
    return df.selectExpr(
        f"{cast_template.format(_DATE_CONVERSIONS[date_type])} AS date",
        *READING_COLUMNS[1:],
    )
