"""Read per-file schemas from Parquet footers on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.sources.task_storage import list_data_files, locate

TIMESTAMP_NANOS = "timestamp_nanos"

# Arrow type name -> Spark type name, where they differ.
_ARROW_TO_SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "bool": "boolean",
    "date32[day]": "date",
    "large_string": "string",
}


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_type(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return (
            TIMESTAMP_NANOS
            if arrow_type.unit == "ns"
            else "timestamp" if arrow_type.tz else "timestamp_ntz"
        )
    return _ARROW_TO_SPARK_TYPES.get(str(arrow_type), str(arrow_type))


def _stored_types(path: str) -> dict[str, str]:
    fs, fs_path = locate(path)
    parquet_schema = pq.read_metadata(fs_path, filesystem=fs).schema
    int96_overrides = {
        column.path: "timestamp"
        for column in parquet_schema
        if column.physical_type == "INT96"
    }
    return {
        field.name: _to_spark_type(field.type)
        for field in parquet_schema.to_arrow_schema()
    } | int96_overrides


def read_file_schemas(
    spark: SparkSession, folder: str, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Return each file's ``path`` and ``types``, a JSON map of the expected columns present, including partition columns."""

    def read_schema_json(path: str) -> str:
        file_schema = {
            name: dtype
            for name, dtype in expected_schema.items()
            if f"/{name}=" in path
        } | _stored_types(path)
        return json.dumps(
            {name: file_schema[name] for name in expected_schema if name in file_schema}
        )

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "types",
                pa.array(map(read_schema_json, batch["path"].to_pylist()), pa.string()),
            )

    return list_data_files(spark, folder).mapInArrow(
        read_footers, "path string, types string"
    )
