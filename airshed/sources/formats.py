"""Parquet and CSV readers and writers for round-tripping tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.session import filter_unset_settings, session_settings
from airshed.sources import files

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# RFC 4180 quoting. Spark's defaults would escape quotes with a backslash and trim surrounding whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# Multiline CSV files are not splittable, so each must stay small enough for one task.
_CSV_ROWS_PER_FILE = 1_000_000

# Concurrent writers keep one file open per partition, avoiding a sort that buffers or spills all of a task's rows.
# A task that reaches this limit falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    spark = rows.sparkSession
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    with session_settings(
        spark,
        filter_unset_settings(spark, _CONCURRENT_WRITERS_CONF) if partition_by else {},
    ):
        writer.parquet(path, mode="overwrite")
    if partition_by and not files.has_glob_match(spark, path, f"{partition_by[0]}=*"):
        # An empty partitioned write creates no data files, so add one to give other readers the schema.
        rows.limit(0).write.parquet(path, mode="append")
    return read_parquet(spark, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in schema column order; Spark would otherwise put partition columns last."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def write_csv(rows: DataFrame, path: str, byte_order_mark: bool = False) -> DataFrame:
    """Overwrite a folder of UTF-8 CSV files, each with a header, and read it back.

    Nulls and empty strings are both written as empty fields. Set ``byte_order_mark`` for BI tools
    and spreadsheets, which need it to detect the encoding.
    """
    first_column, *other_columns = rows.columns
    output_df = (
        rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
        if byte_order_mark
        else rows
    )
    options = {
        **CSV_DIALECT,
        "lineSep": "\n",
        "emptyValue": "",
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
    }
    output_df.write.options(**options).csv(path, mode="overwrite")
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on any header or field that does not match ``schema``."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
