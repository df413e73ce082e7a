"""Shared storage access from Python tasks, for files that Spark's readers and writers do not handle."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from airshed.sources import files


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI from :func:`~airshed.sources.files.qualify_path` to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def list_data_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the ``path`` of each file Spark would read in a folder, split across tasks by size. No files are opened."""
    files_df = spark.read.load(
        files.escape_glob(folder), "binaryFile", pathGlobFilter=pattern
    )
    return files_df.select("path")
