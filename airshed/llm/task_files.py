"""Executor-side file I/O on shared storage, for formats that Spark does not support."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from airshed.sources import files
from airshed.sources.task_storage import locate


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    if files.has_glob_match(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty.")
    return files.ensure_folder(spark, folder)


def iter_part_file_names(prefix: str, suffix: str) -> Iterator[str]:
    """Generate file names that are unique to the current partition and stable across task attempts."""
    partition_id = TaskContext.get().partitionId()
    return (
        f"{prefix}-{partition_id:07d}-{file_index:05d}{suffix}"
        for file_index in count()
    )


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task publishes no partial file."""
    filesystem, fs_path = locate(folder)
    temp_path = f"{fs_path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file by its fully qualified path, inferring compression from the extension."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_stream(fs_path)
