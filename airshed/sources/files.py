"""Hadoop filesystem helpers that work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_distinct_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if source and target are the same path, so that outputs cannot overwrite inputs of the same name."""
    source_path, target_path = (
        fs.makeQualified(path)
        for fs, path in (
            _get_filesystem_and_path(spark, source),
            _get_filesystem_and_path(spark, target),
        )
    )
    if source_path.equals(target_path):
        raise ValueError(
            f"The target must not be the source folder {source}: its tables would be overwritten."
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", text)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".draft"), hadoop_path):
        raise OSError(f"Could not publish {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, for use by code that does not share Spark's default filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its qualified path (see :func:`qualify_path`)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted on application exit."""
    fs, temp_path = _get_filesystem_and_path(
        spark, join_path(parent, f"airshed-{uuid.uuid4().hex}")
    )
    fs.mkdirs(temp_path)
    fs.deleteOnExit(temp_path)
    return fs.makeQualified(temp_path).toString()


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return fs.globStatus(hadoop_path) or []


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in ``folder`` matches a glob pattern."""
    return len(_glob_status(spark, folder, pattern)) > 0


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern, fetched from the JVM in one batch."""
    statuses = _glob_status(spark, folder, pattern)
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0\0")
        .split("\0\0")
    )


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the file count, total size and modification time, used to detect table changes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )
