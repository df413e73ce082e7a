"""Spark session setup, tuning settings and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.airshed.maxGroupRows"
ROWS_PER_TASK = "spark.airshed.rowsPerTask"
MAX_BROADCAST_BYTES = "spark.airshed.maxBroadcastBytes"

# Settings that Spark reads only at startup. A run consists of many short jobs, so the last three
# reduce per-job planning and code generation overhead.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_RUNTIME_DEFAULTS = {
    # Spark 4.1 can plan a join that relies on a partitioning the union does not produce at runtime.
    "spark.sql.unionOutputPartitioning": "false",
    # Readings compress to about six bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("airshed").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in filter_unset_settings(spark, _RUNTIME_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> dict[str, Any]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may collect."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target average row count per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, applied to a table's measured uncompressed size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit input splits to 16 MiB, unless a split size is already configured.

    When shuffling into many partitions, a scan task buffers its entire split. Buffered readings are
    about 30 times larger than on disk, so Spark's default split size would cause spills.
    """
    return session_settings(
        spark,
        filter_unset_settings(
            spark, {"spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024}
        ),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave cores idle.

    Results are returned in input order. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def once(step: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``step`` on its first call. Later and concurrent callers get the same result or exception."""
    lock, future = Lock(), Future()

    def wrapper() -> T:
        with lock:
            if not future.done():
                try:
                    future.set_result(step())
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return wrapper
