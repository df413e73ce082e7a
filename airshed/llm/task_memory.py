"""Limit Python worker memory by using small Arrow batches and returning freed memory to the OS.

Spark reuses Python workers between tasks, and their allocators retain freed memory. Without cleanup,
each idle worker would stay at its peak memory usage while later stages need that memory.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from airshed.session import filter_unset_settings

Batches = Iterator[pa.RecordBatch]

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB unless the session already sets a size. Rows are never split.

    Spark's default of 10,000 rows can be tens of megabytes of text, with several copies held off-heap.
    """
    for key, value in filter_unset_settings(spark, _SMALL_BATCH_CONF).items():
        spark.conf.set(key, value)


def release_freed() -> None:
    """Release unused memory from Arrow's allocator and, where the C library supports it, from NumPy's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_cleanup(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function to release unused worker memory after its last batch."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        release_freed()

    return wrapper
