"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``, which must be set on a cluster. Local
sessions fall back to a temporary folder if it is unset.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airshed.session import is_local
from airshed.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or active_checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="airshed-")
    if not active_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return files.create_temp_folder(spark, _get_scratch_root(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller and faster to rescan than a :func:`checkpoint` for reading-level data.

    Also suitable for the state of iterative algorithms. A checkpoint inherits the optimizer's size
    estimate, which grows with each iteration's joins until computing it stalls query planning.
    """
    path = files.join_path(create_scratch_folder(rows.sparkSession), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Snapshot:
    """A materialized table with its row count, uncompressed size and any additional metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    measured: Mapping[str, Any]

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Apply a filter or projection, keeping the recorded row count and size as upper bounds."""
        return replace(self, frame=transform(self.frame))


def create_snapshot(rows: DataFrame, /, **metrics: str) -> Snapshot:
    """Checkpoint ``rows`` and compute statistics on the result with :func:`measure_table`."""
    return measure_table(checkpoint(rows), **metrics)


def measure_table(materialized_df: DataFrame, /, **metrics: str) -> Snapshot:
    """Compute the row count, size and given aggregate metrics of a checkpointed or staged table."""
    # An Observation would avoid this scan, but blocks forever if a busy cluster drops its listener event.
    row_size_sql = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType)
        for field in materialized_df.schema
    )
    [(row_count, size_bytes, *metric_values)] = materialized_df.selectExpr(
        "count(*)", f"sum({row_size_sql})", *metrics.values()
    ).collect()
    return Snapshot(
        materialized_df,
        row_count,
        size_bytes or 0,
        dict(zip(metrics, metric_values, strict=True)),
    )


def _value_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in a Spark row."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_value_size_sql('item', dtype.elementType)}), 8)"
    return "8L"
