"""Resumable job output that skips completed tables when an interrupted run restarts."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.sources import files
from airshed.sources.formats import read_csv, read_parquet, write_csv, write_parquet


@dataclass(frozen=True)
class OutputFolder:
    """The destination for a job's output tables. Each method publishes a table and reads it back.

    Without a ``run_id``, every table is overwritten. With one, each completed table gets a marker
    file containing its schema, and a retry with the same ID reuses the table without calling
    ``build``. Partially written tables and tables from other runs lack that marker and are rebuilt.
    """

    spark: SparkSession
    path: str
    run_id: str | None = None

    def parquet(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish ``name.parquet``."""
        return self._publish(
            f"{name}.parquet",
            build,
            partial(write_parquet, partition_by=partition_by),
            read_parquet,
        )

    def csv(
        self, name: str, build: Callable[[], DataFrame], byte_order_mark: bool = False
    ) -> DataFrame:
        """Publish ``name.csv``."""
        return self._publish(
            f"{name}.csv",
            build,
            partial(write_csv, byte_order_mark=byte_order_mark),
            read_csv,
        )

    def _publish(
        self, name: str, build: Callable[[], DataFrame], write: Callable, read: Callable
    ) -> DataFrame:
        table_path = files.join_path(self.path, name)
        if self.run_id is None:
            return write(build(), table_path)
        marker_path = files.join_path(table_path, f"_FINISHED-{self.run_id}")
        schema = self._recorded_schema(marker_path)
        if schema is not None:
            return read(self.spark, table_path, schema)
        written_df = write(build(), table_path)
        files.write_text(self.spark, marker_path, written_df.schema.json())
        return written_df

    def _recorded_schema(self, marker_path: str) -> StructType | None:
        if not files.exists(self.spark, marker_path):
            return None
        try:
            return StructType.fromJson(
                json.loads(files.read_text(self.spark, marker_path))
            )
        except json.JSONDecodeError:
            return None
