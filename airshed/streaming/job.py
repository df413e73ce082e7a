"""Base class for streaming jobs that read a landing folder and write each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.config import FULL, CleaningPreset
from airshed.operators.skew import stream_lookup_join
from airshed.plans.stations import clean_stations
from airshed.session import is_local, filter_unset_settings, session_settings
from airshed.sources import files
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import Snapshot, checkpoint, create_snapshot
from airshed.sources.versioned import VersionedTable

# Cap the micro-batch size so a large backlog is committed incrementally and progress survives a restart.
_BYTES_PER_BATCH = 32 * 1024**3

# A query copies the session config at startup, so queries must not start concurrently.
_START_LOCK = Lock()


def _state_settings(spark: SparkSession) -> dict[str, Any]:
    """Return state store defaults for the settings that the session has not configured."""
    prefix = "spark.sql.streaming.stateStore"
    # State is never evicted, so store it off-heap.
    defaults: dict[str, Any] = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": True,
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    return filter_unset_settings(spark, defaults)


@dataclass
class StreamJob(ABC):
    """A job that streams one table from the ``source`` folder and maintains tables in ``target``.

    Spark's checkpoint in ``target`` records the input of each batch, and every output table uses
    the batch id as its version, so a restart neither loses nor duplicates rows.
    There are no watermarks, so late readings are never dropped. The station list is read
    once, when the job starts.
    """

    spark: SparkSession
    source: str
    target: str
    preset: CleaningPreset = FULL
    files_per_batch: int | None = None

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def read(self, folder: DataFolder) -> DataFrame:
        """Read the job's source table."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan whose output is passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given batch id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process the available files and stop."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        streams = self.folder.as_streams(
            **(rate_limit or {"maxBytesPerTrigger": _BYTES_PER_BATCH})
        )
        writer = (
            self.transform(self.read(streams))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", files.join_path(self.target, "checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _START_LOCK, session_settings(self.spark, _state_settings(self.spark)):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    @property
    def folder(self) -> DataFolder:
        """The source folder, configured for batch rather than streaming reads."""
        return DataFolder(self.spark, self.source)

    @cached_property
    def stations(self) -> Snapshot:
        """The ids and coordinates of the clean stations."""
        stations_df = clean_stations(self.folder.stations(), self.preset.box)
        return create_snapshot(
            stations_df.select("location_id", "latitude", "longitude")
        )

    def join_stations(self, stream_df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Join the stream to the clean stations. The default semi join only filters out unmatched rows."""
        return stream_lookup_join(
            stream_df,
            self.stations,
            ["location_id"],
            how,
            lambda: self.read(self.folder),
        )

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
        partition: str = "0",
    ) -> VersionedTable:
        """Return the named output table under ``target``."""
        return VersionedTable(
            self.spark, files.join_path(self.target, name), columns, key, partition
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is fully evaluated, even when a replayed batch has
        # nothing to write. Checkpointing materializes it once, regardless of how often it is read.
        self.store(checkpoint(batch_df), batch_id)
