"""Streaming ingestion of ``day_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.plans.pages import (
    DAYS,
    bad_pages,
    get_latest_valid_pages,
    explode_page_readings,
    parse_pages,
)
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import checkpoint
from airshed.sources.versioned import VersionedTable
from airshed.streaming.job import StreamJob

_PAGE_KEY_SCHEMA = {"endpoint": "string", "page": "int"}
_PAGE_VERSION_SCHEMA = {**_PAGE_KEY_SCHEMA, "fetch_id": "bigint"}
_PAGE_READING_SCHEMA = {
    **_PAGE_KEY_SCHEMA,
    "page_pos": "int",
    "fetch_id": "bigint",
    "date": "date",
    "value": "double",
}
_QUARANTINE_SCHEMA = {
    **_PAGE_VERSION_SCHEMA,
    "fetched_at": "timestamp",
    "http_status": "int",
    "fault": "string",
    "body": "string",
}
_BUCKET_EXPR = "pmod(xxhash64(endpoint), 32)"


class PageIngest(StreamJob):
    """Maintains the readings from each page's latest valid fetch and quarantines invalid fetches."""

    @property
    def readings(self) -> VersionedTable:
        """The flattened readings. A page's rows are replaced together."""
        return self.table("readings", _PAGE_READING_SCHEMA, DAYS.page_key, _BUCKET_EXPR)

    @property
    def copies(self) -> VersionedTable:
        """The current fetch id of each page. Pages without usable readings are tracked only here."""
        return self.table("copies", _PAGE_VERSION_SCHEMA, DAYS.page_key, _BUCKET_EXPR)

    @property
    def quarantine(self) -> VersionedTable:
        """Failed and corrupt fetches with their raw response bodies."""
        return self.table("quarantine", _QUARANTINE_SCHEMA)

    def read(self, folder: DataFolder) -> DataFrame:
        return folder.table("day_pages")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_pages(stream_df, DAYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.copies.read(
            batch_id, self.copies.partitions_of(batch_df)
        ).withColumnRenamed("fetch_id", "held_id")
        joined_df = get_latest_valid_pages(batch_df, DAYS).join(
            existing_df, DAYS.page_key, "left"
        )
        updates_df = checkpoint(
            joined_df.filter("held_id IS NULL OR fetch_id > held_id")
        )
        self.readings.upsert(
            explode_page_readings(updates_df),
            removed=updates_df.filter("held_id IS NOT NULL"),
            version=batch_id,
        )
        self.copies.upsert(updates_df, version=batch_id)
        self.quarantine.append(bad_pages(batch_df, DAYS), batch_id)

    def result(self) -> DataFrame:
        return self.readings.read()
