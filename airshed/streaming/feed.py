"""Streaming jobs over ``reading_feed``, the live deliveries of daily means."""

from __future__ import annotations

import sys
from abc import ABC
from functools import cached_property

from pyspark.sql import DataFrame

from airshed.functions.sql import literal, aliased_columns
from airshed.operators.frames import with_columns, union_all
from airshed.operators.skew import lookup_join
from airshed.plans import feed
from airshed.plans.audits import summarize_series_fences
from airshed.plans.episodes import merge_spans
from airshed.plans.feed import DELIVERY_SCHEMA, SENSOR_DAY_KEYS, WEEK_KEYS
from airshed.schemas import SERIES_KEYS, SERIES_DAY_KEYS, TABLE_SCHEMAS
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import Snapshot, checkpoint, create_snapshot
from airshed.sources.versioned import VersionedTable, quarter_partition
from airshed.streaming.job import StreamJob


def _build_schema(*names: str, **extra_columns: str) -> dict[str, str]:
    """Build a schema from the named delivery columns followed by extra columns and their types."""
    return {name: DELIVERY_SCHEMA[name] for name in names} | extra_columns


_CURRENT_READING_SCHEMA = _build_schema(
    *SENSOR_DAY_KEYS, "delivery_id", *SERIES_KEYS, "value", "unit", "above_who"
)


class FeedJob(StreamJob, ABC):
    """Base class for jobs that consume the reading feed."""

    def read(self, folder: DataFolder) -> DataFrame:
        return folder.table("reading_feed")

    def accepted(self, stream_df: DataFrame) -> DataFrame:
        """Return deliveries from clean stations that pass row-level validation, including replays."""
        return self.join_stations(feed.filter_valid_deliveries(stream_df, self.preset))


class CleanFeed(FeedJob):
    """Appends each valid delivery once and quarantines the rest with a rejection reason."""

    @property
    def deliveries(self) -> VersionedTable:
        """The accepted deliveries."""
        return self.table("deliveries", DELIVERY_SCHEMA)

    @property
    def quarantine(self) -> VersionedTable:
        """The raw rejected deliveries, each with its ``reason``."""
        return self.table(
            "quarantine", {**TABLE_SCHEMAS["reading_feed"], "reason": "string"}
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        validated_df = feed.validate_deliveries(stream_df, self.preset)
        joined_df = self.join_stations(validated_df, "left")
        reason_expr = "coalesce(reason, IF(latitude IS NULL, 'invalid_station', NULL))"
        return feed.deduplicate_deliveries(with_columns(joined_df, reason=reason_expr))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliveries.append(batch_df.filter("reason IS NULL"), batch_id)
        self.quarantine.append(
            with_columns(
                batch_df.filter("reason IS NOT NULL"), parameter="raw_parameter"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.deliveries.read()


class CurrentReadings(FeedJob):
    """Maintains the current reading per sensor and day, handling out-of-order revisions."""

    output_mode = "update"

    @property
    def readings(self) -> VersionedTable:
        """One row per sensor and day."""
        return self.table(
            "readings",
            {**_CURRENT_READING_SCHEMA, "versions": "bigint"},
            SENSOR_DAY_KEYS,
            quarter_partition("date"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.get_current_readings(
            feed.deduplicate_deliveries(self.accepted(stream_df))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.upsert(batch_df, version=batch_id)

    def result(self) -> DataFrame:
        return self.readings.read()


class WeeklyMeans(FeedJob):
    """Maintains sliding seven-day means, recomputing only windows affected by new or revised readings."""

    output_mode = "update"

    @property
    def readings(self) -> VersionedTable:
        """The current readings, used to recompute affected windows."""
        return self.table(
            "readings",
            _CURRENT_READING_SCHEMA,
            SENSOR_DAY_KEYS,
            quarter_partition("date"),
        )

    @property
    def windows(self) -> VersionedTable:
        """One row per station, pollutant and non-empty window."""
        metric_types = {
            "readings": "bigint",
            "mean_value": "double",
            "max_value": "double",
            "readings_above": "bigint",
        }
        schema = _build_schema(
            *SERIES_KEYS, window_start="date", window_end="date", **metric_types
        )
        return self.table(
            "windows", schema, WEEK_KEYS, quarter_partition("window_start")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.get_current_readings(self.accepted(stream_df)).drop("versions")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.upsert(batch_df, version=batch_id)
        if batch_id == 0:
            self.windows.upsert(feed.compute_weekly_means(batch_df), version=batch_id)
            return
        # A revision may change the station or pollutant, so its previous series must be recomputed too.
        existing_df = self.readings.read(
            before=batch_id, partitions=self.readings.partitions_of(batch_df)
        )
        superseded_df = existing_df.join(batch_df, SENSOR_DAY_KEYS, "left_semi")
        changed_df = checkpoint(
            superseded_df.select(*SERIES_DAY_KEYS)
            .union(batch_df.select(*SERIES_DAY_KEYS))
            .distinct()
        )
        stale_df = (
            with_columns(changed_df, window_start=feed.WINDOW_STARTS_SQL)
            .select(*WEEK_KEYS)
            .distinct()
        )
        required_keys = create_snapshot(
            changed_df.selectExpr(
                *SERIES_KEYS, f"{feed.WINDOW_DATES_SQL} AS date"
            ).distinct()
        )
        readings_df = self.readings.read(
            partitions=self.readings.partitions_of(required_keys.frame)
        )
        recomputed_df = feed.compute_weekly_means(
            lookup_join(readings_df, required_keys, SERIES_DAY_KEYS, "left_semi")
        )
        self.windows.upsert(
            recomputed_df.join(stale_df, WEEK_KEYS, "left_semi"),
            removed=stale_df,
            version=batch_id,
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class AlertEpisodes(FeedJob):
    """Maintains episodes of consecutive alert days. A late alert that fills a gap merges two episodes."""

    @property
    def episodes(self) -> VersionedTable:
        """One row per episode, including ongoing episodes."""
        span_types = {"start_date": "date", "end_date": "date", "days": "int"}
        schema = _build_schema(
            *SERIES_KEYS, **span_types, alerts="bigint", peak_value="double"
        )
        return self.table(
            "episodes",
            schema,
            [*SERIES_KEYS, "end_date"],
            quarter_partition("end_date"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.deduplicate_deliveries(
            self.accepted(stream_df).filter("above_who = 1")
        ).select(*SERIES_DAY_KEYS, "value")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_days = batch_df.groupBy(
            *SERIES_KEYS, *aliased_columns(start_date="date", end_date="date")
        )
        alert_days = alert_days.agg(
            *aliased_columns(alerts="count(*)", peak_value="max(value)")
        )
        earliest_df = batch_df.groupBy(*SERIES_KEYS).agg(
            *aliased_columns(earliest="min(date)")
        )
        prev_day_partitions = self.episodes.partitions_of(
            batch_df.selectExpr("date - 1 AS end_date")
        )
        candidates_df = self.episodes.read(
            batch_id, range(min(prev_day_partitions, default=sys.maxsize), sys.maxsize)
        )
        affected_df = candidates_df.join(earliest_df, SERIES_KEYS).filter(
            "end_date >= earliest - 1"
        )
        self.episodes.upsert(
            merge_spans(union_all([affected_df, alert_days])),
            removed=affected_df,
            version=batch_id,
        )

    def result(self) -> DataFrame:
        return self.episodes.read()


class OutlierScreen(FeedJob):
    """Checks deliveries against the archive's outlier fences, storing passing rows and outliers separately."""

    _SCREENED = _build_schema(
        "delivery_id", *SERIES_DAY_KEYS, "value", high_fence="double", verdict="string"
    )

    @property
    def passed(self) -> VersionedTable:
        """Deliveries inside their fences, or with no history to compare against."""
        return self.table("passed", self._SCREENED)

    @property
    def outliers(self) -> VersionedTable:
        """Deliveries outside their fences."""
        return self.table("outliers", self._SCREENED)

    @cached_property
    def fences(self) -> Snapshot:
        """The archive's outlier fences, computed once per run and never updated from the feed."""
        return create_snapshot(
            summarize_series_fences(self.folder.readings(), self.preset).select(
                *SERIES_KEYS, "low_fence", "high_fence"
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.deduplicate_deliveries(self.accepted(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = feed.flag_outliers(batch_df, self.fences)
        self.passed.append(
            flagged_df.filter("verdict NOT IN ('low', 'high')"), batch_id
        )
        self.outliers.append(flagged_df.filter("verdict IN ('low', 'high')"), batch_id)

    def result(self) -> DataFrame:
        return self.passed.read().unionByName(self.outliers.read())


class LatestReadings(FeedJob):
    """Maintains the latest reading per station and pollutant for a live map."""

    output_mode = "update"

    @property
    def latest(self) -> VersionedTable:
        """One row per station and pollutant."""
        location_schema = _build_schema(
            *SERIES_KEYS, latitude="double", longitude="double"
        )
        return self.table(
            "latest",
            location_schema
            | _build_schema("delivery_id", "date", "value", "above_who"),
            SERIES_KEYS,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.get_latest_readings(
            feed.filter_valid_deliveries(stream_df, self.preset)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(
            lookup_join(batch_df, self.stations, ["location_id"]), version=batch_id
        )

    def result(self) -> DataFrame:
        """Return the stored rows with ``days_behind`` relative to the latest date, which any batch may change."""
        latest_df = self.latest.read()
        max_epoch_day = latest_df.selectExpr("max(unix_date(date))").first()[0]
        return with_columns(
            latest_df, days_behind=f"int({literal(max_epoch_day)}) - unix_date(date)"
        )
