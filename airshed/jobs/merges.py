"""Incrementally merge new downloads and deliveries into stored tables.

Each merge commits a single version of a :class:`~airshed.sources.versioned.VersionedTable`, so it
is atomic and safe to rerun.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from airshed.config import EUROPE, FULL, CleaningPreset, IngestPreset
from airshed.functions.sql import case_when, aliased_columns
from airshed.operators.frames import with_columns, union_all
from airshed.operators.outliers import filter_inside_fences
from airshed.operators.skew import lookup_join_by_date, fits_broadcast, lookup_join
from airshed.plans import feed
from airshed.plans.archive import Archive
from airshed.plans.audits import summarize_series_fences
from airshed.plans.countries import HAS_COUNTRY, compute_monthly_aggregates
from airshed.plans.download import Download
from airshed.plans.feed import SENSOR_DAY_KEYS
from airshed.plans.listings import LISTING_ORDER
from airshed.plans.readings import enrich_readings
from airshed.plans.stations import clean_stations
from airshed.schemas import (
    COUNTRY_MONTH_KEYS,
    MONTHLY_SCHEMA,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    STATION_SCHEMA,
    STATION_DETAIL_COLUMNS,
)
from airshed.session import run_concurrently
from airshed.sources import files
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import (
    Snapshot,
    checkpoint,
    measure_table,
    create_snapshot,
    stage_to_parquet,
)
from airshed.sources.versioned import VersionedTable, quarter_partition

_READING_SCHEMA = {
    "date": "date",
    "location_id": "bigint",
    "country_code": "string",
    "country_name": "string",
    "parameter": "string",
    "value": "double",
    "unit": "string",
    "origin": "string",
}
# These columns are null for archive rows.
_DELIVERY_SCHEMA = {
    "sensor_id": "bigint",
    "delivery_id": "bigint",
    "received_at": "timestamp",
}
_FENCE_SCHEMA = {
    "location_id": "bigint",
    "parameter": "string",
    "low_fence": "double",
    "high_fence": "double",
}


def station_registry(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of clean stations."""
    return VersionedTable(
        spark,
        files.join_path(folder, "station_registry"),
        STATION_SCHEMA,
        ["location_id"],
    )


def get_readings_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of valid archive readings and the latest feed reading per sensor and day.

    See :func:`get_effective_readings` for which rows take precedence.
    """
    schema = _READING_SCHEMA | _DELIVERY_SCHEMA
    return VersionedTable(
        spark,
        files.join_path(folder, "readings"),
        schema,
        SENSOR_DAY_KEYS,
        quarter_partition("date"),
    )


def get_monthly_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the monthly statistics table. Each version number matches the readings version it was computed from."""
    return VersionedTable(
        spark, files.join_path(folder, "monthly"), MONTHLY_SCHEMA, COUNTRY_MONTH_KEYS
    )


def get_effective_readings(stored_df: DataFrame) -> DataFrame:
    """Return all feed readings, plus the archive readings with no feed reading for the same series and day.

    Superseded archive rows remain in storage, so they apply again if a revision changes their replacement's series.
    """
    feed_df = stored_df.filter("sensor_id IS NOT NULL")
    replaced_keys = measure_table(
        stage_to_parquet(
            feed_df.filter("origin = 'replacement'").select(*SERIES_DAY_KEYS).distinct()
        )
    )
    archive_df = lookup_join_by_date(
        stored_df.filter("sensor_id IS NULL"),
        replaced_keys,
        SERIES_DAY_KEYS,
        "left_anti",
    )
    return archive_df.unionByName(feed_df).select(*_READING_SCHEMA)


def merge_stations(
    spark: SparkSession,
    source: str,
    target: str,
    preset: CleaningPreset = FULL,
    ingest: IngestPreset = EUROPE,
) -> DataFrame:
    """Upsert the downloaded stations into the stations table, which is initialized from the archive's clean stations.

    Returns the full table with each row's merge ``outcome``. Rows are never deleted.
    """
    stations_table = station_registry(spark, target)
    if not stations_table.exists():
        stations_table.overwrite(
            clean_stations(DataFolder(spark, source).stations(), preset.box)
        )
    downloaded_df = Download.open(spark, source, ingest).stations
    updates_df = clean_stations(
        downloaded_df, preset.box, order=", ".join(LISTING_ORDER)
    )

    details_expr = f"struct({', '.join(STATION_DETAIL_COLUMNS)})"
    joined_df = updates_df.join(
        stations_table.read().selectExpr("location_id", f"{details_expr} AS stored"),
        "location_id",
        "left",
    )
    outcome_expr = case_when(
        {"inserted": "stored IS NULL", "unchanged": f"stored = {details_expr}"},
        "updated",
    )
    joined_df = checkpoint(with_columns(joined_df, outcome=outcome_expr).drop("stored"))
    stations_table.upsert(joined_df.filter("outcome <> 'unchanged'"))
    merged_df = stations_table.read().join(
        joined_df.select("location_id", "outcome"), "location_id", "left"
    )
    return merged_df.fillna({"outcome": "untouched"})


def merge_readings(
    spark: SparkSession, source: str, target: str, preset: CleaningPreset = FULL
) -> DataFrame:
    """Upsert the latest feed readings into the readings table, which is initialized from the archive.

    ``origin`` is ``archive``, ``replacement`` if the row supersedes an archive reading, or ``new``. Merging
    feeds sequentially, in any order, gives the same result as merging them all at once.
    """
    readings_table, feed_df = _prepare_readings_merge(
        Archive.open(spark, source, preset), source, target
    )
    _upsert_newer_readings(readings_table, feed_df)
    return get_effective_readings(readings_table.read())


def refresh_monthly(
    spark: SparkSession, source: str, target: str, preset: CleaningPreset = FULL
) -> DataFrame:
    """Merge the feed readings and incrementally refresh the monthly statistics to match a full rebuild.

    Outlier fences are recomputed only for series with changed readings, and aggregates only for months whose
    filtered values changed. Also processes readings written by :func:`merge_readings` since the last refresh.
    """
    preset = replace(preset, flag_exceedances=True, drop_null_keys=True)
    readings_table, feed_df = _prepare_readings_merge(
        Archive.open(spark, source, preset), source, target
    )
    fences_table = VersionedTable(
        spark, files.join_path(target, "fences"), _FENCE_SCHEMA, SERIES_KEYS
    )
    statistics = _MonthlyStatistics(
        readings_table, fences_table, get_monthly_table(spark, target), preset
    )
    if not statistics.months.exists():
        statistics.build()
    _upsert_newer_readings(readings_table, feed_df)
    if statistics.months.latest() < readings_table.latest():
        statistics.catch_up()
    return statistics.months.read()


def _prepare_readings_merge(archive: Archive, source: str, target: str) -> list:
    """Return the readings table, initialized if missing, and the latest feed reading per sensor and day with its country."""
    spark = archive.raw_readings.sparkSession

    def get_or_create_table() -> VersionedTable:
        readings_table = get_readings_table(spark, target)
        if not readings_table.exists():
            valid_split = archive.plausible
            archive_df = with_columns(
                valid_split.union(),
                origin="'archive'",
                **dict.fromkeys(_DELIVERY_SCHEMA, "NULL"),
            )
            readings_table.overwrite(
                archive_df, valid_split.ordinary_size + valid_split.crowded_size
            )
        return readings_table

    def stage_feed_readings() -> DataFrame:
        stations = create_snapshot(
            archive.stations.select("location_id", "country_code", "country_name")
        )
        valid_df = feed.filter_valid_deliveries(
            DataFolder(spark, source).table("reading_feed"), archive.preset
        )
        matched_df = lookup_join(valid_df, stations, ["location_id"], "left_semi")
        return stage_to_parquet(
            lookup_join(
                feed.get_current_readings(matched_df), stations, ["location_id"]
            )
        )

    return run_concurrently(spark, get_or_create_table, stage_feed_readings)


def _upsert_newer_readings(readings_table: VersionedTable, feed_df: DataFrame) -> None:
    """Upsert readings that are new or newer than the stored row, scanning only the affected quarter partitions."""
    stored_df = readings_table.read(partitions=readings_table.partitions_of(feed_df))
    recency_expr = "struct(received_at, delivery_id)"
    existing = measure_table(
        stored_df.filter("sensor_id IS NOT NULL").selectExpr(
            *SENSOR_DAY_KEYS, f"{recency_expr} AS held"
        )
    )
    joined_df = feed_df.join(
        (
            existing.frame.hint("broadcast")
            if fits_broadcast(existing)
            else existing.frame
        ),
        SENSOR_DAY_KEYS,
        "left",
    )
    updates_df = stage_to_parquet(
        joined_df.filter(f"held IS NULL OR {recency_expr} > held").drop("held")
    )
    update_keys = measure_table(updates_df.select(*SERIES_DAY_KEYS))
    if update_keys.rows:
        archive_df = lookup_join_by_date(
            stored_df.filter("sensor_id IS NULL"),
            update_keys,
            SERIES_DAY_KEYS,
            "left_semi",
        )
        replaced_keys = measure_table(
            stage_to_parquet(
                archive_df.selectExpr(
                    *SERIES_DAY_KEYS, "'replacement' AS origin"
                ).distinct()
            )
        )
        readings_table.upsert(
            lookup_join(updates_df, replaced_keys, SERIES_DAY_KEYS, "left").fillna(
                {"origin": "new"}
            )
        )


@dataclass(frozen=True)
class _MonthlyStatistics:
    """Keeps the monthly aggregates and per-series outlier fences in sync with the versioned readings table."""

    readings: VersionedTable
    fences: VersionedTable
    months: VersionedTable
    preset: CleaningPreset

    def build(self) -> None:
        version = self.readings.latest()
        readings_df = get_effective_readings(self.readings.read())
        self.fences.upsert(
            summarize_series_fences(readings_df, self.preset), version=version
        )
        self.months.upsert(
            compute_monthly_aggregates(self._kept(readings_df, version), self.preset),
            version=version,
        )

    def catch_up(self) -> None:
        old_version = self.months.latest()
        new_version = self.readings.latest()

        @cache
        def get_changes_since(version: int) -> tuple[Snapshot, DataFrame]:
            changed_series = self._changed_series(version)
            return changed_series, stage_to_parquet(
                self._rows_of(changed_series, new_version)
            )

        # An interrupted refresh may have left the fences table at a later version than the monthly table.
        changed_series, readings_df = get_changes_since(self.fences.latest())
        self.fences.upsert(
            summarize_series_fences(readings_df, self.preset),
            removed=changed_series.frame,
            version=new_version,
        )

        changed_series, readings_df = get_changes_since(old_version)
        before_df = self._kept(self._rows_of(changed_series, old_version), old_version)
        after_df = self._kept(readings_df, new_version)
        diff_df = _find_changed_keys(
            _compute_monthly_digests(before_df),
            _compute_monthly_digests(after_df),
            *COUNTRY_MONTH_KEYS,
            "digest",
        )
        stale_months = create_snapshot(diff_df.drop("digest").distinct())
        partitions = self.readings.partitions_of(
            stale_months.frame.selectExpr("make_date(year, month, 1) AS date")
        )
        clean_df = self._kept(
            get_effective_readings(self.readings.read(partitions=partitions)),
            new_version,
        )
        monthly_df = compute_monthly_aggregates(
            lookup_join(clean_df, stale_months, COUNTRY_MONTH_KEYS, "left_semi"),
            self.preset,
        )
        self.months.upsert(monthly_df, removed=stale_months.frame, version=new_version)

    def _changed_series(self, since_version: int) -> Snapshot:
        partitions = self.readings.changed_since(since_version)
        before_df, after_df = (
            self.readings.read(before_version, partitions).filter(
                "sensor_id IS NOT NULL"
            )
            for before_version in (since_version + 1, None)
        )
        return create_snapshot(
            _find_changed_keys(before_df, after_df, *SERIES_KEYS, "delivery_id")
            .select(*SERIES_KEYS)
            .distinct()
        )

    def _rows_of(self, series: Snapshot, version: int) -> DataFrame:
        return get_effective_readings(
            lookup_join(
                self.readings.read(before=version + 1), series, SERIES_KEYS, "left_semi"
            )
        )

    def _kept(self, readings_df: DataFrame, version: int) -> DataFrame:
        if self.preset.drop_outliers:
            readings_df = filter_inside_fences(
                readings_df,
                create_snapshot(self.fences.read(before=version + 1)),
                SERIES_KEYS,
            )
        return enrich_readings(readings_df, self.preset)


def _compute_monthly_digests(readings_df: DataFrame) -> DataFrame:
    """Compute an order-independent ``digest`` per country and month: the row count and sums over 96 hash bits per value.

    Comparing the values directly would shuffle every reading of every changed series twice.
    """
    terms = (
        "1",
        "hash(value)",
        "shiftright(xxhash64(value), 32)",
        "shiftright(shiftleft(xxhash64(value), 32), 32)",
    )
    digest_expr = f"array({', '.join(f'sum({term})' for term in terms)})"
    return stage_to_parquet(
        readings_df.filter(HAS_COUNTRY)
        .groupBy(*COUNTRY_MONTH_KEYS)
        .agg(*aliased_columns(digest=digest_expr))
    )


def _find_changed_keys(
    before_df: DataFrame, after_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Return the keys whose row counts differ between the two DataFrames."""
    deltas_df = union_all(
        [
            before_df.selectExpr(*key_columns, "-1 AS change"),
            after_df.selectExpr(*key_columns, "1 AS change"),
        ]
    )
    return (
        deltas_df.groupBy(*key_columns)
        .agg(*aliased_columns(change="sum(change)"))
        .filter("change <> 0")
        .drop("change")
    )
