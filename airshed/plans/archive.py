"""Cleaning pipeline stages for a raw archive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airshed.config import FULL, CleaningPreset
from airshed.functions.sql import case_when
from airshed.operators.frames import with_columns
from airshed.operators.outliers import INSIDE_FENCES, with_fences
from airshed.operators.skew import SkewSplit, split_skewed_keys
from airshed.plans.readings import (
    enrich_readings,
    compute_daily_means,
    validate_readings,
    plausible_readings,
    row_validation_rules,
)
from airshed.plans.stations import clean_stations
from airshed.schemas import SERIES_KEYS
from airshed.sources.folder import DataFolder


def with_series_fences(readings: SkewSplit, preset: CleaningPreset = FULL) -> SkewSplit:
    """Add quartiles and IQR outlier fences, computed per station and pollutant."""
    return with_fences(
        readings, SERIES_KEYS, preset.iqr_multiplier, preset.quartile_accuracy
    )


@dataclass(frozen=True)
class Archive:
    """Raw stations and readings, with the preset used to clean them.

    Each reading stage is a :class:`~airshed.operators.skew.SkewSplit` keyed by station. Per-station
    transforms passed to ``map`` reuse the outlier step's single shuffle, and a station with very
    many sensors is never shuffled to a single task. ``union()`` returns a plain DataFrame::

        Archive.open(spark, folder).daily.map(rolling_means).union()

    ``station_sizes`` is an optional precomputed ``count`` of raw readings per ``location_id``.
    """

    raw_stations: DataFrame
    raw_readings: DataFrame
    preset: CleaningPreset = FULL
    station_sizes: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, preset: CleaningPreset = FULL
    ) -> Archive:
        """Load an archive from a folder containing ``stations`` and ``measurements_daily``."""
        tables = DataFolder(spark, folder)
        return cls(tables.stations(), tables.readings(), preset)

    @cached_property
    def stations(self) -> DataFrame:
        """The cleaned stations."""
        return clean_stations(self.raw_stations, self.preset.box)

    @cached_property
    def by_station(self) -> SkewSplit:
        """The raw readings, split into skewed and non-skewed stations."""
        return split_skewed_keys(self.raw_readings, "location_id", self.station_sizes)

    @cached_property
    def plausible(self) -> SkewSplit:
        """Readings from valid stations that pass row validation, before outlier removal."""
        valid_readings = self.by_station.map(
            lambda df: plausible_readings(df, self.preset)
        )
        return valid_readings.join(self.stations.select("location_id"), "left_semi")

    @cached_property
    def fenced(self) -> SkewSplit:
        """The validated readings with quartiles and outlier fences per station and pollutant."""
        return with_series_fences(self.plausible, self.preset)

    @cached_property
    def clean(self) -> SkewSplit:
        """The cleaned readings, enriched with calendar columns and the guideline exceedance flag."""
        valid_readings = self.plausible
        if self.preset.drop_outliers:
            valid_readings = self.fenced.map(
                lambda df: df.filter(INSIDE_FENCES).selectExpr(
                    *self.raw_readings.columns
                )
            )
        return valid_readings.map(lambda df: enrich_readings(df, self.preset))

    @cached_property
    def daily(self) -> SkewSplit:
        """Daily means of the cleaned readings per station and pollutant."""
        return self.clean.map(lambda df: compute_daily_means(df, self.preset))

    def with_station_columns(self, aggregated: SkewSplit, *columns: str) -> DataFrame:
        """Join cleaned station columns to rows already aggregated to a daily or coarser grain."""
        return aggregated.join(
            self.stations.select("location_id", *columns), "inner"
        ).union()

    @property
    def reasons(self) -> list[str]:
        """The possible rejection reasons, in evaluation order."""
        return [*row_validation_rules(self.preset), "outlier", "invalid_station"]

    def rejected_alone(self) -> DataFrame:
        """Return raw readings that fail row validation, with the first failed rule as ``reason``."""
        return self._as_they_came(validate_readings(self.raw_readings, self.preset))

    def rejected_in_context(self) -> DataFrame:
        """Return raw readings that pass row validation but are outliers or have no valid station."""
        valid_readings = self.by_station.map(
            lambda df: validate_readings(df, self.preset).filter("reason IS NULL")
        )
        valid_readings = valid_readings.join(
            self.stations.selectExpr("location_id", "true AS is_valid"), "left"
        )
        rejection_rules = {"invalid_station": "is_valid IS NULL"}
        if self.preset.drop_outliers:
            valid_readings = with_series_fences(valid_readings, self.preset)
            rejection_rules = {"outlier": f"NOT {INSIDE_FENCES}"} | rejection_rules
        return self._as_they_came(
            with_columns(valid_readings.union(), reason=case_when(rejection_rules))
        )

    def rejected(self) -> DataFrame:
        """Return all rejected readings with their raw values and the first ``reason`` that applies."""
        # Rebalance to avoid small files, since each input split has only a few invalid rows.
        return (
            self.rejected_alone()
            .hint("rebalance")
            .unionByName(self.rejected_in_context())
        )

    def _as_they_came(self, validated: DataFrame) -> DataFrame:
        restored = with_columns(
            validated.filter("reason IS NOT NULL"),
            date="raw_date",
            parameter="raw_parameter",
        )
        return restored.selectExpr(*self.raw_readings.columns, "reason")
