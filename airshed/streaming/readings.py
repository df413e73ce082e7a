"""Streaming aggregations over ``measurements_daily``.

Outlier detection needs the full history of a series, so these jobs apply only row-level validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.functions.pollutants import exceedance_flag
from airshed.functions.sql import aliased_columns
from airshed.operators.frames import with_columns
from airshed.operators.skew import lookup_join
from airshed.plans.countries import HAS_COUNTRY, PCT_ABOVE_GUIDELINE
from airshed.plans.profiles import series_statistics
from airshed.plans.readings import enrich_readings, plausible_readings
from airshed.schemas import COUNTRY_MONTH_KEYS, MONTHLY_SCHEMA, SERIES_KEYS
from airshed.sources.folder import DataFolder
from airshed.sources.versioned import VersionedTable
from airshed.streaming.job import StreamJob

_MONTHLY_EXCEEDANCE_SCHEMA = {
    name: MONTHLY_SCHEMA[name]
    for name in (*COUNTRY_MONTH_KEYS, "count", "mean", "max", "pct_above_who")
}
_FEATURES_SCHEMA = {
    "location_id": "bigint",
    "parameter": "string",
    "readings": "bigint",
    "mean_value": "double",
    "std_value": "double",
    "winter_mean": "double",
    "summer_mean": "double",
}


class MonthlyExceedance(StreamJob):
    """Maintains each country's monthly mean, maximum and exceedance rate."""

    output_mode = "update"

    @property
    def months(self) -> VersionedTable:
        """One row per country, month and pollutant."""
        return self.table("months", _MONTHLY_EXCEEDANCE_SCHEMA, COUNTRY_MONTH_KEYS)

    def read(self, folder: DataFolder) -> DataFrame:
        return folder.readings()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = self.join_stations(
            plausible_readings(stream_df.filter(HAS_COUNTRY), self.preset)
        )
        flagged_df = with_columns(
            enrich_readings(valid_df, self.preset),
            above_who=exceedance_flag("value", self.preset.pollutants),
        )
        agg_exprs = aliased_columns(
            count="count(*)",
            mean="avg(value)",
            max="max(value)",
            pct_above_who=PCT_ABOVE_GUIDELINE,
        )
        return flagged_df.groupBy(*COUNTRY_MONTH_KEYS).agg(*agg_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.months.upsert(batch_df, version=batch_id)

    def result(self) -> DataFrame:
        return self.months.read()


class StationFeatures(StreamJob):
    """Maintains each series' mean, standard deviation and seasonal means using a few running sums in state."""

    output_mode = "update"

    @property
    def features(self) -> VersionedTable:
        """One row per clean station and pollutant."""
        return self.table("features", _FEATURES_SCHEMA, SERIES_KEYS)

    def read(self, folder: DataFolder) -> DataFrame:
        return folder.readings()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return series_statistics(
            enrich_readings(plausible_readings(stream_df, self.preset), self.preset)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.upsert(
            lookup_join(batch_df, self.stations, ["location_id"], "left_semi"),
            version=batch_id,
        )

    def result(self) -> DataFrame:
        return self.features.read()
