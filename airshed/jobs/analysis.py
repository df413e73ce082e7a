"""Build analysis tables from the published clean tables, without reading the raw archive or rerunning cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.config import FULL, CleaningPreset
from airshed.functions.sql import literal, aliased_columns
from airshed.operators.frames import union_all
from airshed.plans import countries, episodes, maps, trends
from airshed.plans.profiles import feature_pivot_aggregates
from airshed.plans.readings import compute_daily_means
from airshed.plans.similarity import ProfileSpace
from airshed.session import run_concurrently, once
from airshed.sources import files
from airshed.sources.output import OutputFolder
from airshed.sources.scratch import stage_to_parquet

PUBLISHED_TABLES = (
    "stations_clean",
    "measurements_clean",
    "station_profiles_extended",
    "monthly_aggregates",
)

# Table name -> (grouping key, column summed to reconcile two copies of the table).
_CONTROL_TOTAL_COLUMNS = {
    "station_map_layer": ("location_id", "pct_above_who"),
    "pollution_episodes": ("location_id", "days"),
    "station_trends": ("location_id", "slope_per_year"),
    "profile_pca_scores": ("location_id", "pc1"),
    "seasonality_heatmap": ("country_code", "overall_mean"),
    "year_over_year_change": ("country_code", "mean_ratio"),
}


def run_analysis(
    spark: SparkSession, source: str, target: str, preset: CleaningPreset = FULL
) -> dict[str, DataFrame]:
    """Overwrite the map, episode, trend, PCA, seasonality and year-over-year tables, and return them by name.

    ``preset`` should match the one used to publish ``source``; daily means are checked against its guidelines.
    """
    stations, readings, profiles, monthly = (
        spark.read.parquet(files.join_path(source, f"{n}.parquet"))
        for n in PUBLISHED_TABLES
    )
    get_daily_means = once(
        lambda: stage_to_parquet(compute_daily_means(readings, preset))
    )

    def build_pca_scores() -> DataFrame:
        scores = ProfileSpace(
            profiles, sorted(feature_pivot_aggregates(preset))
        ).scores()
        return stations.select("location_id", "country_code").join(
            scores, "location_id"
        )

    builders = {
        "station_map_layer": lambda: maps.build_station_layer(
            stations, readings, preset
        ),
        "pollution_episodes": lambda: episodes.station_episodes(get_daily_means()),
        "station_trends": lambda: trends.linear_trends(get_daily_means()),
        "profile_pca_scores": build_pca_scores,
        "seasonality_heatmap": lambda: countries.build_seasonality_matrix(readings),
        "year_over_year_change": lambda: countries.compare_year_over_year(monthly),
    }
    write_tasks = (
        partial(OutputFolder(spark, target).parquet, name, build)
        for name, build in builders.items()
    )
    return dict(zip(builders, run_concurrently(spark, *write_tasks), strict=True))


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute the row count and control sum per station or country for each analysis table."""
    return union_all(
        tables[name]
        .groupBy(*aliased_columns(dataset=literal(name), item=f"string({key_col})"))
        .agg(
            *aliased_columns(
                row_count="count(*)", control_sum=f"coalesce(sum(double({sum_col})), 0)"
            )
        )
        for name, (key_col, sum_col) in _CONTROL_TOTAL_COLUMNS.items()
    )
