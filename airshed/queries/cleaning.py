"""Queries for archive cleaning: outputs, rejected records and data quality audits."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.config import BASIC, FULL, CleaningPreset, Period
from airshed.functions.sql import literal, aliased_columns
from airshed.jobs import analysis, exports
from airshed.jobs.preprocess import CleaningRun, run_preprocess
from airshed.operators.frames import union_all
from airshed.operators.outliers import trim_until_stable
from airshed.plans import audits, countries, episodes, feed, reports, spatial, stations
from airshed.plans.archive import Archive
from airshed.schemas import SERIES_KEYS
from airshed.session import run_concurrently
from airshed.sources.folder import DataFolder
from airshed.sources.scratch import create_scratch_folder
from airshed.streaming.feed import CleanFeed

# A wider date window, a lower pm25 limit, higher guideline thresholds and tighter IQR fences than the defaults.
OWN_SETTINGS = FULL.adjusted(
    window=Period(date(2021, 12, 31), date(2026, 12, 31)),
    ceilings={"pm25": 500.0},
    guidelines={"pm25": 25.0, "no2": 50.0, "o3": 120.0},
    iqr_multiplier=1.5,
)


def preprocess_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and control totals for the five tables and four BI exports of a full cleaning run."""
    return run_preprocess(spark, folder, create_scratch_folder(spark), FULL).inventory()


def preprocess_basic_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly table of a basic cleaning run: strict name matching, no date window, no guideline flag."""
    return run_preprocess(spark, folder, create_scratch_folder(spark), BASIC).monthly()


def configured_cleaning_run(
    spark: SparkSession, folder: str, preset: CleaningPreset = OWN_SETTINGS
) -> DataFrame:
    """Return monthly aggregates of the archive and the live feed, both cleaned with the same custom preset."""
    archive_df, feed_df = run_concurrently(
        spark,
        lambda: run_preprocess(
            spark,
            folder,
            create_scratch_folder(spark),
            replace(preset, bi_exports=False),
        ).readings(),
        CleanFeed(spark, folder, create_scratch_folder(spark), preset).catch_up,
    )
    month_keys = aliased_columns(year="year(date)", month="month(date)")
    agg_exprs = aliased_columns(
        readings="count(*)",
        stations="count(DISTINCT location_id)",
        mean_value="avg(value)",
        max_value="max(value)",
        readings_above="sum(above_who)",
    )
    sources = {"archive": archive_df, "feed": feed_df}.items()
    return union_all(
        df.groupBy(
            *aliased_columns(source=literal(name)), *month_keys, "parameter"
        ).agg(*agg_exprs)
        for name, df in sources
    )


def published_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals for the six analysis tables, built only from the published clean tables."""
    clean_folder = create_scratch_folder(spark)
    run = CleaningRun(spark, folder, clean_folder)
    run_concurrently(spark, run.extended_profiles, run.monthly)
    return analysis.compute_control_totals(
        analysis.run_analysis(spark, clean_folder, create_scratch_folder(spark))
    )


def bi_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean readings to CSV for BI tools and read them back."""
    return CleaningRun(spark, folder, create_scratch_folder(spark)).bi_exports()[
        "measurements_daily"
    ]


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-stage counts that a cleaning run writes alongside its tables."""
    return CleaningRun(spark, folder, create_scratch_folder(spark)).quality_report()


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the clean data: coverage, date range, pollutants and the best-covered countries."""
    return reports.dataset_summary(clean_measurements(spark, folder))


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated stations within the Europe bounding box."""
    return stations.clean_stations(DataFolder(spark, folder).stations())


def clean_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings that pass row-level validation, the per-series outlier filter and the station check."""
    return Archive.open(spark, folder).clean.union()


def rejected_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined station rows, each with its rejection reason."""
    return exports.quarantine_stations(spark, folder, create_scratch_folder(spark))


def rejected_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined readings, each with the first rule it failed."""
    rejected_df = exports.quarantine_readings(
        spark, folder, create_scratch_folder(spark)
    )
    return rejected_df.select(
        "date", "location_id", "parameter", "value", "unit", "reason"
    )


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input, removed and output readings for each cleaning rule."""
    return audits.cleaning_funnel(Archive.open(spark, folder))


def outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quartiles, IQR fences and outlier counts for each series."""
    return audits.summarize_series_fences(DataFolder(spark, folder).readings())


def outlier_filter_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the exceedances and peaks removed by the outlier filter, per country and year."""
    return audits.summarize_outlier_impact(Archive.open(spark, folder))


def outlier_neighbour_review(spark: SparkSession, folder: str) -> DataFrame:
    """Check removed high outliers against nearby stations to identify real pollution peaks."""
    archive = Archive.open(spark, folder)
    daily_stats = archive.fenced.map(spatial.fenced_days)
    return spatial.cross_check_outliers(
        archive.with_station_columns(daily_stats, "latitude", "longitude")
    )


def approx_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter outliers using approximate quartiles, and report each series' quartiles and retained readings."""
    return exports.filter_outliers_approximately(
        spark, folder, create_scratch_folder(spark)
    )


def iterated_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the outlier filter until it removes no more rows, to show what a single pass misses."""
    archive = Archive.open(spark, folder)
    return trim_until_stable(
        archive.plausible, SERIES_KEYS, archive.preset.iqr_multiplier
    )


def preset_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the monthly statistics of the basic and full presets."""

    def aggregate_monthly(preset: CleaningPreset) -> DataFrame:
        return countries.compute_monthly_aggregates(
            Archive.open(spark, folder, preset).clean.union(), preset
        )

    return countries.compare_presets(
        *run_concurrently(
            spark, partial(aggregate_monthly, BASIC), partial(aggregate_monthly, FULL)
        )
    )


def unit_mix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize clean readings by unit. Cleaning applies µg/m³ limits to all of them without conversion."""
    return audits.summarize_unit_mix(clean_measurements(spark, folder))


def repeated_reading_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find series that are overweighted in pooled statistics because of duplicates or multiple sensors."""
    clean_readings = Archive.open(spark, folder).clean
    return clean_readings.map(
        audits.repeated_readings,
        partial(audits.crowded_repeats, size=clean_readings.crowded_size),
    ).union()


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find constant-value runs of a week or more, a sensor fault that the outlier filter does not detect."""
    clean_readings = Archive.open(spark, folder).clean
    return clean_readings.map(
        episodes.stuck_runs,
        partial(episodes.crowded_stuck_runs, size=clean_readings.crowded_size),
    ).union()


def feed_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery latency and frequency per feed sensor, to identify delayed or inactive sensors."""
    return feed.audit_deliveries(DataFolder(spark, folder).table("reading_feed"))


def station_metadata_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose station is unknown or whose station metadata conflicts with the station list."""
    return audits.find_metadata_conflicts(Archive.open(spark, folder))
