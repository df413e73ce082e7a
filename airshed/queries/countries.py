"""Queries about countries, regions and the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import countries, episodes, estimates, levels, maps, reports, spatial
from airshed.plans.archive import Archive
from airshed.plans.series import annual_summary
from airshed.plans.units import convert_to_mass_units
from airshed.sources.folder import DataFolder


def monthly_country_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly pollution statistics and the guideline exceedance rate for each country."""
    return countries.compute_monthly_aggregates(
        Archive.open(spark, folder).clean.union()
    )


def converted_monthly_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly statistics after converting ppm readings to µg/m³, so they do not bias the means low."""
    tables = DataFolder(spark, folder)
    return countries.compute_monthly_aggregates(
        Archive(
            tables.stations(), convert_to_mass_units(tables.readings())
        ).clean.union()
    )


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each country's monthly statistics with the same month of the previous year."""
    return countries.compare_year_over_year(monthly_country_aggregates(spark, folder))


def network_adjusted_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's monthly pollution level, adjusted for stations opening and closing."""
    archive = Archive.open(spark, folder)
    monthly_df = archive.with_station_columns(
        archive.daily.map(levels.station_months), "country_code"
    )
    return levels.fit_adjusted_levels(
        monthly_df, archive.daily.ordinary_size + archive.daily.crowded_size
    )


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw stations and readings per configured country, including countries with no data."""
    tables = DataFolder(spark, folder)
    return reports.country_coverage(
        tables.table("country_config"), tables.stations(), tables.readings()
    )


def seasonality_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country by calendar month matrix for seasonality heatmaps."""
    return countries.build_seasonality_matrix(Archive.open(spark, folder).clean.union())


def seasonal_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seasonal distributions per country with totals, which cannot be derived from monthly quantiles."""
    return countries.compute_seasonal_distributions(
        Archive.open(spark, folder).clean.union()
    )


def country_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's daily pollution level, weighting all stations equally."""
    archive = Archive.open(spark, folder)
    return countries.compute_daily_series(
        archive.with_station_columns(archive.daily, "country_code")
    )


def country_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days on which most of a country's stations exceeded the guideline."""
    archive = Archive.open(spark, folder)
    return episodes.country_episodes(
        archive.with_station_columns(archive.daily, "country_code")
    )


def regional_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find pollution episodes spanning adjacent grid cells and days, regardless of country borders."""
    archive = Archive.open(spark, folder)
    daily_df = archive.with_station_columns(archive.daily, "latitude", "longitude")
    return episodes.regional_episodes(
        daily_df, archive.daily.ordinary_size + archive.daily.crowded_size
    )


def map_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate annual pollution per one-degree grid cell, for maps with too many stations to plot."""
    archive = Archive.open(spark, folder)
    return maps.aggregate_grid_cells(
        archive.with_station_columns(
            archive.daily.map(annual_summary), "latitude", "longitude"
        )
    )


def interpolated_pollution_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate annual pollution onto a quarter-degree grid, for maps that also cover areas near a station."""
    archive = Archive.open(spark, folder)
    annual_stats = archive.daily.map(annual_summary)
    return spatial.interpolate_pollution_surface(
        archive.with_station_columns(annual_stats, "latitude", "longitude")
    )


def most_polluted_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most polluted stations per country, pollutant and year."""
    archive = Archive.open(spark, folder)
    annual_df = archive.with_station_columns(
        archive.daily.map(annual_summary), "country_code", "station_name"
    )
    return maps.rank_most_polluted(annual_df)


def approx_pollutant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of each pollutant in a single pass."""
    return estimates.estimate_pollutant_quantiles(
        Archive.open(spark, folder).clean.union()
    )


def approx_monthly_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate country quartiles by month, year and overall, for drill-down dashboards."""
    return estimates.estimate_country_quartiles(
        Archive.open(spark, folder).clean.union()
    )


def approx_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of reporting stations and days per pollutant, by month, year and overall."""
    return estimates.estimate_station_counts(
        Archive.open(spark, folder).clean.map(estimates.station_months).union()
    )
