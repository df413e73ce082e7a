"""Queries that build and analyse station profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.repair import FeatureImputer
from airshed.plans import profiles
from airshed.plans.archive import Archive
from airshed.plans.profile_model import fit_profile_model, score_station_years
from airshed.plans.similarity import ProfileSpace
from airshed.session import run_concurrently
from airshed.sources.folder import DataFolder
from airshed.sources.output import OutputFolder
from airshed.sources.scratch import create_scratch_folder, stage_to_parquet


def _compute_series_statistics(archive: Archive) -> DataFrame:
    return archive.clean.map(profiles.series_statistics).union()


def _build_simple_repair(archive: Archive, folder: str) -> FeatureImputer:
    """Build the simple-profile imputer, using the stored profile table if there is one, as the cleaning job does."""
    stored_df = DataFolder(archive.raw_readings.sparkSession, folder).profiles()
    raw_df = (
        profiles.build_raw_profiles(archive.raw_readings)
        if stored_df is None
        else stored_df
    )
    return profiles.build_simple_profile_repair(raw_df, archive.stations)


def _build_extended_repair(archive: Archive) -> FeatureImputer:
    return profiles.build_extended_profile_repair(_compute_series_statistics(archive))


def _build_profile_space(archive: Archive) -> ProfileSpace:
    return ProfileSpace.of(_build_extended_repair(archive))


def raw_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's mean per pollutant from the raw readings."""
    return profiles.build_raw_profiles(DataFolder(spark, folder).readings())


def clean_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare simple profiles for dimensionality reduction: keep valid stations, impute nulls and cap extremes."""
    return _build_simple_repair(Archive.open(spark, folder), folder).repaired()


def station_pollutant_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' level, variability and seasonal means, before imputation or capping."""
    return _compute_series_statistics(Archive.open(spark, folder))


def extended_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build 16 imputed and capped features per station: level, variability, winter and summer mean per pollutant."""
    archive = Archive.open(spark, folder)
    return profiles.extended_profiles(_build_extended_repair(archive), archive.stations)


def profile_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the imputed and capped values per profile feature, with the fill values and caps used."""
    archive = Archive.open(spark, folder)
    simple_imputer, extended_imputer = run_concurrently(
        spark,
        partial(_build_simple_repair, archive, folder),
        partial(_build_extended_repair, archive),
    )
    return (
        simple_imputer.audit()
        .selectExpr("'simple' AS profile", "*")
        .union(extended_imputer.audit().selectExpr("'extended'", "*"))
    )


def seasonal_station_types(spark: SparkSession, folder: str) -> DataFrame:
    """Identify smog stations (high winter particulates) and photochemical stations (high summer ozone)."""
    return profiles.classify_seasonal_types(
        _compute_series_statistics(Archive.open(spark, folder))
    )


def standardized_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the extended profiles to z-scores, so that no feature dominates because of its scale."""
    return _build_profile_space(Archive.open(spark, folder)).standardized()


def profile_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's 15 nearest neighbours by profile, using exact search."""
    return _build_profile_space(Archive.open(spark, folder)).neighbours()


def approx_profile_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's 15 approximate nearest neighbours by profile, for very large networks."""
    return _build_profile_space(Archive.open(spark, folder)).neighbours(exact=False)


def profile_pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadings and explained variance of the profiles' first three principal components."""
    return _build_profile_space(Archive.open(spark, folder)).loadings()


def profile_pca_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Project each station onto the first three principal components, for scatter plots."""
    archive = Archive.open(spark, folder)
    return archive.stations.select("location_id", "country_code").join(
        _build_profile_space(archive).scores(), "location_id"
    )


def profile_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each station-year with the persisted profile model, to track how profiles change over time."""
    clean_df = Archive.open(spark, folder).clean.union()
    readings_df = stage_to_parquet(
        clean_df.select("location_id", "parameter", "year", "month", "value")
    )
    imputer = profiles.build_extended_profile_repair(
        profiles.series_statistics(readings_df)
    )
    model_df = OutputFolder(spark, create_scratch_folder(spark)).parquet(
        "profile_model", lambda: fit_profile_model(imputer)
    )
    return score_station_years(model_df, readings_df).join(
        imputer.original, "location_id", "left_semi"
    )


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations into four k-means clusters by profile."""
    return _build_profile_space(Archive.open(spark, folder)).clusters()


def profile_embedding_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a nonlinear 2D embedding of the profiles that places similar stations close together."""
    archive = Archive.open(spark, folder)
    return archive.stations.select("location_id", "country_code").join(
        _build_profile_space(archive).layout(), "location_id"
    )
