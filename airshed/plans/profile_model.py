"""The profile model as a table of imputation, scaling and PCA parameters, one row per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import FULL, CleaningPreset
from airshed.functions.sql import literal, aliased_columns, explode_records
from airshed.operators.repair import FeatureImputer
from airshed.operators.vectors import dot_product_sql, fit_pca, z_score_sql
from airshed.plans.profiles import feature_pivot_aggregates, series_statistics
from airshed.plans.similarity import ProfileSpace

_COMPONENTS = ("pc1", "pc2", "pc3")


def fit_profile_model(imputer: FeatureImputer) -> DataFrame:
    """Fit PCA and return each feature's ``fill_value``, ``cap_value``, ``mean``, ``deviation`` and three loadings.

    The mean and standard deviation are null for constant features.
    """
    space = ProfileSpace.of(imputer)
    pca = fit_pca(space.vectors.frame, len(space.features), len(_COMPONENTS))
    column_names = ["fill_value", "cap_value", "mean", "deviation", *_COMPONENTS]
    records = []
    for feature, loadings in zip(space.features, pca.loadings.T, strict=True):
        values = [
            imputer.fills[feature],
            imputer.caps[feature],
            *(space.scales[feature] or (None, None)),
            *loadings,
        ]
        fields = {
            name: f"double({literal(value)})"
            for name, value in zip(column_names, values, strict=True)
        }
        records.append({"feature": literal(feature), **fields})
    return imputer.original.sparkSession.sql(f"SELECT {explode_records(records)}")


def score_station_years(
    model: DataFrame, readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Project each station-year of clean readings onto the model's principal components without refitting."""
    feature_aggregates = feature_pivot_aggregates(preset)
    model_rows = sorted(model.collect())
    station_years = (
        series_statistics(readings, "year")
        .groupBy("location_id", "year")
        .agg(*aliased_columns(**feature_aggregates))
    )

    def standardize_feature(row) -> str:
        imputed_and_capped = f"least(coalesce(`{row.feature}`, {literal(row.fill_value)}), {literal(row.cap_value)})"
        return z_score_sql(
            imputed_and_capped, (row.mean, row.deviation) if row.deviation else None
        )

    z_scores = [standardize_feature(row) for row in model_rows]
    scores = {
        name: dot_product_sql([row[name] for row in model_rows], z_scores)
        for name in _COMPONENTS
    }
    non_null_count = " + ".join(
        f"int(`{feature}` IS NOT NULL)" for feature in feature_aggregates
    )
    return station_years.select(
        "location_id", "year", *aliased_columns(measured=non_null_count, **scores)
    )
