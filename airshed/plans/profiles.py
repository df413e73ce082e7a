"""Station profiles: feature vectors for maps, clustering and dimensionality reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import FULL, SUMMER_MONTHS, WINTER_MONTHS, CleaningPreset
from airshed.functions.dates import in_months
from airshed.functions.numbers import (
    mean_where,
    sample_stddev,
    stable_mean,
    value_where,
)
from airshed.functions.sql import case_when, literal, format_literals, aliased_columns
from airshed.operators.frames import (
    with_columns,
    normalize_headers,
    replace_nan_with_null,
)
from airshed.operators.quantiles import column_quantiles
from airshed.operators.repair import FeatureImputer, fit_imputer, filter_by_min_features
from airshed.schemas import SERIES_KEYS, STATION_SCHEMA, STATION_COLUMNS
from airshed.sources.scratch import create_snapshot

# Feature prefix -> its column in the series statistics.
_FEATURE_BLOCKS = {
    "mean": "mean_value",
    "std": "std_value",
    "winter": "winter_mean",
    "summer": "summer_mean",
}
_HIGH_QUANTILE = 0.75


def _pollutant_filter(name: str) -> str:
    return f"parameter = {literal(name)}"


def raw_mean_aggregates(
    preset: CleaningPreset = FULL, parameter: str = "parameter"
) -> dict[str, str]:
    """Return aggregate expressions for each pollutant's mean over non-negative raw readings."""
    is_valid = "value >= 0 AND NOT isnan(value)"
    return {
        name: mean_where("value", f"{is_valid} AND {parameter} = {literal(name)}")
        for name in preset.pollutant_names
    }


def build_profiles_from_means(
    means: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Filter :func:`raw_mean_aggregates` results to rows with more than half of the pollutants present in the data."""
    pollutants = preset.pollutant_names
    filtered_means = (
        means.dropna(subset=STATION_COLUMNS) if preset.drop_null_keys else means
    )
    profiles = create_snapshot(
        filtered_means.select(*STATION_COLUMNS, *pollutants),
        **{name: f"count(`{name}`) > 0" for name in pollutants},
    )
    return filter_by_min_features(
        profiles, pollutants, sum(profiles.measured.values()) // 2 + 1
    ).frame


def build_raw_profiles(
    raw_readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Compute each pollutant's mean over raw readings, grouped by the station columns."""
    filtered_readings = replace_nan_with_null(
        raw_readings.filter(
            f"value >= 0 AND parameter IN ({format_literals(preset.pollutant_names)})"
        )
    )
    return build_profiles_from_means(
        filtered_readings.groupBy(*STATION_COLUMNS).agg(
            *aliased_columns(**raw_mean_aggregates(preset))
        ),
        preset,
    )


def build_simple_profile_repair(
    profiles: DataFrame, stations: DataFrame, preset: CleaningPreset = FULL
) -> FeatureImputer:
    """Fit an imputer on the simple profiles of clean ``stations`` that have enough pollutants.

    Headers are matched ignoring case and surrounding spaces, and some pollutant columns may be missing.
    """
    profiles = normalize_headers(profiles)
    features = [name for name in preset.pollutant_names if name in profiles.columns]
    if not features:
        raise ValueError(f"The profiles have no pollutant column: {profiles.columns}")
    column_types = {
        name: STATION_SCHEMA[name]
        for name in STATION_SCHEMA
        if name in profiles.columns
    } | dict.fromkeys(features, "double")
    typed = replace_nan_with_null(
        profiles.select(
            *aliased_columns(
                **{
                    name: f"CAST(`{name}` AS {dtype})"
                    for name, dtype in column_types.items()
                }
            )
        )
    )
    valid = create_snapshot(typed.join(stations, "location_id", "left_semi"))
    eligible = filter_by_min_features(valid, features, preset.min_profile_pollutants)
    return fit_imputer(eligible, features, preset.cap_quantile)


def series_statistics(readings: DataFrame, *apart: str) -> DataFrame:
    """Compute the mean, standard deviation and winter/summer means per series and any extra grouping keys in ``apart``."""
    aggregates = {
        "readings": "count(*)",
        "mean_value": stable_mean("value"),
        "std_value": sample_stddev("value"),
    }
    for season, months in (("winter", WINTER_MONTHS), ("summer", SUMMER_MONTHS)):
        seasonal_value = f"IF({in_months('month', months)}, value, NULL)"
        aggregates |= {
            f"{season}_readings": f"count({seasonal_value})",
            f"{season}_mean": stable_mean(seasonal_value),
        }
    return readings.groupBy(*SERIES_KEYS, *apart).agg(*aliased_columns(**aggregates))


def feature_pivot_aggregates(preset: CleaningPreset = FULL) -> dict[str, str]:
    """Return aggregate expressions that pivot a station's :func:`series_statistics` into a wide profile."""
    return {
        f"{prefix}_{name}": value_where(column, _pollutant_filter(name))
        for prefix, column in _FEATURE_BLOCKS.items()
        for name in preset.pollutant_names
    }


def build_extended_profile_repair(
    statistics: DataFrame, preset: CleaningPreset = FULL
) -> FeatureImputer:
    """Fit an imputer on the wide profiles: ``mean_``, ``std_``, ``winter_`` and ``summer_`` per pollutant.

    A station needs half of the features that have source readings anywhere in the data. A standard
    deviation counts toward that total with a single reading, even though its value is then null.
    """
    feature_aggregates = feature_pivot_aggregates(preset)
    presence_checks = {
        feature: f"count(`{feature.replace('std_', 'mean_', 1)}`) > 0"
        for feature in feature_aggregates
    }
    wide_profiles = create_snapshot(
        statistics.groupBy("location_id").agg(*aliased_columns(**feature_aggregates)),
        **presence_checks,
    )
    eligible = filter_by_min_features(
        wide_profiles,
        list(feature_aggregates),
        sum(wide_profiles.measured.values()) // 2,
    )
    return fit_imputer(eligible, list(feature_aggregates), preset.cap_quantile)


def extended_profiles(imputer: FeatureImputer, stations: DataFrame) -> DataFrame:
    """Return the imputed and capped wide profiles joined with their station columns."""
    return imputer.repaired().join(stations, "location_id", "left")


def classify_seasonal_types(statistics: DataFrame) -> DataFrame:
    """Classify stations by smog (top quartile of winter pm25) and photochemical pollution (top quartile of summer o3)."""
    seasonal_means = {
        "winter_pm25": value_where("winter_mean", _pollutant_filter("pm25")),
        "summer_o3": value_where("summer_mean", _pollutant_filter("o3")),
    }
    stations = create_snapshot(
        statistics.groupBy("location_id").agg(*aliased_columns(**seasonal_means))
    )
    thresholds = column_quantiles(
        stations, {name: name for name in seasonal_means}, _HIGH_QUANTILE
    )
    is_smog, is_photochemical = (
        f"{name} > {literal(thresholds[name])}" for name in seasonal_means
    )
    type_conditions = {
        "unknown": "winter_pm25 IS NULL AND summer_o3 IS NULL",
        "both": f"{is_smog} AND {is_photochemical}",
        "smog": is_smog,
        "photochemical": is_photochemical,
    }
    return with_columns(
        stations.frame, station_type=case_when(type_conditions, "neither")
    )
