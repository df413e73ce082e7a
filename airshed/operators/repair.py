"""Impute missing values and cap outliers in a feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.sql import literal, explode_records
from airshed.operators.frames import with_columns
from airshed.operators.quantiles import column_quantiles
from airshed.sources.scratch import Snapshot


def filter_by_min_features(
    table: Snapshot, features: Sequence[str], min_features: int
) -> Snapshot:
    """Keep rows with at least ``min_features`` non-null features."""
    non_null_count = " + ".join(
        ["0", *(f"int(`{feature}` IS NOT NULL)" for feature in features)]
    )
    return table.subset(lambda df: df.filter(f"{non_null_count} >= {min_features}"))


def _double_literal(value: float | None) -> str:
    return f"double({literal(value)})"


def _impute_feature(feature: str, fill_value: float | None) -> str:
    return f"coalesce(`{feature}`, {_double_literal(fill_value)})"


@dataclass(frozen=True)
class FeatureImputer:
    """A feature table with the fitted fill value and cap for each feature.

    Both are ``None`` for an all-null feature, which stays null.
    """

    original: DataFrame
    fills: Mapping[str, float | None]
    caps: Mapping[str, float | None]

    def repaired(self) -> DataFrame:
        """Return the table with nulls imputed and high values clipped to the cap."""
        feature_exprs = {
            feature: f"least({_impute_feature(feature, fill_value)}, {_double_literal(self.caps[feature])})"
            for feature, fill_value in self.fills.items()
        }
        return with_columns(self.original, **feature_exprs)

    def audit(self) -> DataFrame:
        """Report each feature's imputed and capped counts, along with its fill value and cap."""
        records = [
            {
                "feature": literal(feature),
                "profiles": "count(*)",
                "imputed": (
                    "0L" if fill_value is None else f"count_if(`{feature}` IS NULL)"
                ),
                "fill_value": _double_literal(fill_value),
                "capped": f"count_if({_impute_feature(feature, fill_value)} > {_double_literal(self.caps[feature])})",
                "cap_value": _double_literal(self.caps[feature]),
            }
            for feature, fill_value in self.fills.items()
        ]
        return self.original.selectExpr(explode_records(records))


def fit_imputer(
    table: Snapshot, features: Sequence[str], cap_quantile: float
) -> FeatureImputer:
    """Fit each feature's fill value (its median) and cap (its ``cap_quantile`` after imputation)."""
    medians = column_quantiles(
        table, {feature: f"`{feature}`" for feature in features}, 0.5
    )
    caps = column_quantiles(
        table,
        {
            feature: _impute_feature(feature, median)
            for feature, median in medians.items()
        },
        cap_quantile,
    )
    return FeatureImputer(table.frame, medians, caps)
