"""Standardisation and principal component analysis (PCA) for feature tables.

Vector operators take and return tables of ``(id bigint, vector array<double>)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from airshed.functions.numbers import is_constant
from airshed.functions.sql import literal, aliased_columns


def compute_feature_scales(
    table: DataFrame, features: Sequence[str]
) -> dict[str, Sequence[float] | None]:
    """Compute each feature's mean and population standard deviation, or ``None`` if it is constant or all null."""
    scale_exprs = (
        f"IF(NOT {is_constant(f'`{f}`')}, array(avg(`{f}`), stddev_pop(`{f}`)), NULL)"
        for f in features
    )
    return dict(zip(features, table.selectExpr(*scale_exprs).first(), strict=True))


def z_score_sql(value: str, scale: Sequence[float] | None) -> str:
    """Build SQL for a z-score from a ``(mean, stddev)`` scale, or for 0 if there is no scale."""
    return f"({value} - {literal(scale[0])}) / {literal(scale[1])}" if scale else "0D"


def dot_product_sql(
    weights: Sequence[float], terms: Sequence[str] | None = None
) -> str:
    """Build SQL for the weighted sum of ``terms``, which default to the elements of ``vector``."""
    terms = terms or [f"vector[{index}]" for index in range(len(weights))]
    return " + ".join(
        f"({term}) * {literal(weight)}"
        for term, weight in zip(terms, weights, strict=True)
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length ``loadings``, one row per component, and each component's explained variance ratio.

    Both are all zeros if the input has no variance.
    """

    loadings: np.ndarray
    explained_shares: np.ndarray


def fit_pca(vectors: DataFrame, width: int, num_components: int) -> PrincipalComponents:
    """Fit the top principal components of centred vectors, making each one's largest-magnitude loading positive.

    Spark computes the ``width`` by ``width`` covariance matrix, and the eigendecomposition runs on the driver.
    If loadings tie in magnitude, the first determines the sign.
    """
    covariance_exprs = ", ".join(
        f"avg(entry * vector[{column}])" for column in range(width)
    )
    grouped = vectors.selectExpr(
        "vector", "posexplode(vector) AS (row, entry)"
    ).groupBy("row")
    covariance = np.zeros((width, width))
    for row_index, entries in grouped.agg(
        *aliased_columns(entries=f"array({covariance_exprs})")
    ).collect():
        covariance[row_index] = entries
    if not covariance.any():
        return PrincipalComponents(
            np.zeros((num_components, width)), np.zeros(num_components)
        )

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues = eigenvalues[::-1].clip(min=0)
    eigenvectors = eigenvectors.T[::-1][:num_components]
    magnitudes = np.abs(eigenvectors)
    max_indices = np.isclose(
        magnitudes, magnitudes.max(axis=1, keepdims=True), rtol=0, atol=1e-10
    ).argmax(axis=1)
    signs = np.sign(eigenvectors[np.arange(len(eigenvectors)), max_indices])
    return PrincipalComponents(
        eigenvectors * signs[:, None], eigenvalues[:num_components] / eigenvalues.sum()
    )
