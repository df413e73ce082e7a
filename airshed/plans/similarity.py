"""Station similarity by extended profile and by co-location."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from airshed.functions.sql import literal, aliased_columns, explode_records
from airshed.operators.kmeans import kmeans
from airshed.operators.layout import compute_2d_layout
from airshed.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from airshed.operators.proximity import cluster_by_proximity
from airshed.operators.repair import FeatureImputer
from airshed.operators.vectors import (
    dot_product_sql,
    compute_feature_scales,
    fit_pca,
    z_score_sql,
)
from airshed.sources.scratch import Snapshot, create_snapshot

NUM_NEIGHBOURS = 15


def group_colocated_stations(
    stations_df: DataFrame, radius_metres: float = 100.0
) -> DataFrame:
    """Group nearby stations into sites (connected components), each identified by its lowest station id."""
    sites_df = cluster_by_proximity(
        stations_df.selectExpr("location_id AS id", "latitude", "longitude"),
        radius_metres,
    )
    return sites_df.toDF("location_id", "site_id", "site_size")


@dataclass(frozen=True)
class ProfileSpace:
    """A standardized feature space over station profiles with no missing values."""

    profiles: DataFrame
    features: list[str]

    @classmethod
    def of(cls, imputer: FeatureImputer) -> ProfileSpace:
        """Build the feature space from imputed profiles, with the features in alphabetical order."""
        return cls(imputer.repaired(), sorted(imputer.fills))

    @cached_property
    def scales(self) -> dict[str, Sequence[float] | None]:
        """Each feature's mean and standard deviation, or ``None`` if it is constant."""
        return compute_feature_scales(self.profiles, self.features)

    @property
    def _z(self) -> dict[str, str]:
        return {
            feature: z_score_sql(f"`{feature}`", scale)
            for feature, scale in self.scales.items()
        }

    @cached_property
    def vectors(self) -> Snapshot:
        """``(id, vector)``: each station's z-scores in the order of ``features``."""
        return create_snapshot(
            self.profiles.select(
                *aliased_columns(
                    id="location_id", vector=f"array({', '.join(self._z.values())})"
                )
            )
        )

    def standardized(self) -> DataFrame:
        """Return one row per station and feature, with its ``value`` and z-score ``z``."""
        records = (
            {"feature": literal(name), "value": f"`{name}`", "z": z}
            for name, z in self._z.items()
        )
        return self.profiles.selectExpr("location_id", explode_records(records))

    def neighbours(self, k: int = NUM_NEIGHBOURS, exact: bool = True) -> DataFrame:
        """Find each station's ``k`` nearest neighbours in the feature space."""
        neighbours_df = nearest_neighbours(
            self.vectors, k, 1.0 if exact else APPROXIMATE_REACH
        )
        return neighbours_df.withColumnRenamed("id", "location_id")

    def loadings(self, num_components: int = 3) -> DataFrame:
        """Return the PCA loadings, one row per component and feature, or no rows if all features are constant."""
        pca = fit_pca(self.vectors.frame, len(self.features), num_components)
        records = (
            {
                "component": str(rank),
                "feature": literal(name),
                "loading": literal(loading),
                "explained_share": literal(variance_ratio),
            }
            for rank, (component, variance_ratio) in enumerate(
                zip(pca.loadings, pca.explained_shares, strict=True), start=1
            )
            for name, loading in zip(self.features, component, strict=True)
        )
        loadings_df = self.profiles.sparkSession.sql(
            f"SELECT {explode_records(records)}"
        )
        return loadings_df if pca.explained_shares.any() else loadings_df.limit(0)

    def scores(self, num_components: int = 3) -> DataFrame:
        """Project each station onto the principal components, as columns ``pc1``, ``pc2``, etc."""
        pca = fit_pca(self.vectors.frame, len(self.features), num_components)
        score_exprs = {
            f"pc{rank}": dot_product_sql(component)
            for rank, component in enumerate(pca.loadings, start=1)
        }
        return self.vectors.frame.select(
            *aliased_columns(location_id="id", **score_exprs)
        )

    def clusters(self, num_clusters: int = 4) -> DataFrame:
        """Return each station's k-means cluster, the cluster size and the distance to the centroid."""
        return kmeans(self.vectors.frame, num_clusters).withColumnRenamed(
            "id", "location_id"
        )

    def layout(self) -> DataFrame:
        """Compute a 2D embedding (``x``, ``y``) that places similar stations close together."""
        return compute_2d_layout(
            self.vectors.frame, len(self.features), NUM_NEIGHBOURS
        ).withColumnRenamed("id", "location_id")
