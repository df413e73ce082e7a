"""k-means with multiple restarts, initialized and iterated together over all rows. The best is run to convergence.

MLlib uses a single initialization, which can end far from the optimal clustering of a small network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airshed.functions.sql import literal, lookup, aliased_columns
from airshed.operators.frames import with_columns

_NUM_RESTARTS = 32
# The best restart is selected once an iteration lowers no restart's cost by this fraction.
_COST_TOLERANCE = 0.005
# Refinement ends when at most this fraction of the rows would still change cluster.
_REASSIGNMENT_TOLERANCE = 0.002

# One list of centres per restart.
_CentreSets = list[list[list[float]]]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to each of a small set of centres."""
    return np.stack(
        [np.square(points - centre).sum(axis=1) for centre in centres], axis=1
    )


def kmeans(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the vectors and return ``(id, cluster, cluster_size, distance)``, with the distance to the cluster mean.

    Clusters are numbered from 0 in order of their lowest id. There are fewer than ``num_clusters`` only if
    there are fewer distinct vectors. ``vectors`` is scanned once per iteration and should be checkpointed.
    """
    centres = _select_initial_centres(vectors, num_clusters)
    if not centres:
        return vectors.selectExpr(
            "id", "0 AS cluster", "0L AS cluster_size", "0D AS distance"
        )
    centres, stats = _reseed_empty_clusters(
        vectors,
        centres,
        num_clusters,
        _compute_cluster_stats(vectors, centres, centres),
    )
    while True:
        means = [cluster["mean"] for cluster in stats]
        next_stats = _compute_cluster_stats(vectors, means, centres)
        if sum(
            cluster["moved"] for cluster in next_stats
        ) <= _REASSIGNMENT_TOLERANCE * sum(cluster["size"] for cluster in stats):
            break
        centres, stats = _reseed_empty_clusters(
            vectors, means, num_clusters, next_stats
        )

    by_first_id = sorted(stats, key=lambda cluster: cluster["first_id"])
    distance_cases = " ".join(
        f"WHEN {cluster['nearest']} THEN sqrt({_squared_distance(cluster['mean'])})"
        for cluster in stats
    )
    return with_columns(vectors, nearest=_nearest_centre_index(centres)).select(
        "id",
        *aliased_columns(
            cluster=lookup(
                "nearest",
                {
                    cluster["nearest"]: label
                    for label, cluster in enumerate(by_first_id)
                },
            ),
            cluster_size=f"bigint({lookup('nearest', {cluster['nearest']: cluster['size'] for cluster in stats})})",
            distance=f"CASE nearest {distance_cases} END",
        ),
    )


def _squared_distance(centre: list[float]) -> str:
    return " + ".join(
        f"pow(vector[{index}] - {literal(value)}, 2)"
        for index, value in enumerate(centre)
    )


def _nearest_centre(centres: list[list[float]]) -> str:
    candidates = (
        f"struct({_squared_distance(centre)} AS gap, {index} AS index)"
        for index, centre in enumerate(centres)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _nearest_centre_index(centres: list[list[float]]) -> str:
    return f"{_nearest_centre(centres)}.index"


def _select_initial_centres(vectors: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centres of the restart with the lowest cost over all rows. All restarts share each scan."""
    centre_sets: _CentreSets = [[] for _ in range(_NUM_RESTARTS)]
    for _ in range(num_clusters):
        centre_sets = _kmeans_plus_plus_step(vectors, centre_sets)
    if not centre_sets[0]:
        return []
    previous_costs = np.full(_NUM_RESTARTS, np.inf)
    while True:
        costs, centre_sets = _lloyd_step(vectors, centre_sets)
        if (costs >= (1 - _COST_TOLERANCE) * previous_costs).all():
            return centre_sets[costs.argmin()]
        previous_costs = costs


def _kmeans_plus_plus_step(vectors: DataFrame, centre_sets: _CentreSets) -> _CentreSets:
    """Add one k-means++ centre per restart, sampling rows in proportion to their squared distance to the nearest centre.

    Uses weighted reservoir sampling with exponential variates, so each batch only emits its highest-priority row.
    """

    def sample_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"])
            hashes = pd.util.hash_array(batch["id"].to_numpy())
            candidates = []
            for restart, centres in enumerate(centre_sets):
                weights = (
                    squared_distances(points, centres).min(axis=1)
                    if centres
                    else np.ones(len(points))
                )
                random_bits = pd.util.hash_array(
                    hashes + np.uint64(len(centres) * _NUM_RESTARTS + restart)
                ) >> np.uint64(12)
                priorities = weights / -np.log((random_bits + 0.5) / 2**52)
                candidates.append(
                    (restart, priorities.max(), points[priorities.argmax()])
                )
            yield pd.DataFrame(candidates, columns=["start", "speed", "vector"])

    candidates_df = vectors.mapInPandas(
        sample_candidates, "start int, speed double, vector array<double>"
    ).where("speed > 0")
    new_centres = dict(
        candidates_df.groupBy("start")
        .agg(*aliased_columns(vector="max_by(vector, speed)"))
        .collect()
    )
    return [
        [*centres, new_centres[restart]] if restart in new_centres else centres
        for restart, centres in enumerate(centre_sets)
    ]


def _lloyd_step(
    vectors: DataFrame, centre_sets: _CentreSets
) -> tuple[np.ndarray, _CentreSets]:
    """Run one Lloyd iteration and return each restart's current cost and cluster means."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, sums = np.stack(batch["vector"]), []
            for restart, centres in enumerate(centre_sets):
                sq_distances = squared_distances(points, centres)
                for cluster, in_cluster in enumerate(
                    sq_distances.argmin(axis=1) == np.arange(len(centres))[:, None]
                ):
                    sums.append(
                        (
                            restart,
                            cluster,
                            in_cluster.sum(),
                            sq_distances[in_cluster, cluster].sum(),
                            in_cluster @ points,
                        )
                    )
            yield pd.DataFrame(
                sums, columns=["start", "cluster", "size", "cost", "total"]
            )

    partial_sums_df = vectors.mapInPandas(
        compute_partial_sums,
        "start int, cluster int, size bigint, cost double, total array<double>",
    )
    mean_expr = ", ".join(
        f"sum(total[{index}]) / sum(size)" for index in range(len(centre_sets[0][0]))
    )
    stats_df = (
        partial_sums_df.where("size > 0")
        .groupBy("start", "cluster")
        .agg(*aliased_columns(cost="sum(cost)", mean=f"array({mean_expr})"))
    )
    costs = np.zeros(len(centre_sets))
    means = [[] for _ in centre_sets]
    for restart, _, cost, centre in sorted(stats_df.collect()):
        costs[restart] += cost
        means[restart].append(centre)
    return costs, means


def _compute_cluster_stats(
    vectors: DataFrame, centres: list[list[float]], previous_centres: list[list[float]]
) -> list:
    """Return each non-empty cluster's size, mean, lowest id and count of rows reassigned since ``previous_centres``."""
    mean_expr = ", ".join(f"avg(vector[{index}])" for index in range(len(centres[0])))
    assigned_df = with_columns(
        vectors,
        nearest=_nearest_centre_index(centres),
        before=_nearest_centre_index(previous_centres),
    )
    aggregates = aliased_columns(
        size="count(*)",
        mean=f"array({mean_expr})",
        first_id="min(id)",
        moved="count_if(nearest <> before)",
    )
    return sorted(assigned_df.groupBy("nearest").agg(*aggregates).collect())


def _reseed_empty_clusters(
    vectors: DataFrame, centres: list[list[float]], num_clusters: int, stats: list
) -> tuple:
    """Reseed each empty cluster with the row farthest from its nearest centre, stopping if every row equals a centre."""
    while len(stats) < num_clusters:
        active_centres = [centres[cluster["nearest"]] for cluster in stats]
        max_sq_distance, farthest_vector = vectors.selectExpr(
            f"max(struct({_nearest_centre(active_centres)}.gap, vector))"
        ).first()[0]
        centres = (
            [*active_centres, farthest_vector] if max_sq_distance else active_centres
        )
        stats = _compute_cluster_stats(vectors, centres, centres)
        if not max_sq_distance:
            break
    return centres, stats
