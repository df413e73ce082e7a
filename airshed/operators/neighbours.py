"""Build the exact or approximate k-nearest-neighbour graph of a vector table without a cross join.

Each vector first searches its own cell. The neighbours found there give an upper bound on the distance
to the true ones, so it then probes only the cells whose boundaries lie within that distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airshed.functions.sql import literal, aliased_columns
from airshed.operators.cells import (
    CellTree,
    build_cell_tree,
    compute_cell_sizes,
    meet_in_cells,
)
from airshed.operators.frames import top_per_group
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import Snapshot, checkpoint, create_snapshot

CELL_ROWS = 2048
# In high dimensions, little of a ball's volume lies beyond a cell boundary at 40% of its radius, so recall stays high.
APPROXIMATE_REACH = 0.4

# Distances are ranked at this precision so that floating-point noise cannot break a tie.
_RANKING_DECIMALS = 8
_CLOSEST_FIRST = f"round(distance, {_RANKING_DECIMALS}), neighbour_id"
_SLACK = 1e-6
_QUERIES_PER_BLOCK = 512
_PAIRS = "id bigint, neighbour_id bigint, distance double"


def nearest_neighbours(
    vectors: Snapshot, k: int, reach: float = 1.0, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``(id, place, neighbour_id, distance)``, breaking ties by lowest id.

    ``reach`` scales the search radius outside a row's own cell. At 1 the result is exact. A smaller
    value may miss a neighbour, but the reported distances are always exact.
    """
    # Among duplicate vectors, only the first k + 1 can be neighbours; the rest reuse the results of the last one kept.
    members = create_snapshot(top_per_group(vectors.frame, ["vector"], "id", k + 1))
    pairs = _find_candidate_pairs(
        build_cell_tree(members, max(cell_rows, k + 1)), k + 1, reach
    )
    if members.rows < vectors.rows:
        pairs = checkpoint(pairs)
        shared_neighbours_df = (
            members.frame.where(f"place = {k + 1}")
            .join(pairs, "id")
            .select("vector", "neighbour_id", "distance")
        )
        duplicates_df = vectors.frame.join(
            members.frame.select("id"), "id", "left_anti"
        )
        pairs = pairs.unionByName(
            lookup_join(
                duplicates_df, create_snapshot(shared_neighbours_df), ["vector"]
            ).select(*pairs.columns)
        )
    return _rank_neighbours(pairs, k)


def nearest_neighbours_in_tree(tree: CellTree, k: int, reach: float) -> DataFrame:
    """Compute :func:`nearest_neighbours` for distinct vectors already partitioned into a cell tree."""
    return _rank_neighbours(_find_candidate_pairs(tree, k + 1, reach), k)


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    ranked_df = top_per_group(
        pairs.where("id <> neighbour_id"), ["id"], _CLOSEST_FIRST, k
    )
    return ranked_df.select("id", "place", "neighbour_id", "distance")


def _find_candidate_pairs(tree: CellTree, wanted: int, reach: float) -> DataFrame:
    """Return candidate pairs covering each member's ``wanted`` nearest members, including itself."""

    def search_own_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(cell_pdf, cell_pdf, wanted, np.full(len(cell_pdf), np.inf))

    def search_other_cell(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        return _search_cell(
            queries, candidates, wanted, queries["radius"].to_numpy() / reach
        )

    local_pairs_df = checkpoint(
        tree.members.groupBy("cell").applyInPandas(search_own_cell, _PAIRS)
    )
    radius_expr = f"IF(count(*) < {wanted}, double('inf'), {literal(float(reach))} * (max(distance) + {_SLACK}))"
    queries_df = tree.members.drop("cell").join(
        local_pairs_df.groupBy("id").agg(*aliased_columns(radius=radius_expr)), "id"
    )
    probes_df = tree.cells_in_reach(checkpoint(queries_df)).join(
        tree.members.select("cell", "id"), ["cell", "id"], "left_anti"
    )
    return local_pairs_df.unionByName(
        meet_in_cells(
            probes_df,
            tree.members,
            compute_cell_sizes(probes_df),
            search_other_cell,
            _PAIRS,
        )
    )


def _search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, wanted: int, radii: np.ndarray
) -> pd.DataFrame:
    """Return each query's ``wanted`` nearest candidates within its radius.

    Candidates are prefiltered with a matrix product, then their distances are recomputed from vector differences.
    """
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    candidate_sq_norms = np.square(candidate_vectors).sum(axis=1)
    kth = min(wanted, len(candidate_vectors)) - 1
    results = []
    for start in range(0, len(query_vectors), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        approx_sq_dist = (
            np.square(query_vectors[block]).sum(axis=1)[:, None]
            + candidate_sq_norms
            - 2 * query_vectors[block] @ candidate_vectors.T
        )
        upper_bounds = (
            np.minimum(
                np.sqrt(np.partition(approx_sq_dist, kth, axis=1)[:, kth].clip(min=0)),
                radii[block],
            )
            + _SLACK
        )
        query_idx, candidate_idx = (
            approx_sq_dist <= np.square(upper_bounds)[:, None]
        ).nonzero()
        distances = np.linalg.norm(
            query_vectors[block][query_idx] - candidate_vectors[candidate_idx], axis=1
        )
        order = np.lexsort(
            (
                candidate_ids[candidate_idx],
                distances.round(_RANKING_DECIMALS),
                query_idx,
            )
        )
        pairs = pd.DataFrame(
            {
                "id": query_ids[block][query_idx],
                "neighbour_id": candidate_ids[candidate_idx],
                "distance": distances,
            }
        )
        results.append(pairs.iloc[order].groupby("id", sort=False).head(wanted))
    return pd.concat(results)
