"""A nonlinear two-dimensional embedding that keeps neighbouring vectors together.

Neighbours attract and all other rows repel, as in UMAP (McInnes et al., 2018). Rows are partitioned
into cells of similar vectors, so most neighbours are updated in the same task. After every few gradient
steps, Spark shuffles the new positions of neighbours in other cells and aggregates all rows into a small
density grid that approximates the rest of the table. The learning rate is halved whenever the measured
loss plateaus, and optimization stops after several such reductions.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airshed.functions.sql import literal, aliased_columns
from airshed.operators.cells import build_cell_tree
from airshed.operators.frames import with_columns
from airshed.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours_in_tree
from airshed.operators.skew import lookup_join
from airshed.operators.vectors import dot_product_sql, fit_pca
from airshed.sources.scratch import checkpoint, create_snapshot

_GRID_SIDE = 96
_STEPS_PER_PASS = 15
_FIRST_RATE, _LAST_RATE = 0.5, 0.03
# The learning rate is halved unless a pass lowers the loss by this fraction.
_MIN_IMPROVEMENT = 0.01
_NUM_REPULSION_SAMPLES = 20
_REPULSION = 4.0
_STATE_SCHEMA = "cell string, id bigint, neighbours array<bigint>, seen_in array<string>, x double, y double, loss double"


def compute_2d_layout(
    vectors: DataFrame, width: int, k: int = 15, cell_rows: int = 1024
) -> DataFrame:
    """Embed the vectors as ``(id, x, y)``. The result is deterministic, and duplicate vectors get the same position."""
    distinct_vectors = create_snapshot(
        vectors.groupBy("vector").agg(*aliased_columns(id="min(id)"))
    )
    pc1, pc2 = fit_pca(distinct_vectors.frame, width, 2).loadings
    if distinct_vectors.rows < 2:
        return vectors.select(
            "id", *aliased_columns(x=dot_product_sql(pc1), y=dot_product_sql(pc2))
        )

    tree = build_cell_tree(distinct_vectors, cell_rows)
    initial_df = checkpoint(
        with_columns(
            tree.members, x=dot_product_sql(pc1), y=dot_product_sql(pc2), loss="0D"
        ).drop("vector")
    )
    edges_df = checkpoint(
        nearest_neighbours_in_tree(tree, k, APPROXIMATE_REACH).join(
            initial_df.select("id", "cell"), "id"
        )
    )
    neighbours_df = edges_df.groupBy("id").agg(
        *aliased_columns(neighbours="sort_array(collect_list(neighbour_id))")
    )
    endpoints_df = edges_df.selectExpr("explode(array(id, neighbour_id)) AS id", "cell")
    state_df = initial_df.join(neighbours_df, "id").join(
        endpoints_df.groupBy("id").agg(*aliased_columns(seen_in="collect_set(cell)")),
        "id",
    )

    positions = create_snapshot(
        distinct_vectors.frame.join(
            _optimize_layout(checkpoint(state_df)), "id"
        ).select("vector", "x", "y")
    )
    return lookup_join(vectors, positions, ["vector"]).select("id", "x", "y")


def _optimize_layout(state_df: DataFrame) -> DataFrame:
    learning_rate, best_loss = _FIRST_RATE, np.inf
    bin_width = (
        state_df.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").first()[0]
        or 1.0
    ) / _GRID_SIDE
    for iteration in count():
        by_bin = state_df.groupBy(
            *aliased_columns(
                column=f"floor(x / {literal(bin_width)})",
                row=f"floor(y / {literal(bin_width)})",
            )
        )
        grid = np.array(
            sorted(
                by_bin.agg(
                    *aliased_columns(rows="count(*)", loss="sum(loss)")
                ).collect()
            ),
            dtype=float,
        )
        if iteration:
            loss = grid[:, 3].sum()
            learning_rate = (
                learning_rate
                if loss < (1 - _MIN_IMPROVEMENT) * best_loss
                else learning_rate / 2
            )
            best_loss = min(loss, best_loss)
        if learning_rate < _LAST_RATE:
            return state_df
        state_df = checkpoint(
            _run_layout_pass(state_df, grid, bin_width, learning_rate, seed=iteration)
        )
        bin_width *= (np.ptp(grid[:, :2], axis=0).max() + 1) / _GRID_SIDE


def _run_layout_pass(
    state_df: DataFrame,
    grid: np.ndarray,
    bin_width: float,
    learning_rate: float,
    seed: int,
) -> DataFrame:
    """Replicate each row to its own cell and every cell that references it as a neighbour, then optimize each cell."""
    by_cell = with_columns(state_df, host="explode(seen_in)").groupBy("host")
    return by_cell.applyInPandas(
        lambda pdf: _optimize_cell(pdf, grid, bin_width, learning_rate, seed),
        _STATE_SCHEMA,
    )


def _optimize_cell(
    pdf: pd.DataFrame,
    grid: np.ndarray,
    bin_width: float,
    learning_rate: float,
    seed: int,
) -> pd.DataFrame:
    """Run a few gradient steps on one cell's rows, holding neighbours from other cells fixed."""
    pdf = pdf.sort_values("id")
    local_idx = np.flatnonzero(pdf["cell"] == pdf["host"])
    ids = pdf["id"].to_numpy()
    positions = pdf[["x", "y"]].to_numpy(copy=True)
    neighbour_idx = ids.searchsorted(np.stack(pdf["neighbours"].iloc[local_idx]))
    bin_corners = grid[:, :2]
    cumulative_counts = np.cumsum(grid[:, 2])
    rng = np.random.default_rng([seed, abs(int(ids[local_idx[0]]))])
    sample_shape = (len(local_idx), _NUM_REPULSION_SAMPLES)
    loss = np.zeros(len(local_idx))
    for _ in range(_STEPS_PER_PASS):
        neighbour_offsets = positions[neighbour_idx] - positions[local_idx, None]
        neighbour_sq_dist = np.square(neighbour_offsets).sum(axis=2, keepdims=True)

        sampled_bins = cumulative_counts.searchsorted(
            rng.random(sample_shape) * cumulative_counts[-1]
        )
        sample_offsets = (
            positions[local_idx, None]
            - (bin_corners[sampled_bins] + rng.random((*sample_shape, 2))) * bin_width
        )
        sample_sq_dist = np.square(sample_offsets).sum(axis=2, keepdims=True)

        attraction = neighbour_offsets / (1 + neighbour_sq_dist)
        repulsion = sample_offsets / ((0.01 + sample_sq_dist) * (1 + sample_sq_dist))
        positions[local_idx] += learning_rate * (
            attraction.mean(axis=1) + _REPULSION * repulsion.mean(axis=1)
        )
        loss += np.log1p(neighbour_sq_dist).mean(axis=(1, 2)) + _REPULSION * np.log(
            (1 + sample_sq_dist) / (0.01 + sample_sq_dist)
        ).mean(axis=(1, 2))
    return (
        pdf.iloc[local_idx]
        .drop(columns="host")
        .assign(x=positions[local_idx, 0], y=positions[local_idx, 1], loss=loss)
    )
