"""Partition vectors into compact cells of bounded size, and route query rows to nearby cells.

The table is split recursively by assigning each vector to the nearest of a few centres, until no cell
exceeds the size limit. The centres stay in Spark tables, so the tree scales with the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airshed.functions.numbers import stable_mean
from airshed.functions.sql import aliased_columns
from airshed.operators.frames import with_columns, union_all
from airshed.operators.kmeans import squared_distances
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import (
    Snapshot,
    checkpoint,
    create_snapshot,
    stage_to_parquet,
)

_MAX_CHILDREN = 32
_MIN_MEMBERS = 8
# Target at least this many cells per table, provided each gets a few dozen rows.
_MIN_CELLS, _SMALL_CELL_ROWS = 16, 32
_PROBE_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class _TreeLevel:
    """The ``(cell, child, vector)`` centres at one depth, and the child cells that are split further."""

    centres: DataFrame
    divided: Snapshot


@dataclass(frozen=True)
class CellTree:
    """A space-partitioning tree. ``members`` holds every vector once, as ``(cell, id, vector)``."""

    members: DataFrame
    levels: list[_TreeLevel]

    def cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Replicate each ``(id, vector, radius)`` query to every leaf cell that may contain a vector within its radius."""
        leaf_dfs = []
        pending_df = with_columns(queries, cell="''")
        for level in self.levels:
            routed_df = stage_to_parquet(
                _assign_to_children(
                    pending_df, level.centres, compute_cell_sizes(pending_df)
                )
            )
            leaf_dfs.append(
                lookup_join(routed_df, level.divided, ["cell"], "left_anti")
            )
            pending_df = lookup_join(routed_df, level.divided, ["cell"], "left_semi")
        return union_all(leaf_dfs)


def build_cell_tree(vectors: Snapshot, cell_rows: int) -> CellTree:
    """Build a tree with at most ``cell_rows`` rows per leaf cell. No vector may occur more often than that."""
    pending_df = vectors.frame.selectExpr(
        "'' AS cell", "id", "vector", "double(NULL) AS radius"
    )
    width = pending_df.selectExpr("coalesce(max(size(vector)), 1)").first()[0]
    target_size = min(cell_rows / 2, max(vectors.rows / _MIN_CELLS, _SMALL_CELL_ROWS))
    leaf_dfs = []
    levels = []
    cells_to_split = compute_cell_sizes(pending_df)
    while cells_to_split.rows or not levels:
        centres = _compute_child_centres(
            pending_df, cells_to_split, target_size, width, depth=len(levels)
        )
        assigned_df = stage_to_parquet(
            _assign_to_children(pending_df, centres, cells_to_split)
        )
        cells_to_split = compute_cell_sizes(assigned_df, above=cell_rows)
        levels.append(_TreeLevel(centres, cells_to_split))
        leaf_dfs.append(lookup_join(assigned_df, cells_to_split, ["cell"], "left_anti"))
        pending_df = lookup_join(assigned_df, cells_to_split, ["cell"], "left_semi")
    return CellTree(union_all(leaf_dfs).drop("radius"), levels)


def _compute_child_centres(
    rows: DataFrame, sizes: Snapshot, target_size: float, width: int, depth: int
) -> DataFrame:
    """Compute centres for child cells of about ``target_size`` rows by averaging the rows nearest each hash-sampled seed."""
    hash_expr = f"xxhash64(vector, {depth})"
    num_children = f"least({_MAX_CHILDREN}, greatest(2, ceil(size / {target_size})))"
    buckets = lookup_join(rows, sizes, ["cell"]).groupBy(
        "cell",
        *aliased_columns(child=f"cell || '/' || pmod({hash_expr}, {num_children})"),
    )
    seeds_df = buckets.agg(*aliased_columns(vector=f"min_by(vector, {hash_expr})"))

    mean_expr = ", ".join(stable_mean(f"vector[{index}]") for index in range(width))
    by_child = _assign_to_children(rows, seeds_df, sizes).groupBy(
        *aliased_columns(child="cell")
    )
    means_df = with_columns(
        by_child.agg(*aliased_columns(vector=f"array({mean_expr})", size="count(*)")),
        cell="regexp_extract(child, '(.*)/')",
    )
    # Avoid tiny cells: they hold too few neighbours to bound a vector's search radius in other cells.
    candidates_df = with_columns(
        means_df, viable=f"count_if(size >= {_MIN_MEMBERS}) OVER (PARTITION BY cell)"
    )
    return checkpoint(
        candidates_df.where(f"size >= {_MIN_MEMBERS} OR viable < 2").select(
            "cell", "child", "vector"
        )
    )


def compute_cell_sizes(rows: DataFrame, above: int = 0) -> Snapshot:
    """Return ``(cell, size)`` for the cells with more than ``above`` rows."""
    return create_snapshot(
        rows.groupBy("cell")
        .agg(*aliased_columns(size="count(*)"))
        .where(f"size > {above}")
    )


def meet_in_cells(
    visitors: DataFrame,
    residents: DataFrame,
    sizes: Snapshot,
    work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Cogroup ``visitors`` (probe side) and ``residents`` (build side) by cell and apply ``work`` to each group.

    ``sizes`` is the result of :func:`compute_cell_sizes` for the probe side. A cell with many probe rows
    is salted across several tasks, with its build rows replicated to each.
    """
    num_tasks = f"ceil(size / {_PROBE_ROWS_PER_TASK})"
    salted_df = with_columns(
        lookup_join(visitors, sizes, ["cell"]), task=f"pmod(xxhash64(id), {num_tasks})"
    )
    replicated_df = with_columns(
        lookup_join(residents, sizes, ["cell"]),
        task=f"explode(sequence(0L, {num_tasks} - 1))",
    )
    # Both sides may come from the same table; fresh column ids avoid ambiguous column references.
    replicated_df = replicated_df.toDF(*replicated_df.columns)
    return (
        salted_df.groupBy("cell", "task")
        .cogroup(replicated_df.groupBy("cell", "task"))
        .applyInPandas(work, schema)
    )


def _assign_to_children(
    rows: DataFrame, centres: DataFrame, sizes: Snapshot
) -> DataFrame:
    return meet_in_cells(
        rows,
        centres,
        sizes,
        _route_rows,
        "cell string, id bigint, vector array<double>, radius double",
    )


def _route_rows(rows: pd.DataFrame, children: pd.DataFrame) -> pd.DataFrame:
    """Route each row to its nearest child cell, and to every other child whose boundary is within its radius."""
    children = children.sort_values("child")
    centres = np.stack(children["vector"])
    sq_distances = squared_distances(np.stack(rows["vector"]), centres)
    centre_distances = np.sqrt(squared_distances(centres, centres))
    centre_distances[centre_distances == 0] = np.inf
    # A child cell is bounded by its bisectors with the other centres, so the largest signed distance
    # to a bisector is a lower bound on the distance to the cell.
    lower_bounds = np.stack(
        [
            ((sq_distances[:, [j]] - sq_distances) / (2 * centre_distances[j])).max(
                axis=1
            )
            for j in range(len(centres))
        ],
        axis=1,
    )
    route_mask = lower_bounds <= rows["radius"].to_numpy(float)[:, None]
    route_mask[np.arange(len(rows)), sq_distances.argmin(axis=1)] = True
    row_idx, child_idx = route_mask.nonzero()
    return rows.iloc[row_idx][["id", "vector", "radius"]].assign(
        cell=children["child"].to_numpy()[child_idx]
    )
