"""Tune the number of Hilbert curves and the window size for nearest-neighbour search.

Each additional curve costs a shuffle of all vectors but allows narrower windows. The best trade-off
depends on the data, so it is estimated from the rank gaps between known neighbours on each curve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.functions.sql import aliased_columns
from airshed.llm.hilbert import HilbertCurves

# Ranking and shuffling one vector takes about as long as this many inner products.
_COMPARISONS_PER_SHUFFLED_ROW = 500
# Block size grows with the window to limit query replication, up to this many vector components per block.
_BLOCK_COMPONENTS = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Nearest-neighbour search settings. Windows are widened until ``probes`` sampled queries reach ``recall``.

    The search generates ``curves`` random curves and uses the number with the lowest cost, but at least
    ``min_curves``. The curves are centred on a sample of ``sample_rows`` vectors. Narrow windows are rounded up
    to blocks of ``block_rows`` vectors, and a block with more than ``lane_queries`` queries is split across tasks.
    """

    curves: int = 16
    min_curves: int = 3
    recall: float = 0.95
    probes: int = 256
    sample_rows: int = 4096
    block_rows: int = 1024
    lane_queries: int = 16384
    seed: int = 0


@dataclass(frozen=True)
class SearchWindows:
    """Candidate windows: the vectors within ``reach`` ranks of a query on the first ``curves`` curves, in whole blocks."""

    curves: int
    reach: int
    block_rows: int

    def cost(self, num_vectors: int, num_queries: int) -> float:
        """Estimate the cost of the search, measured in inner products."""
        comparisons = num_queries * min(2 * self.reach + self.block_rows, num_vectors)
        return self.curves * (
            comparisons
            + (num_vectors + comparisons / self.block_rows)
            * _COMPARISONS_PER_SHUFFLED_ROW
        )


def find_windows_for_recall(
    rank_gaps: np.ndarray, num_vectors: int, width: int, k: int, config: SearchConfig
) -> Iterator[SearchWindows]:
    """For each allowed number of curves, yield the narrowest windows that reach the target recall on ``rank_gaps``."""
    min_gaps = np.minimum.accumulate(rank_gaps, axis=1)
    for num_curves in range(min(config.min_curves, config.curves), config.curves + 1):
        required_reach = (
            math.ceil(np.quantile(min_gaps[:, num_curves - 1], config.recall))
            if len(rank_gaps)
            else 0
        )
        block_rows = max(
            config.block_rows, min(required_reach // 4, _BLOCK_COMPONENTS // width)
        )
        # Windows are rounded up to whole blocks, so cap the block size at a small fraction of the vectors.
        yield SearchWindows(
            num_curves,
            max(required_reach, k + 1),
            min(block_rows, math.ceil(num_vectors / 32)),
        )


def compute_rank_gaps(
    vectors: DataFrame, curves: HilbertCurves, left: pa.Array, right: pa.Array
) -> np.ndarray:
    """For each embedding pair and curve, count the ``vectors`` whose key lies between the pair's keys, inclusive.

    Each task builds a histogram with the pairs' keys as bin edges, so the counts are exact without a global sort.
    """
    pair_keys = np.stack([curves.keys(left).T, curves.keys(right).T])
    low = pair_keys.min(axis=0)
    high = pair_keys.max(axis=0) + 1
    bin_edges = np.sort(np.hstack([low, high]), axis=1)
    shape = (len(bin_edges), bin_edges.shape[1] + 1)

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for curve_counts, edges, keys in zip(
                counts, bin_edges, curves.keys(batch["embedding"]).T, strict=True
            ):
                curve_counts += np.bincount(
                    edges.searchsorted(keys, "right"), minlength=len(curve_counts)
                )
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_bins, "n": counts.flat[nonzero_bins]})

    partial_counts = vectors.select("embedding").mapInArrow(
        build_histogram, "slot bigint, n bigint"
    )
    totals = partial_counts.groupBy("slot").agg(*aliased_columns(n="sum(n)")).toArrow()
    histogram = np.zeros(shape, np.int64)
    histogram.flat[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    by_curve = zip(histogram.cumsum(axis=1), bin_edges, low, high, strict=True)
    return np.array(
        [
            cumulative[edges.searchsorted(hi)] - cumulative[edges.searchsorted(lo)]
            for cumulative, edges, lo, hi in by_curve
        ]
    ).T
