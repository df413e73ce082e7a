"""Tests for Hilbert keys and nearest-neighbour search against brute-force results."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm.curve_windows import (
    SearchConfig,
    compute_rank_gaps,
    find_windows_for_recall,
)
from airshed.llm.hilbert import HilbertCurves, hilbert_index
from airshed.llm.nearest import nearest_neighbours
from tests.llm.build import with_conflicting_columns


def run_search(spark, rows, k, where="true", **config_kwargs):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(2)
    )
    queries_df = vectors_df.filter(where).withColumnRenamed("vec_id", "query_id")
    return sorted(
        map(
            tuple,
            nearest_neighbours(
                vectors_df, queries_df, k, SearchConfig(**config_kwargs)
            ).collect(),
        )
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[index.argsort()].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_with_varying_norms_and_duplicate_vectors(spark, clustered):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3000, 24))
        + clustered * 4 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    )
    points = (
        (points * rng.uniform(0.7, 1.3, (3000, 1))).astype(np.float32).astype(float)
    )
    points[::3] = points[0]
    results = run_search(
        spark, list(enumerate(points.tolist())), 10, "vec_id % 10 = 0", probes=100
    )

    ground_truth = set()
    for query_id in range(0, 3000, 10):
        ranked_ids = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:10]
        }
    assert [row[:2] for row in results] == list(
        product(range(0, 3000, 10), range(1, 11))
    )
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) >= 0.9 * len(ground_truth)
    assert [score for *_, score in results] == pytest.approx(
        [points[q] @ points[v] for q, _, v, _ in results], rel=1e-12
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))


def test_rank_gaps_count_vectors_between_two_keys(spark):
    points = np.random.default_rng(1).normal(size=(200, 12))
    points[:50] = points[0]
    curves = HilbertCurves.fit(points, 4, seed=0)
    embeddings = pa.array(points.tolist())
    vectors_df = spark.createDataFrame(pa.table({"embedding": embeddings})).repartition(
        3
    )
    keys = curves.keys(embeddings)
    low = np.minimum(keys[:60], keys[40:100])[:, None]
    high = np.maximum(keys[:60], keys[40:100])[:, None]
    expected = ((low <= keys) & (keys <= high)).sum(axis=1)
    assert (
        compute_rank_gaps(
            vectors_df, curves, embeddings[:60], embeddings[40:100]
        ).tolist()
        == expected.tolist()
    )


def test_uses_additional_curves_only_if_they_reduce_window_size():
    def get_lowest_cost_plan(gaps):
        return min(
            find_windows_for_recall(gaps, 10**6, 64, 20, SearchConfig()),
            key=lambda plan: plan.cost(10**6, 10**5),
        )

    gaps = np.full((800, 16), 200_000)
    assert (get_lowest_cost_plan(gaps).curves, get_lowest_cost_plan(gaps).reach) == (
        3,
        200_000,
    )
    gaps[np.arange(800), np.arange(800) % 8] = 50
    assert (get_lowest_cost_plan(gaps).curves, get_lowest_cost_plan(gaps).reach) == (
        8,
        50,
    )


def test_splitting_skewed_block_across_tasks_preserves_results(spark):
    points = np.random.default_rng(2).normal(size=(300, 8))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    assert run_search(spark, rows, 5, lane_queries=20) == run_search(spark, rows, 5)


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0]),
        (2, [-1.0, 1.0]),
        (2, [-3.0, 0.0]),
    ]
    results = run_search(
        spark,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)],
        20,
        "vec_id NOT IN (2, 3, 4)",
    )
    assert results == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]


@pytest.mark.parametrize(
    ("rows", "where"), [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0])], "false")]
)
def test_returns_no_rows_without_queries_or_neighbours(spark, rows, where):
    assert run_search(spark, rows, 3, where) == []
