"""Test quantiles and IQR outlier fences against NumPy, for groups below and above the per-task row limit."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from airshed.operators.outliers import INSIDE_FENCES, trim_until_stable, with_fences
from airshed.operators.quantiles import aggregate_with_quantiles
from airshed.operators.skew import split_skewed_keys
from airshed.queries.cleaning import iterated_outlier_filter
from airshed.queries.sql import build_statement
from airshed.schemas import SERIES_KEYS
from airshed.session import MAX_GROUP_ROWS, session_settings
from tests.compare import run_sql, within_rank_error

RNG = np.random.default_rng(1)
GROUPS = {
    "single": np.array([7.0]),
    "few": np.array([1.0, 2.0, 3.0, 4.0]),
    "constant": np.full(300, 0.1),
    "two values": np.repeat([1.0, 9.0], 150),
    "stuck": np.concatenate([np.full(700, 5.0), RNG.normal(5, 1, 300)]),
    "long tail": RNG.lognormal(2, 1.2, 3001),
    "coarse": RNG.integers(-5, 6, 1000).astype(float),
    "huddled": np.concatenate([1 + RNG.random(900) * 1e-9, [-1e6, 1e6]]),
}
PROBABILITIES = {"least": 0.0, "p25": 0.25, "median": 0.5, "top": 0.995, "most": 1.0}


def make_grouped_df(spark, groups):
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    return spark.createDataFrame(
        pdf.sample(frac=1, random_state=0), "name string, value double"
    )


@pytest.fixture(params=[40, 10**6], ids=["small tasks", "large tasks"])
def task_size(request, spark):
    with session_settings(spark, {MAX_GROUP_ROWS: request.param}):
        yield


def test_quantiles_are_exact(spark, task_size):
    groups = {**GROUPS, None: RNG.random(500)}
    nulls_df = spark.sql("SELECT explode(array('stuck', 'empty')), double(NULL)")
    df = make_grouped_df(spark, groups).union(nulls_df)
    actual = aggregate_with_quantiles(
        df, ["name"], "value", PROBABILITIES, {"n": "count(value)"}
    ).collect()
    assert {row["name"]: row["n"] for row in actual} == {"empty": 0} | {
        name: len(v) for name, v in groups.items()
    }
    for row in actual:
        for column, probability in PROBABILITIES.items():
            expected = (
                pytest.approx(np.quantile(groups[row["name"]], probability), rel=1e-13)
                if row["n"]
                else None
            )
            assert row[column] == expected


def test_quantile_search_converges_with_infinite_values(spark, small_tasks):
    df = make_grouped_df(
        spark, {"wild": np.concatenate([np.arange(201.0), [np.inf, -np.inf]])}
    )
    assert (
        aggregate_with_quantiles(df, ["name"], "value", {"median": 0.5}).first()[
            "median"
        ]
        == 100
    )


def test_adds_group_fences_to_every_row(spark, task_size):
    fences_df = with_fences(
        split_skewed_keys(make_grouped_df(spark, GROUPS), "name"), ["name"], 1.5
    ).union()
    actual = fences_df.groupBy("name", "low_fence", "high_fence").count().collect()
    assert len(actual) == len(GROUPS)
    for name, low, high, row_count in actual:
        q1, q3 = np.quantile(GROUPS[name], [0.25, 0.75])
        assert (low, high, row_count) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), len(GROUPS[name]))
        )


def test_value_on_fence_is_retained_despite_floating_point_error(spark, task_size):
    # In decimal arithmetic each group's last value is q3 + 3 * (q3 - q1).
    groups = {
        f"{a} {b}": np.repeat([a, b, 4 * b - 3 * a], [30, 30, 1]) / 10
        for a, b in combinations(range(1, 9), 2)
    }
    skew_split = split_skewed_keys(make_grouped_df(spark, groups), "name")
    fences_df = with_fences(skew_split, ["name"], 3.0).union()
    assert not fences_df.where("value > high_fence").isEmpty()
    assert fences_df.where(f"NOT {INSIDE_FENCES}").isEmpty()
    assert trim_until_stable(skew_split, ["name"], 3.0).where("passes > 0").isEmpty()


def trim_outliers_brute_force(values):
    history = [values]
    while True:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inliers = np.array(
            [
                value
                for value in values
                if q1 - 3 * (q3 - q1) <= value <= q3 + 3 * (q3 - q1)
            ]
        )
        history.append(inliers)
        if len(inliers) == len(values):
            return (
                len(history) - 2,
                len(history[0]),
                len(history[1]),
                len(inliers),
                inliers.mean(),
                inliers.max(),
            )
        values = inliers


def test_outlier_trimming_iterates_until_convergence(spark, task_size):
    actual = trim_until_stable(
        split_skewed_keys(make_grouped_df(spark, GROUPS), "name"), ["name"], 3.0
    ).collect()
    assert {row["name"] for row in actual} == set(GROUPS)
    assert max(row["passes"] for row in actual) > 2
    for name, *stats in actual:
        assert stats == pytest.approx(trim_outliers_brute_force(GROUPS[name]))


def test_iterated_outlier_filter(spark, odd):
    series = (
        run_sql(build_statement("plausible_readings"), odd)
        .to_pandas()
        .groupby(SERIES_KEYS)
        .value
    )
    actual = {row[:2]: row[2:] for row in iterated_outlier_filter(spark, odd).collect()}
    assert actual == {
        key: pytest.approx(trim_outliers_brute_force(values.to_numpy()))
        for key, values in series
    }


def test_approximate_quartiles_are_within_rank_error(spark, task_size):
    fences_df = with_fences(
        split_skewed_keys(make_grouped_df(spark, GROUPS), "name"),
        ["name"],
        3.0,
        accuracy=200,
    ).union()
    actual = fences_df.groupBy("name", "q1", "q3").count().collect()
    assert {name: row_count for name, _, _, row_count in actual} == {
        name: len(values) for name, values in GROUPS.items()
    }
    for name, q1, q3, _ in actual:
        assert within_rank_error(q1, GROUPS[name], 0.25, 0.005) and within_rank_error(
            q3, GROUPS[name], 0.75, 0.005
        )
