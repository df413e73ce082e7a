"""Tests for source mixing against hand-computed results."""

from collections import Counter

import pytest

from airshed.llm.mixing import Mixture, weights_by_source, round_robin_weights
from tests.compare import get_physical_plan
from tests.llm.build import documents, with_conflicting_columns


def collect_targets(mixture, docs_df):
    return {row.source: row.target for row in mixture.count_copies(docs_df).collect()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    word_counts = {"Z": 10, "a": 100, "b": 290, None: 600}
    docs_df = documents(
        spark,
        [
            (i, "w " * num_words, None, source)
            for i, (source, num_words) in enumerate(word_counts.items())
        ],
    )
    # Allocating 1,500 words at 5:2:1:5 caps Z and a. The remaining 1,280 are split 1:5.
    expected = {"Z": 20, "a": 200, "b": 1280 / 6, None: 6400 / 6}
    assert collect_targets(
        Mixture.plan(docs_df, round_robin_weights([5, 2, 1]), 1.5, 2), docs_df
    ) == pytest.approx(expected)
    assert collect_targets(
        Mixture.plan(docs_df, round_robin_weights([5, 2, 1]), 3, 2), docs_df
    ) == {source: 2 * n for source, n in word_counts.items()}


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            (i, "two words", None, "rare" if i % 4 == 0 else "common")
            for i in range(4000)
        ],
    )
    mixture = Mixture.plan(docs_df, weights_by_source({"rare": 5, "common": 3}))
    count_rows = mixture.count_copies(docs_df).collect()
    for source, expected_copies, expected_total in (
        ("rare", {2, 3}, 2500),
        ("common", {0, 1}, 1500),
    ):
        copies = [row.copies for row in count_rows if row.source == source]
        assert set(copies) == expected_copies and sum(copies) == pytest.approx(
            expected_total, rel=0.05
        )
    mixed_df = mixture.emit(docs_df.repartition(5))
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in count_rows}
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "empty"),
        (2, " ", None, "empty"),
        (3, "a", None, "unwanted"),
        (None, "a b", None, None),
    ]
    rows += [(4, "a b c", None, "")] * 2 + [(5, "w " * 200_000, None, "long")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixture = Mixture.plan(
        docs_df, weights_by_source({"unwanted": 0}, default=1), volume=9, max_rate=2
    )
    assert collect_targets(mixture, docs_df) == {
        "empty": 0,
        "unwanted": 0,
        None: 4,
        "": 12,
        "long": 400_000,
    }
    mixed_rows = mixture.emit(docs_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {None: 2, 4: 4, 5: 2} and set(
        mixed_rows
    ) <= set(docs_df.collect())
    assert mixture.emit(documents(spark, [(1, "a", None, "never seen")])).count() == 0


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert Mixture.plan(empty_df, round_robin_weights([1])).emit(empty_df).count() == 0
