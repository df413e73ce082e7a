"""Test that skew-aware operators match standard Spark results and balance rows across partitions."""

import pytest

from airshed.operators.frames import top_per_group
from airshed.operators.skew import lookup_join, split_skewed_keys, stream_lookup_join
from airshed.session import session_settings
from airshed.sources.scratch import create_snapshot
from tests.build import collect_sorted
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and a third have a null key."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 200 END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return create_snapshot(
        spark.range(150).selectExpr("id AS key", "concat('name ', id) AS name")
    )


def max_partition_size(df):
    return (
        df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def test_snapshot_records_row_count_and_byte_size(spark):
    df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('x', 1000) AS text)) AS nested"
    )
    snapshot = create_snapshot(df, top="max(id)")
    assert (snapshot.rows, snapshot.measured) == (10, {"top": 9})
    assert 10_000 < snapshot.bytes < 12_000


def test_small_lookup_table_is_broadcast(facts, table):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(facts, table, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_lookup_join_matches_standard_join(
    facts, table, how, small_tasks, small_broadcasts
):
    expected_df = facts.join(table.frame, "key", how)
    assert_same_rows(lookup_join(facts, table, ["key"], how), expected_df)
    assert_same_rows(
        stream_lookup_join(facts, table, ["key"], how, lambda: facts), expected_df
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, facts, table, small_tasks, small_broadcasts
):
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 8}
    ):
        assert max_partition_size(facts.join(table.frame, "key", "left")) >= 1000
        assert max_partition_size(lookup_join(facts, table, ["key"], "left")) < 600
        assert (
            max_partition_size(
                stream_lookup_join(facts, table, ["key"], "left", lambda: facts)
            )
            < 600
        )


@pytest.mark.parametrize("listed_keys", [0, 1000], ids=["by join", "by list"])
def test_skew_split_does_not_drop_or_duplicate_rows(
    facts, table, small_tasks, monkeypatch, listed_keys
):
    monkeypatch.setattr("airshed.operators.skew._MAX_LISTED_KEYS", listed_keys)
    skew_split = split_skewed_keys(facts, "key")
    assert collect_sorted(skew_split.crowded.select("key").distinct(), "key") == [7]
    assert_same_rows(
        skew_split.join(table.frame, "left").union(),
        facts.join(table.frame, "key", "left"),
    )


@pytest.mark.parametrize("limit", [3, 1000, 1200])
def test_top_per_group(spark, limit):
    top_df = top_per_group(
        spark.range(3000).selectExpr("id % 2 AS key", "id"), ["key"], "id", limit
    )
    assert collect_sorted(top_df.filter("key = 1"), "place", "id") == [
        (n + 1, 2 * n + 1) for n in range(limit)
    ]
