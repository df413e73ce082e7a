"""A merge shuffles only the rows that its changes can affect, not the full history."""

import pytest

from airshed.operators.skew import lookup_join_by_date
from airshed.session import MAX_BROADCAST_BYTES, ROWS_PER_TASK, session_settings
from airshed.sources.scratch import create_snapshot, stage_to_parquet
from airshed.sources.versioned import VersionedTable
from tests.build import collect_sorted
from tests.compare import assert_same_rows, get_physical_plan
from tests.test_task_sizes import stage_widths


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_shuffles_only_highest_volume_dates(spark, small_broadcasts, how):
    def make_dated_df(num_rows, day_expr, key_expr):
        return spark.range(num_rows).selectExpr(
            f"{key_expr} AS key", f"date_from_unix_date(int({day_expr})) AS date"
        )

    left_df = make_dated_df(2000, "nullif(id % 100, 50)", "nullif(id DIV 100, 5)")
    lookup = create_snapshot(
        make_dated_df(300, "IF(id < 4, id, nullif(98 + id % 3, 100))", "id")
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 2000}):
        joined_df = lookup_join_by_date(left_df, lookup, ["key", "date"], how)
    assert "IN (98,99)" in get_physical_plan(
        joined_df
    ) and "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(lookup.frame, ["key", "date"], how))


def test_null_key_rows_bypass_upsert_join(spark, tmp_path, small_broadcasts):
    table = VersionedTable(
        spark, str(tmp_path / "table"), {"key": "int", "value": "int"}, ["key"]
    )
    table.overwrite(
        spark.range(4).selectExpr("IF(id < 2, NULL, id) AS key", "id AS value")
    )
    table.upsert(spark.range(3, 6).selectExpr("id AS key", "-id AS value"))
    assert collect_sorted(table.read(), "key", "value") == [
        (None, 0),
        (None, 1),
        (2, 2),
        (3, -3),
        (4, -4),
        (5, -5),
    ]
    scans = [
        line
        for line in get_physical_plan(table.read()).splitlines()
        if "struct<key:int,value:int" in line
    ]
    assert any("isnull(key" in line for line in scans)


def test_initial_write_of_large_table_uses_small_tasks_without_shuffle(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "table"), {"key": "bigint"}, ["key"], "int(key % 3)"
    )
    source_df = stage_to_parquet(spark.range(0, 2000, 1, 20).toDF("key"))
    with session_settings(spark, {ROWS_PER_TASK: 100}), stage_widths(
        spark
    ) as tasks_per_stage:
        table.overwrite(source_df, 2000)
    assert len(tasks_per_stage) == 1 and tasks_per_stage[0] >= 20
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_same_rows(table.read(), source_df)
    assert_same_rows(table.read(partitions={1}), source_df.filter("key % 3 = 1"))
