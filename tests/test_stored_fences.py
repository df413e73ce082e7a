"""Test outlier filtering with stored fences and monthly change detection, which avoid a full shuffle of the readings."""

from airshed.jobs.merges import _compute_monthly_digests
from airshed.operators.outliers import INSIDE_FENCES, filter_inside_fences
from airshed.session import MAX_BROADCAST_BYTES, session_settings
from airshed.sources.scratch import create_snapshot
from tests.compare import assert_same_rows, get_physical_plan


def test_pooled_fence_filter_matches_per_group_filter(
    spark, small_broadcasts, monkeypatch
):
    monkeypatch.setattr("airshed.operators.outliers._FENCE_POOLS", 8)
    df = spark.range(6000).selectExpr("id % 100 AS key", "double(id DIV 100) AS value")
    fences_df = spark.range(100).selectExpr(
        "id AS key", "id % 7 + 0D AS low_fence", "40D + id % 11 AS high_fence"
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 1000}):
        inliers_df = filter_inside_fences(df, create_snapshot(fences_df), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(inliers_df)
    assert_same_rows(
        inliers_df,
        df.join(fences_df, "key").filter(INSIDE_FENCES).select("key", "value"),
    )


def test_monthly_digest_depends_on_values_but_not_row_order(spark):
    monthly_values = [
        [1.0, 2.0, 6.0],
        [6.0, 1.0, 2.0],
        [2.0, 3.0, 4.0],
        [1.0, 2.0, 6.0, 0.0],
        [1.0, 2.0, 6.000000000000001],
    ]
    rows = [
        ("XA", "Avaria", 2023, month, "pm25", value)
        for month, values in enumerate(monthly_values, 1)
        for value in values
    ]
    readings_df = spark.createDataFrame(
        rows, ["country_code", "country_name", "year", "month", "parameter", "value"]
    )
    digests = [
        tuple(row.digest)
        for row in _compute_monthly_digests(readings_df).orderBy("month").collect()
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 4
