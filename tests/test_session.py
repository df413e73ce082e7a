"""Test scratch storage and concurrent step execution."""

from urllib.parse import urlparse

import pytest

from airshed.session import run_concurrently, once
from airshed.sources import scratch


def test_staged_tables_are_written_to_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {scratch.CHECKPOINT_DIR: str(tmp_path)}.get)
    staged_files = scratch.stage_to_parquet(spark.range(5)).inputFiles()
    assert staged_files and all(
        urlparse(file).path.startswith(str(tmp_path)) for file in staged_files
    )


def test_checkpoint_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.checkpoint(spark.range(1))


def test_concurrent_steps_preserve_result_order_and_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_failed_step_is_not_retried_by_concurrent_callers(spark):
    attempts = []

    @once
    def failing_step():
        attempts.append(1)
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up failure"):
        run_concurrently(spark, failing_step, failing_step, failing_step)
    assert attempts == [1]
