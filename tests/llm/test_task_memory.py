"""Tests that workers receive small Arrow batches and release memory after processing them."""

import pyarrow as pa

from airshed.llm.shingles import _find_repeated_shingles
from airshed.llm.task_memory import configure_small_batches, with_memory_cleanup
from airshed.llm.words import over_texts


def test_memory_cleanup_runs_after_all_batches_are_yielded(monkeypatch):
    events = []
    monkeypatch.setattr(
        "airshed.llm.task_memory.release_freed", lambda: events.append("released")
    )
    for batch in with_memory_cleanup(lambda batches: (2 * batch for batch in batches))(
        iter([1, 2])
    ):
        events.append(batch)
    assert events == [2, 4, "released"]


def test_text_udf_releases_memory_after_each_batch(spark, monkeypatch):
    events = []
    monkeypatch.setattr(
        "airshed.llm.words.release_freed", lambda: events.append("released")
    )
    monkeypatch.setattr("airshed.llm.words.F.arrow_udf", lambda func, _: lambda _: func)
    udf_func = over_texts(lambda texts: texts, "string", size=1)
    assert udf_func(pa.array(["one", "two"])).to_pylist() == ["one", "two"]
    assert events == ["released"]


def test_workers_receive_all_rows_in_small_batches(spark):
    session = spark.newSession()
    configure_small_batches(session)
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 5000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    max_batch_size, total_rows = batch_sizes_df.selectExpr("max(n)", "sum(n)").first()
    assert max_batch_size < 500 and total_rows == 2000


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "12345")
    configure_small_batches(session)
    assert session.conf.get(config_key) == "12345"


def test_counts_repeated_shingles_across_batches_ignoring_duplicate_texts():
    batches = (
        pa.record_batch({"text": [text]})
        for text in ("a b c", "a b d", "a b c", "", "a b e")
    )
    assert [
        batch["repeats"].to_pylist() for batch in _find_repeated_shingles(batches, 2)
    ] == [[2]]
