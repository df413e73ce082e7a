"""Writing a large table keeps the amount of data buffered per task bounded."""

import time
from dataclasses import replace

import pyarrow as pa
import pytest
from airshed.session import session_settings, use_small_splits
from airshed.sources.formats import write_parquet
from tests.build import collect_sorted
from tests.compare import assert_same_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
NUM_FILES = 24


@pytest.fixture
def large_files(spark, tiny, tmp_path):
    """Yield the path to a copy of the tiny archive, read with a 16 MiB file open cost and as few splits as possible."""
    for name, num_files in (
        ("stations.parquet", 1),
        ("measurements_daily.parquet", NUM_FILES),
    ):
        spark.read.parquet(f"{tiny}/{name}").repartition(num_files).write.parquet(
            str(tmp_path / "in" / name)
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        yield str(tmp_path / "in")


def test_partitioned_write_opens_files_before_input_is_exhausted(spark, tmp_path):
    def emit_rows_then_count_open_files(_batches):
        for year in (2022, 2023, 2022, 2023):
            yield pa.record_batch({"year": [year] * 20_000, "open_files": [0] * 20_000})
        deadline = time.monotonic() + 20
        while (
            num_open_files := len(list(tmp_path.rglob("part-*")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"year": [2024], "open_files": [num_open_files]})

    df = spark.range(0, 1, 1, 1).mapInArrow(
        emit_rows_then_count_open_files, "year bigint, open_files bigint"
    )
    written_df = write_parquet(df, str(tmp_path / "table"), ["year"])
    assert collect_sorted(written_df.filter("year = 2024"), "open_files") == [2]
    assert written_df.count() == 80_001


def test_write_preserves_rows_when_partitions_exceed_concurrent_writer_limit(
    spark, tmp_path
):
    df = spark.range(0, 400, 1, 1).selectExpr("1990 + id % 40 AS year", "id")
    assert_same_rows(write_parquet(df, str(tmp_path / "table"), ["year"]), df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_explicit_split_size_is_not_overridden(spark):
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "64m"}), use_small_splits(
        spark
    ):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"
