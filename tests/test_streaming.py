"""Streaming jobs match the batch result regardless of input order, batch boundaries and failures."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airshed.queries.sql import build_statement
from airshed.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, session_settings
from airshed.sources.versioned import VersionedTable
from airshed.streaming import feed, pages, readings
from tests.build import (
    make_arrow_table,
    make_day_page,
    delivery,
    reading,
    series,
    make_station,
    collect_sorted,
)
from tests.compare import assert_same_rows, run_sql

JOBS = {
    "stream_page_ingest": (pages.PageIngest, "day_pages"),
    "stream_clean_feed": (feed.CleanFeed, "reading_feed"),
    "stream_reading_upsert": (feed.CurrentReadings, "reading_feed"),
    "stream_weekly_means": (feed.WeeklyMeans, "reading_feed"),
    "stream_exceedance_episodes": (feed.AlertEpisodes, "reading_feed"),
    "stream_outlier_screen": (feed.OutlierScreen, "reading_feed"),
    "stream_station_latest": (feed.LatestReadings, "reading_feed"),
    "stream_monthly_exceedance": (readings.MonthlyExceedance, "measurements_daily"),
    "stream_station_features": (readings.StationFeatures, "measurements_daily"),
}


def write_landing_file(source_dir: Path, table: str, arrow_table) -> None:
    landing_dir = source_dir / f"{table}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, tiny, tmp_path, monkeypatch, name
):
    job_cls, table = JOBS[name]
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    arrow_table = pq.read_table(f"{tiny}/{table}.parquet")
    first_indices, *later_indices = np.array_split(
        np.random.default_rng(0).permutation(arrow_table.num_rows), 3
    )
    write_landing_file(source, table, arrow_table.take(first_indices))
    for static_table in {"stations", "measurements_daily"} - {table}:
        shutil.copyfile(
            f"{tiny}/{static_table}.parquet", source / f"{static_table}.parquet"
        )
    job_cls(spark, str(source), target).catch_up()
    for indices in later_indices:
        write_landing_file(source, table, arrow_table.take(indices))

    original_write = VersionedTable._write

    def write_then_crash(*args):
        original_write(*args)
        raise RuntimeError("made-up crash after the batch's first write")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(VersionedTable, "_write", write_then_crash)
        job_cls(spark, str(source), target, files_per_batch=1).catch_up()
    # Simulate the stations table growing past the broadcast threshold before the restart.
    with session_settings(
        spark,
        {MAX_BROADCAST_BYTES: 100, MAX_GROUP_ROWS: 2000 if "screen" in name else 80},
    ):
        result = job_cls(spark, str(source), target, files_per_batch=1).catch_up()
    assert_same_rows(result, run_sql(build_statement(name), tiny))


@pytest.fixture
def feed_to(spark, tmp_path):
    """Return a helper that writes one input batch, runs a job on the available data and returns the job."""
    write_landing_file(
        tmp_path,
        "stations",
        make_arrow_table("stations", [make_station(), make_station(location_id=2)]),
    )

    def run_batch(job_cls, rows, table="reading_feed"):
        write_landing_file(tmp_path, table, make_arrow_table(table, rows))
        job = job_cls(spark, str(tmp_path), str(tmp_path / "out"))
        job.catch_up()
        return job

    return run_batch


def test_rejected_deliveries_are_quarantined_once(feed_to):
    batch = [
        delivery(1, 1, 5.0),
        delivery(2, 1, -5.0),
        delivery(3, 1, 5.0, location_id=9),
    ]
    feed_to(feed.CleanFeed, batch)
    job = feed_to(feed.CleanFeed, [*batch, delivery(4, 1, 5.0, period_start=None)])
    assert collect_sorted(job.result(), "delivery_id") == [1]
    reasons = collect_sorted(job.quarantine.read(), "delivery_id", "reason")
    assert reasons == [(2, "negative"), (3, "invalid_station"), (4, "bad_date")]


def test_late_alert_merges_two_episodes(feed_to):
    job = feed_to(
        feed.AlertEpisodes,
        [delivery(1, 1, 20.0), delivery(2, 3, 30.0), delivery(3, 4, 20.0)],
    )
    assert collect_sorted(job.result(), "days") == [1, 2]
    job = feed_to(
        feed.AlertEpisodes,
        [delivery(4, 2, 16.0), delivery(5, 3, 17.0), delivery(1, 1, 20.0)],
    )
    assert collect_sorted(job.result(), "days", "alerts", "peak_value") == [
        (4, 5, 30.0)
    ]


def test_revision_that_changes_station_removes_reading_from_old_windows(feed_to):
    feed_to(feed.WeeklyMeans, [delivery(1, 10, 20.0, minute=1)])
    revisions = [
        delivery(2, 10, 8.0, minute=2, location_id=2),
        delivery(3, 10, 9.0),
        delivery(4, 10, -1.0, minute=3),
    ]
    assert (
        collect_sorted(
            feed_to(feed.WeeklyMeans, revisions).result(), "location_id", "mean_value"
        )
        == [(2, 8.0)] * 7
    )


def test_newer_empty_page_supersedes_late_arriving_older_page(feed_to):
    feed_to(pages.PageIngest, [make_day_page(1, [1, 2])], "day_pages")
    feed_to(
        pages.PageIngest,
        [make_day_page(3, []), make_day_page(4, [5], http_status=503)],
        "day_pages",
    )
    job = feed_to(pages.PageIngest, [make_day_page(2, [3])], "day_pages")
    assert job.result().isEmpty()
    assert collect_sorted(job.quarantine.read(), "fetch_id", "fault") == [(4, "failed")]


def test_batches_read_and_write_only_affected_quarter_partitions(
    spark, tmp_path, feed_to, monkeypatch
):
    feed_to(
        feed.WeeklyMeans,
        [delivery(0, 1, 5.0, period_start=datetime(2025, 3, 15, tzinfo=UTC))],
    )
    for day in range(10, 21):
        write_landing_file(
            tmp_path,
            "reading_feed",
            make_arrow_table("reading_feed", [delivery(day, day, float(day))]),
        )
    original_load = VersionedTable._load
    partitions_read = set()

    def spy_on_load(table, segments):
        segments = list(segments)
        partitions_read.update(partition for partition, _ in segments)
        return original_load(table, segments)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_load", spy_on_load)
        job = feed.WeeklyMeans(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )
        job.start().awaitTermination()
    assert job.windows.latest() == 11 and partitions_read == {20254}
    assert {
        int(path.parent.name) for path in (tmp_path / "out").glob("*/*/_part=20251")
    } == {0}
    assert collect_sorted(job.result().filter("readings = 7"), "mean_value") == [
        13,
        14,
        15,
        16,
        17,
    ]
    assert job.result().count() == 7 + 17


def test_upsert_keeps_latest_received_revision_regardless_of_batch_order(feed_to):
    feed_to(
        feed.CurrentReadings,
        [
            delivery(2, 1, 20.0, minute=5),
            delivery(3, 1, 16.0, minute=5),
            delivery(4, 2, 1.0),
        ],
    )
    next_batch = [
        delivery(9, 1, 7.0, minute=4),
        delivery(2, 1, 20.0, minute=5),
        delivery(10, 1, -1.0, minute=9),
    ]
    result = feed_to(feed.CurrentReadings, next_batch).result()
    assert collect_sorted(result, "delivery_id", "value", "above_who", "versions") == [
        (3, 16, 1, 3),
        (4, 1, 0, 1),
    ]


def test_deliveries_are_screened_against_historical_iqr_bounds(tmp_path, feed_to):
    # Q1 = 21 and Q3 = 23 give outlier bounds of 15 and 29.
    write_landing_file(
        tmp_path,
        "measurements_daily",
        make_arrow_table("measurements_daily", series([20, 21, 22, 23, 24])),
    )
    batch = [
        delivery(1, 1, 14.0),
        delivery(2, 2, 29.0),
        delivery(3, 3, 30.0),
        delivery(4, 4, 30.0, location_id=2),
    ]
    result = collect_sorted(
        feed_to(feed.OutlierScreen, batch).result(),
        "delivery_id",
        "high_fence",
        "verdict",
    )
    assert result == [
        (1, 29, "low"),
        (2, 29, "ok"),
        (3, 29, "high"),
        (4, None, "no_history"),
    ]


def test_late_arriving_older_reading_does_not_overwrite_latest(feed_to):
    feed_to(
        feed.LatestReadings, [delivery(1, 9, 20.0), delivery(2, 6, 3.0, location_id=2)]
    )
    result = feed_to(feed.LatestReadings, [delivery(3, 8, 1.0, minute=9)]).result()
    assert collect_sorted(
        result, "location_id", "date", "value", "above_who", "days_behind"
    ) == [
        (1, date(2025, 10, 9), 20, 1, 0),
        (2, date(2025, 10, 6), 3, 0, 3),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            readings.MonthlyExceedance,
            [(1, "pm25", 2, 15, 20, 50), (6, "pm25", 1, 30, 30, 100)],
        ),
        (readings.StationFeatures, [("pm25", 3, 20, 10, 15, 30)]),
    ],
)
def test_running_aggregates_accumulate_across_batches(feed_to, job, expected):
    feed_to(
        job,
        [*series([10]), reading(-1.0), reading(5.0, location_id=9)],
        "measurements_daily",
    )
    result = feed_to(job, [*series([20]), reading(30.0)], "measurements_daily").result()
    assert collect_sorted(result, *result.columns[-6:]) == expected
