"""Batch job reruns, idempotency and failure recovery."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from airshed.cli import main
from airshed.config import BASIC, GLOBAL
from airshed.jobs import merges
from airshed.jobs.end_to_end import run_end_to_end
from airshed.queries import catalog
from airshed.queries.sql import build_statement
from airshed.sources.versioned import VersionedTable
from tests import build
from tests.build import (
    delivery,
    reading,
    series,
    make_station,
    collect_sorted,
    write_folder,
)
from tests.compare import assert_same_rows, run_sql


class SimulatedFailure(Exception):
    pass


def stop(*_arguments, **_options):
    raise SimulatedFailure


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_changed_input_starts_a_new_run_from_csv_raw_tables(spark, tmp_path):
    location_pages = [build.make_location_page(1, [build.location(1, {11: 2})])]
    for values in ([4], [4, 8, 12]):
        source = build.write_download(
            tmp_path / "pages", location_pages, [build.make_day_page(1, values)]
        )
        run = run_end_to_end(spark, source, str(tmp_path / "out"), GLOBAL, BASIC)
        assert collect_sorted(run.monthly(), "count") == [len(values)]
    assert len(run.tables()) == 4 and not list(
        (tmp_path / "out" / "clean").glob("*.csv")
    )


@pytest.mark.parametrize(
    ("merge", "name"),
    [
        (merges.merge_stations, "station_registry_upsert"),
        (merges.merge_readings, "measurement_upsert"),
        (merges.refresh_monthly, "monthly_aggregates_refresh"),
    ],
)
def test_merge_recovers_from_failure_and_is_idempotent(
    spark, tiny, tmp_path, monkeypatch, merge, name
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(VersionedTable, "upsert", stop)
        merge(spark, tiny, str(tmp_path))
    expected = run_sql(build_statement(name), tiny)
    assert_same_rows(merge(spark, tiny, str(tmp_path)), expected)
    rerun_df = merge(spark, tiny, str(tmp_path)).drop("outcome")
    assert_same_rows(rerun_df, expected.select(rerun_df.columns))


def test_refresh_recomputes_months_without_new_data_when_outlier_bounds_change(
    spark, tmp_path
):
    other_station = {"location_id": 2, "country_code": "XB"}
    source = write_folder(
        tmp_path / "in",
        stations=[make_station(), make_station(**other_station)],
        measurements_daily=[
            *series([5]),
            reading(90.0, date="2023-02-01"),
            *series([3], **other_station),
        ],
        reading_feed=[delivery(day, day, 5.0) for day in range(1, 5)],
    )
    refreshed_df = merges.refresh_monthly(spark, source, str(tmp_path / "out"))
    columns = ["country_code", "year", "month", "count"]
    initial_df = merges.get_monthly_table(spark, str(tmp_path / "out")).read(before=1)
    assert collect_sorted(initial_df, *columns) == [
        ("XA", 2023, 1, 1),
        ("XA", 2023, 2, 1),
        ("XB", 2023, 1, 1),
    ]
    assert collect_sorted(refreshed_df, *columns) == [
        ("XA", 2023, 1, 1),
        ("XA", 2025, 10, 4),
        ("XB", 2023, 1, 1),
    ]


def test_incremental_merges_match_single_combined_merge(spark, tmp_path):
    def merge_and_collect(target, *deliveries):
        tables = {
            "stations": [make_station(), make_station(location_id=2)],
            "measurements_daily": series([3], date(2025, 10, 1)),
        }
        source = write_folder(
            tmp_path / f"in-{len(list(tmp_path.iterdir()))}",
            **tables,
            reading_feed=deliveries,
        )
        return collect_sorted(
            merges.merge_readings(spark, source, str(tmp_path / target)),
            "location_id",
            "value",
            "origin",
        )

    first_batch = [delivery(1, 1, 20.0, minute=1), delivery(2, 2, 6.0, minute=5)]
    second_batch = [
        delivery(3, 1, 8.0, minute=2, location_id=2),
        delivery(4, 2, 9.0),
        delivery(5, 2, 7.0, sensor_id=8),
    ]
    assert merge_and_collect("apart", *first_batch) == [
        (1, 6, "new"),
        (1, 20, "replacement"),
    ]
    expected = [(1, 3, "archive"), (1, 6, "new"), (1, 7, "new"), (2, 8, "new")]
    assert (
        merge_and_collect("apart", *second_batch)
        == merge_and_collect("together", *first_batch, *second_batch)
        == expected
    )


def test_refreshes_accumulate_without_rewriting_unaffected_months(spark, tmp_path):
    def write_feed(*days):
        tables = {"stations": [make_station()], "measurements_daily": series([5, 5, 5])}
        return write_folder(
            tmp_path / str(days[0]),
            **tables,
            reading_feed=[delivery(day, day, 5.0) for day in days],
        )

    target = str(tmp_path / "out")
    merges.refresh_monthly(spark, write_feed(1, 2), target)
    merges.merge_readings(spark, write_feed(3), target)
    assert collect_sorted(
        merges.refresh_monthly(spark, write_feed(4), target), "year", "count"
    ) == [(2023, 3), (2025, 4)]
    _, *refresh_paths = sorted(Path(target, "monthly").iterdir())
    assert set(
        collect_sorted(
            spark.read.parquet(*(f"{path}/_part=0" for path in refresh_paths)), "year"
        )
    ) == {2025}


def test_batch_and_streaming_jobs_apply_same_settings(spark, tmp_path):
    period_start = datetime(2026, 3, 1, tzinfo=UTC)
    source = write_folder(
        tmp_path / "in",
        stations=[make_station()],
        measurements_daily=[
            *series([20, 22, 24, 26, 34]),
            reading(501.0, date="2026-01-01"),
        ],
        reading_feed=[
            delivery(n, 1, value, period_start=period_start)
            for n, value in enumerate([25.0, 26.0, 501.0])
        ],
    )
    settings = "--window 2023-01-01 2026-12-31 --ceiling pm25=500 --guideline pm25=25 --outlier-factor 1.5".split()
    main(["preprocess", source, f"{tmp_path}/clean", *settings])
    main(["stream", "clean-feed", source, f"{tmp_path}/feed", *settings])

    def read_output(path):
        return spark.read.parquet(f"{tmp_path}/{path}")

    columns = ["value", "above_who"]
    assert collect_sorted(
        read_output("clean/measurements_clean.parquet"), *columns
    ) == [(20, 0), (22, 0), (24, 0), (26, 1)]
    assert collect_sorted(read_output("feed/deliveries/*/_part=0"), *columns) == [
        (25, 0),
        (26, 1),
    ]
    reported_settings = collect_sorted(
        read_output("clean/run_report.parquet").filter("stage = 'settings'"),
        "metric",
        "item",
        "figure",
        "day",
    )
    expected_limits = {
        ("ceiling", "pm25", 500, None),
        ("ceiling", "pm10", 2000, None),
        ("iqr_multiplier", "", 1.5, None),
    }
    assert {*expected_limits, ("window", "last", None, date(2026, 12, 31))} <= set(
        reported_settings
    )
    combined_df = catalog()["configured_cleaning_run"](spark, source)
    assert collect_sorted(combined_df, *combined_df.columns) == [
        ("archive", 2023, 1, "pm25", 4, 1, 23, 26, 1),
        ("feed", 2026, 3, "pm25", 2, 1, 25.5, 26, 1),
    ]


@pytest.mark.parametrize(
    "settings",
    ["--ceiling soot=1", "--window 2024-01-02 2024-01-01", "--guideline o3=-1"],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(SystemExit):
        main(["preprocess", "in", "out", *settings.split()])


def test_stored_profiles_are_cleaned_without_the_readings(spark, tmp_path):
    source = write_folder(
        tmp_path / "in", stations=[make_station(location_id=n) for n in (1, 2, 3)]
    )
    rows = [
        (1, 4.0, None, 6.0),
        (2, 4.0, 8.0, float("nan")),
        (3, 9.0, None, None),
        (4, 1.0, 1.0, 1.0),
    ]
    raw_df = spark.createDataFrame(rows, [" LOCATION_ID ", "NO2", "pm10 ", "pm25"])
    raw_df.write.parquet(f"{source}/station_profiles.parquet")
    main(["profiles", source, f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out/station_profiles_clean.parquet")
    assert collect_sorted(output_df, *output_df.columns) == [(1, 4, 8, 6), (2, 4, 8, 6)]
    assert_same_rows(catalog()["clean_station_profiles"](spark, source), output_df)


def test_cli_queries_run_on_ingest_output(spark, tiny, tmp_path, capsys):
    main(["ingest", tiny, f"{tmp_path}/raw", "--station-limit", "50"])
    main(["query", "clean_stations", f"{tmp_path}/raw", str(tmp_path)])
    main(["list"])
    output_df = spark.read.parquet(f"{tmp_path}/clean_stations.parquet")
    assert_same_rows(
        output_df, run_sql(build_statement("downloaded_clean_stations"), tiny)
    )
    stdout = capsys.readouterr().out
    assert "TOTAL" in stdout and "monthly_country_aggregates" in stdout


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [
        (["convert"], ["--sort"], "measurements_daily.parquet"),
        (["quarantine"], ["--keep-outliers"], "quarantine_measurements.parquet"),
        (["merge", "stations"], [], "station_registry"),
        (
            ["stream", "latest-readings"],
            ["--cleaning", "basic", "--files-per-batch", "1"],
            "latest",
        ),
        (["query", "country_coverage"], ["--csv"], "country_coverage.csv"),
    ],
)
def test_command_writes_output_table(spark, tiny, tmp_path, command, options, table):
    main([*command, tiny, str(tmp_path), *options])
    assert list_part_files(tmp_path / table)
