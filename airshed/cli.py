"""Command-line interface for the batch jobs, streaming jobs and queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.config import CLEANING_PRESETS, INGEST_PRESETS, CleaningPreset, Period
from airshed.jobs import exports, merges
from airshed.jobs.analysis import run_analysis
from airshed.jobs.end_to_end import run_end_to_end
from airshed.jobs.ingest import import_responses, run_ingest
from airshed.jobs.preprocess import clean_stored_profiles, run_preprocess
from airshed.queries import catalog
from airshed.session import build_session
from airshed.sources.output import OutputFolder
from airshed.streaming import feed, pages, readings

_MAX_DISPLAY_ROWS = 200

_STREAMING_JOBS = {
    "pages": pages.PageIngest,
    "clean-feed": feed.CleanFeed,
    "current-readings": feed.CurrentReadings,
    "weekly-means": feed.WeeklyMeans,
    "alert-episodes": feed.AlertEpisodes,
    "outlier-screen": feed.OutlierScreen,
    "latest-readings": feed.LatestReadings,
    "monthly-exceedance": readings.MonthlyExceedance,
    "station-features": readings.StationFeatures,
}
_MERGE_JOBS = {
    "stations": merges.merge_stations,
    "readings": merges.merge_readings,
    "monthly": merges.refresh_monthly,
}


def _build_cleaning_preset(options: argparse.Namespace) -> CleaningPreset:
    preset = replace(
        CLEANING_PRESETS[options.cleaning], drop_outliers=not options.keep_outliers
    )
    window = options.window and Period(*options.window)
    return preset.adjusted(
        window,
        dict(options.ceiling or ()),
        dict(options.guideline or ()),
        options.outlier_factor,
    )


def _parse_pollutant_limit(text: str) -> tuple[str, float]:
    pollutant, _, value = text.partition("=")
    return pollutant, float(value)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _show_report(report_df: DataFrame) -> None:
    _show(report_df.orderBy("stage", "metric", "item"))


def _cmd_pack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import individual API response files into page tables."""
    import_responses(spark, options.source, options.target)


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse stored API pages into the raw tables."""
    raw_tables = run_ingest(
        spark,
        options.source,
        options.target,
        INGEST_PRESETS[options.download],
        options.station_limit,
    )
    _show_report(raw_tables.report)


def _cmd_preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the raw tables and publish profiles, monthly statistics, BI exports and a report."""
    _show_report(
        run_preprocess(
            spark, options.source, options.target, _build_cleaning_preset(options)
        ).report()
    )


def _cmd_profiles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a stored profile table without reprocessing the readings."""
    _show(
        clean_stored_profiles(
            spark, options.source, options.target, _build_cleaning_preset(options)
        )
    )


def _cmd_analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the map, episode, trend, seasonality and PCA tables from published clean tables."""
    for name, df in run_analysis(
        spark, options.source, options.target, _build_cleaning_preset(options)
    ).items():
        print(f"{name:30} {df.count()} rows")


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ingest and cleaning end to end. Repeat the command to resume an interrupted run."""
    presets = INGEST_PRESETS[options.download], _build_cleaning_preset(options)
    _show_report(
        run_end_to_end(
            spark, options.source, options.target, *presets, options.station_limit
        ).report()
    )


def _cmd_convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert raw readings from CSV or nanosecond Parquet to typed Parquet."""
    job = exports.export_sorted_readings if options.sort else exports.convert_readings
    job(spark, options.source, options.target)


def _cmd_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the stations and readings that cleaning rejects, with their rejection reasons."""
    for job in (exports.quarantine_stations, exports.quarantine_readings):
        _show(
            job(spark, options.source, options.target, _build_cleaning_preset(options))
            .groupBy("reason")
            .count()
        )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new downloads or deliveries into a stored table."""
    _show(
        _MERGE_JOBS[options.table](
            spark, options.source, options.target, _build_cleaning_preset(options)
        )
    )


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a stored table as new files arrive."""
    job = _STREAMING_JOBS[options.job](
        spark,
        options.source,
        options.target,
        _build_cleaning_preset(options),
        options.files_per_batch,
    )
    job.start(options.every).awaitTermination()
    _show(job.result())


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against a data folder."""
    result_df = catalog()[options.name](spark, options.source)
    if options.target is None:
        _show(result_df)
    elif options.csv:
        OutputFolder(spark, options.target).csv(
            options.name, lambda: result_df, byte_order_mark=True
        )
    else:
        OutputFolder(spark, options.target).parquet(options.name, lambda: result_df)


def _build_argument_group(*arg_specs: tuple[str, dict]) -> argparse.ArgumentParser:
    group = argparse.ArgumentParser(add_help=False)
    for name, kwargs in arg_specs:
        group.add_argument(name, **kwargs)
    return group


def _build_parser() -> argparse.ArgumentParser:
    source_arg = ("source", {"help": "folder with the input tables"})
    folder_args = _build_argument_group(
        source_arg, ("target", {"help": "folder for the outputs"})
    )
    ingest_args = _build_argument_group(
        (
            "--download",
            {"choices": INGEST_PRESETS, "default": "europe", "help": "ingest preset"},
        ),
        (
            "--station-limit",
            {"type": int, "help": "keep each country's first so many stations"},
        ),
    )
    limit_kwargs = {
        "type": _parse_pollutant_limit,
        "action": "append",
        "metavar": "POLLUTANT=VALUE",
    }
    cleaning_args = _build_argument_group(
        (
            "--cleaning",
            {"choices": CLEANING_PRESETS, "default": "full", "help": "cleaning preset"},
        ),
        (
            "--window",
            {
                "type": date.fromisoformat,
                "nargs": 2,
                "metavar": ("FIRST", "LAST"),
                "help": "days to keep",
            },
        ),
        (
            "--ceiling",
            {
                **limit_kwargs,
                "help": "the highest value a working sensor reports; repeatable",
            },
        ),
        (
            "--guideline",
            {
                **limit_kwargs,
                "help": "the daily limit that flags an exceedance; repeatable",
            },
        ),
        (
            "--outlier-factor",
            {
                "type": float,
                "help": "width of the outlier fences in interquartile ranges",
            },
        ),
        ("--keep-outliers", {"action": "store_true", "help": "skip the outlier step"}),
    )
    sort_args = _build_argument_group(
        (
            "--sort",
            {"action": "store_true", "help": "order by country, station and date"},
        )
    )
    streaming_args = _build_argument_group(
        ("--every", {"help": "keep running at this interval, such as '5 minutes'"}),
        ("--files-per-batch", {"type": int, "help": "the most files in one batch"}),
    )
    query_args = _build_argument_group(
        (
            "name",
            {
                "choices": catalog(),
                "metavar": "name",
                "help": "one of the names that 'list' prints",
            },
        ),
        source_arg,
        (
            "target",
            {
                "nargs": "?",
                "help": "folder for the result; without it, the first rows are shown",
            },
        ),
        (
            "--csv",
            {
                "action": "store_true",
                "help": "write CSV for BI tools instead of Parquet",
            },
        ),
    )
    commands = {
        "pack": (_cmd_pack, [folder_args]),
        "ingest": (_cmd_ingest, [folder_args, ingest_args]),
        "preprocess": (_cmd_preprocess, [folder_args, cleaning_args]),
        "profiles": (_cmd_profiles, [folder_args, cleaning_args]),
        "analyse": (_cmd_analyse, [folder_args, cleaning_args]),
        "run": (_cmd_run, [folder_args, ingest_args, cleaning_args]),
        "convert": (_cmd_convert, [folder_args, sort_args]),
        "quarantine": (_cmd_quarantine, [folder_args, cleaning_args]),
        "merge": (
            _merge,
            [
                _build_argument_group(("table", {"choices": _MERGE_JOBS})),
                folder_args,
                cleaning_args,
            ],
        ),
        "stream": (
            _cmd_stream,
            [
                _build_argument_group(("job", {"choices": _STREAMING_JOBS})),
                folder_args,
                cleaning_args,
                streaming_args,
            ],
        ),
        "query": (_cmd_query, [query_args]),
    }
    parser = argparse.ArgumentParser(
        prog="airshed",
        description="Air-quality ingest, cleaning and analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, parents) in commands.items():
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "cleaning" in options:
        try:
            _build_cleaning_preset(options)
        except ValueError as error:
            parser.error(str(error))
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig()
    logging.getLogger("airshed").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
