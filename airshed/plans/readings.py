"""Row-level validation and transformations for readings, shared by batch and streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from airshed.config import FULL, CleaningPreset
from airshed.functions.dates import parse_iso_date, month_to_season, in_period
from airshed.functions.numbers import FLOAT_TOLERANCE, nan_to_null, stable_mean
from airshed.functions.pollutants import exceedance_flag, outside_physical_range
from airshed.functions.sql import case_when, format_literals, aliased_columns
from airshed.functions.text import normalize_pollutant_name
from airshed.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    replace_nan_with_null,
)
from airshed.schemas import SERIES_DAY_KEYS


def row_validation_rules(preset: CleaningPreset = FULL) -> dict[str, str]:
    """Map each rejection reason for a parsed reading to its SQL condition, in evaluation order."""
    return {
        "bad_date": "date IS NULL",
        "missing_value": "value IS NULL OR isnan(value)",
        "unknown_parameter": f"parameter IS NULL OR parameter NOT IN ({format_literals(preset.pollutant_names)})",
        "out_of_window": (
            f"NOT {in_period('date', preset.window)}" if preset.window else "false"
        ),
        "negative": "value < 0",
        "above_ceiling": outside_physical_range(preset.pollutants),
        "no_station_id": "location_id IS NULL",
    }


def _as_date(df: DataFrame, column: str) -> str:
    return (
        parse_iso_date(column)
        if isinstance(df.schema[column].dataType, StringType)
        else column
    )


def cast_readings(raw_readings: DataFrame) -> DataFrame:
    """Parse ``date`` and replace NaN with null, keeping all rows and leaving other values unchanged."""
    return with_columns(
        replace_nan_with_null(raw_readings), date=_as_date(raw_readings, "date")
    )


def validate_readings(
    raw_readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Parse ``date`` and ``parameter`` and add ``reason`` (the first failed validation rule, or null).

    The original values are preserved in ``raw_date`` and ``raw_parameter``.
    """
    renamed = raw_readings.withColumnsRenamed(
        {"date": "raw_date", "parameter": "raw_parameter"}
    )
    parameter_sql = (
        normalize_pollutant_name("raw_parameter", preset.pollutant_names)
        if preset.normalize_names
        else "raw_parameter"
    )
    parsed = with_columns_no_pushdown(
        renamed, date=_as_date(renamed, "raw_date"), parameter=parameter_sql
    )
    return with_columns(parsed, reason=case_when(row_validation_rules(preset)))


def plausible_readings(
    raw_readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Return readings that pass row-level validation, with ``date`` and ``parameter`` parsed."""
    if preset.window:
        # ISO date strings sort chronologically, so predicate pushdown can skip row groups for string or date columns.
        raw_readings = raw_readings.filter(
            f"date >= '{preset.window.first}' AND date < '{preset.window.last + timedelta(days=1)}'"
        )
    return (
        validate_readings(raw_readings, preset)
        .filter("reason IS NULL")
        .selectExpr(*raw_readings.columns)
    )


def enrich_readings(readings: DataFrame, preset: CleaningPreset = FULL) -> DataFrame:
    """Add ``year``, ``month``, ``season`` and, if the preset flags exceedances, ``above_who``."""
    columns = {
        name: nan_to_null(name)
        for name in ("latitude", "longitude")
        if name in readings.columns
    }
    columns |= {
        "year": "year(date)",
        "month": "month(date)",
        "season": month_to_season("month(date)"),
    }
    if preset.flag_exceedances:
        columns["above_who"] = exceedance_flag("value", preset.pollutants)
    return with_columns(readings, **columns)


def compute_daily_means(
    readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Aggregate to one row per station, pollutant and day, so extra sensors and duplicates do not overweight a day."""
    daily_stats = readings.groupBy(*SERIES_DAY_KEYS).agg(
        *aliased_columns(
            readings="count(*)",
            daily_mean=stable_mean("value"),
            daily_min="min(value)",
            daily_max="max(value)",
        )
    )
    # Apply a tolerance so that floating-point summation order cannot push a mean equal to the guideline above it.
    return with_columns(
        daily_stats,
        above_who=exceedance_flag(
            f"daily_mean * (1 - {FLOAT_TOLERANCE})", preset.pollutants
        ),
    )
