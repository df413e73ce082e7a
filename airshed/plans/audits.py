"""Data quality audits of rejected readings and of issues that remain after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import FULL, CleaningPreset
from airshed.functions.numbers import mean_where, percent, value_where
from airshed.functions.pollutants import exceedance_flag
from airshed.functions.sql import case_when, literal, aliased_columns, explode_records
from airshed.operators.frames import with_columns, union_all, replace_nan_with_null
from airshed.operators.outliers import ABOVE_FENCES, BELOW_FENCES, INSIDE_FENCES
from airshed.operators.skew import split_skewed_keys, spread_by
from airshed.plans.archive import Archive, with_series_fences
from airshed.plans.readings import plausible_readings
from airshed.schemas import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    STATION_COLUMNS,
    STATION_DETAIL_COLUMNS,
)


def cleaning_funnel(archive: Archive) -> DataFrame:
    """Count the input, removed and output readings for each cleaning rule, in evaluation order."""
    rejected_dfs = (archive.rejected_alone(), archive.rejected_in_context())
    reason_counts = [df.groupBy("reason").count() for df in rejected_dfs]
    all_counts = union_all(
        [*reason_counts, archive.raw_readings.selectExpr("count(*) AS loaded")]
    )
    removed_exprs = {
        reason: f"sum(IF(reason = {literal(reason)}, count, 0))"
        for reason in archive.reasons
    }
    steps, remaining = [], "loaded"
    for step, reason in enumerate(archive.reasons, start=1):
        steps.append(
            {
                "step": str(step),
                "reason": literal(reason),
                "rows_in": remaining,
                "rows_removed": reason,
                "rows_out": f"{remaining} - {reason}",
                "pct_of_input": percent(reason, "loaded"),
            }
        )
        remaining = steps[-1]["rows_out"]
    return all_counts.agg(
        *aliased_columns(loaded="sum(loaded)", **removed_exprs)
    ).selectExpr(explode_records(steps))


def summarize_series_fences(
    raw_readings: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Compute quartiles, fences and outlier counts per station and pollutant, including invalid stations."""
    valid_readings = split_skewed_keys(raw_readings, "location_id").map(
        lambda df: plausible_readings(df, preset)
    )
    aggregates = aliased_columns(
        readings="count(*)",
        **{name: f"max({name})" for name in ("q1", "q3", "low_fence", "high_fence")},
        below=f"count_if({BELOW_FENCES})",
        above=f"count_if({ABOVE_FENCES})",
    )
    return (
        with_series_fences(valid_readings, preset)
        .map(lambda df: df.groupBy(*SERIES_KEYS).agg(*aggregates))
        .union()
    )


def summarize_outlier_impact(archive: Archive) -> DataFrame:
    """Compare counts, exceedances, means and maxima before and after outlier removal, per country, year and pollutant."""
    exceedance = exceedance_flag("value", archive.preset.pollutants)
    flagged = with_columns(
        archive.fenced.union(),
        kept=INSIDE_FENCES,
        above=f"{exceedance} = 1",
        year="year(date)",
    )
    aggregates = aliased_columns(
        readings_before="count(*)",
        readings_after="count_if(kept)",
        above_before="count_if(above)",
        above_after="count_if(above AND kept)",
        mean_before="avg(value)",
        mean_after=mean_where("value", "kept"),
        max_before="max(value)",
        max_after=value_where("value", "kept"),
    )
    return (
        flagged.filter("country_code IS NOT NULL")
        .groupBy("country_code", "year", "parameter")
        .agg(*aggregates)
    )


def summarize_unit_mix(readings: DataFrame) -> DataFrame:
    """Summarize cleaned readings per pollutant and unit, counting stations that also report in another unit."""
    per_station = readings.groupBy(
        *SERIES_KEYS, *aliased_columns(unit="coalesce(unit, '')")
    ).agg(
        *aliased_columns(
            rows="count(*)",
            total="sum(value)",
            peak="max(value)",
            above="sum(above_who)",
        )
    )
    with_unit_counts = with_columns(
        per_station, units="count(*) OVER (PARTITION BY location_id, parameter)"
    )
    return with_unit_counts.groupBy("parameter", "unit").agg(
        *aliased_columns(
            readings="sum(rows)",
            stations="count(*)",
            mixed_stations="count_if(units > 1)",
            mean_value="sum(total) / sum(rows)",
            max_value="max(peak)",
            pct_above_who=percent("sum(above)", "sum(rows)"),
        )
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Count the days in each series that are overweighted by duplicate readings or additional sensors."""
    value_counts = readings.groupBy(*SERIES_DAY_KEYS, "value").count()
    daily_stats = value_counts.groupBy(*SERIES_DAY_KEYS).agg(
        *aliased_columns(
            rows="sum(count)",
            distinct_values="count(*)",
            spread="max(value) - min(value)",
        )
    )
    return daily_stats.groupBy(*SERIES_KEYS).agg(
        *aliased_columns(
            readings="sum(rows)",
            days="count(*)",
            multi_row_days="count_if(rows > 1)",
            conflicting_days="count_if(distinct_values > 1)",
            exact_repeats="sum(rows - distinct_values)",
            widest_spread="max(spread)",
        )
    )


def crowded_repeats(readings: DataFrame, size: int) -> DataFrame:
    """Run :func:`repeated_readings` on about ``size`` readings from skewed series too large for one task.

    Duplicates are rare, so a map-side aggregation would hold a whole input split in memory.
    """
    return repeated_readings(spread_by(readings, [*SERIES_DAY_KEYS, "value"], size))


def find_metadata_conflicts(archive: Archive) -> DataFrame:
    """Check the denormalized station columns in the raw readings against the station table."""
    details_struct = f"struct({', '.join(STATION_DETAIL_COLUMNS)})"
    readings_with_id = replace_nan_with_null(
        archive.raw_readings.filter("location_id IS NOT NULL")
    )
    variants = readings_with_id.groupBy(*STATION_COLUMNS).agg(
        *aliased_columns(rows="count(*)")
    )
    # Union instead of joining by station, so a station with very many variants does not skew one partition.
    combined = union_all(
        [
            variants.selectExpr("location_id", f"{details_struct} AS details", "rows"),
            archive.stations.selectExpr(
                "location_id", f"{details_struct} AS details", "true AS is_clean"
            ),
            archive.raw_stations.selectExpr("location_id", "true AS is_listed"),
        ]
    )
    per_variant = combined.groupBy("location_id", "details").agg(
        *aliased_columns(
            rows="sum(rows)",
            is_clean="count(is_clean) > 0",
            is_listed="count(is_listed) > 0",
        )
    )
    per_station = per_variant.groupBy("location_id").agg(
        *aliased_columns(
            registration=case_when(
                {"valid": "bool_or(is_clean)", "rejected": "bool_or(is_listed)"},
                "unknown",
            ),
            readings="sum(rows)",
            variants="count(rows)",
            differing_readings="IF(bool_or(is_clean), sum(IF(is_clean, 0, rows)), NULL)",
        )
    )
    return per_station.filter("variants > 0")
