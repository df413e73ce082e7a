"""Transformations for live feed deliveries, shared by the stream and its stored batch copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import FULL, CleaningPreset
from airshed.functions.dates import utc_date
from airshed.functions.pollutants import exceedance_flag
from airshed.functions.sql import case_when, aliased_columns
from airshed.operators.frames import with_columns
from airshed.operators.outliers import ABOVE_FENCES, BELOW_FENCES
from airshed.operators.skew import lookup_join
from airshed.plans.readings import validate_readings
from airshed.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from airshed.sources.scratch import Snapshot

DELIVERY_SCHEMA = {
    "delivery_id": "bigint",
    "sensor_id": "bigint",
    "location_id": "bigint",
    "parameter": "string",
    "date": "date",
    "value": "double",
    "unit": "string",
    "above_who": "int",
}
SENSOR_DAY_KEYS = ["sensor_id", "date"]
WEEK_KEYS = [*SERIES_KEYS, "window_start"]

_WEEK_DAYS = 7
WINDOW_STARTS_SQL = f"explode(sequence(date_sub(date, {_WEEK_DAYS - 1}), date))"
WINDOW_DATES_SQL = f"explode(sequence(date_sub(date, {_WEEK_DAYS - 1}), date_add(date, {_WEEK_DAYS - 1})))"


def validate_deliveries(feed: DataFrame, preset: CleaningPreset = FULL) -> DataFrame:
    """Add the UTC ``date``, ``above_who`` and ``reason`` (the first failed validation rule, or null)."""
    validated = validate_readings(
        with_columns(feed, date=utc_date("period_start")), preset
    )
    return with_columns(
        validated, above_who=exceedance_flag("value", preset.pollutants)
    )


def filter_valid_deliveries(
    feed: DataFrame, preset: CleaningPreset = FULL
) -> DataFrame:
    """Return deliveries that pass row-level validation. Does not deduplicate replays or validate stations."""
    return (
        validate_deliveries(feed, preset)
        .filter("reason IS NULL")
        .selectExpr(*DELIVERY_SCHEMA, "received_at")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``. Replays can arrive at any time, so streaming state retains every id."""
    return deliveries.dropDuplicates(["delivery_id"])


def get_current_readings(deliveries: DataFrame) -> DataFrame:
    """Return the last received delivery per sensor and day, with the delivery count in ``versions``."""
    latest_sql = "max(struct(received_at, delivery_id, location_id, parameter, value, unit, above_who))"
    sensor_days = deliveries.groupBy(*SENSOR_DAY_KEYS).agg(
        *aliased_columns(winner=latest_sql, versions="count(*)")
    )
    return sensor_days.select(*SENSOR_DAY_KEYS, "winner.*", "versions")


def get_latest_readings(deliveries: DataFrame) -> DataFrame:
    """Return the last received delivery for the latest date of each station and pollutant."""
    latest_sql = "max(struct(date, received_at, delivery_id, value, above_who))"
    return (
        deliveries.groupBy(*SERIES_KEYS)
        .agg(*aliased_columns(newest=latest_sql))
        .select(*SERIES_KEYS, "newest.*")
        .drop("received_at")
    )


def audit_deliveries(feed: DataFrame, late_after_hours: float = 48) -> DataFrame:
    """Summarize each sensor's replays, revisions, delays (from the end of the measured day) and last received date."""
    delivery_counts = feed.groupBy(
        "delivery_id", "sensor_id", "received_at", "period_start"
    ).count()
    delay_hours = (
        "((unix_micros(received_at) - unix_micros(period_start)) / 3.6e9 - 24)"
    )
    aggregates = aliased_columns(
        deliveries="count(*)",
        replays="sum(count - 1)",
        revisions=f"count(period_start) - count(DISTINCT {utc_date('period_start')})",
        late=f"count_if({delay_hours} > {late_after_hours})",
        mean_delay_hours=f"avg({delay_hours})",
        max_delay_hours=f"max({delay_hours})",
        last_heard=utc_date("max(received_at)"),
    )
    return delivery_counts.groupBy("sensor_id").agg(*aggregates)


def flag_outliers(deliveries: DataFrame, fences: Snapshot) -> DataFrame:
    """Label each delivery ``ok``, ``low``, ``high`` or ``no_history`` using its series' outlier fences."""
    label_conditions = {
        "no_history": "high_fence IS NULL",
        "low": BELOW_FENCES,
        "high": ABOVE_FENCES,
    }
    return lookup_join(deliveries, fences, SERIES_KEYS, "left").selectExpr(
        "delivery_id",
        *SERIES_DAY_KEYS,
        "value",
        "high_fence",
        f"{case_when(label_conditions, 'ok')} AS verdict",
    )


def compute_weekly_means(readings: DataFrame) -> DataFrame:
    """Aggregate over seven-day windows sliding by one day. Readings are pre-aggregated per day before the explode."""
    daily_totals = readings.groupBy(*SERIES_DAY_KEYS).agg(
        *aliased_columns(
            rows="count(*)",
            total="sum(value)",
            peak="max(value)",
            above="sum(above_who)",
        )
    )
    aggregates = aliased_columns(
        window_end=f"date_add(window_start, {_WEEK_DAYS - 1})",
        readings="sum(rows)",
        mean_value="sum(total) / sum(rows)",
        max_value="max(peak)",
        readings_above="sum(above)",
    )
    return (
        with_columns(daily_totals, window_start=WINDOW_STARTS_SQL)
        .groupBy(*WEEK_KEYS)
        .agg(*aggregates)
    )
