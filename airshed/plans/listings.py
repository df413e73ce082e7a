"""Extract stations, sensors and their readings from the API's location listings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import DAYS_PER_PAGE, DEFAULT_UNIT, IngestPreset
from airshed.functions.dates import in_period
from airshed.functions.sql import case_when, literal, format_literals, aliased_columns
from airshed.functions.text import days_endpoint
from airshed.operators.frames import with_columns, top_per_group
from airshed.operators.skew import lookup_join
from airshed.plans.pages import (
    DAYS,
    LOCATIONS,
    get_latest_valid_pages,
    explode_page_readings,
    parse_pages,
)
from airshed.schemas import READING_COLUMNS, STATION_COLUMNS
from airshed.sources.scratch import Snapshot, create_snapshot

LISTING_ORDER = ["country_code", "page", "page_pos"]

_PARAMETER_IDS = "sensors.parameter.id"


def resolve_countries(
    country_config: DataFrame, api_countries: DataFrame, preset: IngestPreset
) -> Snapshot:
    """Look up the API's ``countries_id`` for each of the preset's countries.

    Uses the first API entry for each code. The id is null if there is no entry or its id is 0.
    """
    country_ids = api_countries.groupBy(*aliased_columns(country_code="code")).agg(
        *aliased_columns(countries_id="nullif(min_by(countries_id, list_pos), 0)")
    )
    selected_countries = country_config.filter(preset.country_flag).select(
        "country_code", "country_name"
    )
    return create_snapshot(selected_countries.join(country_ids, "country_code", "left"))


def _explode_entries(current_pages: DataFrame) -> DataFrame:
    entries = current_pages.selectExpr(
        "countries_id", "monitor", "page", "posexplode(results) AS (page_pos, entry)"
    )
    return with_columns(
        entries,
        location_id="entry.id",
        station_name="entry.name",
        city="entry.locality",
        latitude="entry.coordinates.latitude",
        longitude="entry.coordinates.longitude",
        sensors="entry.sensors",
    ).drop("entry")


def _exclusion_rules(preset: IngestPreset) -> dict[str, str]:
    configured_ids = (
        f"CAST(array({format_literals(preset.parameter_ids)}) AS ARRAY<BIGINT>)"
    )
    return {
        "not_official": "NOT monitor",
        "no_position": (
            "latitude IS NULL"
            if preset.keep_equator
            else "latitude IS NULL OR latitude = 0"
        ),
        "no_wanted_sensor": f"arrays_overlap({_PARAMETER_IDS}, {configured_ids}) IS NOT TRUE",
    }


def select_stations(
    current_pages: DataFrame, countries: Snapshot, preset: IngestPreset
) -> DataFrame:
    """Select official monitors with a position and a configured pollutant from the current location pages.

    Returns one row per listing, with the station columns, ``page``, ``page_pos`` and ``sensors``.
    """
    eligible = _explode_entries(current_pages).filter(
        f"{case_when(_exclusion_rules(preset))} IS NULL"
    )
    return lookup_join(eligible, countries, ["countries_id"]).selectExpr(
        *STATION_COLUMNS, "page", "page_pos", "sensors"
    )


def select_stations_from_pages(
    location_pages: DataFrame, countries: Snapshot, preset: IngestPreset
) -> DataFrame:
    """Run :func:`select_stations` on raw fetch attempts, parsing only monitor pages for ``countries``."""
    relevant_pages = lookup_join(
        location_pages.filter("monitor"), countries, ["countries_id"], "left_semi"
    )
    return select_stations(
        get_latest_valid_pages(parse_pages(relevant_pages, LOCATIONS), LOCATIONS),
        countries,
        preset,
    )


def limit_per_country(listings: DataFrame, limit: int) -> DataFrame:
    """Return each country's first ``limit`` listings in API order, with their rank in ``place``."""
    return top_per_group(listings, ["country_code"], "page, page_pos", limit)


def build_selection_funnel(
    current_pages: DataFrame, countries: Snapshot, preset: IngestPreset
) -> DataFrame:
    """Count the locations listed, excluded for each reason, and selected per country."""
    rules = _exclusion_rules(preset)
    counts = {"listed": "count(*)"} | {
        name: f"count_if(outcome = '{name}')" for name in [*rules, "selected"]
    }
    classified = with_columns(
        _explode_entries(current_pages), outcome=case_when(rules, "selected")
    )
    per_country = countries.frame.join(
        classified.groupBy("countries_id").agg(*aliased_columns(**counts)),
        "countries_id",
        "left",
    )
    return per_country.fillna(0, list(counts)).select(
        "country_code", "countries_id", *counts
    )


def count_pollutant_sets(listings: DataFrame, preset: IngestPreset) -> DataFrame:
    """Count listings and distinct stations per country and combination of pollutant ids."""
    pollutant_sets = with_columns(
        listings, ids=f"array_sort(array_distinct(array_compact({_PARAMETER_IDS})))"
    )
    keys = aliased_columns(
        parameter_ids="array_join(ids, ',')",
        wanted_pollutants=f"size(filter(ids, id -> id IN ({format_literals(preset.parameter_ids)})))",
    )
    return pollutant_sets.groupBy("country_code", *keys).agg(
        *aliased_columns(entries="count(*)", stations="count(DISTINCT location_id)")
    )


def select_sensors(listings: DataFrame, preset: IngestPreset) -> DataFrame:
    """Return one row per listing and sensor of a configured pollutant, with the station columns."""
    sensors = listings.selectExpr(*STATION_COLUMNS, "explode(sensors) AS sensor")
    sensors = sensors.filter(
        f"sensor.id IS NOT NULL AND sensor.parameter.id IN ({format_literals(preset.parameter_ids)})"
    )
    return with_columns(
        sensors,
        sensor_id="sensor.id",
        parameter_id="sensor.parameter.id",
        parameter="sensor.parameter.name",
        unit=f"coalesce(sensor.parameter.units, {literal(DEFAULT_UNIT)})",
    ).drop("sensor")


def build_request_manifest(listings: DataFrame, preset: IngestPreset) -> DataFrame:
    """Build one daily-readings API request for each selected sensor."""
    sensors = select_sensors(listings, preset).groupBy("sensor_id")
    sensors = sensors.agg(
        *aliased_columns(
            location_id="min(location_id)",
            parameter_id="min(parameter_id)",
            listings="count(*)",
        )
    )
    request_columns = aliased_columns(
        endpoint=days_endpoint("sensor_id"),
        date_from=literal(f"{preset.period.first}T00:00:00Z"),
        date_to=literal(f"{preset.period.last}T23:59:59Z"),
        page_limit=literal(DAYS_PER_PAGE),
    )
    return sensors.select(
        "sensor_id", *request_columns, "location_id", "parameter_id", "listings"
    )


def build_station_readings(
    listings: DataFrame, parsed_day_pages: DataFrame, preset: IngestPreset
) -> DataFrame:
    """Build the raw readings table from each selected sensor's daily means and station columns.

    Pages for other sensors are filtered out before the shuffle. Sensors are joined to pages before
    the explode, so the wide reading rows are produced only after the join.
    """
    sensors = create_snapshot(
        with_columns(
            select_sensors(listings, preset), endpoint=days_endpoint("sensor_id")
        )
    )
    relevant_pages = lookup_join(parsed_day_pages, sensors, ["endpoint"], "left_semi")
    pages = lookup_join(
        get_latest_valid_pages(relevant_pages, DAYS).select("endpoint", "results"),
        sensors,
        ["endpoint"],
    )
    readings = explode_page_readings(pages).selectExpr(*READING_COLUMNS)
    return (
        readings.filter(in_period("date", preset.period))
        if preset.cut_to_period
        else readings
    )
