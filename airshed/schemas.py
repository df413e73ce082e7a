"""Schemas for the tables and the API's JSON entries."""

from __future__ import annotations

from collections.abc import Mapping

STATION_SCHEMA = {
    "location_id": "bigint",
    "station_name": "string",
    "city": "string",
    "country_code": "string",
    "country_name": "string",
    "latitude": "double",
    "longitude": "double",
}
READING_SCHEMA = {
    "date": "string",
    **STATION_SCHEMA,
    "parameter": "string",
    "value": "double",
    "unit": "string",
}

_ATTEMPT_SCHEMA = {
    "page": "int",
    "page_limit": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

TABLE_SCHEMAS = {
    "country_config": {
        "country_code": "string",
        "country_name": "string",
        "in_europe": "boolean",
        "in_global": "boolean",
    },
    "api_countries": {
        "list_pos": "bigint",
        "countries_id": "bigint",
        "code": "string",
        "name": "string",
    },
    "location_pages": {
        "fetch_id": "bigint",
        "countries_id": "bigint",
        "monitor": "boolean",
        **_ATTEMPT_SCHEMA,
    },
    "day_pages": {"fetch_id": "bigint", "endpoint": "string", **_ATTEMPT_SCHEMA},
    "stations": STATION_SCHEMA,
    "measurements_daily": READING_SCHEMA,
    "reading_feed": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        "sensor_id": "bigint",
        "location_id": "bigint",
        "parameter": "string",
        "period_start": "timestamp",
        "value": "double",
        "unit": "string",
    },
}

# Published monthly statistics. max and pct_above_who are omitted when the guideline flag is absent.
MONTHLY_SCHEMA = {
    "country_code": "string",
    "country_name": "string",
    "year": "int",
    "month": "int",
    "season": "string",
    "parameter": "string",
    "mean": "double",
    "median": "double",
    "p25": "double",
    "p75": "double",
    "max": "double",
    "count": "bigint",
    "pct_above_who": "double",
}

COUNTRY_ENTRY_SCHEMA = "struct<id: bigint, code: string, name: string>"
LOCATION_ENTRY_SCHEMA = """struct<
    id: bigint, name: string, locality: string,
    coordinates: struct<latitude: double, longitude: double>,
    sensors: array<struct<id: bigint, parameter: struct<id: bigint, name: string, units: string>>>
>"""
DAY_ENTRY_SCHEMA = (
    "struct<value: double, period: struct<datetimeFrom: struct<utc: string>>>"
)

STATION_COLUMNS = list(STATION_SCHEMA)
STATION_DETAIL_COLUMNS = STATION_COLUMNS[1:]
READING_COLUMNS = list(READING_SCHEMA)

SERIES_KEYS = ["location_id", "parameter"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "date"]
COUNTRY_MONTH_KEYS = ["country_code", "country_name", "year", "month", "parameter"]


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
