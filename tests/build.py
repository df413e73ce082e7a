"""Builders for small input tables. All stations, readings and API responses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.config import FULL, CleaningPreset
from airshed.plans.archive import Archive
from airshed.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_STATION = {
    "location_id": 1,
    "station_name": "Quay",
    "city": "Northport",
    "country_code": "XA",
    "country_name": "Avaria",
    "latitude": 50.0,
    "longitude": 10.0,
}
_DEFAULT_FETCHED_AT = datetime(2026, 1, 1, 12, tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = TABLE_SCHEMAS[table_name]
    if table_name == "stations":
        schema, rows = {"ingest_seq": "bigint", **schema}, [
            {"ingest_seq": n, **row} for n, row in enumerate(rows)
        ]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_folder(path: Path, **tables: Iterable[Mapping]) -> str:
    """Write a data folder with the given rows. Unspecified tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def make_station(**overrides) -> dict:
    return {**_DEFAULT_STATION, **overrides}


def reading(value: float | None = 10.0, **overrides) -> dict:
    return {
        **_DEFAULT_STATION,
        "date": "2023-06-15",
        "parameter": "pm25",
        "value": value,
        "unit": "µg/m³",
        **overrides,
    }


def series(
    values: Iterable[float | None], start: date = date(2023, 1, 1), **overrides
) -> list[dict]:
    """Build readings for consecutive days. A ``None`` value skips that day."""
    daily_values = (
        (start + timedelta(days=offset), value)
        for offset, value in enumerate(values)
        if value is not None
    )
    return [
        reading(float(value), date=day.isoformat(), **overrides)
        for day, value in daily_values
    ]


def make_archive(
    spark: SparkSession,
    readings: list[dict],
    stations=None,
    preset: CleaningPreset = FULL,
) -> Archive:
    """Build an archive, by default with a valid station for every location id in ``readings``."""
    if stations is None:
        stations = [
            make_station(location_id=location_id)
            for location_id in {row["location_id"] for row in readings} - {None}
        ]
    return Archive(
        frame(spark, "stations", stations),
        frame(spark, "measurements_daily", readings),
        preset,
    )


def delivery(
    delivery_id: int, day: int, value: float | None, minute: int = 0, **overrides
) -> dict:
    """Build a delivery for the given day of October 2025."""
    return {
        "delivery_id": delivery_id,
        "received_at": _DEFAULT_FETCHED_AT + timedelta(minutes=minute),
        "sensor_id": 7,
        "location_id": 1,
        "parameter": "pm25",
        "period_start": datetime(2025, 10, day, 23, tzinfo=UTC),
        "value": value,
        "unit": "µg/m³",
        **overrides,
    }


def _make_attempt(fetch_id: int, results: list, found) -> dict:
    body = json.dumps(
        {"meta": {} if found is None else {"found": found}, "results": results}
    )
    return {
        "fetch_id": fetch_id,
        "page": 1,
        "page_limit": 3,
        "fetched_at": _DEFAULT_FETCHED_AT,
        "http_status": 200,
        "body": body,
    }


def make_day_page(
    fetch_id: int,
    values: Iterable,
    sensor: int = 11,
    found=None,
    utc="2023-03-01T23:00:00Z",
    **overrides,
):
    results = [
        {"value": value, "period": {"datetimeFrom": {"utc": utc}}} for value in values
    ]
    return {
        **_make_attempt(fetch_id, results, found),
        "endpoint": f"sensors/{sensor}/days",
        **overrides,
    }


def location(
    location_id: int, sensors: Mapping[int, int], latitude=50.0, longitude=10.0
) -> dict:
    """Build a location listing entry. ``sensors`` maps sensor ids to pollutant ids."""
    pollutants = {1: "pm10", 2: "pm25", 3: "o3", 5: "no2", 7: "no2"}
    return {
        "id": location_id,
        "name": f"Site {location_id}",
        "locality": "Northport",
        "coordinates": {"latitude": latitude, "longitude": longitude},
        "sensors": [
            {
                "id": sensor_id,
                "parameter": {"id": pollutant_id, "name": pollutants.get(pollutant_id)},
            }
            for sensor_id, pollutant_id in sensors.items()
        ],
    }


def make_location_page(fetch_id: int, entries: list, found=None, **overrides) -> dict:
    return {
        **_make_attempt(fetch_id, entries, found),
        "countries_id": 5,
        "monitor": True,
        **overrides,
    }


def write_download(
    path: Path, location_pages: list[dict], day_pages: list[dict]
) -> str:
    """Write an API download for a single country that is included in both presets."""
    return write_folder(
        path,
        country_config=[
            {
                "country_code": "XA",
                "country_name": "Avaria",
                "in_europe": True,
                "in_global": True,
            }
        ],
        api_countries=[{"list_pos": 0, "countries_id": 5, "code": "XA"}],
        location_pages=location_pages,
        day_pages=day_pages,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
