"""Cleaning of the raw station list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.config import EUROPE_BOX, BoundingBox
from airshed.functions.sql import between, case_when
from airshed.operators.frames import top_per_group, replace_nan_with_null
from airshed.schemas import STATION_COLUMNS

_HAS_COORDINATES = "(latitude IS NOT NULL AND longitude IS NOT NULL)"


def _in_bounding_box(bbox: BoundingBox) -> str:
    return f"({between('latitude', bbox.south, bbox.north)} AND {between('longitude', bbox.west, bbox.east)})"


def _deduplicate_stations(stations_df: DataFrame, order: str) -> DataFrame:
    return top_per_group(
        replace_nan_with_null(stations_df).filter(_HAS_COORDINATES),
        ["location_id"],
        order,
        1,
    )


def clean_stations(
    stations_df: DataFrame, bbox: BoundingBox = EUROPE_BOX, order: str = "ingest_seq"
) -> DataFrame:
    """Deduplicate stations, keeping the first record by ``order`` that has coordinates, then filter to ``bbox``.

    A station is dropped if that record is outside the bounding box, even if a later duplicate is inside.
    """
    with_id_df = stations_df.filter("location_id IS NOT NULL")
    return (
        _deduplicate_stations(with_id_df, order)
        .filter(_in_bounding_box(bbox))
        .selectExpr(*STATION_COLUMNS)
    )


def get_rejected_stations(
    stations_df: DataFrame, bbox: BoundingBox = EUROPE_BOX
) -> DataFrame:
    """Return every row that :func:`clean_stations` drops, with the first ``reason`` that applies."""
    first_records_df = _deduplicate_stations(stations_df, "ingest_seq").selectExpr(
        "ingest_seq", "true AS is_first"
    )
    rejection_rules = {
        "no_coordinates": f"NOT {_HAS_COORDINATES}",
        "no_station_id": "location_id IS NULL",
        "repeat": "is_first IS NULL",
        "outside_box": f"NOT {_in_bounding_box(bbox)}",
    }
    flagged_df = replace_nan_with_null(stations_df).join(
        first_records_df, "ingest_seq", "left"
    )
    flagged_df = flagged_df.selectExpr(
        "ingest_seq", *STATION_COLUMNS, f"{case_when(rejection_rules)} AS reason"
    )
    return flagged_df.filter("reason IS NOT NULL")
