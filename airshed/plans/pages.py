"""Parse stored API responses and select the latest valid fetch of each page."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from airshed.functions.dates import parse_iso_date
from airshed.functions.sql import case_when, literal, aliased_columns
from airshed.functions.text import parse_reported_total
from airshed.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    top_per_group,
)
from airshed.schemas import DAY_ENTRY_SCHEMA, LOCATION_ENTRY_SCHEMA

VALUE_DECIMALS = 4


@dataclass(frozen=True)
class PagedResource:
    """A paginated API resource.

    Attributes:
        table: The input table that holds the fetch attempts.
        request: Columns that identify the request a page belongs to.
        entry: Schema of an element of ``results``.
        total: SQL expression that parses the reported total from the ``found`` column.
    """

    name: str
    table: str
    request: tuple[str, ...]
    entry: str
    total: str

    @property
    def page_key(self) -> list[str]:
        return [*self.request, "page"]

    def reading_only(self, fields: str = "") -> PagedResource:
        """Return a copy with the entry schema pruned to ``fields``. Counting entries requires no fields."""
        return replace(self, entry=f"struct<{fields}>")


# Sentinel values used when the total reported by the API cannot be parsed.
UNKNOWN_LOCATION_TOTAL = 9999
UNKNOWN_DAY_TOTAL = 9999999

LOCATIONS = PagedResource(
    name="locations",
    table="location_pages",
    request=("countries_id", "monitor"),
    entry=LOCATION_ENTRY_SCHEMA,
    total=parse_reported_total("found", "<>", UNKNOWN_LOCATION_TOTAL),
)
DAYS = PagedResource(
    name="days",
    table="day_pages",
    request=("endpoint",),
    entry=DAY_ENTRY_SCHEMA,
    total=parse_reported_total("found", "<>+", UNKNOWN_DAY_TOTAL),
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_pages(attempts: DataFrame, kind: PagedResource) -> DataFrame:
    """Add ``found``, ``results`` and ``fault`` to each fetch attempt.

    ``fault`` is ``failed`` if the HTTP status is not 200, ``corrupt`` if the body is not a single JSON
    object with a ``results`` array, and null otherwise. Only faulty attempts keep their ``body``.
    """
    page_schema = f"struct<meta: struct<found: string>, results: array<{kind.entry}>, _end: string>"
    # from_json ignores anything after the first value, so append a sentinel to detect trailing content.
    # The sentinel is a hash of the body, so the body itself cannot contain it.
    sentinel = "hex(xxhash64(body))"
    wrapped_body = f"""concat('[', body, ',{{"_end":"', {sentinel}, '"}}]')"""
    parse_sql = f"from_json({wrapped_body}, {literal(f'array<{page_schema}>')}, {_STRICT_JSON_OPTIONS})"
    parsed = with_columns_no_pushdown(
        attempts, _json=f"IF(http_status = 200, {parse_sql}, NULL)"
    )
    is_well_formed = f"size(_json) = 2 AND get(_json, 1)._end = {sentinel} AND get(_json, 0).results IS NOT NULL"
    fault = case_when(
        {
            "failed": "NOT http_status <=> 200",
            "corrupt": f"({is_well_formed}) IS NOT TRUE",
        }
    )
    return with_columns(
        with_columns(parsed, fault=fault),
        found="IF(fault IS NULL, get(_json, 0).meta.found, NULL)",
        results="IF(fault IS NULL, get(_json, 0).results, NULL)",
        body="IF(fault IS NULL, NULL, body)",
    ).drop("_json")


def get_latest_valid_pages(parsed: DataFrame, kind: PagedResource) -> DataFrame:
    """Return the latest valid fetch attempt for each page, ignoring any later failed or corrupt attempts."""
    valid_attempts = parsed.filter("fault IS NULL").drop("fault", "body")
    return top_per_group(valid_attempts, kind.page_key, "fetch_id DESC", 1).drop(
        "place"
    )


def with_result_count(parsed: DataFrame) -> DataFrame:
    """Replace ``results`` with its length so that audits shuffle only the count."""
    return with_columns(parsed, result_count="array_size(results)").drop("results")


def page_states(counted: DataFrame, kind: PagedResource) -> DataFrame:
    """Label every attempt ``failed``, ``corrupt``, ``superseded`` or ``current``."""
    latest = (
        counted.filter("fault IS NULL")
        .groupBy(*kind.page_key)
        .agg(*aliased_columns(fetch_id="max(fetch_id)"))
    )
    labelled = counted.join(
        with_columns(latest, _current="'current'"), [*kind.page_key, "fetch_id"], "left"
    )
    state = "coalesce(fault, _current, 'superseded') AS state"
    return labelled.selectExpr(
        f"{literal(kind.name)} AS kind", "fetch_id", "page", state, "result_count"
    )


def bad_pages(parsed: DataFrame, kind: PagedResource) -> DataFrame:
    """Return failed and corrupt attempts with their request and raw body, for quarantine."""
    columns = ["fetch_id", *kind.page_key, "fetched_at", "http_status", "fault", "body"]
    return parsed.filter("fault IS NOT NULL").selectExpr(
        f"{literal(kind.name)} AS kind", *columns
    )


def explode_page_readings(day_pages: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per non-negative entry, with ``page_pos``, ``date`` and ``value``.

    ``date`` is the UTC date on which the measured local day began.
    """
    passthrough_columns = [name for name in day_pages.columns if name != "results"]
    entries = day_pages.selectExpr(
        *passthrough_columns, "posexplode(results) AS (page_pos, entry)"
    ).filter("entry.value >= 0")
    date_sql = parse_iso_date("entry.period.datetimeFrom.utc")
    return with_columns(
        entries, date=date_sql, value=f"round(entry.value, {VALUE_DECIMALS})"
    ).drop("entry")
