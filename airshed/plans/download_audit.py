"""Download completeness checks. Without reconciling counts, a failed request looks like the end of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.functions.sql import case_when, aliased_columns
from airshed.operators.skew import lookup_join
from airshed.plans.pages import (
    DAYS,
    LOCATIONS,
    UNKNOWN_DAY_TOTAL,
    PagedResource,
    parse_pages,
    with_result_count,
)
from airshed.sources.scratch import checkpoint, create_snapshot


def _summarize_pages(
    parsed: DataFrame, resource: PagedResource, **exprs: str
) -> DataFrame:
    """Return one row per stored page with its ``attempts`` and ``exprs`` from its latest successful fetch, or null if none."""
    successful_fetch_id = "IF(fault IS NULL, fetch_id, NULL)"
    latest_values = {
        name: f"max_by({sql}, {successful_fetch_id})" for name, sql in exprs.items()
    }
    return parsed.groupBy(*resource.page_key).agg(
        *aliased_columns(attempts="count(*)", **latest_values)
    )


def audit_location_completeness(location_pages: DataFrame) -> DataFrame:
    """Report attempts, valid and missing pages, records, distinct locations and the expected total per listing request."""
    request_keys = list(LOCATIONS.request)
    parsed = parse_pages(location_pages, LOCATIONS.reading_only("id: bigint"))
    pages = checkpoint(
        _summarize_pages(parsed, LOCATIONS, ids="results.id", total=LOCATIONS.total)
    )
    request_stats = pages.groupBy(*request_keys).agg(
        *aliased_columns(
            attempts="sum(attempts)",
            pages="count(ids)",
            missing_pages="greatest(max(page), 0) - count_if(ids IS NOT NULL AND page >= 1)",
            received="coalesce(sum(array_size(ids)), 0)",
            expected="max_by(total, IF(ids IS NULL, NULL, page))",
        )
    )
    location_ids = pages.selectExpr(*request_keys, "explode_outer(ids) AS id")
    location_counts = location_ids.groupBy(*request_keys).agg(
        *aliased_columns(locations="count(DISTINCT id)")
    )
    return request_stats.join(location_counts, request_keys).select(
        *request_keys,
        "attempts",
        "pages",
        "missing_pages",
        "received",
        "locations",
        "expected",
    )


def audit_day_completeness(day_pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report received and expected record counts and a ``status`` for each endpoint in the manifest or stored pages."""
    parsed = with_result_count(parse_pages(day_pages, DAYS.reading_only()))
    endpoint_stats = (
        _summarize_pages(parsed, DAYS, entries="result_count", total=DAYS.total)
        .groupBy("endpoint")
        .agg(
            *aliased_columns(
                pages="count(entries)",
                received="sum(entries)",
                last_page="max(IF(entries IS NULL, NULL, page))",
                expected="min_by(total, IF(entries IS NULL, NULL, page))",
            )
        )
    )
    status_rules = {
        "not_fetched": "pages IS NULL",
        "unreadable": "pages = 0",
        "page_gap": "last_page > pages",
        "unknown_total": f"expected = {UNKNOWN_DAY_TOTAL}",
        "short": "received < expected",
    }
    return endpoint_stats.join(
        manifest.select("endpoint", "sensor_id"), "endpoint", "full"
    ).select(
        "endpoint",
        *aliased_columns(
            wanted="sensor_id IS NOT NULL",
            pages="coalesce(pages, 0)",
            received="coalesce(received, 0)",
            expected="expected",
            status=case_when(status_rules, "complete"),
        ),
    )


def build_resume_plan(day_pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find each incomplete sensor's first page without a successful fetch, and count the readings before it.

    A sensor is complete only once a page has fewer results than the page limit; API-reported totals are not trusted.
    """
    parsed = with_result_count(
        parse_pages(day_pages.filter("page >= 1"), DAYS.reading_only())
    )
    pages = checkpoint(
        _summarize_pages(
            parsed, DAYS, entries="result_count", is_last="result_count < page_limit"
        )
    )

    # The first missing page is page 1 or follows a valid page, so no per-endpoint sort is needed.
    valid_pages = pages.filter("entries IS NOT NULL")
    candidates = pages.selectExpr("endpoint", "1 AS page").union(
        valid_pages.selectExpr("endpoint", "try_add(page, 1)")
    )
    missing_pages = candidates.distinct().join(valid_pages, DAYS.page_key, "left_anti")
    next_pages = create_snapshot(
        missing_pages.groupBy("endpoint").agg(*aliased_columns(next_page="min(page)"))
    )
    progress = (
        lookup_join(pages, next_pages, ["endpoint"])
        .groupBy("endpoint", "next_page")
        .agg(
            *aliased_columns(
                finished="bool_or(is_last AND page < next_page)",
                failed_attempts="sum(IF(page = next_page, attempts, 0))",
                readings_held="sum(IF(page < next_page, entries, 0))",
            )
        )
    )
    incomplete = manifest.join(progress, "endpoint", "left").filter(
        "finished IS NOT TRUE"
    )
    unfetched_defaults = {"next_page": 1, "failed_attempts": 0, "readings_held": 0}
    return incomplete.select("sensor_id", "endpoint", *unfetched_defaults).fillna(
        unfetched_defaults
    )
