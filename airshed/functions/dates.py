"""Date expressions. None of them depends on the session time zone or raises on invalid input."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from airshed.config import SEASONS, Period
from airshed.functions.sql import between, case_when, literal, format_literals

SECONDS_PER_DAY = 86_400
NANOS_PER_DAY = SECONDS_PER_DAY * 10**9
DAYS_PER_YEAR = 365.25


def parse_iso_date(text: str) -> str:
    """Parse the first ten characters as ``yyyy-MM-dd``, returning null if they are not a valid date."""
    # A cast is many times faster than parsing with a pattern, but alone it would accept "2024-1-5" or year 0.
    # Checking three bytes and a lower bound rejects those at a third of the cost of a regular expression.
    fifth_byte, eighth_byte, tenth_byte = (
        f"substring(binary({text}), {position}, 1)" for position in (5, 8, 10)
    )
    has_iso_format = f"{fifth_byte} = binary('-') AND {eighth_byte} = binary('-') AND {tenth_byte} BETWEEN binary('0') AND binary('9')"
    return f"IF({has_iso_format} AND {text} >= '0001', try_cast(string(substring(binary({text}), 1, 10)) AS DATE), NULL)"


def epoch_ticks_to_date(ticks: str, ticks_per_day: int) -> str:
    """Convert a tick count since the Unix epoch, which may be negative, to a date."""
    return f"date_from_unix_date(int({ticks} div {ticks_per_day}) - int({ticks} % {ticks_per_day} < 0))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return epoch_ticks_to_date(f"unix_seconds({timestamp})", SECONDS_PER_DAY)


def in_period(date_expr: str, period: Period) -> str:
    """Check whether a date falls within ``period``."""
    return between(date_expr, period.first, period.last)


def in_months(month: str, months: Iterable[int]) -> str:
    """Check whether a month number is in ``months``."""
    return f"{month} IN ({format_literals(months)})"


def month_to_season(month: str) -> str:
    """Map a month number to its season label."""
    return case_when(
        {label: in_months(month, months) for label, months in SEASONS.items()}
    )


def years_since(date_expr: str, origin: date) -> str:
    """Return the fractional years since ``origin``, used as the time axis for trend fitting."""
    return f"(datediff({date_expr}, {literal(origin)}) / {literal(DAYS_PER_YEAR)})"
