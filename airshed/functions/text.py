"""String expressions for the API's pollutant names, result totals and endpoints."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from airshed.functions.sql import literal, format_literals


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace; ``trim`` leaves tabs and non-breaking spaces."""
    return rf"regexp_replace({text}, r'(?U)^\s+|\s+$', '')"


def normalize_pollutant_name(text: str, known_names: Iterable[str]) -> str:
    """Trim and lowercase a pollutant name. Values already in ``known_names`` skip normalization."""
    # Pollutant names are ASCII, and lower() would load Unicode case tables in every executor.
    normalized = f"translate({strip(text)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF({text} IN ({format_literals(known_names)}), {text}, {normalized})"


def parse_reported_total(text: str, ignored_chars: str, fallback: int) -> str:
    """Parse a total such as ``">1000"`` after removing ``ignored_chars``: 0 if null, ``fallback`` if unparseable."""
    digits = strip(f"translate({text}, {literal(ignored_chars)}, '')")
    return f"IF({text} IS NULL, 0, coalesce(try_cast({digits} AS BIGINT), {fallback}))"


def days_endpoint(sensor_id: str) -> str:
    """Build the API endpoint path for a sensor's daily means."""
    return f"concat('sensors/', string({sensor_id}), '/days')"
