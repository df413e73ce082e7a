"""Guideline and range checks on the ``parameter`` and ``value`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from airshed.config import Pollutant
from airshed.functions.sql import lookup


def guideline(pollutants: Sequence[Pollutant]) -> str:
    """Return the daily guideline for the row's pollutant, or null if it has none."""
    return f"double({lookup('parameter', {p.name: p.guideline for p in pollutants})})"


def exceedance_flag(value: str, pollutants: Sequence[Pollutant]) -> str:
    """Return 1 if ``value`` is strictly above the guideline, and 0 otherwise or if there is no guideline."""
    return f"IF({value} > {guideline(pollutants)}, 1, 0)"


def outside_physical_range(pollutants: Sequence[Pollutant]) -> str:
    """Check whether the value is outside the pollutant's valid range. A missing bound is not enforced."""
    lower_bound = lookup("parameter", {p.name: p.floor for p in pollutants})
    upper_bound = lookup("parameter", {p.name: p.ceiling for p in pollutants})
    return f"(value < {lower_bound} OR value > {upper_bound})"
