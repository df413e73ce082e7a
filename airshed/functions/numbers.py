"""Numeric expressions and aggregates."""

from __future__ import annotations

from airshed.functions.sql import literal

# Relative tolerance for floating-point error, far below the seven-decimal precision of the readings.
FLOAT_TOLERANCE = 1e-13


def nan_to_null(value: str) -> str:
    """Replace NaN with null, because Spark orders NaN above every other number."""
    return f"nanvl({value}, double(NULL))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def interpolate(lower: str, upper: str, position: str) -> str:
    """Linearly interpolate between two adjacent sorted values at a fractional ``position``."""
    fraction = f"({position} % 1)"
    return f"IF({fraction} = 0 OR {lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"


def quantile_from_sorted(sorted_values: str, probability: float) -> str:
    """Return the exact, linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = f"({literal(float(probability))} * (size({sorted_values}) - 1))"
    lower, upper = (
        f"get({sorted_values}, int({round_func}({position})))"
        for round_func in ("floor", "ceil")
    )
    return interpolate(lower, upper, position)


def is_constant(value: str) -> str:
    """Aggregate: true if all values are equal. Floating-point error makes variance unreliable for this check."""
    return f"(min({value}) = max({value}))"


def stable_mean(value: str) -> str:
    """Aggregate: the mean, with no rounding error when all values are equal."""
    return f"IF({is_constant(value)}, min({value}), avg({value}))"


def sample_stddev(value: str) -> str:
    """Aggregate: the sample standard deviation, null for a single value and exactly 0 for equal values."""
    return f"IF(count({value}) > 1 AND {is_constant(value)}, 0, stddev_samp({value}))"


def mean_where(value: str, condition: str) -> str:
    """Aggregate: the mean over the rows matching ``condition``."""
    return f"avg(IF({condition}, {value}, NULL))"


def value_where(value: str, condition: str) -> str:
    """Aggregate: the value of the single row matching ``condition``, as in a pivot."""
    return f"max(IF({condition}, {value}, NULL))"


def correlation(x: str, y: str) -> str:
    """Aggregate: the Pearson correlation, null if either input is constant."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_constant(x)} OR {is_constant(y)}, NULL, greatest(-1, least(1, {coefficient})))"
