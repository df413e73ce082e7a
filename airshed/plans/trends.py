"""Long-term trends in daily station means. Each fit is computed in closed form from aggregates."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from airshed.config import STUDY_PERIOD
from airshed.functions.dates import years_since
from airshed.functions.numbers import correlation, is_constant, quantile_from_sorted
from airshed.functions.sql import aliased_columns
from airshed.operators.frames import with_columns
from airshed.plans.series import MIN_DAYS, SERIES_PARTITION, compute_monthly_means
from airshed.schemas import SERIES_KEYS

_ELAPSED_YEARS = years_since("date", STUDY_PERIOD.first)
_SLOPE_EPSILON = 1e-9


def _count_calendar_months(month_expr: str) -> str:
    """Return a SQL aggregate that counts distinct calendar months, using a bitmask to avoid a costly COUNT(DISTINCT)."""
    return f"bit_count(bit_or(shiftleft(1, {month_expr})))"


def linear_trends(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Fit a least-squares linear trend to each series that has at least ``min_days`` days."""
    fits_df = days.groupBy(*SERIES_KEYS).agg(
        *aliased_columns(
            days="count(*)",
            first_date="min(date)",
            last_date="max(date)",
            mean_value="avg(daily_mean)",
            slope_per_year=f"IF({is_constant('daily_mean')}, 0, regr_slope(daily_mean, {_ELAPSED_YEARS}))",
            r_squared=f"pow({correlation('daily_mean', _ELAPSED_YEARS)}, 2)",
        )
    )
    return fits_df.filter(f"days >= {min_days}")


def robust_trends(days: DataFrame) -> DataFrame:
    """Compute the seasonal Sen slope: the median yearly change between means of the same calendar month.

    Only the same calendar month is paired across years, giving at most six slopes per month over four years.
    """
    prior_years_window = f"OVER ({SERIES_PARTITION}, month ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    monthly_df = with_columns(
        compute_monthly_means(days),
        history=f"collect_list(struct(year, month_mean)) {prior_years_window}",
    )
    slope = "(month_mean - earlier.month_mean) / (year - earlier.year)"
    median_slope = quantile_from_sorted(f"sort_array(collect_list({slope}))", 0.5)
    trends = with_columns(monthly_df, earlier="explode(history)").groupBy(*SERIES_KEYS)
    trends = trends.agg(
        *aliased_columns(
            pairs="count(*)",
            calendar_months=_count_calendar_months("month"),
            slope_per_year=median_slope,
        )
    )
    return with_columns(
        trends,
        slope_per_year=f"IF(abs(slope_per_year) <= {_SLOPE_EPSILON}, 0, slope_per_year)",
    )


def seasonal_fits(days: DataFrame) -> DataFrame:
    """Fit a linear trend plus an annual harmonic to each non-constant series that covers all twelve months.

    The normal equations over time ``t``, cosine ``c`` and sine ``s`` are solved by Cramer's rule
    from the covariances, each named after its two terms (e.g. ``tc``); ``y`` is the daily mean.
    """
    terms_df = with_columns(
        days,
        t=_ELAPSED_YEARS,
        c=f"cos(2 * pi() * {_ELAPSED_YEARS})",
        s=f"sin(2 * pi() * {_ELAPSED_YEARS})",
        y="daily_mean",
    )
    covariances = {
        a + b: f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement("tcsy", 2)
    }
    means = {f"mean_{term}": f"avg({term})" for term in "csy"}
    is_eligible = (
        f"{_count_calendar_months('month(date)')} = 12 AND NOT {is_constant('y')}"
    )
    moments_df = terms_df.groupBy(*SERIES_KEYS).agg(
        *aliased_columns(days="count(*)", eligible=is_eligible, **means, **covariances)
    )

    time = ("tt", "tc", "ts")
    cosine = ("tc", "cc", "cs")
    sine = ("ts", "cs", "ss")
    target = ("ty", "cy", "sy")
    system_det = _determinant(time, cosine, sine)
    fits_df = with_columns(
        moments_df.filter("eligible"),
        trend=f"try_divide({_determinant(target, cosine, sine)}, {system_det})",
        u=f"try_divide({_determinant(time, target, sine)}, {system_det})",
        v=f"try_divide({_determinant(time, cosine, target)}, {system_det})",
    )
    output_columns = aliased_columns(
        mid_level="mean_y - u * mean_c - v * mean_s",
        trend_per_year="trend",
        amplitude="hypot(u, v)",
        rmse="sqrt(greatest(0, yy - trend * ty - u * cy - v * sy))",
    )
    return fits_df.select(*SERIES_KEYS, "days", *output_columns)


def _determinant(*columns: tuple[str, str, str]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = columns
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
