"""Per-group outlier detection with Tukey (IQR) fences: exact, approximate and iterative."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from airshed.functions.numbers import FLOAT_TOLERANCE, mean_where, value_where
from airshed.functions.sql import literal, aliased_columns
from airshed.operators.frames import with_columns, union_all
from airshed.operators.quantiles import select_quantiles
from airshed.operators.skew import SkewSplit, fits_broadcast, lookup_join
from airshed.sources.scratch import (
    Snapshot,
    measure_table,
    create_snapshot,
    stage_to_parquet,
)

# Fences are inclusive; the tolerance keeps floating-point rounding from excluding a value on a fence.
_FENCE_TOLERANCE = f"{FLOAT_TOLERANCE} * greatest(abs(low_fence), abs(high_fence))"
BELOW_FENCES = f"(value < low_fence - {_FENCE_TOLERANCE})"
ABOVE_FENCES = f"(value > high_fence + {_FENCE_TOLERANCE})"
INSIDE_FENCES = f"(NOT {BELOW_FENCES} AND NOT {ABOVE_FENCES})"

_FENCE_POOLS = 1 << 17
_QUARTILES = {"q1": 0.25, "q3": 0.75}
_TRIM_RESULT_SCHEMA = {
    "passes": "int",
    "readings_start": "bigint",
    "readings_after_one": "bigint",
    "readings_final": "bigint",
    "mean_final": "double",
    "max_final": "double",
}


def _fences_from_quartiles(df: DataFrame, multiplier: float) -> DataFrame:
    margin = f"{literal(float(multiplier))} * (q3 - q1)"
    return with_columns(df, low_fence=f"q1 - {margin}", high_fence=f"q3 + {margin}")


def with_fences(
    split: SkewSplit,
    keys: Sequence[str],
    multiplier: float,
    accuracy: int | None = None,
) -> SkewSplit:
    """Add the ``q1``, ``q3``, ``low_fence`` and ``high_fence`` of each row's group.

    The input needs a ``value`` column, and ``keys`` must include the key it was split by.
    Regular groups need a single shuffle; the rows of skewed groups are not shuffled. Quartiles are exact
    by default. With ``accuracy``, they are approximated in one pass to within ``1 / accuracy`` of the true rank.
    """
    quartiles_expr = "percentile(value, array(0.25, 0.75))"
    if accuracy:
        quartiles_expr = f"percentile_approx(value, array(0.25, 0.75), {accuracy})"

    def unpack_quartiles(df: DataFrame) -> DataFrame:
        return with_columns(df, q1="_both[0]", q3="_both[1]").drop("_both")

    def add_quartiles_by_window(df: DataFrame) -> DataFrame:
        return unpack_quartiles(
            with_columns(
                df, _both=f"{quartiles_expr} OVER (PARTITION BY {', '.join(keys)})"
            )
        )

    def add_quartiles_by_join(df: DataFrame) -> DataFrame:
        if accuracy:
            quartiles_df = unpack_quartiles(
                df.groupBy(*keys).agg(*aliased_columns(_both=quartiles_expr))
            )
        else:
            quartiles_df = select_quantiles(df, keys, "value", _QUARTILES)
        return lookup_join(df, create_snapshot(quartiles_df), keys)

    return (
        split.gathered()
        .map(add_quartiles_by_window, add_quartiles_by_join)
        .map(lambda df: _fences_from_quartiles(df, multiplier))
    )


def filter_inside_fences(
    df: DataFrame, fences: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``value`` lies within their group's stored fences. Every group must have fences.

    If the fences are too large to broadcast, they are bucketed by a hash of the first key. A value within
    its bucket's tightest fences is also within its group's, so only the remaining rows need a shuffle join.
    """

    def filter_by_group_fences(subset_df: DataFrame) -> DataFrame:
        return (
            lookup_join(subset_df, fences, keys)
            .where(INSIDE_FENCES)
            .select(*df.columns)
        )

    if fits_broadcast(fences):
        return filter_by_group_fences(df)
    bucket_expr = f"pmod(xxhash64({keys[0]}), {_FENCE_POOLS})"
    bucket_keys = ["_pool", *keys[1:]]
    tightest_fences = aliased_columns(
        low_fence="max(low_fence)", high_fence="min(high_fence)"
    )
    bucket_fences = create_snapshot(
        with_columns(fences.frame, _pool=bucket_expr)
        .groupBy(*bucket_keys)
        .agg(*tightest_fences)
    )
    if not fits_broadcast(bucket_fences):
        return filter_by_group_fences(df)
    bucketed_df = lookup_join(
        with_columns(df, _pool=bucket_expr), bucket_fences, bucket_keys
    )
    inside_bucket_fences = "value BETWEEN low_fence AND high_fence"
    unresolved_df = bucketed_df.where(f"NOT ({inside_bucket_fences})").select(
        *df.columns
    )
    return (
        bucketed_df.where(inside_bucket_fences)
        .select(*df.columns)
        .unionByName(filter_by_group_fences(unresolved_df))
    )


def trim_until_stable(
    split: SkewSplit, keys: Sequence[str], multiplier: float
) -> DataFrame:
    """Repeatedly recompute each group's fences and remove outliers until none remain.

    Returns one row per group with the number of ``passes`` that removed rows, the row counts at the
    start, after one pass and at the end, and the mean and maximum of the remaining values.
    """
    return (
        split.gathered()
        .map(
            lambda df: _trim_small_groups(df, keys, multiplier),
            lambda df: _trim_large_groups(df, keys, multiplier),
        )
        .union()
    )


def _trim_sorted(values: np.ndarray, multiplier: float) -> tuple:
    sizes = [len(values)]
    while len(sizes) < 2 or sizes[-1] < sizes[-2]:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        margin = multiplier * (q3 - q1)
        margin += FLOAT_TOLERANCE * max(abs(q1 - margin), abs(q3 + margin))
        values = values[
            values.searchsorted(q1 - margin, "left") : values.searchsorted(
                q3 + margin, "right"
            )
        ]
        sizes.append(len(values))
    return len(sizes) - 2, sizes[0], sizes[1], sizes[-1], values.mean(), values[-1]


def _trim_small_groups(
    df: DataFrame, keys: Sequence[str], multiplier: float
) -> DataFrame:
    @pandas_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _TRIM_RESULT_SCHEMA.items())
    )
    def trim_outliers(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_trim_sorted(values, multiplier) for values in groups],
            columns=list(_TRIM_RESULT_SCHEMA),
        )

    grouped_df = df.groupBy(*keys).agg(
        *aliased_columns(_sorted="sort_array(collect_list(value))")
    )
    return grouped_df.select(*keys, trim_outliers("_sorted").alias("_trimmed")).select(
        *keys, "_trimmed.*"
    )


def _trim_large_groups(
    df: DataFrame, keys: Sequence[str], multiplier: float
) -> DataFrame:
    """Trim groups too large for one task. The retained values always form a range, so only its bounds are tracked."""
    values_df = stage_to_parquet(df.select(*keys, "value"))
    has_outliers = f"least < low_fence - {_FENCE_TOLERANCE} OR greatest > high_fence + {_FENCE_TOLERANCE}"
    inliers_df, history = values_df, []
    for iteration in count():
        quantiles_df = select_quantiles(
            inliers_df, keys, "value", {"least": 0.0, **_QUARTILES, "greatest": 1.0}
        )
        fences = measure_table(
            stage_to_parquet(_fences_from_quartiles(quantiles_df, multiplier)),
            unstable=f"count_if({has_outliers})",
        )
        history.append(with_columns(fences.frame, number=str(iteration)))
        if not fences.measured["unstable"]:
            break
        inliers_df = lookup_join(
            values_df,
            fences.subset(lambda fences_df: fences_df.where(has_outliers)),
            keys,
        )
        inliers_df = inliers_df.where(
            f"{INSIDE_FENCES} AND value BETWEEN least AND greatest"
        ).select(*keys, "value")

    range_expr = "struct(number, least, greatest)"
    ranges_df = (
        union_all(history)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                once=value_where(range_expr, "number <= 1"), final=f"max({range_expr})"
            )
        )
    )
    in_first_pass_range, in_final_range = (
        f"value BETWEEN {name}.least AND {name}.greatest" for name in ("once", "final")
    )
    aggregates = aliased_columns(
        passes="max(final.number)",
        readings_start="count(*)",
        readings_after_one=f"count_if({in_first_pass_range})",
        readings_final=f"count_if({in_final_range})",
        mean_final=mean_where("value", in_final_range),
        max_final="max(final.greatest)",
    )
    return (
        lookup_join(values_df, create_snapshot(ranges_df), keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
