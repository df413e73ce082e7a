"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds a whole group in one task. Here only groups within a size limit are
sorted that way. Larger groups use iterative histogram refinement: each pass counts the values per
bucket of the current range and keeps the bucket that contains the target rank. Only counts are
shuffled. Tens of millions of values take two passes, and a trillion about four.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airshed.functions.numbers import interpolate, quantile_from_sorted, value_where
from airshed.functions.sql import literal, aliased_columns, explode_records
from airshed.operators.frames import with_columns, union_all
from airshed.operators.skew import lookup_join, spread_by
from airshed.session import max_group_rows
from airshed.sources.scratch import Snapshot, create_snapshot, stage_to_parquet

_NUM_BUCKETS = 4096
# The first pass has no known range, so it uses log-scale buckets, each under 1% wider than the last.
# These suit values of any magnitude, and the offset keeps the logarithm of every double positive.
_INITIAL_BUCKET_EXPR = (
    "IF(_value = 0, 0, signum(_value) * rint(128 * (ln(abs(_value)) + 750)))"
)


def _null_safe_group_key(keys: Sequence[str]) -> str:
    """Wrap the keys in a struct to form a null-safe join key."""
    return f"struct({', '.join(keys)})"


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    aggregates: Mapping[str, str] | None = None,
    group_bound: int | None = None,
) -> DataFrame:
    """Return one row per group with its ``aggregates`` and the exact ``quantiles`` of ``value_col``.

    Args:
        df: Input rows. Scanned more than once, so this should be a stored, staged or checkpointed table.
        keys: Grouping columns; null is treated as a regular key value.
        value_col: A double column without NaN. Nulls are ignored.
        quantiles: Mapping of output column name to probability.
        aggregates: Mapping of output column name to SQL aggregate.
        group_bound: A known upper bound on the rows per group, which can avoid counting them.
    """
    aggregates = dict(aggregates or {})
    max_rows = max_group_rows(df.sparkSession)

    def aggregate_small_groups(small_df: DataFrame, row_count: int) -> DataFrame:
        small_df = spread_by(small_df, keys, row_count)
        grouped_df = small_df.groupBy(*keys).agg(
            *aliased_columns(
                **aggregates, _sorted=f"sort_array(collect_list({value_col}))"
            )
        )
        return with_columns(
            grouped_df,
            **{
                name: quantile_from_sorted("_sorted", p)
                for name, p in quantiles.items()
            },
        ).drop("_sorted")

    if group_bound is not None and group_bound <= max_rows:
        return aggregate_small_groups(df, group_bound)
    large_groups = (
        df.groupBy(*keys)
        .agg(*aliased_columns(**aggregates, _size=f"count({value_col})"))
        .filter(f"_size > {max_rows}")
    )
    large_groups = create_snapshot(
        large_groups.selectExpr(
            f"{_null_safe_group_key(keys)} AS _group", "_size", *aggregates
        ),
        size="sum(_size)",
    )
    small_row_count = df.count() - (large_groups.measured["size"] or 0)
    if not large_groups.rows:
        return aggregate_small_groups(df, small_row_count)

    keyed_df = with_columns(df, _group=_null_safe_group_key(keys))
    quantiles_df = select_quantiles(
        lookup_join(keyed_df, large_groups, ["_group"], "left_semi"),
        keys,
        value_col,
        quantiles,
    )
    large_stats_df = (
        with_columns(quantiles_df, _group=_null_safe_group_key(keys))
        .join(large_groups.frame, "_group")
        .drop("_group", "_size")
    )
    return aggregate_small_groups(
        lookup_join(keyed_df, large_groups, ["_group"], "left_anti"), small_row_count
    ).unionByName(large_stats_df)


def select_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str = "1L",
) -> DataFrame:
    """Compute the ``quantiles`` of each group with non-null values by histogram refinement. Best for a few large groups.

    ``weight`` is a SQL expression for each row's frequency weight.
    """
    max_rows = max_group_rows(df.sparkSession)
    values_df = df.select(
        *aliased_columns(
            _group=_null_safe_group_key(keys), _value=value_col, _weight=weight
        )
    ).filter("_value IS NOT NULL")
    positions = (
        {"name": literal(name), "position": f"{literal(float(p))} * (total - 1)"}
        for name, p in quantiles.items()
    )
    target_buckets = _select_target_buckets(
        _build_histogram(values_df, ["_group"], _INITIAL_BUCKET_EXPR).selectExpr(
            "*", explode_records(positions)
        )
    )
    pass_results = [target_buckets.frame]

    # A small enough range gets one bucket per distinct value, which resolves its quantile.
    refined_bucket_expr = f"""CASE WHEN size <= {max_rows} THEN _value
                           WHEN _value = least THEN -1
                           WHEN _value = greatest THEN {_NUM_BUCKETS + 1}
                           ELSE floor((_value - least) / (greatest - least) * {_NUM_BUCKETS}) END"""
    while target_buckets.measured["largest_open"]:
        unresolved_ranges = target_buckets.subset(
            lambda buckets_df: buckets_df.filter("answer IS NULL")
        )
        in_range_df = lookup_join(
            values_df,
            unresolved_ranges,
            [name for name in ("_group", "name") if name in values_df.columns],
        )
        in_range_df = in_range_df.filter("_value BETWEEN least AND greatest")
        if target_buckets.measured["largest_open"] > max_rows:
            # More passes will follow, so stage the few values still in range to avoid rescanning the rest.
            in_range_df = stage_to_parquet(in_range_df)
            values_df = in_range_df.select("_group", "name", "_value", "_weight")
        target_buckets = _select_target_buckets(
            _build_histogram(
                in_range_df, ["_group", "name", "position"], refined_bucket_expr
            )
        )
        pass_results.append(target_buckets.frame)

    quantile_exprs = {
        name: value_where("answer", f"name = {literal(name)}") for name in quantiles
    }
    return (
        union_all(pass_results)
        .groupBy("_group")
        .agg(*aliased_columns(**quantile_exprs))
        .select("_group.*", *quantiles)
    )


def _build_histogram(
    values_df: DataFrame, range_keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Return each bucket's count, min and max, plus the preceding count, total count and next value within its range."""
    buckets_df = values_df.groupBy(
        *range_keys, *aliased_columns(slice=bucket_expr)
    ).agg(
        *aliased_columns(
            size="sum(_weight)", least="min(_value)", greatest="max(_value)"
        )
    )
    window_spec = f"PARTITION BY {', '.join(range_keys)} ORDER BY slice"
    return with_columns(
        buckets_df,
        earlier=f"sum(size) OVER ({window_spec}) - size",
        total=f"sum(size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        following=f"lead(least) OVER ({window_spec})",
    )


def _select_target_buckets(histogram_df: DataFrame) -> Snapshot:
    """Select the bucket containing each target ``position``, and make the position relative to that bucket's start.

    The quantile (``answer``) is resolved if the bucket's values are all equal or the position falls on its last value.
    """
    quantile_expr = f"""CASE WHEN position >= size - 1 THEN {interpolate("greatest", "following", "position")}
                      WHEN least = greatest THEN least END AS answer"""
    target_df = with_columns(histogram_df, position="position - earlier").filter(
        "position >= 0 AND position < size"
    )
    return create_snapshot(
        target_df.selectExpr(
            "_group", "name", "position", "least", "greatest", "size", quantile_expr
        ),
        largest_open="max(IF(answer IS NULL, size, 0))",
    )


def column_quantiles(
    table: Snapshot, columns: Mapping[str, str], probability: float
) -> dict[str, float | None]:
    """Return one quantile of each named expression over the whole table, or ``None`` where it has no non-null values."""
    indexed_exprs = (
        {"number": str(index), "value": sql}
        for index, sql in enumerate(columns.values())
    )
    unpivoted_df = table.frame.selectExpr(explode_records(indexed_exprs))
    quantiles_df = aggregate_with_quantiles(
        unpivoted_df,
        ["number"],
        "value",
        {"quantile": probability},
        group_bound=table.rows,
    )
    quantile_by_index = dict(quantiles_df.collect())
    return {name: quantile_by_index.get(index) for index, name in enumerate(columns)}
