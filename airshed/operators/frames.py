"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.numbers import nan_to_null
from airshed.functions.sql import explode_records

# Up to this limit, Spark applies its own window group limit before the shuffle.
_NATIVE_TOP_LIMIT = 1000
_TOP_SALT_BUCKETS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns that will be filtered on, blocking predicate pushdown for them.

    Spark inlines a projected expression into every predicate that uses it. Wrapped in a single-row
    generator it is evaluated once, while predicates on other columns are still pushed down to the scan.
    """
    return rows.selectExpr("*", explode_records([expressions]))


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_columns(
        rows,
        **{
            name: nan_to_null(f"`{name}`")
            for name, dtype in rows.dtypes
            if dtype in ("double", "float")
        },
    )


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Strip and lowercase the column names, raising ``ValueError`` if that produces duplicates."""
    names = [name.strip().lower() for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Column names differ only in case or padding: {rows.columns}")
    return rows.toDF(*names)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order_by``, with a 1-based rank in ``place``.

    Each group is limited before the final shuffle, so a hot key never overloads a single task.
    """

    def rank_and_limit(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by})"
        return with_columns(df, place=rank_expr).filter(f"place <= {limit}")

    if limit > _NATIVE_TOP_LIMIT:
        salted_df = with_columns(rows, _salt=f"pmod(xxhash64(*), {_TOP_SALT_BUCKETS})")
        rows = rank_and_limit(salted_df, [*keys, "_salt"]).drop("_salt", "place")
    return rank_and_limit(rows, keys)


def with_streak_id(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` id shared by a key's rows on consecutive dates (gaps and islands).

    Expects one row per key and ``date``, so each window partition is bounded by the number of dates.
    """
    return with_columns(
        daily_df,
        run=f"unix_date(date) - row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY date)",
    )
