"""Global sorting and ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from airshed.functions.sql import aliased_columns
from airshed.operators.frames import with_columns
from airshed.operators.running import with_exclusive_running_total
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import measure_table, stage_to_parquet


def sort_globally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, so that output files read in name order are globally sorted.

    The source partition ID breaks ties, which lets a hot key spread across multiple tasks
    and files.
    """
    sort_columns = [*map(asc_nulls_last, keys), "_origin"]
    return (
        with_columns(df, _origin="spark_partition_id()")
        .orderBy(*sort_columns)
        .drop("_origin")
    )


def with_sort_rank(materialized_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``sort_rank``, 1 plus the number of rows with smaller keys (nulls last), to a materialized table.

    Only the per-key counts are sorted; the resulting ranks are joined back to the rows.
    """
    key_expr = f"struct({', '.join(keys)})"
    sort_exprs = [expr for name in keys for expr in (f"{name} IS NULL", name)]
    totals_df = with_exclusive_running_total(
        materialized_df.groupBy(*keys).agg(*aliased_columns(_rows="count(*)")),
        sort_exprs,
        "_rows",
        "_before",
    )
    ranks = measure_table(
        stage_to_parquet(
            totals_df.select(*aliased_columns(_key=key_expr, sort_rank="_before + 1"))
        )
    )
    return lookup_join(
        with_columns(materialized_df, _key=key_expr), ranks, ["_key"]
    ).select("sort_rank", *materialized_df.columns)
