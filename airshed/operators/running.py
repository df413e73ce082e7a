"""Running totals over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from airshed.functions.sql import aliased_columns
from airshed.operators.frames import with_columns
from airshed.sources.scratch import stage_to_parquet


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[str], amount: str, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows, without shuffling the table to a single partition.

    Rows are range-partitioned and staged to Parquet. Only the per-partition subtotals go through a global window.
    """
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partitioned = stage_to_parquet(
        with_columns(
            df.repartitionByRange(*map(expr, order_by)), _range="spark_partition_id()"
        )
    )
    subtotals = partitioned.groupBy("_range").agg(
        *aliased_columns(_sum=f"sum({amount})")
    )
    offsets = subtotals.selectExpr(
        "_range", f"sum(_sum) OVER (ORDER BY _range {preceding_rows}) AS _offset"
    )
    local_total = f"sum({amount}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} {preceding_rows})"
    running_total = {output_col: f"coalesce(_offset, 0) + coalesce({local_total}, 0)"}
    return with_columns(
        partitioned.join(broadcast(offsets), "_range"), **running_total
    ).drop("_range", "_offset")
