"""Compare Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL with the folder's Parquet tables as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                # Read via Arrow, because DuckDB infers from Parquet statistics that there are no NaNs.
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and rows are equal within floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            matches &= np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def within_rank_error(
    estimate: float, values, probability: float, relative_error: float
) -> bool:
    """Return whether an approximate quantile is within ``relative_error`` of the target rank."""
    sorted_values, n = np.sort(values), len(values)
    ranks = np.clip(
        [
            np.floor((probability - relative_error) * n),
            np.ceil((probability + relative_error) * n) + 1,
        ],
        1,
        n,
    )
    low, high = sorted_values[ranks.astype(int) - 1]
    return bool(low <= estimate <= high)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
