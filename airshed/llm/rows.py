"""DataFrame transformations shared by several corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from airshed.functions.sql import aliased_columns
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import Snapshot, create_snapshot


def _pack_columns(rows: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with temporary columns."""
    return rows.select(struct("*").alias("_row"), *columns)


def _unpack_columns(packed: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    retained_columns = [
        name
        for name in packed.schema["_row"].dataType.names
        if name.lower() not in added_columns
    ]
    return packed.select(
        *(col("_row")[name].alias(name) for name in retained_columns), *added_columns
    )


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names."""
    packed = _pack_columns(rows, struct_column.alias("_result")).select(
        "_row", "_result.*"
    )
    return _unpack_columns(packed, packed.columns[1:])


def attach(rows: DataFrame, table: Snapshot, how: str, /, **keys: str) -> DataFrame:
    """Join ``rows`` to a lookup table, matching its key columns to the given expressions. Handles key skew.

    The table's non-key columns are appended, replacing existing columns with the same names.
    """
    joined = lookup_join(
        _pack_columns(rows, *aliased_columns(**keys)), table, list(keys), how
    )
    return _unpack_columns(
        joined, [name for name in joined.columns if name not in ("_row", *keys)]
    )


def resolve_duplicate_keys(
    rows: DataFrame, key: str, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key transformation, such as ``distinct``, shuffling only the rows with duplicate keys."""
    key_hash = f"xxhash64({key})"
    duplicate_hashes = create_snapshot(
        rows.groupBy(*aliased_columns(_tag=key_hash))
        .count()
        .filter("count > 1")
        .select("_tag")
    )
    if not duplicate_hashes.rows:
        return rows
    resolved = resolve(attach(rows, duplicate_hashes, "left_semi", _tag=key_hash))
    return attach(rows, duplicate_hashes, "left_anti", _tag=key_hash).unionByName(
        resolved
    )


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, using the hash of a unique key."""
    uniform_hash = f"pmod(xxhash64({key}, 'sample'), {1 << 52}) / {1 << 52}"
    candidates = rows.filter(
        f"{uniform_hash} < {(2 * limit + 20) / max(rows.count(), 1)}"
    )
    return candidates.orderBy(expr(uniform_hash), key).limit(limit)
