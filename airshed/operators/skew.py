"""Joins and splits for skewed tables, where one key may account for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from airshed.functions.sql import format_literals
from airshed.operators.frames import with_columns
from airshed.session import max_broadcast_bytes, max_group_rows, rows_per_task
from airshed.sources.scratch import Snapshot, measure_table, create_snapshot

# Any key ranked below this limit by frequency accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_LISTED_KEYS = 1000
_SALT_BUCKETS = 256
# Per-row hash table overhead, which exceeds the size of the data in a narrow table.
_HASH_ENTRY_BYTES = 48

Transform = Callable[[DataFrame], DataFrame]


def fits_broadcast(table: Snapshot) -> bool:
    """Return whether the table's measured size is small enough to broadcast."""
    return table.bytes + _HASH_ENTRY_BYTES * table.rows <= max_broadcast_bytes(
        table.frame.sparkSession
    )


def estimate_num_tasks(spark: SparkSession, size: int) -> int:
    """Estimate the tasks needed to sort or aggregate ``size`` rows: one if they fit, otherwise at least one per core.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions,
    so by default memory per task grows with the table.
    """
    num_tasks = math.ceil(size / rows_per_task(spark))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def spread_by(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``size`` rows. No-op if they fit in one task."""
    num_tasks = estimate_num_tasks(rows.sparkSession, size)
    return rows.repartition(num_tasks, *keys) if num_tasks > 1 else rows


def _filter_skewed_keys(key_counts: DataFrame) -> DataFrame:
    return key_counts.filter(f"count > {max_group_rows(key_counts.sparkSession)}")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Return hashes of the top ``_MAX_HOT_KEYS`` skewed keys in column ``_hot``, including null keys."""
    skewed_keys = _filter_skewed_keys(
        rows.selectExpr(f"xxhash64({', '.join(keys)}) AS _hot").groupBy("_hot").count()
    )
    return create_snapshot(
        skewed_keys.orderBy(desc("count")).limit(_MAX_HOT_KEYS).select("_hot")
    )


def _join_hot_keys(
    rows: DataFrame, hot_keys: Snapshot, keys: Sequence[str], how: str
) -> DataFrame:
    return rows.join(
        broadcast(hot_keys.frame), expr(f"xxhash64({', '.join(keys)}) = _hot"), how
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, hot_keys: Snapshot
) -> DataFrame:
    """Join with hot keys salted, replicating their ``table`` entries across all salt buckets."""

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            _join_hot_keys(df, hot_keys, keys, "left"), _salt=salt_expr
        ).drop("_hot")

    replicated_table = with_salt(
        table, f"explode(sequence(0, IF(_hot IS NULL, 0, {_SALT_BUCKETS - 1})))"
    )
    salted_rows = with_salt(
        rows, f"IF(_hot IS NULL, 0, pmod(hash(*), {_SALT_BUCKETS}))"
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, table: Snapshot, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table. Supports inner, left, left semi and left anti joins.

    The table is broadcast if it is small enough. Otherwise only its hot-key entries are broadcast,
    so rows with those keys avoid the shuffle and the rest are shuffled evenly. If those entries
    are also too large to broadcast, the hot keys are salted.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table.frame), keys, how)
    hot_keys = _find_hot_keys(rows, keys)
    if not hot_keys.rows:
        return rows.join(table.frame, keys, how)
    hot_entries = create_snapshot(
        _join_hot_keys(table.frame, hot_keys, keys, "left_semi")
    )
    if not fits_broadcast(hot_entries):
        return _salted_join(rows, table.frame, keys, how, hot_keys)
    broadcast_joined = _join_hot_keys(rows, hot_keys, keys, "left_semi").join(
        broadcast(hot_entries.frame), keys, how
    )
    return (
        _join_hot_keys(rows, hot_keys, keys, "left_anti")
        .join(table.frame, keys, how)
        .unionByName(broadcast_joined)
    )


def lookup_join_by_date(
    rows: DataFrame, table: Snapshot, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`lookup_join` to a long history and a table skewed toward a few dates. ``keys`` must include ``date``.

    Table entries for the lowest-volume dates are broadcast up to the size limit, so only rows for the
    highest-volume dates are shuffled. The driver collects just one count per date.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, keys, how)
    date_counts = (
        table.frame.filter("date IS NOT NULL")
        .groupBy("date")
        .count()
        .orderBy("count", "date")
    )
    counts = date_counts.selectExpr("unix_date(date)", "count").collect()
    # Use only half of the broadcast limit, since rows for some dates may be wider than average.
    max_broadcast_rows = (
        max_broadcast_bytes(rows.sparkSession)
        / 2
        / (table.bytes / table.rows + _HASH_ENTRY_BYTES)
    )
    running_totals = accumulate(count for _, count in counts)
    hot_dates = [
        day
        for (day, _), total in zip(counts, running_totals, strict=True)
        if total > max_broadcast_rows
    ]
    is_hot_date = (
        f"unix_date(date) IN ({format_literals(hot_dates)})" if hot_dates else "false"
    )
    broadcast_table = measure_table(table.frame.filter(f"NOT {is_hot_date}"))
    broadcast_joined = lookup_join(
        rows.filter(f"({is_hot_date}) IS NOT TRUE"), broadcast_table, keys, how
    )
    shuffle_joined = lookup_join(
        rows.filter(is_hot_date),
        table.subset(lambda df: df.filter(is_hot_date)),
        keys,
        how,
    )
    return broadcast_joined.unionByName(shuffle_joined)


def stream_lookup_join(
    stream: DataFrame,
    table: Snapshot,
    keys: Sequence[str],
    how: str,
    read_landed: Callable[[], DataFrame],
) -> DataFrame:
    """Join a stream to a lookup table, detecting hot keys in the existing rows returned by ``read_landed``.

    Unlike in :func:`lookup_join`, hot keys are always salted rather than split off, because a restarted
    query must keep the same number of source scans regardless of how much the table has grown.
    """
    if fits_broadcast(table):
        return stream.join(broadcast(table.frame), list(keys), how)
    return _salted_join(
        stream, table.frame, keys, how, _find_hot_keys(read_landed(), keys)
    )


@dataclass(frozen=True)
class SkewSplit:
    """A table split into non-skewed and skewed parts, with each ``key`` value in exactly one part.

    Each key in ``ordinary`` fits in one task, so that part can be shuffled by key once and then pass
    through any number of per-key windows, joins and aggregations. ``crowded`` holds any skewed keys and
    must be pre-aggregated before it is shuffled by key. The sizes are row counts at the time of the split.
    """

    key: str
    ordinary: DataFrame
    crowded: DataFrame | None
    only_crowded_keys: Transform
    ordinary_size: int
    crowded_size: int

    def map(
        self, transform: Transform, skewed_transform: Transform | None = None
    ) -> SkewSplit:
        """Apply a per-key transform to both parts, using ``skewed_transform`` for the skewed part if given."""
        skewed = (
            None
            if self.crowded is None
            else (skewed_transform or transform)(self.crowded)
        )
        return replace(self, ordinary=transform(self.ordinary), crowded=skewed)

    def gathered(self) -> SkewSplit:
        """Repartition the non-skewed part by key, keeping partition size bounded as the table grows."""
        return replace(
            self, ordinary=spread_by(self.ordinary, [self.key], self.ordinary_size)
        )

    def join(self, table: DataFrame, how: str) -> SkewSplit:
        """Join a table that has one row per key, without shuffling the skewed rows."""

        def join_skewed(rows: DataFrame) -> DataFrame:
            return lookup_join(
                rows, create_snapshot(self.only_crowded_keys(table)), [self.key], how
            )

        if estimate_num_tasks(table.sparkSession, self.ordinary_size) == 1:
            return self.map(lambda rows: rows.join(table, self.key, how), join_skewed)
        snapshot = create_snapshot(table)
        if fits_broadcast(snapshot):
            return self.map(lambda rows: lookup_join(rows, snapshot, [self.key], how))
        copartitioned = spread_by(snapshot.frame, [self.key], self.ordinary_size).hint(
            "shuffle_hash"
        )
        return self.gathered().map(
            lambda rows: rows.join(copartitioned, self.key, how), join_skewed
        )

    def union(self) -> DataFrame:
        """Union both parts into one DataFrame."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )


def split_skewed_keys(
    rows: DataFrame, key: str, key_counts: DataFrame | None = None
) -> SkewSplit:
    """Split off keys with too many rows for one task. Null keys are treated as non-skewed.

    Pass ``key_counts`` to avoid a scan if each key's ``count`` is already known.
    """
    key_counts = rows.groupBy(key).count() if key_counts is None else key_counts
    # All non-skewed keys are counted together under null, which sorts first.
    skewed_key_expr = (
        f"IF(count > {max_group_rows(rows.sparkSession)}, {key}, NULL) AS {key}"
    )
    group_counts = key_counts.groupBy(expr(skewed_key_expr)).agg(
        F.sum("count").alias("count")
    )
    skewed_counts = dict(group_counts.orderBy(key).take(_MAX_LISTED_KEYS + 2))
    ordinary_size = skewed_counts.pop(None, 0)
    if not skewed_counts:
        return SkewSplit(
            key, rows, None, lambda table: table.limit(0), ordinary_size, 0
        )
    if len(skewed_counts) <= _MAX_LISTED_KEYS:
        # An IN predicate is pushed down to the scans, so each part skips row groups that hold only the other's rows.
        is_skewed = f"{key} IN ({format_literals(skewed_counts)})"
        ordinary = rows.filter(f"{key} IS NULL OR NOT {is_skewed}")
        return SkewSplit(
            key,
            ordinary,
            rows.filter(is_skewed),
            lambda table: table.filter(is_skewed),
            ordinary_size,
            sum(skewed_counts.values()),
        )
    skewed_keys = create_snapshot(
        group_counts.filter(f"{key} IS NOT NULL"), size="sum(count)"
    )
    filter_by_keys = partial(
        lookup_join,
        table=skewed_keys.subset(lambda df: df.select(key)),
        keys=[key],
        how="left_semi",
    )
    return SkewSplit(
        key,
        filter_by_keys(rows, how="left_anti"),
        filter_by_keys(rows),
        filter_by_keys,
        ordinary_size,
        skewed_keys.measured["size"],
    )
