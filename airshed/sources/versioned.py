"""A versioned, crash-safe Parquet table that supports upserts without full rewrites.

Each write goes to its own directory and is committed by a manifest listing the versions that make
up each partition. Nothing is modified in place, so readers always see a consistent snapshot. A
partition that has accumulated several deltas is compacted on its next upsert, which keeps reads
cheap; other partitions are untouched. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.sql import format_literals
from airshed.operators.frames import with_columns, union_all
from airshed.operators.skew import fits_broadcast, lookup_join, estimate_num_tasks
from airshed.schemas import to_ddl
from airshed.session import session_settings
from airshed.sources import files
from airshed.sources.scratch import Snapshot, checkpoint, measure_table

_COMPACTION_THRESHOLD = 8
_MANIFEST_FILE = "_CONTENTS"

# Maps each partition to its base version followed by its delta versions.
_Manifest = dict[int, list[int]]


def quarter_partition(date_col: str) -> str:
    """Return a quarterly partition expression, e.g. 20254. Monthly would create many small files on backfills."""
    return f"year({date_col}) * 10 + quarter({date_col})"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table that supports upserts if it has a ``key`` and is append-only otherwise.

    Only the declared ``columns`` are stored. ``partition`` is an integer expression over the key
    with bounded cardinality. Writes accept a ``version``, for which streaming jobs pass the batch
    id. Writing the latest version again is a no-op, so batch replays are idempotent; writing an
    older version raises an error.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partition: str = "0"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() >= 0

    def latest(self, before: int | None = None) -> int:
        """Return the latest committed version, optionally below ``before``, or -1 if there is none."""
        return max(
            (
                version
                for version in self._versions()
                if before is None or version < before
            ),
            default=-1,
        )

    def read(
        self, before: int | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest below ``before``, optionally pruned to ``partitions``."""
        entries = self._contents(self.latest(before)).items()
        return self._merge(
            {
                part: chain
                for part, chain in entries
                if partitions is None or part in partitions
            }
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the keys in ``df`` map to."""
        return {part for (part,) in df.selectExpr(self.partition).distinct().collect()}

    def changed_since(self, version: int) -> set[int]:
        """Return the partitions modified after ``version``."""
        previous = self._contents(version)
        current = self._contents(self.latest())
        return {
            part
            for part in previous | current
            if previous.get(part) != current.get(part)
        }

    def overwrite(self, df: DataFrame, size: int = 0) -> None:
        """Overwrite the entire table.

        If the row count ``size`` is too large for one task, the shuffle is skipped. Input files are read in splits
        small enough for a task to sort by partition, and each task writes one file per partition in its split.
        """
        num_tasks = estimate_num_tasks(self.spark, size)
        split_conf = (
            {
                "spark.sql.files.minPartitionNum": num_tasks,
                "spark.sql.files.openCostInBytes": 1,
            }
            if num_tasks > 1
            else {}
        )
        with session_settings(self.spark, split_conf):
            self._write(
                self._conformed(df), self.latest() + 1, {}, in_place=num_tasks > 1
            )

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows to a table without a key. Rows are written once, to the directory for ``version``."""
        if not _is_replayed_version(version, latest := self.latest()):
            self._write(self._conformed(df), version, self._contents(latest))

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and delete keys found only in ``removed``."""
        latest = self.latest()
        version = latest + 1 if version is None else version
        if _is_replayed_version(version, latest):
            return
        manifest = self._contents(latest)
        delta_dfs = [self._conformed(df)]
        if removed is not None and manifest:
            delta_dfs.append(removed.selectExpr(*self.key, "true AS _removed"))
        delta_df = with_columns(union_all(delta_dfs), _version=f"{version}L")

        to_compact = {
            part
            for part, chain in manifest.items()
            if len(chain) > _COMPACTION_THRESHOLD
        }
        if to_compact:
            delta_df = checkpoint(delta_df)
            to_compact &= self.partitions_of(delta_df)
        if to_compact:
            needs_compaction = f"({self.partition}) IN ({format_literals(to_compact)})"
            compacted_df = self._merge(
                {part: manifest.pop(part) for part in to_compact},
                delta_df.filter(needs_compaction),
            )
            delta_df = union_all(
                [delta_df.filter(f"NOT {needs_compaction}"), compacted_df]
            )
        self._write(delta_df, version, manifest)

    def superseded_folders(self) -> list[str]:
        """List directories a retention job can delete: those not needed for reads or a replay of the last write."""
        versions = self._versions()
        referenced = {
            ref
            for version in versions[-2:]
            for chain in self._contents(version).values()
            for ref in chain
        }
        return [
            self._folder(version)
            for version in versions[:-2]
            if version not in referenced
        ]

    def _folder(self, version: int, *names: str) -> str:
        return files.join_path(self.path, f"{version:012d}", *names)

    def _versions(self) -> list[int]:
        manifest_paths = files.glob_paths(self.spark, self.path, f"*/{_MANIFEST_FILE}")
        if not manifest_paths and files.has_glob_match(
            self.spark, self.path, "*-{full,change}"
        ):
            raise ValueError(
                f"{self.path} has the unpartitioned layout of version 0.1. Rebuild it in a new folder."
            )
        return [int(path.split("/")[-2]) for path in manifest_paths]

    def _contents(self, version: int) -> _Manifest:
        return (
            dict(
                json.loads(
                    files.read_text(self.spark, self._folder(version, _MANIFEST_FILE))
                )
            )
            if version >= 0
            else {}
        )

    def _load(self, partition_versions: Iterable[tuple[int, int]]) -> DataFrame:
        paths = [
            files.escape_glob(self._folder(version, f"_part={part}"))
            for part, version in partition_versions
        ]
        reader = self.spark.read.schema(
            to_ddl({**self.columns, "_version": "bigint", "_removed": "boolean"})
        )
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    def _merge(
        self, manifest: _Manifest, pending_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._load((part, chain[0]) for part, chain in manifest.items())
        delta_depth = (
            max(map(len, manifest.values()), default=1) - 1 + (pending_df is not None)
        )
        if delta_depth:
            key_cols = list(self.key)
            delta_df = self._load(
                (part, version)
                for part, chain in manifest.items()
                for version in chain[1:]
            )
            delta_df = (
                delta_df if pending_df is None else union_all([delta_df, pending_df])
            )
            if key_cols:
                df = _exclude_changed_keys(
                    df, measure_table(delta_df.select(*key_cols))
                )
            if key_cols and delta_depth > 1:
                latest_versions_df = delta_df.groupBy(*key_cols).agg(
                    F.max("_version").alias("_version")
                )
                delta_df = delta_df.join(
                    latest_versions_df, [*key_cols, "_version"], "left_semi"
                )
            df = df.unionByName(delta_df)
        return self._conformed(df.filter("_removed IS NULL"))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        base_manifest: _Manifest,
        in_place: bool = False,
    ) -> None:
        df = with_columns(df, _part=self.partition)
        output_df = df if in_place else df.hint("rebalance", "_part")
        writer = output_df.write.option("partitionOverwriteMode", "static").partitionBy(
            "_part"
        )
        writer.parquet(self._folder(version), mode="overwrite")
        written_parts = (
            int(path.split("=")[-1])
            for path in files.glob_paths(self.spark, self._folder(version), "_part=*")
        )
        manifest = base_manifest | {
            part: [*base_manifest.get(part, ()), version] for part in written_parts
        }
        files.write_text_atomic(
            self.spark,
            self._folder(version, _MANIFEST_FILE),
            json.dumps(sorted(manifest.items())),
        )


def _exclude_changed_keys(df: DataFrame, changed_keys: Snapshot) -> DataFrame:
    """Anti-join ``df`` against the changed keys. Null keys never match, so those rows bypass the shuffle."""
    key_cols = changed_keys.frame.columns
    if fits_broadcast(changed_keys):
        return lookup_join(df, changed_keys, key_cols, "left_anti")
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
    return lookup_join(
        df.filter(f"NOT ({has_null_key})"), changed_keys, key_cols, "left_anti"
    ).unionByName(df.filter(has_null_key))


def _is_replayed_version(version: int, latest: int) -> bool:
    if version < latest:
        raise ValueError(
            f"Cannot write version {version} after {latest}. Has the stream lost its checkpoint?"
        )
    return version == latest
