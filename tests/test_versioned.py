"""Tests for VersionedTable, using a dictionary as the reference model for upserts."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from airshed.sources.versioned import VersionedTable
from tests.build import collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), {"key": "int", "value": "int"}, ["key"]
    )


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values_sql = ", ".join(map(str, [(0, 0), *pairs]))
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS pairs(key, value) OFFSET 1"
        )

    return make_df


def read_key_values(table, **options):
    return collect_sorted(table.read(**options), "key", "value")


def test_upserts_and_deletes_are_preserved_across_compaction(table, rows):
    rng, expected = random.Random(3), {}
    for version in range(12):
        previous_snapshot = sorted(
            pair for group in expected.values() for pair in group
        )
        upserts = {
            key: [(key, version)] * rng.randint(1, 2) for key in rng.sample(range(8), 3)
        }
        deleted_keys = rng.sample(range(8), 2)
        expected = {
            key: group for key, group in expected.items() if key not in deleted_keys
        } | upserts
        table.upsert(
            rows(*sum(upserts.values(), [])),
            removed=rows(*((key, 0) for key in deleted_keys)),
        )
        assert read_key_values(table) == sorted(
            pair for group in expected.values() for pair in group
        )
    assert read_key_values(table, before=11) == previous_snapshot
    assert [
        int(Path(folder).name[:12]) for folder in table.superseded_folders()
    ] == list(range(9))


def test_upsert_is_idempotent_per_version(table, rows):
    table.upsert(rows((1, 1)), version=0)
    table.upsert(rows((1, 2)), version=1)
    table.upsert(rows((1, 3), (2, 3)), version=1)
    assert read_key_values(table) == [(1, 2)]
    with pytest.raises(ValueError, match="version 0 after 1"):
        table.upsert(rows((1, 4)), version=0)


def test_uncommitted_write_is_ignored_and_overwritten(table, rows):
    assert not table.exists() and read_key_values(table) == []
    table.overwrite(rows((1, 1), (2, 1)))
    table.upsert(rows((1, 2)))
    max(Path(table.path).glob("*/_CONTENTS")).unlink()
    assert read_key_values(table) == [(1, 1), (2, 1)]
    table.upsert(rows((2, 3)))
    assert read_key_values(table) == [(1, 1), (2, 3)]


def test_table_without_a_key_appends_each_version_once(spark, tmp_path, rows):
    log_table = VersionedTable(
        spark, str(tmp_path / "log"), {"key": "int", "value": "int"}
    )
    for version in (0, 1, 1):
        log_table.append(rows((1, 1)), version)
    assert read_key_values(log_table) == [(1, 1), (1, 1)]


def test_appended_versions_are_not_compacted(table, rows):
    log_table = replace(table, key=())
    versions = [0, 1, 7, 8, 15, 16, 63, 64]
    for version in versions:
        log_table.append(rows((1, version), (1, version)), version)

    def get_scanned_versions(before):
        return sorted(
            {int(Path(file).parts[-3]) for file in log_table.read(before).inputFiles()}
        )

    assert [get_scanned_versions(before) for before in (7, 8, 17, None)] == [
        versions[:2],
        versions[:3],
        versions[:6],
        versions,
    ]
    assert read_key_values(log_table) == [
        (1, version) for version in sorted(versions * 2)
    ]
    assert log_table.superseded_folders() == []


def test_partitions_are_read_and_compacted_independently(table, rows):
    table = replace(table, partition="key DIV 10")
    table.overwrite(rows((1, 0), (11, 0), (21, 0)))
    for version in range(1, 9):
        table.upsert(rows((11, version), (21, version)))
    table.upsert(rows((12, 9), (31, 9)), removed=rows((21, 0)))
    assert read_key_values(table) == [(1, 0), (11, 8), (12, 9), (31, 9)]
    assert read_key_values(table, before=9, partitions={2}) == [(21, 8)]
    assert table.changed_since(0) == {1, 2, 3}
    scanned_dirs = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert {(int(version), partition) for version, partition in scanned_dirs} == {
        (0, "_part=0"),
        (9, "_part=1"),
        (9, "_part=3"),
    }


def test_unpartitioned_layout_raises_instead_of_reading_as_empty(table):
    Path(table.path, "000000000000-full").mkdir(parents=True)
    with pytest.raises(ValueError, match="Rebuild"):
        table.read()
