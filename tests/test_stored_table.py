"""Tests for KeyedTable, the storage layer for merges and streaming jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from shelfcast.sources import stored_table
from shelfcast.sources.stored_table import KeyedTable
from tests.comparison import collect_rows
from tests.made_up import frame
from tests.stopping import snapshot_file_stats, stopped_while_writing

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, output):
    return KeyedTable(spark, output, StructType.fromDDL(SCHEMA), ["k"])


@pytest.fixture
def batch(spark):
    return lambda values: frame(spark, SCHEMA, values.items())


def test_new_table_is_empty(table):
    assert not table.exists()
    assert collect_rows(table.read()) == []


def test_insert_skips_existing_keys_and_upsert_overwrites_them(table, batch):
    table.insert_new(batch({1: "a", 2: "b"}))
    initial_files = snapshot_file_stats(table.path)
    initial_df = table.read()
    table.upsert(batch({2: None, 3: "c"}))
    table.insert_new(batch({1: "ignored", 3: "ignored", 4: "d"}))
    table.upsert(batch({3: "C", 4: "D"}))
    assert collect_rows(table.read()) == [(1, "a"), (2, None), (3, "C"), (4, "D")]
    assert initial_files < snapshot_file_stats(table.path)
    assert collect_rows(initial_df) == [(1, "a"), (2, "b")]


def test_partition_read_prunes_other_files(table, batch):
    table = replace(table, split_by="v")
    table.insert_new(batch({1: "a", 2: "b/c"}))
    table.insert_new(batch({3: "b/c", 4: "d"}))
    pruned_df = table.read_parts(["b/c", "absent"])
    assert (collect_rows(pruned_df), len(pruned_df.inputFiles())) == (
        [(2, "b/c"), (3, "b/c")],
        2,
    )
    table.upsert(batch({2: "a"}))
    assert collect_rows(table.read_parts(["b/c"])) == [(3, "b/c")]


def test_interrupted_write_is_not_visible_and_can_be_retried(table, batch):
    table.upsert(batch({1: "a"}))
    with stopped_while_writing(table.path):
        table.upsert(batch({1: "half", 2: "half"}))
    assert collect_rows(table.read()) == [(1, "a")]
    table.upsert(batch({2: "b"}))
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]


def test_small_revisions_are_compacted_without_full_rewrite(table, batch, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_REVISIONS", 2)
    expected = {k: f"value {k**3}" for k in range(10_000)}
    table.insert_new(batch(expected))
    for write, values in (
        (table.upsert, {1: "x", 2: "x"}),
        (table.insert_new, {-1: "new", -2: "new"}),
        (table.upsert, {2: "y", -1: "y"}),
        (table.upsert, {3: "z"}),
    ):
        write(batch(values))
        expected |= values
    assert dict(collect_rows(table.read())) == expected
    assert table.read().count() == len(expected)
    assert len(list(Path(table.path).glob("*.full"))) == 1
    active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active_dirs) == 3
    assert not active_dirs & {Path(path).name for path in table.obsolete_folders()}


def test_large_revisions_are_compacted_into_full_snapshot(table, batch, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_REVISIONS", 2)
    for values in ({1: "a", 2: "b"}, {2: "x"}, {2: "y", 3: "c"}):
        table.upsert(batch(values))
    assert collect_rows(table.read()) == [(1, "a"), (2, "y"), (3, "c")]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1
    assert [Path(path).exists() for path in table.obsolete_folders()] == [True] * 3
