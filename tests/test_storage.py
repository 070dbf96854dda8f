"""Tests for batches, stored tables and scratch space."""

import os
from types import SimpleNamespace

import pytest

from mailweave import workspace
from mailweave.sinks import batches, stored_table
from mailweave.sinks.batches import BatchStore
from mailweave.sinks.stored_table import BucketedTable, StoredTable, store_table
from tests.support import row_multiset

SCHEMA = "key string, value int"


def test_batch_is_not_visible_until_committed(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    batch = store.begin("load")
    batch.write("rows", spark.createDataFrame([("a", 1)], SCHEMA))
    assert store.read("rows", SCHEMA).isEmpty()
    batch.commit()
    assert store.read("rows", SCHEMA).collect() == [("a", 1, batch.name)]


def test_commits_are_paginated_and_ordered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "PAGE_SIZE", 2)
    store = BatchStore(spark, str(tmp_path))
    slow_batch = store.begin("a_slow_one")
    for i in range(21):
        store.begin(f"load_{i}").commit()
        assert store.last_page() == i // 2
    assert not slow_batch.is_committed()
    slow_batch.commit()
    assert slow_batch.is_committed() and slow_batch in next(store.pages_backwards())
    assert [batch.label for batch in store.committed()][1:] == [
        f"load_{i}" for i in range(21)
    ]


def test_only_affected_buckets_are_read_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MERGES_BEFORE_COMPACTION", 2)
    initial_df = spark.range(100).selectExpr("string(id) AS key", "0 AS value")
    table = BucketedTable(
        spark, str(tmp_path), initial_df.schema, ["key"], ["key"], buckets=8
    )
    table.replace(initial_df)
    initial_files = set(table.read().inputFiles())
    single_key_df = initial_df.filter("key = '7'")
    assert (
        len(initial_files) == 8
        and len(table.read(near=single_key_df).inputFiles()) == 1
    )

    for value in (1, 2):
        table.merge(
            single_key_df.selectExpr("key", f"{value} AS value", "false AS deleted")
        )
        assert ("7", value) in row_multiset(table.read(near=single_key_df))
    assert len(initial_files & set(table.read().inputFiles())) == 7
    assert row_multiset(table.read()) == {(str(i), 2 * (i == 7)): 1 for i in range(100)}
    with pytest.raises(ValueError, match="has 8 buckets"):
        BucketedTable(
            spark, str(tmp_path), initial_df.schema, ["key"], ["key"], buckets=9
        ).read()


def test_append_once_is_idempotent_per_label(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for label in ("stream-1", "stream-1", "stream-2"):
        store.append_once(label, "rows", spark.range(1))
    assert store.read("rows", "id bigint").count() == 2


def test_merge_upserts_and_deletes_by_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MERGES_BEFORE_COMPACTION", 2)
    initial_df = spark.createDataFrame([("kept", 0), ("gone", 0), (None, 0)], SCHEMA)
    table = StoredTable(spark, str(tmp_path), initial_df.schema, ["key"])
    table.replace(initial_df)
    snapshot_df = table.read()
    for changes in (
        [
            ("gone", None, True),
            (None, 1, False),
            ("new", 1, False),
            ("unknown", None, True),
        ],
        [("new", None, True), ("gone", 2, False)],
        [("gone", None, True), ("last", None, False)],
    ):
        table.merge(spark.createDataFrame(changes, f"{SCHEMA}, deleted boolean"))
    assert row_multiset(table.read()) == {
        ("kept", 0): 1,
        (None, 1): 1,
        ("last", None): 1,
    }
    assert row_multiset(snapshot_df) == row_multiset(initial_df)


def test_store_table_overwrites_existing_table(spark, tmp_path):
    store_table(spark.createDataFrame([("old", 1)], SCHEMA), str(tmp_path), ["key"])
    stored_df = store_table(
        spark.createDataFrame([("new", 2)], SCHEMA), str(tmp_path), ["key"]
    )
    assert stored_df.collect() == [("new", 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with workspace.scratch_space(spark):
        file, *_ = workspace.materialize(spark.range(3)).inputFiles()
        path = file.removeprefix("file://")
        assert path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(path)
    assert not os.path.exists(path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_input_bytes_sums_file_sizes_with_special_characters_in_path(spark, tmp_path):
    table_dir = tmp_path / "50% off ü"
    spark.range(10, numPartitions=2).write.parquet(str(table_dir))
    stored_df = spark.read.parquet(str(table_dir))
    total_bytes = sum(file.stat().st_size for file in table_dir.glob("part-*"))
    assert workspace.input_bytes(stored_df, max_files=2) == total_bytes
    assert workspace.input_bytes(stored_df, max_files=1) > total_bytes
