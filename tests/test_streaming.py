"""Streams match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from mailweave.queries import all_queries
from mailweave.session import STATE_STORE_SETTINGS
from mailweave.sinks import stored_table
from mailweave.sinks.batches import Batch, BatchStore
from mailweave.statements import load_statement
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    row_multiset,
    make_change,
    make_definition,
    make_hotel,
    mailing,
    run_sql,
    write_tables,
)

SOURCE_TABLE_BY_STREAM = {
    "stream_run_requests": "run_requests",
    "stream_definition_intake": "var_defs",
    "stream_traveler_enrichment": "travelers",
    "stream_hotel_lookup": "hotel_changes",
    "stream_edit_bursts": "hotel_changes",
    "stream_failure_windows": "audit_log",
    "stream_stalled_attempts": "audit_log",
}
BUCKETED_STREAMS = [
    "stream_hotel_lookup",
    "stream_edit_bursts",
    "stream_traveler_enrichment",
]


class IncrementalSource:
    """Test source that delivers a table's rows in three increments, in random order."""

    def __init__(self, spark, name, folder):
        self.spark = spark
        self.name = name
        self.output_dir = str(folder / "output")
        table_data = generate_edge_case_tables(seed=2)
        rows = table_data[SOURCE_TABLE_BY_STREAM[name]]
        random.Random(7).shuffle(rows)
        self.parts = [rows[1::3], rows[2::3]]
        self.data_dir = write_tables(
            folder, table_data | {SOURCE_TABLE_BY_STREAM[name]: rows[::3]}
        )

    def deliver_the_rest(self):
        for part in self.parts:
            add_file(self.data_dir, SOURCE_TABLE_BY_STREAM[self.name], part)

    def run(self):
        return all_queries()[self.name](self.spark, self.data_dir, self.output_dir, 1)

    def run_and_compare(self):
        assert_matches_sql(self.run(), self.data_dir, load_statement(self.name))


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_recovers_from_mid_batch_crash(spark, tmp_path, name):
    stream = IncrementalSource(spark, name, tmp_path)
    stream.run_and_compare()
    stream.deliver_the_rest()

    # Crash after the sink commits the batch but before the checkpoint records the commit.
    def commit_and_crash(batch, original_commit=Batch.commit):
        original_commit(batch)
        raise OSError("the machine is lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Batch, "commit", commit_and_crash)
        stream.run()
    stream.run_and_compare()


@pytest.mark.parametrize("name", BUCKETED_STREAMS)
def test_single_row_batch_reads_only_affected_buckets(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(stored_table, "MERGES_BEFORE_COMPACTION", 1)
    hotels = [make_hotel(i, i, "old", tpid=i) for i in range(1, 41)]
    rows = {
        "hotel_changes": [make_change(i, "upsert", hotels[i % 40]) for i in range(41)],
        "travelers": [
            dict(recipient_id=i, run_id=1, hotel_id=1, locale="en_us") for i in (1, 2)
        ],
    }[SOURCE_TABLE_BY_STREAM[name]]
    table_data = mailing([], [make_definition(1)], hotels) | {
        SOURCE_TABLE_BY_STREAM[name]: rows[:-1]
    }
    data_dir = write_tables(tmp_path, table_data)
    output_dir = str(tmp_path / "output")
    all_queries()[name](spark, data_dir, output_dir, buckets=8)

    def read_folders_spy(
        store, table, schema, folders, original_read=BatchStore.read_folders
    ):
        buckets_per_read.extend(
            [len(folders)] * (table == "rows" and "bucket=" in str(folders))
        )
        return original_read(store, table, schema, folders)

    buckets_per_read = []
    monkeypatch.setattr(BatchStore, "read_folders", read_folders_spy)
    add_file(data_dir, SOURCE_TABLE_BY_STREAM[name], rows[-1:])
    result_df = all_queries()[name](spark, data_dir, output_dir, buckets=8)
    # Only the final read, which returns the result, may scan a full table.
    assert buckets_per_read[0] == 1 and set(buckets_per_read[:-1]) <= {1}
    assert_matches_sql(result_df, data_dir, load_statement(name))


def test_intake_stores_each_spec_and_rejected_definition_once(spark, tmp_path):
    stream = IncrementalSource(spark, "stream_definition_intake", tmp_path)
    stream.run()
    stream.deliver_the_rest()
    counts_df = stream.run()
    spec_counts = row_multiset(
        spark.read.parquet(f"{stream.output_dir}/specs/rows").drop("batch")
    )
    definitions_df = spark.read.parquet(f"{stream.output_dir}/definitions/rows")
    rejected_count = sum(
        row.definitions
        for row in counts_df.collect()
        if row.status.startswith("reject")
    )
    assert set(spec_counts.values()) == {1}
    quarantined_df = definitions_df.filter(
        "disposition = 'quarantine' AND var_source IS NOT NULL"
    )
    assert quarantined_df.count() == rejected_count > 0


def test_unknown_ops_are_quarantined_once_with_default_state_store_settings(
    spark, tmp_path
):
    stream = IncrementalSource(spark, "stream_hotel_lookup", tmp_path)
    for setting in STATE_STORE_SETTINGS:
        spark.conf.unset(setting)
    try:
        stream.run()
        assert [spark.conf.get(setting, None) for setting in STATE_STORE_SETTINGS] == [
            None,
            None,
        ]
    finally:
        for setting, value in STATE_STORE_SETTINGS.items():
            spark.conf.set(setting, value)
    unknown_ops_clause = (
        "FROM hotel_changes WHERE op IS NULL OR op NOT IN ('upsert', 'delete')"
    )
    _, expected = run_sql(
        stream.data_dir, f"SELECT DISTINCT change_id {unknown_ops_clause}"
    )
    quarantined_df = spark.read.parquet(f"{stream.output_dir}/quarantine/rows").select(
        "change_id"
    )
    assert expected and row_multiset(quarantined_df) == dict.fromkeys(expected, 1)
