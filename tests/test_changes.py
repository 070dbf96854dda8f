"""Test change feed batches, including out-of-order ones, against hand-computed results."""

from datetime import timedelta

import pytest

from mailweave.jobs.content_updates import StoredContent
from mailweave.operators.lookups import SHARED_KEY
from mailweave.plans import content
from mailweave.plans.lookups import shared_lookup
from mailweave.plans.publishing import publish_without_row_ids
from mailweave.sinks.stored_table import StoredTable
from mailweave.sources.tables import Tables
from tests.support import (
    NOON,
    row_multiset,
    make_change,
    make_definition,
    make_hotel,
    mailing,
    make_request,
    write_tables,
)

HOTELS = [
    make_hotel(1, 5, "runner-up"),
    make_hotel(2, 5, "deleted"),
    make_hotel(3, 6, "renamed"),
    make_hotel(4, 7, "moves"),
    make_hotel(5, None, "no key"),
    make_hotel(6, 5, "elsewhere", tpid=2),
]
FIRST_BATCH = [
    make_change(9, "delete", dict(row_id=2, tpid=1, eapid=0)),
    make_change(8, "upsert", make_hotel(3, 6, "new name")),
    make_change(8, "upsert", make_hotel(3, 6, "new name")),
    make_change(7, "UPSERT", make_hotel(1, 5, "unknown op")),
    make_change(6, None, make_hotel(1, 5, "no op")),
]
SECOND_BATCH = [
    make_change(3, "upsert", make_hotel(2, 5, "too late")),
    make_change(4, "delete", dict(row_id=3)),
    make_change(10, "upsert", make_hotel(4, 8, "moves")),
    make_change(11, "upsert", make_hotel(5, None, None)),
    make_change(12, "upsert", make_hotel(9, 5, "elsewhere", tpid=2)),
]
EXPECTED_ROWS = [HOTELS[0], *(FIRST_BATCH[1], *SECOND_BATCH[2:]), HOTELS[5]]


@pytest.fixture
def folder_with(tmp_path_factory):
    def write_inputs(changes, hotels=HOTELS):
        requests = [make_request(1), make_request(2, cpgn_type="loyalty")]
        tables = mailing(
            requests, [make_definition(1), make_definition(2, tpid=2)], hotels
        )
        return write_tables(
            tmp_path_factory.mktemp("feed"), tables | {"hotel_changes": changes}
        )

    return write_inputs


def test_merge_ignores_late_arriving_stale_changes(spark, folder_with, tmp_path):
    for changes in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH):
        merged = content.merge_hotel_changes(spark, folder_with(changes), str(tmp_path))
    expected = {(row["row_id"], row["hotel_name"]): 1 for row in EXPECTED_ROWS}
    assert row_multiset(merged.select("row_id", "hotel_name")) == expected

    feed = Tables(spark, folder_with([]))["hotel_changes"]
    quarantined = StoredContent(merged, str(tmp_path)).quarantine(feed).read()
    assert row_multiset(quarantined.select("hotel_name")) == {
        ("unknown op",): 1,
        ("no op",): 1,
    }


def test_incremental_refresh_matches_full_rebuild(spark, folder_with, tmp_path):
    def refresh(changes):
        diff = content.refresh_shared_lookup(spark, folder_with(changes), str(tmp_path))
        return set(
            row_multiset(
                diff.select("lookup_key", "change_kind", "old_value", "new_value")
            )
        )

    assert refresh(FIRST_BATCH) == {
        ("5en_us", "changed", "deleted", "runner-up"),
        ("6en_us", "changed", "renamed", "new name"),
    }
    assert refresh(SECOND_BATCH) == {
        ("7en_us", "removed", "moves", None),
        ("8en_us", "added", None, "moves"),
        (None, "changed", "no key", None),
    }
    rebuilt = shared_lookup(spark, folder_with([], EXPECTED_ROWS))
    stored = StoredTable(spark, f"{tmp_path}/table", rebuilt.schema, SHARED_KEY)
    assert row_multiset(stored.read()) == row_multiset(rebuilt)
    assert [batch.label for batch in stored.store.committed()] == [
        "full",
        "merge",
        "merge",
    ]


def test_republish_rebuilds_only_stale_folders_and_is_idempotent(
    spark, folder_with, tmp_path
):
    data_dir = folder_with(FIRST_BATCH + SECOND_BATCH)
    assert content.stale_run_folders(spark, data_dir).drop("folder").collect() == [
        (1, 1, 1, 3)
    ]
    for _ in range(2):
        entries = content.republish_stale_folders(spark, data_dir, str(tmp_path))
        assert set(
            row_multiset(
                entries.select("run_id", "lookup_key", "col_value", "rebuilds")
            )
        ) == {
            (1, "5en_us", "runner-up", 2),
            (1, "6en_us", "new name", 2),
            (1, "8en_us", "moves", 2),
            (1, None, None, 2),
            (2, "5en_us", "elsewhere", 0),
        }


def test_deduplicates_by_latest_update_then_greatest_row_without_row_ids(
    spark, tmp_path
):
    hotels = [
        make_hotel(9, 5, "older", updated_at=NOON - timedelta(seconds=1)),
        make_hotel(1, 5, None, updated_at=NOON),
        make_hotel(8, 6, "Zebra", updated_at=NOON),
        make_hotel(7, 6, None, updated_at=NOON),
        *[make_hotel(2, 6, "apple", updated_at=NOON)] * 2,
    ]
    requests = [make_request(1), make_request(2, cpgn_type="loyalty")]
    tables = mailing(
        requests, [make_definition(1), make_definition(2, "%%h.row_id%%")], hotels
    )
    entries = publish_without_row_ids(spark, write_tables(tmp_path, tables))
    assert row_multiset(
        entries.select("run_id", "lookup_key", "col_value", "updated_at")
    ) == {
        (1, "5en_us", None, NOON): 1,
        (1, "6en_us", "apple", NOON): 1,
    }
