"""Tests that errors fail only the affected runs, are logged, and leave those runs retryable."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from mailweave.operators.audit_events import audit_rows
from mailweave.plans.publishing import live_run_progress
from mailweave.plans.requests import missing_table_gate
from mailweave.sinks.publication import Publication
from tests.support import (
    NOON,
    make_definition,
    make_hotel,
    mailing,
    make_request,
    write_tables,
)

FAILURE_EVENTS = [
    ("details_log", "started"),
    ("details_log", "parameters_ok"),
    ("details_log", "step_failed"),
    ("details_log", "run_failed"),
    ("central_log", "run_failed"),
]


@pytest.fixture
def data_dir(tmp_path):
    requests = [
        make_request(1),
        make_request(2, cpgn_type="loyalty"),
        make_request(3, cpgn_type="unknown"),
        make_request(4, locale_name="en_us_x"),
    ]
    tier_definition = make_definition(
        2, "%%c.terms%%", var_source="tbl|config_loyalty.tier"
    )
    definitions = [
        make_definition(1),
        tier_definition,
        make_definition(4, "%%h.no_such_column%%"),
    ]
    loyalty = {
        "config_loyalty": [dict(row_id=1, tpid=1, eapid=0, tier="pebble", terms="none")]
    }
    tables = mailing(requests, definitions, [make_hotel(1, 5, "Seaview")])
    return write_tables(tmp_path, tables | loyalty)


@pytest.fixture
def publication(spark, tmp_path):
    return Publication(spark, str(tmp_path / "output"))


def corrupt_file(data_dir, table, part_index=0):
    """Overwrite a Parquet part file with dummy bytes and return a callback that restores it."""
    file = Path(data_dir) / f"{table}.parquet" / f"part-{part_index}.parquet"
    original_bytes = file.read_bytes()
    file.write_bytes(b"this is not Parquet")
    return lambda: file.write_bytes(original_bytes)


def latest_outcomes(publication):
    return dict(
        publication.runs().orderBy("batch").select("run_id", "outcome").collect()
    )


def collect_events(log_df, run_id):
    run_events_df = log_df.filter(F.col("run_id") == run_id)
    return run_events_df.orderBy("seq").select("log_table", "status").collect()


def test_steps_are_logged_on_completion_with_per_step_timings(
    spark, data_dir, publication
):
    succeeded, _, rejected, incomplete = sorted(
        live_run_progress(spark, data_dir, publication.store.path).collect()
    )
    assert succeeded[1:3] == ("parameters_ok", "ended") and min(succeeded[5:]) > 0
    assert (
        timedelta(milliseconds=sum(succeeded[5:]))
        < succeeded.ended_at - succeeded.began_at
    )
    assert rejected[1:3] == ("run_failed", "run_failed") and rejected[5:] == (
        None,
        None,
        None,
    )
    assert incomplete[1:3] == ("parameters_ok", "run_failed")
    assert incomplete[5:] == (succeeded.import_ms, None, None)
    assert rejected.ended_at < incomplete.ended_at < succeeded.ended_at

    end_times = [
        row.end_date
        for row in sorted(publication.audit().filter("run_id = 1").collect())
    ]
    assert end_times == sorted(end_times) and len(set(end_times)) == 5

    overflow_df = (
        publication.runs().filter("run_id = 1").withColumn("entry_count", F.lit(2**31))
    )
    assert (
        audit_rows(overflow_df, [NOON]).filter("status = 'ended'").first().row_counts
        is None
    )
