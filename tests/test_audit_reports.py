"""Test the reports on a small audit log against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from mailweave.plans import audit
from tests.support import row_multiset, mailing, write_tables

FAILURE_REASON = "missing_column: a#b##a"
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def at(minutes):
    """Return the timestamp `minutes` after 2023-01-31 23:00."""
    return datetime(2023, 1, 31, 23) + timedelta(minutes=minutes)


# Fields: attempt id, log table, status, start minute, end minute, error message.
EVENTS = [
    (1, "details_log", "started", 0, 1, " "),
    (1, "details_log", "started", 0, 9, " "),
    (1, "details_log", "step_failed", 1, 10, FAILURE_REASON),
    (1, "details_log", "run_failed", 0, 10, "Error"),
    (2, "details_log", "started", 10, 12, " "),
    (2, "details_log", "run_failed", 10, 30, "Error"),
    (2, "central_log", "run_failed", 10, 30, "Error"),
    (3, "details_log", "started", 20, 23, " "),
    (3, "details_log", "ended", 80, 70, " "),
    (4, "central_log_lts", "run_failed", 90, 95, "Error"),
    (5, "details_log_backup", "started", 100, 100, " "),
]

EXPECTED = {
    audit.audit_attempt_summary: [
        (1, 5, "prod", at(0), at(10), "failed", 1, FAILURE_REASON),
        (2, 5, "prod", at(10), at(30), "failed", 1, None),
        (3, 5, "prod", at(20), at(70), "ok", 2, None),
        (4, 5, "test", at(90), at(95), "failed", 0, None),
        (5, 77, "backup", at(100), at(100), "unfinished", 1, None),
    ],
    audit.failure_rate_rollup: [
        ("month", "en_US", JANUARY, 3, 2, 0, 2 / 3),
        ("month", "en_US", FEBRUARY, 1, 1, 0, 1.0),
        ("month", "unknown", FEBRUARY, 1, 0, 1, 0.0),
        ("locale", "en_US", None, 4, 3, 0, 0.75),
        ("locale", "unknown", None, 1, 0, 1, 0.0),
        ("all", None, None, 5, 3, 1, 0.6),
    ],
    audit.blamed_table_counts: [
        ("missing_column", name, 1, 1, at(10), at(10)) for name in "ab"
    ],
    audit.outage_episodes: [(5, 1, at(0), 2, at(70))],
    audit.central_log_reconciliation: [
        (1, "prod", 1, 0, "missing_central"),
        (4, "test", 0, 1, "missing_detail"),
    ],
    audit.peak_concurrent_attempts: [
        (date(2023, 1, 31), 3, 2, at(20)),
        (FEBRUARY, 2, 1, at(60)),
    ],
    audit.step_duration_percentiles: [(5, "started", 3, 120_000, 180_000, 180_000)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    log_rows = [
        dict(
            log_id=log_id,
            attempt_id=attempt_id,
            log_table=table,
            source_id=77 if attempt_id == 5 else 5,
            is_complete=int(message == " "),
            status=status,
            start_date=at(start),
            end_date=at(end),
            error_message=message,
        )
        for log_id, (attempt_id, table, status, start, end, message) in enumerate(
            EVENTS
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("log"), mailing([], [], []) | {"audit_log": log_rows}
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, query):
    assert row_multiset(query(spark, data_dir)) == dict.fromkeys(EXPECTED[query], 1)
