"""Test as-of lookups in a point of sale with many launches and a frequently updated key."""

import random
import re
from datetime import datetime, timedelta

import pytest

from mailweave.operators.as_of import SUBMISSIONS_PER_BUCKET
from mailweave.jobs.preparation import active_definitions
from mailweave.operators.as_of import SUBMISSIONS_PER_BUCKET, join_by_submission_bucket
from mailweave.operators.lookups import Lookups
from mailweave.plans.lookups import lookup_as_of_submission, lookup_diff_between_runs
from mailweave.sources.tables import Tables
from mailweave.statements import load_statement
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_definition,
    make_hotel,
    mailing,
    physical_plan,
    make_request,
    session_settings,
    write_tables,
)

# Pacific DST starts at 02:00 local time on this date, which must not affect UTC timestamps.
START = datetime(2024, 3, 10)

_rng = random.Random(11)
# Submission and update timestamps often tie, and some updates precede or follow all submissions.
REQUESTS = [
    make_request(run_id, submitted_at=START + timedelta(minutes=_rng.randrange(300)))
    for run_id in range(8 * SUBMISSIONS_PER_BUCKET)
]
HOTELS = [
    make_hotel(
        row_id,
        _rng.choice([None, 5, 5, 5, _rng.randrange(40)]),
        _rng.choice([None, "Seaview", f"edit {row_id}"]),
        updated_at=START + timedelta(minutes=row_id + _rng.randrange(-60, 10)),
    )
    for row_id in range(400)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    definitions = [make_definition(run["run_id"]) for run in REQUESTS]
    return write_tables(
        tmp_path_factory.mktemp("busy"), mailing(REQUESTS, definitions, HOTELS)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_selects_highest_row_id_per_key_as_of_submission(spark, data_dir, zone):
    expected = {
        (run["run_id"], row["hotel_id"]): (
            run["run_id"],
            row["row_id"],
            row["hotel_name"],
        )
        for run in REQUESTS
        for row in HOTELS
        if row["updated_at"] <= run["submitted_at"]
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        entries = lookup_as_of_submission(spark, data_dir).select(
            "run_id", "row_id", "col_value"
        )
        assert row_multiset(entries) == dict.fromkeys(expected.values(), 1)


def test_launches_are_compared_across_buckets(spark, data_dir, like_a_cluster):
    diff = lookup_diff_between_runs(spark, data_dir)
    assert_matches_sql(diff, data_dir, load_statement("lookup_diff_between_runs"))


def test_outlier_timestamp_does_not_skew_submission_buckets(spark, tmp_path):
    timestamps = [START + timedelta(seconds=i) for i in range(320)] + [
        START + timedelta(days=999)
    ]
    requests = [make_request(i, submitted_at=ts) for i, ts in enumerate(timestamps)]
    hotels = [
        make_hotel(i, 5, "edit", updated_at=ts) for i, ts in enumerate(timestamps)
    ]
    definitions = [make_definition(i) for i in range(len(timestamps))]
    tables = Tables(
        spark, write_tables(tmp_path, mailing(requests, definitions, hotels))
    )
    runs = tables["run_requests"].select("run_id", "submitted_at")
    lookups = Lookups(active_definitions(tables), tables.content, runs)
    assert join_by_submission_bucket(
        lookups, lookups.specs
    ).count() <= SUBMISSIONS_PER_BUCKET * len(timestamps)


def test_lookup_partition_count_scales_with_content_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr("mailweave.operators.lookups.CONTENT_ROWS_PER_TASK", 2)
    plan = physical_plan(lookup_as_of_submission(spark, data_dir))
    assert len(re.findall(r", 200\), REPARTITION_BY_NUM", plan)) == 4


def test_diff_partition_count_scales_with_content_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr("mailweave.operators.lookups.CONTENT_ROWS_PER_TASK", 2)
    plan = physical_plan(lookup_diff_between_runs(spark, data_dir))
    assert re.search(r"launch_id#.*, 400\), REPARTITION_BY_NUM", plan)
