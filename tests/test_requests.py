"""Tests for launch dates, request validation and run folders. The email addresses are synthetic."""

from datetime import date, datetime

import pytest

from mailweave.plans import requests
from tests.support import mailing, make_request, session_settings, write_tables


def make_proof_request(run_id, **overrides):
    """Build a valid request for a manual test send, then apply any overrides."""
    defaults = dict(job_type="test", test_type="MANUAL", run_date="2024-02-29")
    return (
        make_request(
            run_id, campaign_id=8, email_address="proof@qa.invalid", **defaults
        )
        | overrides
    )


def collect_by_run_id(df, *columns):
    return [tuple(row) for row in df.orderBy("run_id").select(*columns).collect()]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_production_launch_date_rolls_over_at_9pm_pacific(spark, tmp_path, zone):
    expected_dates = {
        datetime(2024, 1, 16, 4, 59, 59, 999999): date(2024, 1, 15),
        datetime(2024, 1, 16, 5): date(2024, 1, 16),
        datetime(2024, 7, 16, 3, 59, 59): date(2024, 7, 15),
        datetime(2024, 7, 16, 4): date(2024, 7, 16),
        datetime(2024, 7, 16, 20): date(2024, 7, 16),
    }
    rows = [
        make_request(run_id, submitted_at=timestamp)
        for run_id, timestamp in enumerate(expected_dates)
    ]
    data_dir = write_tables(tmp_path, {"run_requests": rows})
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        dates = collect_by_run_id(requests.launch_dates(spark, data_dir), "launch_date")
        rollovers = collect_by_run_id(
            requests.launch_date_rollovers(spark, data_dir), "run_id"
        )
    assert dates == [(day,) for day in expected_dates.values()]
    assert rollovers == [(1,), (3,)]


def test_run_date_must_be_valid_and_match_exact_format(spark, tmp_path):
    run_dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024",
        None,
    ]
    rows = [
        make_proof_request(run_id, run_date=run_date)
        for run_id, run_date in enumerate(run_dates)
    ]
    dates_df = requests.launch_dates(
        spark, write_tables(tmp_path, {"run_requests": rows})
    )
    assert (
        collect_by_run_id(dates_df, "launch_date")
        == [(date(2024, 2, 29),)] + [(None,)] * 6
    )


def test_validation_reports_first_failure_and_clears_unused_options(spark, tmp_path):
    rows = [
        make_proof_request(1),
        make_proof_request(2, test_type="AUTOTEST"),
        make_proof_request(3, test_type="BACKUP"),
        make_proof_request(4, job_type="prod", run_date="never"),
        make_proof_request(5, locale_name="enus", job_type=None),
        make_proof_request(6, locale_name="EN_us"),
        make_proof_request(7, job_type="Test", env_type=None),
        make_proof_request(8, test_type="manual", run_date=None),
    ]
    validated_df = requests.validate_run_requests(
        spark, write_tables(tmp_path, mailing(rows, [], []))
    )
    assert collect_by_run_id(
        validated_df, "status", "campaign_id", "email_address"
    ) == [
        ("valid", 8, "proof@qa.invalid"),
        ("valid", None, "proof@qa.invalid"),
        ("valid", None, None),
        ("valid", None, None),
        ("bad_locale", None, None),
        ("no_config", None, None),
        ("bad_job_type", None, None),
        ("bad_test_type", None, None),
    ]


def test_reruns_share_a_folder_and_are_numbered_by_time_then_id(spark, tmp_path):
    rows = [
        make_request(3),
        make_request(2),
        make_request(4, submitted_at=datetime(2024, 5, 1, 18)),
        make_proof_request(1),
    ]
    folders_df = requests.run_folders(
        spark, write_tables(tmp_path, mailing(rows, [], []))
    )
    prod_folder = "Environment_prod/Job_prod/2024-05-01/en_us/marketing"
    assert collect_by_run_id(folders_df, "folder", "attempt_no", "attempt_count") == [
        ("Environment_prod/Job_test/Test_MANUAL/2024-02-29/en_us/marketing", 1, 1),
        (prod_folder, 2, 3),
        (prod_folder, 3, 3),
        (prod_folder, 1, 3),
    ]
