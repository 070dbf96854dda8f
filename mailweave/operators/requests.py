"""Validate run requests and derive their process, launch date and folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions import clock, parameters
from mailweave.functions.parameters import is_one_of
from mailweave.operators.sequences import running_total

OWN_PROCESS_BRAND = "Brand House"

# The order in which requests take effect.
REQUEST_ORDER = ["submitted_at", "run_id"]


def with_process(
    requests: DataFrame, process_config: DataFrame, brand: str = OWN_PROCESS_BRAND
) -> DataFrame:
    """Add the process under which each request is audited.

    Among the processes matching `brand` and the request's locale, the lowest id is selected.
    """
    processes = (
        process_config.filter(F.col("brand") == brand)
        .groupBy(F.col("locale").alias("config_locale"))
        .agg(
            F.count("*").alias("candidate_count"),
            F.min("id").alias("process_id"),
            F.min_by("process_name", "id").alias("process_name"),
        )
    )
    with_locale = requests.withColumns(
        {"country": parameters.country(), "config_locale": parameters.config_locale()}
    )
    return with_locale.join(processes, "config_locale", "left").fillna(
        {"candidate_count": 0}
    )


def with_launch_dates(requests: DataFrame) -> DataFrame:
    """Add each request's launch date and the local times it is derived from."""
    submitted_at = F.col("submitted_at")
    return requests.withColumns(
        {
            "pacific_time": clock.pacific_time(submitted_at),
            "pacific_date": clock.pacific_time(submitted_at).cast("date"),
            "india_date": clock.india_date(submitted_at),
            "launch_date": parameters.launch_date(),
        }
    )


def check_requests(requests: DataFrame, process_config: DataFrame) -> DataFrame:
    """Validate each request and add its process, launch date, ``status`` and ``folder``.

    The status is 'valid' or the name of the first failed check. Only valid requests get a folder.
    Test-send options are set to null unless the request is valid and its test type uses them.
    """
    enriched = with_launch_dates(with_process(requests, process_config))
    is_valid = F.col("status") == "valid"
    is_valid_test = is_valid & is_one_of("job_type", "test")
    is_manual_test = is_valid_test & is_one_of("test_type", "MANUAL")
    sends_test_email = is_valid_test & is_one_of("test_type", "MANUAL", "AUTOTEST")
    return enriched.withColumn("status", _validation_status()).withColumns(
        {
            "campaign_id": F.when(is_manual_test, F.col("campaign_id")),
            "email_address": F.when(sends_test_email, F.col("email_address")),
            "folder": F.when(is_valid, parameters.folder(F.col("launch_date"))),
        }
    )


def filter_valid_requests(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that passed `check_requests`."""
    return checked_requests.filter(F.col("status") == "valid")


def number_attempts(checked_requests: DataFrame) -> DataFrame:
    """Number the valid requests within each folder, ordered by `REQUEST_ORDER`."""
    valid_requests = filter_valid_requests(checked_requests).select(
        "run_id", "submitted_at", "launch_date", "folder"
    )
    return running_total(valid_requests, ["folder"], REQUEST_ORDER, F.lit(1)).select(
        "run_id",
        "launch_date",
        "folder",
        F.col("running_total").alias("attempt_no"),
        F.col("group_total").alias("attempt_count"),
    )


def get_first_attempts(checked_requests: DataFrame) -> DataFrame:
    """Return the ``run_id`` of the earliest valid request for each ``folder``."""
    first_run_id = F.min_by("run_id", F.struct(*REQUEST_ORDER)).alias("run_id")
    return filter_valid_requests(checked_requests).groupBy("folder").agg(first_run_id)


def _validation_status() -> Column:
    is_test = is_one_of("job_type", "test")
    return (
        F.when(F.col("config_locale").isNull(), "bad_locale")
        .when(F.col("candidate_count") == 0, "no_config")
        .when(~is_one_of("job_type", *parameters.JOB_TYPES), "bad_job_type")
        .when(~is_one_of("env_type", *parameters.ENV_TYPES), "bad_env_type")
        .when(~is_one_of("cpgn_type", *parameters.CAMPAIGN_TYPES), "bad_cpgn_type")
        .when(
            is_test & ~is_one_of("test_type", *parameters.TEST_TYPES), "bad_test_type"
        )
        .when(is_test & F.col("launch_date").isNull(), "bad_run_date")
        .otherwise("valid")
    )
