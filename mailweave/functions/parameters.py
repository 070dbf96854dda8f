"""Column expressions derived from the parameters of a run request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailweave.functions import clock
from mailweave.functions.templates import second_segment

JOB_TYPES = ("prod", "test")
ENV_TYPES = ("prod", "test")
CAMPAIGN_TYPES = ("loyalty", "marketing")
TEST_TYPES = ("MANUAL", "AUTOTEST", "BACKUP")


def is_one_of(name: str, *allowed: str) -> Column:
    """Check whether the parameter `name` has an allowed value. Returns false for null."""
    return F.coalesce(F.col(name).isin(*allowed), F.lit(False))


def environment() -> Column:
    """Return the request's environment: 'prod' if ``env_type`` is exactly 'prod', else 'test'."""
    return F.when(is_one_of("env_type", "prod"), "prod").otherwise("test")


def country() -> Column:
    """Extract the country: ``CA`` from ``fr_ca`` or ``fr_ca_xkd``; null without an underscore."""
    return F.upper(second_segment(F.col("locale_name"), "_"))


def config_locale() -> Column:
    """Format the locale for the process configuration, e.g. ``fr_CA``."""
    return F.concat(F.substring_index("locale_name", "_", 1), F.lit("_"), country())


def mailing_locale() -> Column:
    """Format the locale for lookup keys, without the site tag, e.g. ``fr_ca``."""
    locale_name = F.col("locale_name")
    return F.when(
        locale_name.contains("_"), F.lower(F.substring_index(locale_name, "_", 2))
    )


def launch_date(rollover: bool = True) -> Column:
    """Derive the launch date from ``submitted_at`` for production runs, else from ``run_date``."""
    prod_date = clock.production_date(F.col("submitted_at"), rollover)
    return F.when(is_one_of("job_type", "prod"), prod_date).otherwise(
        clock.parse_strict_date(F.col("run_date"))
    )


def folder(launch_date_col: Column) -> Column:
    """Build the folder path for a valid request and its launch date. Reruns get the same path."""
    return F.concat_ws(
        "/",
        F.concat(F.lit("Environment_"), "env_type"),
        F.concat(F.lit("Job_"), "job_type"),
        F.when(is_one_of("job_type", "test"), F.concat(F.lit("Test_"), "test_type")),
        launch_date_col.cast("string"),
        "locale_name",
        "cpgn_type",
    )
