"""Run request queries: process config, launch dates, output folders and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.functions.parameters import launch_date
from mailweave.jobs.preparation import (
    active_definitions,
    load_validated_requests,
    validate_referenced_tables,
    request_outcomes,
)
from mailweave.operators import gates
from mailweave.operators.definitions import extract_specs
from mailweave.operators.requests import number_attempts, with_launch_dates
from mailweave.sinks.stored_table import store_table
from mailweave.sources.tables import Tables
from mailweave.workspace import new_folder


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's parameters, keeping only the test options that its mode uses."""
    validated = load_validated_requests(Tables(spark, data_dir))
    return validated.select("run_id", "status", "campaign_id", "email_address")


def run_process_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's normalized locale and the process under which it is audited."""
    return load_validated_requests(Tables(spark, data_dir)).select(
        "run_id",
        "country",
        "config_locale",
        "candidate_count",
        "process_id",
        "process_name",
    )


def launch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's launch date from Pacific and India time, or from its test date."""
    requests = with_launch_dates(Tables(spark, data_dir)["run_requests"])
    return requests.select(
        "run_id", "pacific_time", "pacific_date", "india_date", "launch_date"
    )


def launch_date_rollovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that launch a day later than they would based on the Pacific date alone."""
    requests = Tables(spark, data_dir)["run_requests"]
    dates = requests.select(
        "run_id",
        launch_date().alias("launch_date"),
        launch_date(rollover=False).alias("date_without_rollover"),
    )
    return dates.filter(F.col("launch_date") != F.col("date_without_rollover"))


def run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's output folder and its attempt number for that folder."""
    return number_attempts(load_validated_requests(Tables(spark, data_dir)))


def route_content_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source store for every table referenced by each run's specs."""
    tables = Tables(spark, data_dir, content_names=())
    return (
        validate_referenced_tables(tables, active_definitions(tables))
        .filter(F.col("table_name").isNotNull())
        .select("run_id", "table_name", "store", "route_id", "route_count")
    )


def missing_table_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables required by a run that have no route or don't exist."""
    tables = Tables(spark, data_dir)
    error_code = F.lit(gates.MISSING_TABLE_CODE).alias("error_code")
    return (
        validate_referenced_tables(tables, active_definitions(tables))
        .filter(F.col("reason").isNotNull())
        .select("run_id", "table_name", "reason", error_code, "spec_count")
    )


def missing_column_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key and content columns referenced by a spec but missing from its table's schema."""
    tables = Tables(spark, data_dir)
    return gates.missing_columns(
        extract_specs(active_definitions(tables).parsed), tables.content
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the job and report whether each request would publish, or which check it fails."""
    tables = Tables(spark, data_dir)
    outcomes = request_outcomes(tables, active_definitions(tables))
    return outcomes.select("run_id", "outcome", "spec_count", "table_count")


def failure_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an alert for each run with missing content, for a downstream mailer to send."""
    tables = Tables(spark, data_dir)
    notices = gates.notices(request_outcomes(tables, active_definitions(tables)))
    return store_table(notices, output_dir or new_folder(spark, "failure_notices"))
