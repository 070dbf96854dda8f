"""Audit log reports on job outcomes, durations, outages and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailweave.operators import audit_reports as reports
from mailweave.operators import forecasts
from mailweave.sources.tables import Tables

TRAINING_CUTOFF = date(2023, 10, 1)


def audit_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job attempt, with its time span, outcome and first error."""
    return reports.summarize_attempts(_read_audit_log(spark, data_dir))


def step_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and worst-case duration of each step, per production process."""
    return reports.duration_percentiles(_read_audit_log(spark, data_dir))


def failure_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job failure rates by locale and month, with subtotals and a grand total."""
    processes = Tables(spark, data_dir)["process_config"]
    return reports.failure_rates(audit_attempt_summary(spark, data_dir), processes)


def blamed_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run failures attributed to each content table, based on the failure messages."""
    return reports.failures_by_table(_read_audit_log(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failures per production process, with their recovery times."""
    return reports.find_outages(audit_attempt_summary(spark, data_dir))


def central_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed attempts recorded inconsistently in their detail log and the central log."""
    return reports.unreconciled_failures(_read_audit_log(spark, data_dir))


def peak_concurrent_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent attempts per day, for sizing the cluster and database connections."""
    return reports.daily_peak_concurrency(audit_attempt_summary(spark, data_dir))


def build_duration_model(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual lookup build times for attempts on or after `trained_before`."""
    return forecasts.predict_build_seconds(
        _read_audit_log(spark, data_dir), trained_before
    )


def run_failure_model(
    spark: SparkSession, data_dir: str, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the failure risk and actual outcome for attempts on or after `trained_before`."""
    return forecasts.predict_failures(
        audit_attempt_summary(spark, data_dir), trained_before
    )


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["audit_log"]
