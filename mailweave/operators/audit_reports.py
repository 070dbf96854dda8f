"""Audit log reports. An *attempt* is one invocation of the job; timestamps are used as logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions.clock import seconds_between
from mailweave.operators.audit_events import (
    BACKUP_SUFFIX,
    CENTRAL_LOG,
    DETAILS_LOG,
    TEST_SUFFIX,
)
from mailweave.operators.gates import TABLE_SEPARATOR
from mailweave.operators.sequences import running_total, collapse_streaks

MISSING_OBJECT_PATTERN = r"(?s)\A(missing_table|missing_column): (.*)"


def summarize_attempts(log: DataFrame) -> DataFrame:
    """Return one row per attempt with its process, run mode, time span and outcome."""
    outcome = (
        F.when(F.bool_or(F.col("is_complete") == 0), "failed")
        .when(F.bool_or(F.col("status") == "ended"), "ok")
        .otherwise("unfinished")
    )
    return log.groupBy("attempt_id").agg(
        F.min("source_id").alias("source_id"),
        _run_mode(F.bool_or).alias("run_mode"),
        F.min("start_date").alias("began_at"),
        F.max("end_date").alias("ended_at"),
        outcome.alias("outcome"),
        F.count_distinct(F.when(F.col("is_complete") == 1, F.col("status"))).alias(
            "steps_done"
        ),
        _first_error().alias("first_error"),
    )


def duration_percentiles(log: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum duration per production process and step.

    Percentiles come from the cumulative counts of a histogram with one-millisecond buckets.
    """
    group_cols = ["source_id", "status"]
    duration_ms = F.floor(
        seconds_between(F.col("start_date"), F.col("end_date")) * 1000
    ).cast("bigint")
    histogram = (
        log.filter((F.col("log_table") == DETAILS_LOG) & (F.col("is_complete") == 1))
        .groupBy("attempt_id", "status")
        .agg(
            F.min_by("source_id", "log_id").alias("source_id"),
            F.min_by(duration_ms, "log_id").alias("ms"),
        )
        .filter(F.col("ms") >= 0)
        .groupBy(*group_cols, "ms")
        .count()
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("running_total") * 100 >= F.col("group_total") * percent
        return F.min(F.when(reaches_rank, F.col("ms"))).alias(f"p{percent}_ms")

    duration_seconds = F.floor(F.col("ms") / 1000)
    return (
        running_total(
            histogram, group_cols, ["ms"], F.col("count"), block=duration_seconds
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("step_count"),
            percentile(50),
            percentile(95),
            F.max("ms").alias("max_ms"),
        )
    )


def failure_rates(attempts: DataFrame, process_config: DataFrame) -> DataFrame:
    """Compute attempt failure rates per locale and month, per locale, and overall."""
    month = F.trunc(F.to_date("began_at"), "month").alias("month_start")
    counts = {
        "attempts": F.count("*"),
        "failed": F.count_if(F.col("outcome") == "failed"),
        "unfinished": F.count_if(F.col("outcome") == "unfinished"),
    }
    per_process = attempts.groupBy("source_id", month).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    locales = process_config.select(F.col("id").alias("source_id"), "locale")
    grain = F.get(F.lit(["month", "locale", None, "all"]), F.grouping_id().cast("int"))
    return (
        per_process.join(locales, "source_id", "left")
        .fillna({"locale": "unknown"})
        .rollup("locale", "month_start")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in counts))
        .select("grain", "locale", "month_start", *counts)
        .withColumn("failure_rate", F.col("failed") / F.col("attempts"))
    )


def failures_by_table(log: DataFrame) -> DataFrame:
    """Count failed attempts and processes per reason and content table named in error messages."""
    message = F.col("error_message")
    tables = F.split(
        F.regexp_extract(message, MISSING_OBJECT_PATTERN, 2), TABLE_SEPARATOR
    )
    return (
        log.filter(
            (F.col("status") == "step_failed") & message.rlike(MISSING_OBJECT_PATTERN)
        )
        .withColumn("reason", F.regexp_extract(message, MISSING_OBJECT_PATTERN, 1))
        .withColumn("table_name", F.explode(F.array_remove(tables, "")))
        .groupBy("reason", "table_name")
        .agg(
            F.count_distinct("attempt_id").alias("attempts"),
            F.count_distinct("source_id").alias("processes"),
            F.min("end_date").alias("first_seen"),
            F.max("end_date").alias("last_seen"),
        )
    )


def find_outages(attempts: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per production process, with their recovery times."""
    finished_attempts = attempts.filter(
        (F.col("run_mode") == "prod") & (F.col("outcome") != "unfinished")
    )
    order_cols = ["began_at", "attempt_id"]
    history = finished_attempts.select("source_id", *order_cols, "ended_at", "outcome")
    return (
        collapse_streaks(history, ["source_id"], order_cols, "outcome")
        .filter(F.col("outcome") == "failed")
        .select(
            "source_id",
            F.col("attempt_id").alias("first_attempt_id"),
            "began_at",
            F.col("streak_length").alias("failed_attempts"),
            F.col("following.ended_at").alias("recovered_at"),
        )
    )


def unreconciled_failures(log: DataFrame) -> DataFrame:
    """Find attempts whose failure row counts differ between the detail and central logs."""
    log_tables = [
        name + suffix
        for name in (DETAILS_LOG, CENTRAL_LOG)
        for suffix in ("", TEST_SUFFIX, BACKUP_SUFFIX)
    ]
    is_central = F.col("log_table").startswith(CENTRAL_LOG)
    finding = (
        F.when(F.col("central_rows") == 0, "missing_central")
        .when(F.col("detail_rows") == 0, "missing_detail")
        .otherwise("count_mismatch")
    )
    return (
        log.filter(
            (F.col("status") == "run_failed") & F.col("log_table").isin(log_tables)
        )
        .groupBy("attempt_id", _run_mode().alias("run_mode"))
        .agg(
            F.count_if(~is_central).alias("detail_rows"),
            F.count_if(is_central).alias("central_rows"),
        )
        .filter(F.col("detail_rows") != F.col("central_rows"))
        .withColumn("finding", finding)
    )


def daily_peak_concurrency(attempts: DataFrame) -> DataFrame:
    """Compute the number of active attempts and the peak concurrency for each day.

    Each attempt emits +1 when it starts (or at midnight, if it started on an earlier day) and -1
    when it ends. The running total of these deltas is the number of concurrent attempts.
    """
    began_at = F.col("began_at")
    ended_at = F.col("ended_at")
    inclusive_end = ended_at - F.expr("INTERVAL 1 MICROSECOND")
    attempt_days = attempts.filter(ended_at > began_at).withColumn(
        "log_day", F.explode(F.sequence(F.to_date(began_at), F.to_date(inclusive_end)))
    )
    start = F.greatest(began_at, F.col("log_day").cast("timestamp_ntz"))
    deltas = attempt_days.select(
        "log_day",
        F.stack(F.lit(2), start, F.lit(1), ended_at, F.lit(-1)).alias("moment", "step"),
    )
    net_deltas = (
        deltas.filter(F.to_date("moment") == F.col("log_day"))
        .groupBy("log_day", "moment")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    second_of_day = (F.hour("moment") * 60 + F.minute("moment")) * 60 + F.second(
        "moment"
    )
    concurrency = F.col("running_total")
    return (
        running_total(
            net_deltas, ["log_day"], ["moment"], F.col("step"), block=second_of_day
        )
        .groupBy("log_day")
        .agg(
            F.sum("starts").alias("attempts"),
            F.max(concurrency).alias("peak"),
            F.min(F.struct(-concurrency, "moment"))["moment"].alias("peak_at"),
        )
    )


def _run_mode(agg_func=lambda condition: condition) -> Column:
    """Derive the run mode from ``log_table``; `agg_func` aggregates each condition over a group."""
    table = F.col("log_table")
    return (
        F.when(agg_func(table.endswith(BACKUP_SUFFIX)), "backup")
        .when(agg_func(table.endswith(TEST_SUFFIX)), "test")
        .otherwise("prod")
    )


def _first_error() -> Column:
    failure = F.struct("end_date", "log_id", "error_message")
    return F.min(F.when(F.col("status") == "step_failed", failure))["error_message"]
