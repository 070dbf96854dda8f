"""Streaming jobs that monitor the audit log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.sinks.stored_table import StoredTable
from mailweave.sources.tables import Tables
from mailweave.streaming.runner import deduplicate_stream, process_batches
from mailweave.workspace import new_folder

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
STALL_TIMEOUT = timedelta(minutes=30)

WINDOW_KEY = ["source_id", "window_start"]
WINDOW_SCHEMA = "source_id bigint, window_start timestamp_ntz, attempts bigint, failed_attempts bigint"


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total and failed attempts per process in each 24-hour sliding window with a failure.

    Streams don't support distinct counts. Instead, each attempt emits one event per window when
    it is first seen and another when it first fails, and these events are counted.
    """
    output_dir = output_dir or new_folder(spark, "failure_stream")
    totals = StoredTable(
        spark, f"{output_dir}/periods", StructType.fromDDL(WINDOW_SCHEMA), WINDOW_KEY
    )

    def update_totals(new_events: DataFrame, label: str) -> None:
        counts = new_events.groupBy(*WINDOW_KEY).agg(
            F.count_if(~F.col("failure")).alias("attempts"),
            F.count_if("failure").alias("failed_attempts"),
        )
        previous_totals = totals.read().join(counts, WINDOW_KEY, "left_semi")
        sums = (F.sum(name).alias(name) for name in ("attempts", "failed_attempts"))
        updated = counts.unionByName(previous_totals).groupBy(*WINDOW_KEY).agg(*sums)
        totals.merge(updated.withColumn("deleted", F.lit(False)), once_for=label)

    window_start = F.window("end_date", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
        "window_start"
    )
    failure_flags = F.when(F.col("is_complete") == 0, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    events = (
        Tables(spark, data_dir)
        .stream("audit_log", files_per_batch)
        .withColumn("failure", F.explode(failure_flags))
        .select("source_id", window_start, "attempt_id", "failure")
    )
    process_batches(
        deduplicate_stream(events), f"{output_dir}/checkpoint", update_totals
    )
    return totals.read().filter(F.col("failed_attempts") > 0)


def stream_stalled_attempts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect started attempts with no end event within the timeout, since crashes log no failure.

    An end event timestamped within the timeout retracts the alert, however late it arrives.
    """
    is_start = F.col("status") == "started"
    is_end = F.col("status").isin("ended", "run_failed")
    first_start = F.min(F.when(is_start, F.struct("start_date", "log_id", "source_id")))
    attempts = (
        Tables(spark, data_dir)
        .stream("audit_log", files_per_batch)
        .filter(is_start | is_end)
        .groupBy("attempt_id")
        .agg(
            first_start["source_id"].alias("source_id"),
            first_start["start_date"].alias("began_at"),
            F.min(F.when(is_end, F.col("end_date"))).alias("closed_at"),
        )
    )
    is_overdue = F.col("closed_at") > F.col("began_at") + F.lit(STALL_TIMEOUT)
    is_stalled = F.col("began_at").isNotNull() & (
        F.col("closed_at").isNull() | is_overdue
    )
    output_dir = output_dir or new_folder(spark, "stall_stream")
    alerts = StoredTable(spark, f"{output_dir}/alerts", attempts.schema, ["attempt_id"])

    def update_alerts(batch_df: DataFrame, _label: str) -> None:
        alerts.merge(batch_df.withColumn("deleted", ~is_stalled))

    process_batches(attempts, f"{output_dir}/checkpoint", update_alerts)
    return alerts.read()
