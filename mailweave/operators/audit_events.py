"""Build the audit log rows for each run.

A run has four steps: validate parameters, import definitions, build lookups and publish them.
The `timestamps` arguments hold naive UTC datetimes: the time processing started, followed by the
end time of each step so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions import clock
from mailweave.functions.parameters import JOB_TYPES, is_one_of

PARAMETERS, IMPORT, LOOKUPS, PUBLICATION = range(4)
STATUSES_BY_STEP = (
    ["started", "parameters_ok"],
    ["imported"],
    ["complete"],
    ["finished", "ended"],
)
PROGRESS_STATUSES = list(chain(*STATUSES_BY_STEP))
# The last of these goes to the central log.
FAILURE_STATUSES = ["step_failed", "run_failed", "run_failed"]

DETAILS_LOG = "details_log"
CENTRAL_LOG = "central_log"
TEST_SUFFIX = "_lts"
BACKUP_SUFFIX = "_backup"

# Audit tables store empty values as a single space.
BLANK_VALUE = " "


def audit_rows(runs: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each run's events, numbered by ``seq``, with ``log_table`` and the nine audit columns.

    `runs` holds each run's outcome and stored ``entry_count``. A run logs its successful steps,
    followed by its failure, if any. An event spans from the run's submission to the end of its
    step, in Pacific time. A request without a valid job type maps to no audit table and is not
    logged.
    """
    return _to_log_rows(
        _explode_statuses(runs, _failing_step()),
        F.col("submitted_at"),
        _event_end_time(timestamps),
    )


def with_failed_step(
    runs: DataFrame, previous: DataFrame | None, step: int, step_failed: bool
) -> DataFrame:
    """Add ``failed_at``: the step at which each run failed, if any, as of the end of `step`.

    `previous` is the result for the preceding step. If `step_failed`, all runs are marked failed.
    """
    failed_at = F.when(F.lit(step_failed) | (_failing_step() <= step), step)
    if previous is None:
        return runs.withColumn("failed_at", failed_at)
    joined = runs.drop("failed_at").join(
        previous.select("run_id", "failed_at"), "run_id"
    )
    return joined.withColumn("failed_at", F.coalesce("failed_at", failed_at))


def build_progress_events(runs: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the events of the step that just ended, each timed from the start of its work.

    `runs` is the output of `with_failed_step`. ``elapsed_ms`` is included because it can't be
    derived from Pacific times across a daylight saving transition.
    """
    events = _explode_statuses(
        runs, F.coalesce("failed_at", F.lit(len(STATUSES_BY_STEP)))
    )
    start = _timestamp_at(
        timestamps, F.when(F.col("status") == "run_failed", 0).otherwise(F.col("step"))
    )
    elapsed_ms = F.floor(
        1000 * clock.seconds_between(start, _event_end_time(timestamps))
    ).cast("bigint")
    step_events = events.filter(F.col("step") == len(timestamps) - 2)
    return _to_log_rows(
        step_events, start, _event_end_time(timestamps), elapsed_ms.alias("elapsed_ms")
    )


def summarize_progress(log: DataFrame) -> DataFrame:
    """Summarize a `build_progress_events` log per run: last status, time span and step durations."""
    duration_cols = {
        "imported": "import_ms",
        "complete": "build_ms",
        "ended": "write_ms",
    }
    sort_key = F.struct("batch", "seq")
    return log.groupBy("run_id").agg(
        F.max_by("status", sort_key).alias("status"),
        F.min_by("start_date", sort_key).alias("began_at"),
        F.max_by("end_date", sort_key).alias("ended_at"),
        *(
            F.max_by("elapsed_ms", F.when(F.col("status") == status, sort_key)).alias(
                name
            )
            for status, name in duration_cols.items()
        ),
    )


def _failing_step() -> Column:
    """Map ``outcome`` to the step that failed, or to one past the last step if it is 'ok'."""
    outcome = F.col("outcome")
    return (
        F.when(outcome == "ok", len(STATUSES_BY_STEP))
        .when(outcome == "missing_column", LOOKUPS)
        .when(outcome == "bad_parameters", PARAMETERS)
        .otherwise(IMPORT)
    )


def _explode_statuses(runs: DataFrame, failed_at: Column) -> DataFrame:
    """Explode each run into one row per logged ``status``, with ``seq`` and ``step``."""

    def make_event(status: str, step: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), step.alias("step"))

    steps = enumerate(STATUSES_BY_STEP)
    progress_events = F.array(
        *(
            make_event(status, F.lit(step))
            for step, statuses in steps
            for status in statuses
        )
    )
    failure_events = F.array(
        *(make_event(status, failed_at) for status in FAILURE_STATUSES)
    )
    failed_run_events = F.concat(
        F.filter(progress_events, lambda event: event["step"] < failed_at),
        failure_events,
    )
    events = F.when(failed_at < len(STATUSES_BY_STEP), failed_run_events).otherwise(
        progress_events
    )
    return (
        runs.filter(is_one_of("job_type", *JOB_TYPES))
        .drop("status")
        .select("*", F.posexplode(events).alias("place", "event"))
        .select("*", "event.*", (F.col("place") + 1).alias("seq"))
    )


def _to_log_rows(
    events: DataFrame, start: Column, end: Column, *extra_cols: Column
) -> DataFrame:
    status = F.col("status")
    step_offsets = F.lit(
        [
            sum(map(len, STATUSES_BY_STEP[:step]))
            for step in range(len(STATUSES_BY_STEP))
        ]
    )
    is_central = F.col("seq") == step_offsets[F.col("step")] + len(FAILURE_STATUSES)
    log_name = F.when(is_central, CENTRAL_LOG).otherwise(DETAILS_LOG)
    error = F.when(status == "step_failed", F.col("outcome")).when(
        status == "run_failed", "Error"
    )
    has_output = status.isin("complete", "finished", "ended")
    # The audit column is an int, so a count that overflows it is logged as null.
    row_count = F.col("entry_count").try_cast("int")
    return events.select(
        "run_id",
        "seq",
        F.concat(log_name, _log_suffix()).alias("log_table"),
        F.col("process_name").alias("source_name"),
        F.col("process_id").alias("source_id"),
        status.isin(PROGRESS_STATUSES).cast("int").alias("is_complete"),
        "status",
        clock.pacific_time(start).alias("start_date"),
        clock.pacific_time(end).alias("end_date"),
        error.otherwise(BLANK_VALUE).alias("error_message"),
        F.when(has_output, row_count).otherwise(0).alias("row_counts"),
        F.when(has_output, F.col("folder")).otherwise(BLANK_VALUE).alias("file_path"),
        *extra_cols,
    )


def _timestamp_at(timestamps: Sequence[datetime], index: Column) -> Column:
    """Return the timestamp at `index`, or the last one if `index` is past the end."""
    timestamp_array = F.lit([ts.isoformat() for ts in timestamps]).cast(
        "array<timestamp_ntz>"
    )
    return timestamp_array[F.least(index, F.lit(len(timestamps) - 1))]


def _event_end_time(timestamps: Sequence[datetime]) -> Column:
    return _timestamp_at(
        timestamps, F.when(F.col("status") == "started", 0).otherwise(F.col("step") + 1)
    )


def _log_suffix() -> Column:
    return (
        F.when(is_one_of("job_type", "prod"), "")
        .when(is_one_of("test_type", "BACKUP"), BACKUP_SUFFIX)
        .otherwise(TEST_SUFFIX)
    )
