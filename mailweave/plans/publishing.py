"""The end-to-end batch job: publishing, reruns, restarts and text exports."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailweave import cli
from mailweave.jobs.preparation import (
    active_definitions,
    load_validated_requests,
    request_outcomes,
)
from mailweave.jobs.serving import ServingOptions, serve_pending
from mailweave.operators import dictionaries
from mailweave.operators.audit_events import summarize_progress
from mailweave.operators.definitions import SCOPE_COLUMNS
from mailweave.operators.gates import filter_successful_runs
from mailweave.operators.requests import REQUEST_ORDER, get_first_attempts
from mailweave.operators.sequences import latest_per_key
from mailweave.sinks.batches import Batch
from mailweave.sinks.progress_log import ProgressLog
from mailweave.sinks.publication import Publication
from mailweave.sinks.text_export import JsonExport, LiteralExport
from mailweave.sources.tables import CONTENT_TABLES, Tables
from mailweave.workspace import materialize, new_folder


def content_lookup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all run requests and return the published entries."""
    return _published(spark, data_dir, output_dir).entries()


def job_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all run requests and return the logged progress and failure events."""
    audit = _published(spark, data_dir, output_dir).audit()
    return audit.drop("end_date", "row_counts", "file_path")


def publish_without_row_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all requests without ``row_id``, deduplicating content by latest ``updated_at``."""
    tables = Tables(spark, data_dir)
    content = {name: df.drop("row_id") for name, df in tables.content.items()}
    output_dir = output_dir or new_folder(spark, "publication")
    publication = Publication(spark, output_dir, provenance="updated_at timestamp_ntz")
    options = ServingOptions(order_columns=dict.fromkeys(CONTENT_TABLES, "updated_at"))
    serve_pending(tables.with_content(content), publication, options=options)
    return publication.entries()


def live_run_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all requests with a progress log, and report each run's steps from that log.

    ``early_status`` is the status shown in the log right after parameter validation.
    """
    output_dir = output_dir or new_folder(spark, "publication")
    log = _ObservedProgressLog(spark, f"{output_dir}/progress")
    _published(spark, data_dir, output_dir, ServingOptions(progress=log))
    early_progress = summarize_progress(log.first_view or log.read())
    return (
        early_progress.select("run_id", F.col("status").alias("early_status"))
        .join(summarize_progress(log.read()), "run_id")
        .withColumnRenamed("status", "final_status")
    )


def single_run_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute the largest production run through the CLI and return its folder's entries."""
    output_dir = output_dir or new_folder(spark, "publication")
    publication = Publication(spark, output_dir)
    request = _largest_production_request(Tables(spark, data_dir))
    if request is None:
        return publication.entries().filter(F.lit(False))
    parameters = {"data_dir": data_dir, "output_dir": output_dir, **request.asDict()}
    arguments = [
        f"--{name}={value}" for name, value in parameters.items() if value is not None
    ]
    cli.execute(spark, ["run", *arguments])
    run = publication.runs().filter(F.col("run_id") == request.run_id).first()
    return publication.folder_entries(run.folder)


def replace_run_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every folder's first attempt, then all reruns; report its state after each step."""
    tables = Tables(spark, data_dir)
    publication = Publication(spark, output_dir or new_folder(spark, "publication"))
    first_attempts = materialize(get_first_attempts(load_validated_requests(tables)))
    first_requests = tables["run_requests"].join(first_attempts, "run_id", "left_semi")

    serve_pending(tables.replacing({"run_requests": first_requests}), publication)
    initial_sizes = publication.folder_sizes().toDF(
        "folder", "first_run_id", "first_entries"
    )
    serve_pending(tables, publication)
    final_sizes = publication.folder_sizes().toDF(
        "folder", "final_run_id", "final_entries"
    )
    return (
        first_attempts.select("folder")
        .join(initial_sizes, "folder", "left")
        .join(final_sizes, "folder", "left")
        .fillna(0, ["first_entries", "final_entries"])
    )


def resume_stopped_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: kill the job just before its second commit, then restart it.

    Returns each request's final outcome and its stored entry and audit row counts.
    """
    tables = Tables(spark, data_dir)
    publication = Publication(spark, output_dir or new_folder(spark, "publication"))
    with suppress(_SimulatedKill):
        serve_pending(
            tables, _KilledAtSecondCommit(spark, publication.store.path), waves=2
        )
    serve_pending(tables, publication)

    entries = (
        publication.entries()
        .groupBy("run_id")
        .agg(F.count("*").alias("stored_entries"))
    )
    events = publication.audit().groupBy("run_id").agg(F.count("*").alias("audit_rows"))
    runs = publication.runs().select("run_id", "outcome")
    return runs.join(entries, "run_id", "left").join(events, "run_id", "left").fillna(0)


def dictionary_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each folder's dictionary as JSON, then read it back and return summary counts."""
    export = JsonExport()
    publication = _published(
        spark, data_dir, output_dir, ServingOptions(exports=[export])
    )
    return dictionaries.summarize(export.dictionaries(publication))


def legacy_literal_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each folder's dictionary as a single Python literal and return the file contents."""
    export = LiteralExport()
    return export.read(
        _published(spark, data_dir, output_dir, ServingOptions(exports=[export]))
    )


class _SimulatedKill(BaseException):
    """Simulates a process kill by bypassing the job's error handling and logging."""


class _KilledAtSecondCommit(Publication):
    def publish(self, batch: Batch, timestamps: Sequence[datetime]) -> None:
        if self.store.committed():
            raise _SimulatedKill
        super().publish(batch, timestamps)


class _ObservedProgressLog(ProgressLog):
    """A progress log that captures a snapshot after its first append."""

    first_view: DataFrame | None = None

    def append(self, events: DataFrame) -> None:
        super().append(events)
        self.first_view = self.first_view or self.read()


def _published(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    options: ServingOptions = ServingOptions(),
) -> Publication:
    publication = Publication(spark, output_dir or new_folder(spark, "publication"))
    serve_pending(Tables(spark, data_dir), publication, options=options)
    return publication


def _largest_production_request(tables: Tables) -> Row | None:
    """Return the latest successful prod request for the point of sale with the most hotel rows."""
    definitions = active_definitions(tables)
    request_columns = tables["run_requests"].columns
    launches = (
        filter_successful_runs(request_outcomes(tables, definitions))
        .filter(F.col("job_type") == "prod")
        .join(definitions.scopes(), "run_id")
        .select(*SCOPE_COLUMNS, *request_columns)
    )
    return (
        latest_per_key(launches, SCOPE_COLUMNS, REQUEST_ORDER)
        .join(
            tables["hotel_content"].groupBy(*SCOPE_COLUMNS).count(),
            SCOPE_COLUMNS,
            "left",
        )
        .orderBy(*map(F.desc_nulls_last, ["count", *REQUEST_ORDER]))
        .select(*request_columns)
        .first()
    )
