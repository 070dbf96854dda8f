"""Recipient queries: content joins, template rendering and send suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.jobs.outbox import assemble_mails
from mailweave.jobs.preparation import active_definitions, request_outcomes
from mailweave.jobs.serving import serve_pending
from mailweave.operators.gates import filter_successful_runs, unknown_recipient_columns
from mailweave.operators.lookups import Lookups
from mailweave.operators.recipients import Audience, sample_proof_recipients
from mailweave.operators.rendering import render_templates
from mailweave.sinks.publication import Publication
from mailweave.sinks.stored_table import store_table
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize, new_folder


def traveler_content_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recipient to the content values required by their campaign's templates."""
    return _load_audience(spark, data_dir).content()


def render_module_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every template in each recipient's campaign with their data and content."""
    return render_templates(_load_audience(spark, data_dir))


def suppress_incomplete_recipients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether to send each recipient's e-mail or suppress it as incomplete.

    The output table is partitioned into ``list=send`` and ``list=held_back``.
    """
    tables = Tables(spark, data_dir)
    definitions = active_definitions(tables).parsed_once()
    published_runs = materialize(
        filter_successful_runs(request_outcomes(tables, definitions)).select("run_id")
    )
    lookups = Lookups(definitions, tables.content, published_runs)
    decisions = Audience(tables["travelers"], definitions, lookups).send_decisions(
        published_runs
    )
    output_df = decisions.withColumn(
        "list", F.when(F.col("decision") == "send", "send").otherwise("held_back")
    )
    return store_table(
        output_df, output_dir or new_folder(spark, "recipients"), ["list"]
    ).drop("list")


def mail_outbox_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all runs and replace the outbox with the e-mails renderable from their folders."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "mailing")
    publication = Publication(spark, f"{output_dir}/publication")
    serve_pending(tables, publication)
    return store_table(assemble_mails(tables, publication), f"{output_dir}/outbox")


def lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each template variable's lookup hit rate across the run's recipients."""
    return _load_audience(spark, data_dir).hit_rates()


def top_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing keys affecting the most recipients per site and table, for editors."""
    return _load_audience(spark, data_dir).most_missed_keys()


def misdirected_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients who would receive the wrong content due to composite key collisions."""
    return _load_audience(spark, data_dir).misdirected()


def missing_recipient_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and fields that templates require but the recipient table lacks."""
    tables = Tables(spark, data_dir)
    return unknown_recipient_columns(
        active_definitions(tables).parsed, tables["travelers"]
    )


def audience_pruned_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's lookups, pruned to the entries its recipients need."""
    entries = _load_audience(spark, data_dir).requested_entries()
    return store_table(entries, output_dir or new_folder(spark, "pruned_lookup"))


def sample_test_sends(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample a few recipients per campaign and loyalty tier for e-mail proofreading."""
    return sample_proof_recipients(Tables(spark, data_dir)["travelers"], seed)


def _load_audience(spark: SparkSession, data_dir: str) -> Audience:
    tables = Tables(spark, data_dir)
    definitions = active_definitions(tables)
    return Audience(
        tables["travelers"], definitions, Lookups(definitions, tables.content)
    )
