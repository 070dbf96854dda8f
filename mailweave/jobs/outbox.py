"""Build addressed e-mails from published lookups for a downstream mailer. Nothing is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.jobs.preparation import active_definitions, load_validated_requests
from mailweave.operators.lookups import Lookups
from mailweave.operators.recipients import PublishedAudience
from mailweave.operators.rendering import render_templates
from mailweave.operators.skew import salted_join
from mailweave.sinks.publication import Publication
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize


def assemble_mails(tables: Tables, publication: Publication) -> DataFrame:
    """Build one e-mail per recipient with complete content, for each run that owns a folder.

    Test sends go to the tester and are limited to the requested campaign, if any. ``body`` contains
    the recipient's rendered templates joined by newlines, using the published content values.
    """
    folder_owners = publication.holders().select("run_id")
    runs = materialize(
        load_validated_requests(tables).join(folder_owners, "run_id", "left_semi")
    )
    recipients = materialize(_resolve_recipients(tables["travelers"], runs))
    travelers = materialize(
        tables["travelers"].join(recipients, "recipient_id", "left_semi")
    )

    definitions = active_definitions(tables)
    lookups = Lookups(definitions, tables.content, runs.select("run_id"))
    audience = PublishedAudience(travelers, definitions, lookups, publication.entries())
    sendable = audience.send_decisions(runs).filter(F.col("decision") == "send")
    emails = materialize(recipients.join(sendable, "recipient_id", "left_semi"))
    body_parts = F.sort_array(
        F.collect_list(F.struct("module_id", "var_position", "rendered"))
    )
    bodies = (
        render_templates(audience.narrowed_to(emails))
        .groupBy("recipient_id")
        .agg(
            F.array_join(body_parts["rendered"], "\n").alias("body"),
            F.sum("unresolved").alias("unresolved"),
        )
    )
    return emails.join(bodies, "recipient_id", "left").fillna(
        {"body": "", "unresolved": 0}
    )


def _resolve_recipients(travelers: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct recipients of `runs` that have a non-blank ``to_address``."""
    recipients = travelers.select(
        "recipient_id", "run_id", "campaign_id", "email"
    ).distinct()
    run_params = runs.select(
        "run_id",
        "folder",
        "job_type",
        "email_address",
        F.col("campaign_id").alias("only_campaign"),
    )
    joined = salted_join(recipients, run_params, ["run_id"], spread_by=["recipient_id"])
    in_campaign = F.col("only_campaign").isNull() | (
        F.col("only_campaign") == F.col("campaign_id")
    )
    address = F.when(F.col("job_type") == "prod", F.col("email")).otherwise(
        F.col("email_address")
    )
    return joined.filter(in_campaign & (F.trim(address) != "")).select(
        "recipient_id", "run_id", "campaign_id", "folder", address.alias("to_address")
    )
