"""Streaming jobs for launch inputs: run requests, variable definitions and recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.jobs.preparation import active_definitions
from mailweave.jobs.serving import serve_pending
from mailweave.operators.definitions import (
    SCOPE_COLUMNS,
    VARIABLE_KEY,
    is_rejected,
    parse_definitions,
    extract_specs,
    with_disposition,
)
from mailweave.operators.gates import filter_successful_runs
from mailweave.operators.hotels import OFFER_KEY, get_latest_offers
from mailweave.operators.recipients import get_recipient_offer_keys
from mailweave.operators.skew import salted_join
from mailweave.sinks.batches import BatchStore
from mailweave.sinks.publication import Publication
from mailweave.sinks.stored_table import BUCKETS, BucketedTable
from mailweave.sources.tables import Tables, file_version
from mailweave.streaming.runner import (
    append_distinct,
    deduplicate_stream,
    process_batches,
)
from mailweave.workspace import materialize, new_folder, scratch_space

OFFER_DETAIL_COLUMNS = ["hotel_name", "image_url", "price"]


def stream_run_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process requests as they arrive, publishing the latest successful run for each folder.

    The publication's run history makes batch replays idempotent and prevents a late-arriving
    request from overwriting a newer one.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "request_stream")
    publication = Publication(spark, f"{output_dir}/publication")

    def process_requests(requests: DataFrame, _label: str) -> None:
        serve_pending(tables.replacing({"run_requests": requests}), publication)

    requests = tables.stream("run_requests", files_per_batch)
    process_batches(requests, f"{output_dir}/checkpoint", process_requests)
    success_counts = (
        filter_successful_runs(publication.runs())
        .groupBy("folder")
        .agg(F.count("*").alias("ok_runs"))
    )
    return publication.folder_sizes().join(success_counts, "folder")


def stream_definition_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate live definitions as they arrive, and count them by run and status.

    Each definition's status is written once to ``definitions``, whose ``quarantine`` partition
    contains the malformed definitions and their raw text. Each spec is written once to ``specs``.
    """
    output_dir = output_dir or new_folder(spark, "definition_stream")
    parsed = parse_definitions(
        Tables(spark, data_dir).stream("var_defs", files_per_batch)
    )
    # The raw text can be very long, so the state stores only its digest for valid definitions.
    text_columns = ("var_source", "var_structure")
    validated = parsed.select(
        *VARIABLE_KEY,
        F.unhex(F.sha2(F.to_json(F.struct(*text_columns)), 256)).alias("digest"),
        "status",
        *(F.when(is_rejected(), F.col(name)).alias(name) for name in text_columns),
    )
    definitions = with_disposition(validated)
    stored = append_distinct(definitions, f"{output_dir}/definitions", ["disposition"])
    append_distinct(extract_specs(parsed), f"{output_dir}/specs")
    return stored.groupBy("run_id", "status").agg(
        F.count("*").alias("definitions"),
        F.count_distinct("module_id").alias("module_count"),
    )


def stream_traveler_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Enrich recipients with the current hotel offer as they are queued, once per recipient.

    The offers are stored in `buckets` and rebuilt only when the content files change.
    Each batch reads only the buckets that contain its join keys.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "recipient_stream")
    store = BatchStore(spark, output_dir)
    hotels = tables["hotel_content"]
    recipients = tables.stream("travelers", files_per_batch).select(
        "recipient_id", "run_id", "hotel_id", "locale"
    )
    schema = StructType(
        [*recipients.schema[:2], *hotels.select("row_id", *OFFER_DETAIL_COLUMNS).schema]
    )

    latest_offers = get_latest_offers(hotels, *OFFER_DETAIL_COLUMNS)
    path = f"{output_dir}/offers/{file_version(hotels)}"
    offers = BucketedTable(
        spark, path, latest_offers.schema, OFFER_KEY, OFFER_KEY, buckets
    )
    if not offers.exists():
        offers.replace(latest_offers)

    with scratch_space(spark):
        scopes = materialize(
            active_definitions(tables).scopes().select("run_id", *SCOPE_COLUMNS)
        )

        def enrich_recipients(batch_df: DataFrame, label: str) -> None:
            recipient_keys = materialize(get_recipient_offer_keys(batch_df, scopes))
            offer_keys = recipient_keys.select(*OFFER_KEY).distinct()
            matched = offers.read(near=offer_keys).join(
                offer_keys, OFFER_KEY, "left_semi"
            )
            enriched = salted_join(
                recipient_keys, matched, OFFER_KEY, "left", spread_by=["recipient_id"]
            )
            store.append_once(label, "recipients", enriched.select(*schema.names))

        process_batches(
            deduplicate_stream(recipients),
            f"{output_dir}/checkpoint",
            enrich_recipients,
        )
    return store.read("recipients", schema).drop("batch")
