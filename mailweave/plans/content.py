"""Content table queries: compaction, data quality reports and change feed processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.jobs.content_updates import (
    StoredContent,
    refresh_lookup,
    republish_stale,
)
from mailweave.jobs.preparation import (
    active_definitions,
    load_validated_requests,
    published_lookups,
)
from mailweave.jobs.serving import serve_pending
from mailweave.operators import changes, content_reports, destinations, hotels
from mailweave.operators.gates import filter_successful_runs
from mailweave.operators.id_lists import MAX_BROADCAST_PAIRS
from mailweave.operators.lookups import SHARED_KEY, Lookups
from mailweave.operators.requests import filter_valid_requests
from mailweave.operators.skew import broadcast_if_small
from mailweave.sinks.publication import Publication
from mailweave.sinks.stored_table import StoredTable
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize, new_folder


def latest_hotel_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hotel content to the latest row per point of sale and key, preserving types."""
    return hotels.compact(Tables(spark, data_dir)["hotel_content"])


def overwritten_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting hotel content discarded by last-write-wins, especially newer edits."""
    return hotels.find_overwritten_values(Tables(spark, data_dir)["hotel_content"])


def hotel_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel offer's price validity intervals for point-in-time queries."""
    return hotels.build_price_history(Tables(spark, data_dir)["hotel_content"])


def expired_offers_at_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hotel offers in each valid run's scope that have expired by its launch date."""
    tables = Tables(spark, data_dir)
    scopes = active_definitions(tables).scopes()
    launches = filter_valid_requests(load_validated_requests(tables)).join(
        scopes, "run_id"
    )
    return hotels.count_expired_offers_at_launch(tables["hotel_content"], launches)


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotels offered by a point of sale that lack content in one of its mailing locales."""
    tables = Tables(spark, data_dir)
    scoped_requests = tables["run_requests"].join(
        active_definitions(tables).scopes(), "run_id"
    )
    return hotels.find_untranslated_hotels(tables["hotel_content"], scoped_requests)


def inherit_destination_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing destination images from the nearest ancestor destination that has one."""
    return destinations.inherit_images(Tables(spark, data_dir)["destination_content"])


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose lookup keys collide, causing one to show the other's content."""
    return destinations.find_route_key_collisions(
        Tables(spark, data_dir)["destination_content"]
    )


def content_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every content column to identify candidate key and value columns."""
    return content_reports.profile_columns(Tables(spark, data_dir).content)


def scope_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points of sale that runs request with those that have content."""
    tables = Tables(spark, data_dir)
    tables_to_count = {
        "hotel_rows": tables["hotel_content"],
        "destination_rows": tables["destination_content"],
        "loyalty_rows": tables["config_loyalty"],
    }
    return content_reports.coverage(
        active_definitions(tables).scopes(), tables_to_count
    )


def misspelt_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content and recipient locales that cause lookup misses, and suggest corrections."""
    tables = Tables(spark, data_dir)
    return content_reports.find_invalid_locales(
        {**tables.content, "travelers": tables["travelers"]}
    )


def merge_hotel_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored hotel content, initializing the table if needed."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "hotel_content")
    content = StoredContent(tables["hotel_content"], output_dir)
    content.merge(tables["hotel_changes"])
    return content.rows.read()


def refresh_shared_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the hotel changes to the stored shared lookup and return the diff.

    The first call writes the lookup and the hotel content. Later calls are incremental,
    so they must use the same definitions.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "shared_lookup")
    content = StoredContent(tables["hotel_content"], f"{output_dir}/content")
    current_content = tables.content | {"hotel_content": content.rows.read()}
    lookups = Lookups(active_definitions(tables), current_content)
    shared_df = lookups.shared()
    lookup_table = StoredTable(
        spark, f"{output_dir}/table", shared_df.schema, SHARED_KEY
    )
    if not lookup_table.exists():
        lookup_table.replace(shared_df)
    updates = content.deciding(tables["hotel_changes"])
    diff = refresh_lookup(
        lookup_table, lookups, "hotel_content", updates, f"{output_dir}/difference"
    )
    content.merge(tables["hotel_changes"])
    return diff


def republish_stale_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all runs, then apply hotel changes in two batches, republishing stale folders.

    Deletes are applied first to remove withdrawn offers from e-mails as early as possible.
    Returns the entries with their folder's rebuild count in ``rebuilds``.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "republication")
    publication = Publication(spark, f"{output_dir}/publication")
    content = StoredContent(tables["hotel_content"], f"{output_dir}/content")
    serve_pending(tables.replacing({"hotel_content": content.rows.read()}), publication)
    is_delete = changes.is_delete().eqNullSafe(True)
    for change_batch in (
        tables["hotel_changes"].filter(cond) for cond in (is_delete, ~is_delete)
    ):
        republish_stale(tables, publication, "hotel_content", content, change_batch)

    rebuilds = (F.count("*") - 1).cast("int").alias("rebuilds")
    rebuild_counts = materialize(
        filter_successful_runs(publication.runs()).groupBy("run_id").agg(rebuilds)
    )
    entries = publication.entries()
    rebuild_counts = broadcast_if_small(rebuild_counts, MAX_BROADCAST_PAIRS)
    return entries.join(rebuild_counts, "run_id").select(*entries.columns, "rebuilds")


def stale_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published folders invalidated by the hotel changes, so only those are rebuilt."""
    tables = Tables(spark, data_dir)
    _, lookups = published_lookups(tables)
    changed_rows = changes.changed_winners(
        lookups, "hotel_content", tables["hotel_changes"]
    )
    return changes.find_stale_folders(lookups, changed_rows)
