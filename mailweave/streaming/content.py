"""Streaming jobs that consume the hotel change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.operators import bursts, changes
from mailweave.operators.definitions import SCOPE_COLUMNS, has_scope
from mailweave.operators.hotels import hotel_key, filter_valid_offers
from mailweave.operators.sequences import latest_by_row_id
from mailweave.operators.skew import salted_join
from mailweave.sinks.stored_table import BUCKETS, BucketedTable
from mailweave.sources.tables import Tables
from mailweave.streaming.runner import (
    append_distinct,
    deduplicate_stream,
    process_batches,
)
from mailweave.workspace import materialize, new_folder

HOTEL_KEY = [*SCOPE_COLUMNS, "lookup_key"]
HOTEL_ROW_KEY = [*HOTEL_KEY, "row_id"]
HOTEL_VALUE_COLUMNS = ["row_id", "hotel_name", "headline", "price"]
BURST_KEY = [*SCOPE_COLUMNS, "first_at"]


def stream_hotel_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Incrementally update the hotel lookup from the change feed.

    The streaming state holds each row's latest committed change, so late and duplicate changes are
    safe. All candidate rows for a key are stored, so the next can replace a removed one. Each
    batch reads only the affected `buckets` and writes only the changed rows and keys.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "hotel_stream")
    snapshot = tables["hotel_content"].select(
        *SCOPE_COLUMNS, "hotel_id", "locale", *HOTEL_VALUE_COLUMNS
    )
    offers = _select_offers(snapshot)

    def open_table(
        name: str, df: DataFrame, key: list[str], bucket_by: list[str]
    ) -> BucketedTable:
        return BucketedTable(
            spark, f"{output_dir}/{name}", df.schema, key, bucket_by, buckets
        )

    key_index = open_table(
        "keys", offers.select(*HOTEL_ROW_KEY), ["row_id"], ["row_id"]
    )
    offer_table = open_table("rows", offers, HOTEL_ROW_KEY, HOTEL_KEY)
    lookup = open_table("lookup", offers, HOTEL_KEY, HOTEL_KEY)
    if not lookup.exists():
        key_index.replace(offers)
        offer_table.replace(offers)
        lookup.replace(latest_by_row_id(offers, HOTEL_KEY))

    def apply_changes(batch_df: DataFrame, _label: str) -> None:
        old_keys = materialize(
            key_index.read(near=batch_df).join(batch_df, "row_id", "left_semi")
        )
        upserts = _select_offers(batch_df.filter(~changes.is_delete())).withColumn(
            "deleted", F.lit(False)
        )
        offer_changes = materialize(
            old_keys.join(upserts, HOTEL_ROW_KEY, "full").fillna({"deleted": True})
        )
        affected_keys = offer_changes.select(*HOTEL_KEY).distinct()
        existing = offer_table.read(near=affected_keys).join(
            affected_keys, HOTEL_KEY, "left_semi"
        )
        candidates = existing.join(batch_df, "row_id", "left_anti").unionByName(
            upserts.drop("deleted")
        )
        latest_offers = affected_keys.join(
            latest_by_row_id(candidates, HOTEL_KEY), HOTEL_KEY, "left"
        )
        lookup.merge(latest_offers.withColumn("deleted", F.col("row_id").isNull()))
        offer_table.merge(offer_changes)
        # Update the key index last, so a retried batch can still find its rows' previous keys.
        new_keys = batch_df.select("row_id").join(upserts, "row_id", "left")
        key_index.merge(new_keys.fillna({"deleted": True}))

    feed = tables.stream("hotel_changes", files_per_batch)
    append_distinct(feed.filter(~changes.has_known_op()), f"{output_dir}/quarantine")
    latest_changes = changes.get_latest_changes(
        feed.select("change_id", "op", *snapshot.columns)
    )
    process_batches(latest_changes, f"{output_dir}/checkpoint", apply_changes)
    return lookup.read()


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Sessionize content edits into bursts per point of sale, to rebuild lookups once per burst.

    A late edit may merge bursts of any age, so the full edit history is retained. Each batch reads
    only the `buckets` of its points of sale and recomputes from the earliest affected burst onward.
    """
    output_dir = output_dir or new_folder(spark, "burst_stream")
    feed = (
        Tables(spark, data_dir)
        .stream("hotel_changes", files_per_batch)
        .filter(changes.has_known_op() & has_scope())
        .select("change_id", "op", "row_id", *SCOPE_COLUMNS, "updated_at")
    )
    schema = StructType.fromDDL(bursts.BURST_SCHEMA)
    edit_key = [*SCOPE_COLUMNS, "change_id"]
    history = BucketedTable(
        spark, f"{output_dir}/history", feed.schema, edit_key, SCOPE_COLUMNS, buckets
    )
    burst_table = BucketedTable(
        spark, f"{output_dir}/bursts", schema, BURST_KEY, SCOPE_COLUMNS, buckets
    )

    def update_bursts(new_edits: DataFrame, _label: str) -> None:
        history.merge(new_edits.withColumn("deleted", F.lit(False)))
        is_candidate = F.col("last_at") >= _min_timestamp_literal(
            new_edits, "updated_at"
        ) - F.lit(bursts.BURST_GAP)
        candidates = burst_table.read(near=new_edits).filter(is_candidate)
        affected = materialize(bursts.affected_since(new_edits, candidates))
        in_range = F.col("updated_at") >= _min_timestamp_literal(affected, "since")
        pruned_history = history.read(near=affected).filter(in_range)
        edits = salted_join(
            pruned_history, affected, SCOPE_COLUMNS, spread_by=["change_id"]
        )
        recent = materialize(edits.filter(F.col("updated_at") >= F.col("since")))
        stale = candidates.join(affected, SCOPE_COLUMNS).filter(
            F.col("first_at") >= F.col("since")
        )
        burst_changes = bursts.find_bursts(recent).join(
            stale.select(*BURST_KEY), BURST_KEY, "full"
        )
        burst_table.merge(
            burst_changes.withColumn("deleted", F.col("last_at").isNull())
        )

    process_batches(deduplicate_stream(feed), f"{output_dir}/checkpoint", update_bursts)
    return burst_table.read()


def _select_offers(df: DataFrame) -> DataFrame:
    return filter_valid_offers(df).select(
        *SCOPE_COLUMNS, hotel_key(), *HOTEL_VALUE_COLUMNS
    )


def _min_timestamp_literal(df: DataFrame, column: str) -> Column:
    """Return the minimum timestamp in `column` as a literal, to enable predicate pushdown."""
    (earliest,) = df.agg(F.min(column).cast("string")).first()
    return F.lit(earliest).cast("timestamp_ntz")
