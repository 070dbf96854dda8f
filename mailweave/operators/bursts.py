"""Sessionize content edits into bursts for each point of sale."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailweave.functions.clock import time_bucket_start
from mailweave.operators.definitions import SCOPE_COLUMNS
from mailweave.operators.skew import salted_join

# A longer gap between consecutive edits starts a new burst.
BURST_GAP = timedelta(minutes=30)

BURST_SCHEMA = (
    "tpid bigint, eapid bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "change_count bigint, delete_count bigint, rows_touched bigint"
)


def find_bursts(edits: DataFrame) -> DataFrame:
    """Return one row per burst of `edits`, with its time span and its change and row counts.

    Edits in the same time bucket of length `BURST_GAP` always share a burst. The window therefore
    sorts only the buckets of each point of sale, whose number is bounded by the time range.
    """
    bucket_key = [*SCOPE_COLUMNS, "slot"]
    bucketed_edits = edits.withColumn(
        "slot", time_bucket_start(F.col("updated_at"), BURST_GAP)
    )
    bucket_spans = bucketed_edits.groupBy(*bucket_key).agg(
        F.min("updated_at").alias("earliest"), F.max("updated_at").alias("latest")
    )
    scope_window = Window.partitionBy(*SCOPE_COLUMNS).orderBy("slot")
    continues_burst = F.col("earliest") <= F.lag("latest").over(scope_window) + F.lit(
        BURST_GAP
    )
    burst_start = F.when(continues_burst, None).otherwise(F.col("earliest"))
    bucket_to_burst = bucket_spans.withColumn("opening", burst_start).select(
        *bucket_key, F.max("opening").over(scope_window).alias("first_at")
    )
    return (
        salted_join(
            bucketed_edits, bucket_to_burst, bucket_key, spread_by=["change_id"]
        )
        .groupBy(*SCOPE_COLUMNS, "first_at")
        .agg(
            F.max("updated_at").alias("last_at"),
            F.count("*").alias("change_count"),
            F.count_if(F.col("op") == "delete").alias("delete_count"),
            F.count_distinct("row_id").alias("rows_touched"),
        )
    )


def affected_since(new_edits: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return the time (``since``) from which `bursts` may change, per point of sale in `new_edits`."""
    earliest = new_edits.groupBy(*SCOPE_COLUMNS).agg(
        F.min("updated_at").alias("earliest")
    )
    may_change = F.col("last_at") + F.lit(BURST_GAP) >= F.col("earliest")
    since = F.least("earliest", F.when(may_change, F.col("first_at")))
    return (
        earliest.join(bursts, SCOPE_COLUMNS, "left")
        .groupBy(*SCOPE_COLUMNS)
        .agg(F.min(since).alias("since"))
    )
