"""Helpers for running checkpointed streaming queries over all available input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.session import STATE_STORE_SETTINGS, default_settings
from mailweave.sinks.batches import BatchStore
from mailweave.workspace import materialize, scratch_space


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate the stream, emitting each row in the micro-batch where it first arrives.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    removes them before the shuffle. ``current_timestamp`` is constant within a micro-batch, so a
    row is new if all its duplicates have the same arrival timestamp.
    """
    return (
        stream.withColumn("_arrival", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_arrival") == F.max("_arrival")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def process_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler(batch_df, label)`` with the new or updated rows of each micro-batch.

    After a crash, the last batch is replayed with the same label, so `handler` must be idempotent.
    The rows are materialized as a table in the caller's session, so they can be read repeatedly
    without accessing the state store, and adaptive query execution applies to them.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            handler(materialize(batch_df, reader=spark), f"stream_{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    with default_settings(spark, STATE_STORE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_distinct(
    stream: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append each distinct row of the stream to a table exactly once, and return the table."""
    store = BatchStore(stream.sparkSession, path)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        store.append_once(label, "rows", batch_df, partition_by)

    process_batches(deduplicate_stream(stream), f"{path}/checkpoint", append_batch)
    return store.read("rows", stream.schema).drop("batch")
