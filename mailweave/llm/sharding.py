"""Split a corpus into shuffled shards, stratified by source.

Rows are randomly ordered within each source and spaced evenly over [0, 1). Sorting by this
fractional rank interleaves sources proportionally, so any contiguous range has the corpus's source
distribution. Ranks are computed in buckets on keys only; the texts are shuffled once, to join them
to their shard assignments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from mailweave.llm.columns import column, deterministic_uniform, unique_column_name
from mailweave.operators.skew import salted_join
from mailweave.workspace import materialize

MIN_BUCKETS = 4_096
BUCKET_ROWS = 1_000_000
ROWS_PER_FILE = 100_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    stratify_by: Sequence[str] = ("source",),
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, and each value of the `stratify_by` columns is
    represented proportionally in every shard, up to rounding. Assignments depend only on the row
    contents and `seed`, not on input order or partitioning.

    Null is treated as a regular stratum, and null or empty texts are assigned like any other.
    Duplicate rows each get their own slot. If there are fewer rows than shards, some are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = docs.drop("shard", "slot")
    key_col = unique_column_name(df, "row_key")
    keyed_df = df.withColumn(key_col, _digest(df.schema))

    stratum = _digest(df.select(*map(column, stratify_by)).schema)
    row_keys = _number_duplicates(
        keyed_df.select(stratum.alias("stratum"), F.col(key_col).alias("key"))
    )
    row_keys = materialize(
        row_keys.withColumn(
            "draw", deterministic_uniform(F.lit(seed), "key", "copy_no")
        )
    )
    row_count = row_keys.count()
    buckets = max(MIN_BUCKETS, row_count // BUCKET_ROWS)

    # A random offset per stratum keeps equal-sized strata from colliding on the same ranks.
    fractional_rank = (
        F.col("rank") + deterministic_uniform(F.lit(seed), "stratum")
    ) / F.col("rows")
    sort_keys = _rank_within_strata(row_keys, buckets).select(
        F.lit(0).alias("stratum"), "key", fractional_rank.alias("draw")
    )
    global_ranks = _rank_within_strata(materialize(sort_keys), buckets)

    shard = F.expr(f"rank * {num_shards} div rows")
    first_rank = F.expr(f"(shard * rows + {num_shards - 1}) div {num_shards}")
    assignments = materialize(
        global_ranks.withColumn("shard", shard.cast("int")).select(
            "key", "shard", (F.col("rank") - first_rank).alias("slot")
        )
    )
    payloads = keyed_df.select(
        F.col(key_col).alias("key"), F.struct(*map(column, df.columns)).alias("row")
    )
    sharded_df = salted_join(
        assignments, payloads.dropDuplicates(["key"]), ["key"], spread_by=["slot"]
    )
    return sharded_df.select("row.*", "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of `assign_shards` as Parquet to `path`, which must not already exist.

    Each ``shard=S/part=P`` partition holds one file of up to `rows_per_file` consecutive slots in
    order, so large shards are written in parallel. If the input already has a ``part`` column, the
    partition column is named ``part_``.
    """
    part_col = unique_column_name(sharded_df, "part")
    parts_df = sharded_df.withColumn(part_col, F.expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.partitionBy("shard", part_col).parquet(path)


def _digest(schema: StructType) -> Column:
    """Compute a 16-byte hash over the values of all columns in `schema`."""

    def serialize(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, AtomicType):
            return value.cast("string")
        # Nested values need both forms: the string cast omits quotes, and JSON drops microseconds.
        return F.concat(value.cast("string"), F.to_json(F.array(value)))

    hashes = (F.coalesce(F.sha2(serialize(field), 256), F.lit("-")) for field in schema)
    return F.unhex(F.substring(F.sha2(F.concat_ws("", *hashes), 256), 1, 32))


def _number_duplicates(keys: DataFrame) -> DataFrame:
    """Number each row's duplicates as ``copy_no`` without shuffling them all to a single task."""
    key_counts = keys.groupBy("stratum", "key").agg((F.count("*") - 1).alias("last"))
    chunk_starts = F.sequence(F.lit(0), "last", F.lit(BUCKET_ROWS))
    chunks = key_counts.withColumn("first", F.explode(chunk_starts)).repartition(
        "key", "first"
    )
    copy_numbers = F.sequence(
        "first", F.least("last", F.col("first") + BUCKET_ROWS - 1)
    )
    return chunks.select("stratum", "key", F.explode(copy_numbers).alias("copy_no"))


def _rank_within_strata(df: DataFrame, buckets: int) -> DataFrame:
    """Add a zero-based ``rank`` by ``draw`` within each stratum, and the stratum size as ``rows``.

    Draws are uniform over [0, 1), so rows are ranked within equal-width buckets of that range,
    and only the bucket counts are summed per stratum.
    """
    bucket_cols = ["stratum", "bucket"]
    bucketed_df = df.withColumn("bucket", F.floor(F.col("draw") * buckets))
    stratum_window = Window.partitionBy("stratum")
    bucket_offset = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col(
        "count"
    )
    bucket_counts = bucketed_df.groupBy(*bucket_cols).count()
    offsets = bucket_counts.select(
        *bucket_cols,
        bucket_offset.alias("earlier"),
        F.sum("count").over(stratum_window).alias("rows"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("draw", "key")
    )
    return bucketed_df.join(offsets, bucket_cols).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )
