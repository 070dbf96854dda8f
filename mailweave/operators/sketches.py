"""Approximate statistics from mergeable sketches, for planning before the lookups are built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.functions.text import as_text
from mailweave.operators.catalog import text_columns
from mailweave.operators.definitions import SCOPE_COLUMNS
from mailweave.operators.gates import Content
from mailweave.operators.hotels import hotel_key, filter_valid_offers

# 2^14 HyperLogLog registers give a standard error below 1%.
CARDINALITY_PRECISION = 14
# KLL sketches of this size have a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_096
SIZE_PERCENTILES = (50, 90, 99)

HOT_KEY_FRACTION = 0.001
MERGE_GROUPS = 256


def estimate_key_counts(hotels: DataFrame) -> DataFrame:
    """Estimate the number of distinct hotel keys per point of sale, per site and overall.

    Sketches are built once per point of sale, then merged for the coarser grains.
    """
    key_hash = F.xxhash64("hotel_id", "locale")
    scope_sketches = (
        filter_valid_offers(hotels)
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(key_hash, CARDINALITY_PRECISION).alias("keys"),
        )
    )
    grain = (
        F.when(F.col("tpid").isNull(), "all")
        .when(F.col("eapid").isNull(), "site")
        .otherwise("scope")
    )
    return (
        scope_sketches.rollup(*SCOPE_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
        )
        .select(grain.alias("grain"), "*")
    )


def estimate_value_sizes(content: Content) -> DataFrame:
    """Compute the count, maximum and approximate percentiles of UTF-8 sizes per text column.

    Sketches are merged in two stages because each input partition produces one.
    """
    size_dfs = (
        _value_sizes(name, df) for name, df in content.items() if text_columns(df)
    )
    partial_sketches = (
        reduce(DataFrame.unionByName, size_dfs)
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("table_name", "col_name", "group")
        .agg(
            F.count("*").alias("values"),
            F.max("size").alias("largest"),
            F.kll_sketch_agg_bigint("size", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    percentiles = (
        F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(percent / 100)).alias(
            f"p{percent}_bytes"
        )
        for percent in SIZE_PERCENTILES
    )
    return partial_sketches.groupBy("table_name", "col_name").agg(
        F.sum("values").alias("value_count"),
        F.max("largest").alias("max_bytes"),
        *percentiles,
    )


def find_frequent_hotel_keys(
    travelers: DataFrame, min_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Find the hotel keys requested by more than `min_fraction` of the recipient rows.

    A frequent-items sketch never undercounts, and at this size overcounts by less than a quarter
    of `min_fraction`. As a result, no frequent key is missed and no key at half that frequency is
    reported. Sketches are merged in two stages because each input partition produces one.
    """
    max_items_tracked = int(16 / min_fraction)
    top_k = int(2 / min_fraction)
    keys = travelers.select(
        hotel_key(), (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    )
    partial_sketches = (
        keys.filter(F.col("lookup_key").isNotNull())
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(lookup_key, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant: unlike a global aggregate, it yields no row to estimate on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_sketch.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") > F.col("rows") * min_fraction)
        .select(
            F.col("item").alias("lookup_key"), F.col("count").alias("request_estimate")
        )
    )


def _value_sizes(table_name: str, df: DataFrame) -> DataFrame:
    text_cols = text_columns(df)
    size_cols = (
        F.octet_length(as_text(name)).cast("bigint").alias(name) for name in text_cols
    )
    sizes = df.select(F.lit(table_name).alias("table_name"), *size_cols)
    return sizes.unpivot("table_name", text_cols, "col_name", "size").filter(
        "size IS NOT NULL"
    )
