"""Lookup size and fill rate metrics, computed once per lookup rather than once per entry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.functions.text import is_blank
from mailweave.operators.definitions import SCOPE_COLUMNS, has_scope
from mailweave.operators.lookups import (
    LOOKUP_ID_COLUMNS,
    LOOKUP_ROW_KEY,
    Lookups,
    slot_value,
)


def measure_dictionaries(lookups: Lookups, runs: DataFrame) -> DataFrame:
    """Count the specs, entries and UTF-8 bytes in the dictionary of each run in `runs`."""
    cells = lookups.per_column(lookups.winners(keep=["slots"], measure=F.octet_length))
    entry_bytes = F.zeroifnull(F.octet_length("lookup_key")) + F.zeroifnull(
        slot_value()
    )
    column_sizes = cells.groupBy(*LOOKUP_ID_COLUMNS, "slot").agg(
        F.count("*").alias("entries"), F.sum(entry_bytes).alias("bytes")
    )
    spec_column_sizes = lookups.join_totals(
        lookups.served, column_sizes, [*LOOKUP_ID_COLUMNS, "slot"], "left"
    )
    spec_sizes = spec_column_sizes.groupBy("run_id", "content_id").agg(
        F.sum("entries").alias("entries"), F.sum("bytes").alias("bytes")
    )
    size_sort_key = F.when(
        F.col("entries") > 0, F.struct(-F.col("bytes"), "content_id")
    )
    dictionary_sizes = spec_sizes.groupBy("run_id").agg(
        F.count("*").alias("served_specs"),
        F.count_if(F.col("entries").isNull()).alias("empty_specs"),
        F.sum("entries").alias("entry_count"),
        F.sum("bytes").alias("text_bytes"),
        F.min(size_sort_key)["content_id"].alias("largest_content_id"),
    )
    return runs.select("run_id").join(dictionary_sizes, "run_id", "left").fillna(0)


def compute_row_usage(lookups: Lookups) -> DataFrame:
    """Count total rows and rows selected by any lookup, per content table and point of sale."""
    group_columns = ["table_name", *SCOPE_COLUMNS]
    table_counts = (
        df.filter(has_scope())
        .groupBy(F.lit(table).alias("table_name"), *SCOPE_COLUMNS)
        .count()
        for table, df in lookups.content.items()
    )
    used_counts = (
        lookups.candidates()
        .groupBy(*LOOKUP_ROW_KEY)
        .agg(F.max("row_id").alias("row_id"))
        .groupBy(*group_columns)
        .agg(F.count_distinct("row_id").alias("shown_rows"))
    )
    return (
        reduce(DataFrame.unionByName, table_counts)
        .withColumnRenamed("count", "row_count")
        .join(used_counts, group_columns, "left")
        .fillna({"shown_rows": 0})
    )


def compute_fill_rates(lookups: Lookups) -> DataFrame:
    """Compute the fraction of keys with a non-null, non-blank value, per lookup and requested column."""
    latest_rows = lookups.winners(keep=["slots"], measure=is_blank)
    counts = (
        lookups.per_column(latest_rows.filter(F.col("lookup_key").isNotNull()))
        .groupBy(*LOOKUP_ID_COLUMNS, "slot")
        .agg(
            F.count("*").alias("key_count"),
            F.count_if(slot_value().isNull()).alias("null_values"),
            F.count_if(slot_value()).alias("blank_values"),
        )
    )
    filled_count = F.col("key_count") - F.col("null_values") - F.col("blank_values")
    return (
        lookups.per_column(lookups.wanted())
        .join(counts, [*LOOKUP_ID_COLUMNS, "slot"], "left")
        .select(
            *LOOKUP_ID_COLUMNS, "col_name", "key_count", "null_values", "blank_values"
        )
        .fillna(0)
        .withColumn("fill_rate", F.try_divide(filled_count, "key_count"))
    )
