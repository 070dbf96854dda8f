"""A run's lookups as a nested dictionary: content id, then column, then key, then value.

A map has to fit into one row, so a large dictionary is cut into parts of bounded size that
together give it. Parts are built once per lookup and then handed out to the runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.operators.lookups import LOOKUP_ID_COLUMNS, Lookups
from mailweave.operators.skew import ensure_parallelism
from mailweave.workspace import materialize

DICTIONARY_TYPE = "map<string, map<string, map<string, string>>>"
PART_BYTES = 1 << 20


def dictionary_parts(lookups: Lookups, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per ``run_id``, content id and part, with the three-level map ``dictionary``.

    A part holds about `part_bytes` of text. ``key_count`` is the number of keys in all parts of
    the content id. Null keys are left out, since maps can't hold them, and a content id without
    keys has one part with empty innermost maps.
    """
    parts = materialize(_lookup_parts(lookups, part_bytes), compression="zstd")
    sizes = parts.groupBy(*LOOKUP_ID_COLUMNS).agg(F.sum("part_keys").alias("key_count"))
    specs = lookups.join_totals(lookups.specs, sizes, LOOKUP_ID_COLUMNS)

    def innermost(column: Column) -> Column:
        return F.map_from_arrays("keys", F.get("values_by_slot", column["slot"]))

    by_column = F.map_from_arrays("columns.col_name", F.transform("columns", innermost))
    # Either side may be the one that is broadcast.
    parts = ensure_parallelism(parts, [*LOOKUP_ID_COLUMNS, "part_id"])
    specs = ensure_parallelism(specs, ["run_id", "content_id"])
    return (
        lookups.hand_out(parts, specs, "part_id")
        .filter((F.col("part_keys") > 0) | (F.col("key_count") == 0))
        .select(
            "run_id",
            F.create_map("content_id", by_column).alias("dictionary"),
            "key_count",
        )
    )


def explode_dictionaries(dictionaries: DataFrame) -> DataFrame:
    """Replace the column ``dictionary`` by ``content_id``, ``col_name`` and the map ``keyed``."""
    # A plain explode would parse a text a second time, just to check that it isn't empty.
    return (
        dictionaries.select(
            "*", F.explode_outer("dictionary").alias("content_id", "by_column")
        )
        .select("*", F.explode_outer("by_column").alias("col_name", "keyed"))
        .filter(F.col("content_id").isNotNull())
        .drop("dictionary", "by_column")
    )


def flatten(parts: DataFrame) -> DataFrame:
    """The entries in `dictionary_parts`; an empty map gives one row with null key and value."""
    return explode_dictionaries(parts).select(
        "run_id",
        "content_id",
        "col_name",
        F.explode_outer("keyed").alias("lookup_key", "col_value"),
        F.col("key_count").alias("map_size"),
    )


def summarize(dictionaries: DataFrame) -> DataFrame:
    """Count the keys, null values and characters in the innermost maps of each ``folder``."""
    keys = F.map_keys("keyed")
    values = F.array_compact(F.map_values("keyed"))
    return (
        explode_dictionaries(dictionaries)
        .groupBy("folder", "content_id", "col_name")
        .agg(
            F.sum(F.size(keys)).alias("key_count"),
            F.sum(F.size(keys) - F.size(values)).alias("null_values"),
            F.sum(F.length(F.array_join(keys, ""))).alias("key_chars"),
            F.sum(F.length(F.array_join(values, ""))).alias("value_chars"),
        )
    )


def _split_winners_into_parts(lookups: Lookups, part_bytes: int) -> DataFrame:
    """The winners that have a key, as sorted ``rows`` per lookup, slice and part."""
    winners = lookups.winners().filter(F.col("lookup_key").isNotNull())
    sliced = winners.withColumn("slice_no", lookups.hot_scopes.slice_no(["lookup_key"]))

    size = F.octet_length(F.concat_ws("", "lookup_key", "values"))
    so_far = F.sum(size).over(
        Window.partitionBy(*LOOKUP_ID_COLUMNS, "slice_no").orderBy("lookup_key")
    )
    return (
        sliced.withColumn("part_no", F.floor((so_far - size) / part_bytes))
        .groupBy(*LOOKUP_ID_COLUMNS, "slice_no", "part_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("lookup_key", "values"))).alias("rows")
        )
    )


def _lookup_parts(lookups: Lookups, part_bytes: int) -> DataFrame:
    """Each lookup in parts: its ``keys``, and per slot the values in the same order."""
    filled = lookups.by_size(lambda share: _split_winners_into_parts(share, part_bytes))
    # An empty part stands for the lookups that have no keys.
    no_rows = F.array().cast(filled.schema["rows"].dataType).alias("rows")
    parts = filled.unionByName(
        lookups.wanted().select(*LOOKUP_ID_COLUMNS, no_rows), allowMissingColumns=True
    )

    def values_in(slot: int) -> Column:
        return F.transform("rows", lambda row: F.get(row["values"], slot))

    return parts.select(
        *LOOKUP_ID_COLUMNS,
        F.xxhash64("slice_no", "part_no").alias("part_id"),
        F.size("rows").alias("part_keys"),
        F.col("rows.lookup_key").alias("keys"),
        F.array(*map(values_in, lookups.slots)).alias("values_by_slot"),
    )
