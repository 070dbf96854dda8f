"""Serialize each run's dictionary as a Python literal, for consumers of the legacy output.

As in the legacy output, values keep their types, a null key is ``None``, and keys are ordered by
first arrival. Content ids and columns had no defined order there and are sorted here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.functions.literals import string_literal, value_literal
from mailweave.functions.text import select_by_name
from mailweave.operators.definitions import SCOPE_COLUMNS
from mailweave.operators.lookups import LOOKUP_ID_COLUMNS, Lookups, slot_value
from mailweave.operators.sequences import (
    latest_per_key,
    running_total,
    running_total_single_task,
)
from mailweave.operators.skew import join_prepartitioned
from mailweave.workspace import materialize

CHUNK_BYTES = 64 << 20
SEGMENTS_PER_CHUNK = 64
ITEM_SEPARATOR = ", "
TEXT_BYTES_PER_TASK = 64 << 20

_COLUMN_KEY = [*LOOKUP_ID_COLUMNS, "slot"]
_SEGMENT_KEY = [*_COLUMN_KEY, "stretch_no"]
_SEGMENT_ORDER = ["content_id", "col_name", "stretch_no"]


def build_record_chunks(
    lookups: Lookups, runs: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Serialize the record of each run in `runs` into ``text`` chunks of up to about `chunk_bytes`.

    Almost every record fits in one chunk. The chunks of a larger record are built by separate
    tasks; concatenate them with ``", "`` in ``piece_no`` order to reconstruct the record.
    """
    segment_bytes = max(1, chunk_bytes // SEGMENTS_PER_CHUNK)
    segments = lookups.by_size(lambda subset: _build_segments(subset, segment_bytes))
    segments = materialize(segments, compression="zstd")
    assignments = materialize(
        _assign_segments_to_chunks(lookups, segments.drop("items"), chunk_bytes)
    )
    chunks = lookups.by_size(
        lambda subset: _assemble_chunks(subset, assignments, segments)
    )
    empty_records = lookups.without_specs(runs).select(
        "run_id", F.lit(0), F.lit(""), F.lit(True)
    )
    text_with_braces = F.concat_ws(
        "", F.when(F.col("piece_no") == 0, "{"), "text", F.when(F.col("is_last"), "}")
    )
    return chunks.union(empty_records).withColumn("text", text_with_braces)


def _assemble_chunks(
    subset: Lookups, assignments: DataFrame, segments: DataFrame
) -> DataFrame:
    """Join `segments` to their chunk `assignments` and concatenate them into each chunk's ``text``."""
    assignments = assignments.filter(subset.in_share)
    empty_segments = (
        assignments.filter(F.col("bytes") == 0)
        .select(*_SEGMENT_KEY, F.lit(""))
        .distinct()
    )
    items = (
        segments.filter(subset.in_share)
        .select(*_SEGMENT_KEY, "items")
        .union(empty_segments)
    )
    if subset.is_ordinary:
        # Each run has one point of sale, so partitioning by it avoids reshuffling to assemble records.
        (text_bytes,) = assignments.agg(F.zeroifnull(F.sum("bytes"))).first()
        parallelism = assignments.sparkSession.sparkContext.defaultParallelism
        items = items.repartition(
            max(text_bytes // TEXT_BYTES_PER_TASK, parallelism), *SCOPE_COLUMNS
        )
        fragments = join_prepartitioned(
            items, assignments, SCOPE_COLUMNS, _SEGMENT_KEY[len(SCOPE_COLUMNS) :]
        )
    else:
        fragments = subset.join_totals(assignments, items, _SEGMENT_KEY)
    text = F.concat_ws("", "opening", "items", "closing").alias("text")
    fragment = F.struct("running_total", text)
    chunks = fragments.groupBy(*SCOPE_COLUMNS, "run_id", "piece_no").agg(
        F.array_join(
            F.sort_array(F.collect_list(fragment))["text"], ITEM_SEPARATOR
        ).alias("text"),
        F.bool_or(F.col("running_total") == F.col("group_total")).alias("is_last"),
    )
    return chunks.drop(*SCOPE_COLUMNS)


def _latest_rows_with_offsets(subset: Lookups, size: Column) -> DataFrame:
    """Return the latest row per key with a running total of `size` and per-column ``partly_null`` flags."""
    null_flags = [F.get("values", slot).isNull() for slot in subset.slots]
    latest_rows = latest_per_key(
        subset.candidates(keep=["slots"]),
        [*LOOKUP_ID_COLUMNS, "lookup_key"],
        ["row_id"],
        F.min("row_id").alias("arrival"),
        F.count("*").alias("rows"),
        F.array(*map(F.count_if, null_flags)).alias("nulls"),
    )

    def flag_partly_null(sum_fn: Callable[[Column], Column]) -> Column:
        null_counts = (sum_fn(F.col("nulls")[slot]) for slot in subset.slots)
        partly_null_flags = (
            null_count.between(1, sum_fn(F.col("rows")) - 1)
            for null_count in null_counts
        )
        return F.array(*partly_null_flags).alias("partly_null")

    if subset.is_ordinary:
        lookup_window = Window.partitionBy(*LOOKUP_ID_COLUMNS)
        flagged_rows = latest_rows.select(
            "*", flag_partly_null(lambda count: F.sum(count).over(lookup_window))
        )
        return running_total_single_task(
            flagged_rows, LOOKUP_ID_COLUMNS, ["arrival"], size
        )
    latest_rows = materialize(latest_rows, compression="zstd")
    lookup_flags = latest_rows.groupBy(*LOOKUP_ID_COLUMNS).agg(flag_partly_null(F.sum))
    flagged_rows = subset.hot_scopes.join(
        latest_rows, lookup_flags, LOOKUP_ID_COLUMNS, spread_by=["row_id"]
    )
    return running_total(flagged_rows, LOOKUP_ID_COLUMNS, ["arrival"], size)


def _build_segments(lookups: Lookups, segment_bytes: int) -> DataFrame:
    """Group consecutive ``key: value`` ``items`` into segments, per lookup and column."""
    size = F.octet_length(F.concat_ws("", "lookup_key", "values")) + 1
    latest_rows = _latest_rows_with_offsets(lookups, size)
    cells = lookups.per_column(
        latest_rows.withColumns(
            {
                "stretch_no": F.floor((F.col("running_total") - size) / segment_bytes),
                "key_literal": string_literal(F.col("lookup_key")),
            }
        )
    )
    item = F.concat("key_literal", F.lit(": "), _value_literal(lookups)).alias("text")
    items = F.sort_array(F.collect_list(F.struct("arrival", item)))["text"]
    return (
        cells.groupBy(*_SEGMENT_KEY)
        .agg(
            F.array_join(items, ITEM_SEPARATOR).alias("items"),
            F.bool_or(F.col("running_total") == F.col("group_total")).alias(
                "ends_column"
            ),
        )
        .withColumn("bytes", F.octet_length("items"))
    )


def _value_literal(lookups: Lookups) -> Column:
    """Format the value in the row's slot as a Python literal, based on its source column's type."""
    type_names, literals_by_type = {}, {}
    for table, df in lookups.content.items():
        for field in df.schema:
            if field.name.lower() in lookups.demand[table].value_names:
                type_name = field.dataType.typeName()
                type_names[f"{table}.{field.name.lower()}"] = F.lit(type_name)
                if type_name not in literals_by_type:
                    literals_by_type[type_name] = value_literal(
                        slot_value(), field.dataType, slot_value("partly_null")
                    )
    return select_by_name(
        select_by_name(F.concat_ws(".", "table_name", "col_name"), type_names),
        literals_by_type,
    )


def _assign_segments_to_chunks(
    lookups: Lookups, segment_sizes: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Assign each run's segments a chunk (``piece_no``) and their ``opening`` and ``closing`` text."""
    spec_columns = lookups.specs.select(
        "run_id",
        "content_id",
        *LOOKUP_ID_COLUMNS,
        (F.size("columns") - 1).alias("last_col_no"),
        F.posexplode_outer("columns").alias("col_no", "column"),
    ).select("*", "column.*")
    run_segments = lookups.join_totals(
        spec_columns, segment_sizes, _COLUMN_KEY, "left"
    ).fillna({"stretch_no": 0, "bytes": 0, "ends_column": True})
    starts_column = F.col("stretch_no") == 0
    ends_column = F.col("ends_column")

    def open_nested_dict(key_column: str) -> Column:
        return F.concat(string_literal(F.col(key_column)), F.lit(": {"))

    opening = F.concat_ws(
        "",
        F.when(starts_column & (F.col("col_no") == 0), open_nested_dict("content_id")),
        F.when(starts_column, open_nested_dict("col_name")),
    )
    closing = F.when(
        ends_column & (F.col("col_no") == F.col("last_col_no")), "}}"
    ).when(ends_column, "}")
    size = F.col("bytes") + F.octet_length("opening")
    delimiters = opening.alias("opening"), closing.alias("closing")
    delimited_segments = run_segments.select(
        "run_id", *_COLUMN_KEY, *_SEGMENT_ORDER, "bytes", *delimiters
    )
    return running_total(
        delimited_segments, ["run_id"], _SEGMENT_ORDER, size
    ).withColumn("piece_no", F.floor((F.col("running_total") - size) / chunk_bytes))
