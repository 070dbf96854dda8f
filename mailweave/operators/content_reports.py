"""Profiling and data quality reports across content tables with different schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.functions.text import as_text
from mailweave.operators.catalog import column_catalog, text_columns
from mailweave.operators.definitions import SCOPE_COLUMNS, has_scope
from mailweave.operators.gates import Content
from mailweave.operators.skew import ensure_parallelism

# The format that lookups can match to a run's locale: lowercase language and country codes.
LOCALE_PATTERN = r"\A[a-z]{2,3}_[a-z]{2}\z"


def profile_columns(content: Content) -> DataFrame:
    """Compute exact null, distinct and top-value counts per column, scanning each table once."""
    unpivoted = reduce(
        DataFrame.unionByName,
        (_unpivot_columns(name, df) for name, df in content.items()),
    )
    value_counts = unpivoted.groupBy(
        "table_name", "col_name", "is_text", "value"
    ).count()
    is_not_null = F.col("value").isNotNull()
    profiles = value_counts.groupBy("table_name", "col_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_not_null, F.col("count"))).alias("top_count"),
        F.max(F.when(F.col("is_text"), F.length("value")))
        .cast("bigint")
        .alias("max_chars"),
    )
    return (
        column_catalog(content)
        .join(profiles, ["table_name", "col_name"], "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "top_count"])
    )


def coverage(scopes: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each point of sale, count its runs and its rows in each of `tables`.

    `tables` maps each output column name to the content table to count.
    """
    sources = {"run_count": scopes, **tables}
    tagged_dfs = (
        df.filter(has_scope()).select(*SCOPE_COLUMNS, F.lit(i).alias("source"))
        for i, df in enumerate(sources.values())
    )
    counts = (
        F.count_if(F.col("source") == i).alias(name) for i, name in enumerate(sources)
    )
    coverage_status = (
        F.when(F.col("run_count") == 0, "unused")
        .when(F.array_contains(F.array(*tables), 0), "incomplete")
        .otherwise("covered")
    )
    all_rows = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        all_rows.groupBy(*SCOPE_COLUMNS)
        .agg(*counts)
        .withColumn("coverage", coverage_status)
    )


def find_invalid_locales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or malformed locales in `tables` and suggest a correction where possible.

    Lookup keys normalize only the case of a locale, so ``fr-CA`` never matches ``fr_ca``.
    """
    locale_dfs = (
        df.select(F.lit(name).alias("table_name"), F.lower("locale").alias("locale"))
        for name, df in tables.items()
    )
    normalized = F.replace(F.trim("locale"), F.lit("-"), F.lit("_"))
    return (
        reduce(DataFrame.unionByName, locale_dfs)
        .groupBy("table_name", "locale")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("locale").isNull() | ~F.col("locale").rlike(LOCALE_PATTERN))
        .withColumn("suggestion", F.when(normalized.rlike(LOCALE_PATTERN), normalized))
    )


def _unpivot_columns(table: str, df: DataFrame) -> DataFrame:
    string_cols = text_columns(df)
    column_structs = (
        F.struct(
            F.lit(name).alias("col_name"),
            F.lit(name in string_cols).alias("is_text"),
            as_text(name).alias("value"),
        )
        for name in df.columns
    )
    repartitioned = ensure_parallelism(df, ["row_id"])
    return repartitioned.select(
        F.lit(table).alias("table_name"), F.inline(F.array(*column_structs))
    )
