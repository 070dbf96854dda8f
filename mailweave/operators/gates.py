"""Validate a run's routes, tables and columns before it publishes.

Only the schemas of the content and recipient tables are used; their rows are never read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions import templates
from mailweave.functions.text import (
    select_by_name,
    contains_only_names,
    names_array,
    split_names,
)
from mailweave.operators.definitions import (
    SPEC_COLUMNS,
    VARIABLE_KEY,
    has_scope,
    is_rejected,
)

# This table lives in each environment's own database and needs no route.
ENVIRONMENT_TABLE = "config_loyalty"
LINKED_SERVER = "CONTENT_LINK"
MISSING_TABLE_CODE = 1000
TABLE_SEPARATOR = "#"
# Outcomes for runs stopped by an I/O error rather than by validation. These runs can be retried.
READ_ERROR, WRITE_ERROR = ERROR_OUTCOMES = ("read_error", "write_error")

Content = Mapping[str, DataFrame]


def public_columns(table: DataFrame) -> list[str]:
    """Return the columns that specs may reference. Underscore-prefixed columns are internal."""
    return [name for name in table.columns if not name.startswith("_")]


def available_columns(content: Content) -> Column:
    """Return the lowercase column names for the row's ``table_name``; null for an unknown table."""
    columns_by_table = {
        table: names_array(map(str.lower, public_columns(df)))
        for table, df in content.items()
    }
    return select_by_name(F.col("table_name"), columns_by_table, "array<string>")


def unknown_columns(names_col: str, content: Content) -> Column:
    """Return the names in `names_col` that are missing from the spec's table, preserving case."""
    available = available_columns(content)
    return F.filter(
        split_names(names_col), lambda name: ~F.array_contains(available, F.lower(name))
    )


def has_all_columns(content: Content) -> Column:
    """Check whether all of the spec's columns exist in its table; null for an unknown table."""
    columns_by_table = {table: public_columns(df) for table, df in content.items()}
    checks = {
        table: contains_only_names("key_cols", columns)
        & contains_only_names("content_cols", columns)
        for table, columns in columns_by_table.items()
    }
    return select_by_name(F.col("table_name"), checks, "boolean")


def is_known_table(content: Content) -> Column:
    """Check whether the row's ``table_name`` exactly matches the name of a content table."""
    return F.col("table_name").isin(list(content))


def missing_columns(specs: DataFrame, content: Content) -> DataFrame:
    """Return each spec's key and content columns that are missing from its table."""
    missing_cols = F.concat(
        _tag_with_role("key", unknown_columns("key_cols", content)),
        _tag_with_role("content", unknown_columns("content_cols", content)),
    )
    invalid_specs = specs.filter(~has_all_columns(content))
    return invalid_specs.select(
        *VARIABLE_KEY, "table_name", F.inline(missing_cols)
    ).distinct()


def unknown_recipient_columns(parsed: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return the recipient columns that definitions require but the recipients table lacks.

    Affected runs still pass validation. However, a missing 'key' means no recipient matches any
    content, and a missing 'field' leaves a value missing from every rendered text.
    """
    recipient_markers = F.filter(
        templates.markers(F.col("var_structure")), templates.is_recipient_marker
    )
    fields = F.transform(
        recipient_markers, lambda marker: F.nvl(templates.column_of(marker), F.lit(""))
    )
    required_cols = F.array(
        _tag_with_role("key", split_names("key_cols")), _tag_with_role("field", fields)
    )
    return (
        parsed.select(
            *VARIABLE_KEY, F.inline(F.flatten(F.array_compact(required_cols)))
        )
        .filter(
            ~F.lower("col_name").isin([name.lower() for name in recipients.columns])
        )
        .distinct()
    )


def resolve_stores(tables: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``store`` that holds each row's ``table_name`` in its ``env_type``, if any.

    The latest route takes precedence. Also adds its ``route_id`` and the table's ``route_count``.
    """
    is_env_table = F.col("table_name") == ENVIRONMENT_TABLE
    is_linked = F.max_by(F.col("server_name") == LINKED_SERVER, "route_id")
    latest_routes = (
        routes.filter(~is_env_table)
        .groupBy("env_type", "table_name")
        .agg(
            F.when(is_linked, "linked").otherwise("default").alias("store"),
            F.max("route_id").alias("route_id"),
            F.count("*").alias("route_count"),
        )
    )
    return (
        tables.join(latest_routes, ["env_type", "table_name"], "left")
        .withColumn(
            "store", F.when(is_env_table, "environment").otherwise(F.col("store"))
        )
        .fillna({"route_count": 0})
    )


def check_tables(
    parsed: DataFrame, requests: DataFrame, routes: DataFrame, content: Content
) -> DataFrame:
    """Return validation results with one row per requested run and referenced table.

    ``store`` is where the table is read from, ``reason`` is why it is unavailable, and
    ``broken_specs`` is how many of its ``spec_count`` specs reference a missing column. Definitions
    without a spec are aggregated under a null table, so a run's rows cover all its definitions.
    """
    flag_aggs = [F.bool_or(name).alias(name) for name in ("scoped", "rejected")]
    referenced_tables = (
        parsed.withColumns({"scoped": has_scope(), "rejected": is_rejected()})
        .groupBy(*SPEC_COLUMNS)
        .agg(*flag_aggs)
        .groupBy("run_id", "table_name")
        .agg(
            *flag_aggs,
            F.count("table_name").alias("spec_count"),
            F.count_if(~has_all_columns(content)).alias("broken_specs"),
        )
    )
    reason = (
        F.when(F.col("table_name").isNull(), None)
        .when(F.col("store").isNull(), "unrouted")
        .when(~is_known_table(content), "unreadable")
    )
    requested_tables = referenced_tables.join(
        requests.select("run_id", "env_type"), "run_id"
    )
    return resolve_stores(requested_tables, routes).withColumn("reason", reason)


def decide_outcomes(
    checked_requests: DataFrame, flagged_runs: DataFrame, table_checks: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each checked request: 'ok', or the first check that it fails.

    `flagged_runs` comes from `selected_sources` and `table_checks` from `check_tables`. Also adds
    the spec and table counts and, for runs that fail due to missing content, the ``error_code``
    and the affected ``table_names``.
    """
    run_checks = table_checks.groupBy("run_id").agg(
        F.bool_or("scoped").alias("scoped"),
        F.bool_or("rejected").alias("rejected"),
        F.bool_or(F.col("reason").isNotNull()).alias("lacks_table"),
        F.bool_or(F.col("broken_specs") > 0).alias("lacks_column"),
        F.sum("spec_count").alias("spec_count"),
        F.count("table_name").alias("table_count"),
        _table_list(F.col("reason").isNotNull().cast("int")).alias("missing_tables"),
        _table_list(F.col("broken_specs").cast("int")).alias("broken_tables"),
    )
    outcome = (
        F.when(F.col("status") != "valid", "bad_parameters")
        .when(F.col("uses_backup").isNull(), "no_flag")
        .when(~F.coalesce("scoped", F.lit(False)), "no_scope")
        .when(F.col("rejected"), "malformed")
        .when(F.col("lacks_table"), "missing_table")
        .when(F.col("lacks_column"), "missing_column")
        .otherwise("ok")
    )
    failed_tables = {
        "missing_table": F.col("missing_tables"),
        "missing_column": F.col("broken_tables"),
    }
    return (
        checked_requests.join(flagged_runs, "run_id", "left")
        .join(run_checks, "run_id", "left")
        .withColumn("outcome", outcome)
        .select(
            *checked_requests.columns,
            "outcome",
            F.coalesce("spec_count", F.lit(0)).alias("spec_count"),
            F.coalesce("table_count", F.lit(0)).alias("table_count"),
            F.when(F.col("outcome") == "missing_table", MISSING_TABLE_CODE).alias(
                "error_code"
            ),
            select_by_name(F.col("outcome"), failed_tables).alias("table_names"),
        )
    )


def filter_successful_runs(outcomes: DataFrame) -> DataFrame:
    """Return the runs that pass every check."""
    return outcomes.filter(F.col("outcome") == "ok")


def notices(outcomes: DataFrame) -> DataFrame:
    """Return an alert for each run that fails due to a missing table or column."""
    return outcomes.filter(
        F.col("outcome").isin("missing_table", "missing_column")
    ).select("run_id", "outcome", "locale_name", "country", "error_code", "table_names")


def _tag_with_role(role: str, names: Column) -> Column:
    role_name = F.lit(role).alias("col_role")
    return F.transform(names, lambda name: F.struct(role_name, name.alias("col_name")))


def _table_list(repeat_count: Column) -> Column:
    """Aggregate table names into a sorted, delimited string, each `repeat_count` times."""
    names = F.collect_list(
        F.when(repeat_count > 0, F.array_repeat("table_name", repeat_count))
    )
    return F.array_join(F.sort_array(F.flatten(names)), TABLE_SEPARATOR)
