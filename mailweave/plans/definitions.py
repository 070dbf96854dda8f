"""Variable definition queries: source selection, parsing and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailweave.jobs.preparation import active_definitions
from mailweave.operators import definition_reports as reports
from mailweave.operators.definitions import (
    union_sources,
    classify_definitions,
    extract_specs,
    with_disposition,
)
from mailweave.operators.gates import missing_columns
from mailweave.sinks.stored_table import store_table
from mailweave.sources.tables import Tables
from mailweave.workspace import new_folder


def active_var_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's definitions from the live or backup source, depending on its flag."""
    return active_definitions(Tables(spark, data_dir)).active


def run_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point of sale to which each run's content is restricted."""
    return active_definitions(Tables(spark, data_dir)).scopes()


def parse_var_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each template variable into a spec: content table, key columns and content columns."""
    return active_definitions(Tables(spark, data_dir)).specs()


def classify_var_defs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the active definitions as valid, skipped or malformed.

    The output is partitioned by disposition, with malformed definitions in ``quarantine``.
    """
    classified = classify_definitions(
        active_definitions(Tables(spark, data_dir)).active
    )
    path = output_dir or new_folder(spark, "classified_definitions")
    return store_table(with_disposition(classified), path, ["disposition"]).drop(
        "disposition"
    )


def template_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the markers in all templates to show which modules use each field."""
    return reports.index_markers(_load_all_definitions(spark, data_dir))


def foreign_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and markers that reference one table but are silently read from another."""
    return reports.find_cross_table_references(
        active_definitions(Tables(spark, data_dir)).parsed
    )


def content_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find specs in a run that share a content id and could overwrite each other's columns."""
    return reports.shared_content_ids(parse_var_defs(spark, data_dir))


def backup_definition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's test-published definitions with its live definitions."""
    return reports.compare_sources(_load_all_definitions(spark, data_dir))


def module_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each module's version history from the runs' live definitions."""
    tables = Tables(spark, data_dir)
    return reports.module_versions(tables["var_defs"], tables["run_requests"])


def content_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what depends on each content column, for impact analysis of a rename or drop."""
    tables = Tables(spark, data_dir)
    return reports.column_usage(active_definitions(tables).specs(), tables.content)


def suggest_column_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching column for each unknown column name."""
    tables = Tables(spark, data_dir)
    missing = missing_columns(
        extract_specs(active_definitions(tables).parsed), tables.content
    )
    return reports.suggest_columns(missing, tables.content)


def campaign_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns that share modules and are therefore tested and released together."""
    return reports.release_groups(_load_all_definitions(spark, data_dir))


def _load_all_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return union_sources(tables["var_defs"], tables["var_defs_backup"])
