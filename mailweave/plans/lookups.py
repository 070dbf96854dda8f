"""Queries that build content lookups and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailweave.functions.text import READABLE_SEPARATOR
from mailweave.jobs.preparation import active_definitions, all_lookups, request_outcomes
from mailweave.operators import dictionaries, lookup_history, lookup_reports
from mailweave.operators.lookups import ENTRY_COLUMNS, Lookups, filter_by_brand
from mailweave.sinks.stored_table import store_table
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize, new_folder


def module_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each template variable's lookup, mapping keys in the run's scope to required values."""
    return all_lookups(Tables(spark, data_dir)).entries().select(*ENTRY_COLUMNS)


def separated_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `module_lookup` with pipe-delimited composite keys, so 1|23 and 12|3 don't collide."""
    tables = Tables(spark, data_dir)
    lookups = Lookups(
        active_definitions(tables), tables.content, key_separator=READABLE_SEPARATOR
    )
    return lookups.entries().select(*ENTRY_COLUMNS)


def shared_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single deduplicated lookup table shared by all runs and modules."""
    shared_df = all_lookups(Tables(spark, data_dir)).shared()
    return store_table(shared_df, output_dir or new_folder(spark, "shared_lookup"))


def brand_scoped_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookups filtered to the mailer's brand, so other brands can't leak into templates."""
    tables = Tables(spark, data_dir)
    lookups = Lookups(active_definitions(tables), filter_by_brand(tables.content))
    return lookups.entries().select(*ENTRY_COLUMNS, "row_id")


def nested_content_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's lookups as three-level maps, then read them back and flatten them."""
    parts = dictionaries.dictionary_parts(all_lookups(Tables(spark, data_dir)))
    return dictionaries.flatten(
        store_table(parts, output_dir or new_folder(spark, "content_maps"))
    )


def lookup_as_of_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each run's lookups from the content as of its submission time."""
    tables = Tables(spark, data_dir)
    submissions = tables["run_requests"].select("run_id", "submitted_at")
    lookups = Lookups(active_definitions(tables), tables.content, submissions)
    return lookup_history.entries_as_of(lookups).select(*ENTRY_COLUMNS, "row_id")


def lookup_diff_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that changed between consecutive production launches of a mailing."""
    tables = Tables(spark, data_dir)
    definitions = active_definitions(tables).parsed_once()
    series = materialize(
        lookup_history.build_launch_series(request_outcomes(tables, definitions))
    )
    lookups = Lookups(
        definitions, tables.content, series.select("run_id", "submitted_at")
    )
    return lookup_history.compare_launches(lookups, series)


def dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's dictionary to detect those too large for the template renderer."""
    tables = Tables(spark, data_dir)
    definitions = active_definitions(tables)
    lookups = Lookups(definitions, tables.content)
    return lookup_reports.measure_dictionaries(lookups, definitions.scopes())


def content_row_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the content rows used by any lookup per point of sale, to guide archiving."""
    return lookup_reports.compute_row_usage(all_lookups(Tables(spark, data_dir)))


def lookup_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates of requested columns; null or blank values leave e-mails incomplete."""
    return lookup_reports.compute_fill_rates(all_lookups(Tables(spark, data_dir)))
