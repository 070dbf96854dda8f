"""Shared job setup: derive definitions, outcomes and lookups from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.operators.definitions import Definitions, selected_sources
from mailweave.operators.gates import check_tables, decide_outcomes
from mailweave.operators.lookups import Lookups
from mailweave.operators.requests import check_requests, filter_valid_requests
from mailweave.operators.screens import prefilter_rows
from mailweave.sinks.publication import get_folder_owners
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize

RUN_TABLES = ("run_flags", "var_defs", "var_defs_backup")


def load_validated_requests(tables: Tables) -> DataFrame:
    """Load the requests with their process, validation status, launch date and folder."""
    return check_requests(tables["run_requests"], tables["process_config"])


def active_definitions(tables: Tables) -> Definitions:
    """Return the definitions selected by each run's flag."""
    return Definitions.select(*(tables[name] for name in RUN_TABLES))


def definitions_for_valid_requests(
    tables: Tables, validated_requests: DataFrame
) -> Definitions:
    """Return the active definitions of only the requests that passed validation."""
    valid = filter_valid_requests(validated_requests)
    # Unlike the join, the run_id range predicate is pushed down to the scans.
    in_range = F.col("run_id").between(
        *valid.agg(F.min("run_id"), F.max("run_id")).first()
    )
    flags, live, backup = (tables[name].filter(in_range) for name in RUN_TABLES)
    flags = flags.join(valid, "run_id", "left_semi")
    sources = selected_sources(flags)
    live = prefilter_rows(live, sources.filter(~F.col("uses_backup")), ["run_id"])
    backup = prefilter_rows(backup, sources.filter("uses_backup"), ["run_id"])
    return Definitions.select(flags, live, backup)


def validate_referenced_tables(
    tables: Tables, definitions: Definitions, requests: DataFrame | None = None
) -> DataFrame:
    """Return validation results for each table referenced by `requests` (default: all requests)."""
    requests = tables["run_requests"] if requests is None else requests
    content = tables.with_readable_content().content
    return check_tables(definitions.parsed, requests, tables["table_routes"], content)


def request_outcomes(
    tables: Tables, definitions: Definitions, validated: DataFrame | None = None
) -> DataFrame:
    """Add an outcome to each `validated` request (default: all requests in `tables`)."""
    table_checks = validate_referenced_tables(tables, definitions, validated)
    validated = load_validated_requests(tables) if validated is None else validated
    return decide_outcomes(validated, definitions.flagged, table_checks)


def all_lookups(tables: Tables) -> Lookups:
    """Return the lookups of every run that has a scope, regardless of parameters or outcome."""
    return Lookups(active_definitions(tables), tables.content)


def published_lookups(tables: Tables) -> tuple[DataFrame, Lookups]:
    """Return the run that ultimately owns each folder, and the lookups of those runs."""
    definitions = active_definitions(tables).parsed_once()
    folder_owners = materialize(
        get_folder_owners(request_outcomes(tables, definitions))
    )
    return folder_owners, Lookups(definitions, tables.content, folder_owners)
