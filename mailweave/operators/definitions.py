"""Select, parse and scope the variable definitions of runs.

A valid definition produces a *spec*: the content table, key columns and content columns that one
template variable needs. A run's *scope* is the point of sale to which its content is restricted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions import templates
from mailweave.functions.text import join_names, sorted_set
from mailweave.operators.skew import HotKeys
from mailweave.workspace import materialize

BACKUP_FLAG = "1"

SCOPE_COLUMNS = ["tpid", "eapid"]
VARIABLE_KEY = ["run_id", "module_id", "var_position"]
DELIVERED_COLUMNS = [
    "campaign_id",
    "module_id",
    "var_position",
    "var_source",
    "var_structure",
    *SCOPE_COLUMNS,
]
DEFINITION_COLUMNS = [*VARIABLE_KEY, "var_source", "var_structure"]
SPEC_COLUMNS = [*VARIABLE_KEY, "table_name", "key_cols", "content_cols"]


@dataclass(frozen=True)
class Definitions:
    """The variable definitions selected for each run.

    Attributes:
        flagged: One row per run that has a flag; see `selected_sources`.
        active: The selected raw rows, with their ``def_source``.
        parsed: The same rows after `parse_definitions`.
        located: The same rows in whichever form is cheapest for reading the scope columns.
        hot_runs: The skewed runs, which have enough definitions to need salted joins.
    """

    flagged: DataFrame
    active: DataFrame
    parsed: DataFrame
    located: DataFrame
    hot_runs: HotKeys

    @classmethod
    def select(
        cls, flags: DataFrame, live: DataFrame, backup: DataFrame
    ) -> Definitions:
        """Select each run's definitions from the live or backup source, according to its flag.

        There is no fallback to the other source, and a run without a flag has no definitions.
        """
        all_definitions = union_sources(live, backup)
        hot_runs = HotKeys.find(all_definitions, ["run_id"])
        flagged = selected_sources(flags)
        # Joining on run_id alone lets later per-run steps reuse the partitioning without a shuffle.
        is_backup = F.col("def_source") == "backup"
        is_selected = F.when(F.col("uses_backup"), is_backup).otherwise(~is_backup)

        def select_active(on_all_cores: bool) -> DataFrame:
            # Duplicate rows differ only by partition id, which is stable across task retries.
            salt_cols = [
                "campaign_id",
                "module_id",
                "var_position",
                F.spark_partition_id(),
            ]
            joined = hot_runs.join(
                all_definitions,
                flagged,
                ["run_id"],
                spread_by=salt_cols,
                on_all_cores=on_all_cores,
            )
            return joined.filter(is_selected).select(
                "run_id", "def_source", *DELIVERED_COLUMNS
            )

        active = select_active(on_all_cores=False)
        parsed = parse_definitions(select_active(on_all_cores=True))
        return cls(flagged, active, parsed, active, hot_runs)

    def parsed_once(self) -> Definitions:
        """Return a copy with the parsed rows materialized for reuse, without the raw text."""
        materialized = materialize(
            self.parsed.select(*SPEC_COLUMNS, *SCOPE_COLUMNS, "status")
        )
        return replace(self, parsed=materialized, located=materialized)

    def specs(self) -> DataFrame:
        """Return the distinct specs."""
        return extract_specs(self.parsed).distinct()

    def scopes(self) -> DataFrame:
        """Return each run's minimum scope and its number of distinct scopes (``pair_count``)."""
        run_scopes = self.located.select("run_id", *SCOPE_COLUMNS).filter(has_scope())
        return (
            run_scopes.groupBy("run_id")
            .agg(
                F.min(F.struct(*SCOPE_COLUMNS)).alias("scope"),
                F.count_distinct(*SCOPE_COLUMNS).alias("pair_count"),
            )
            .select("run_id", "scope.*", "pair_count")
        )

    def hot_parts(self, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Find hot keys within runs. Only hot runs can have them, so skip the scan if none exist."""
        return HotKeys.find(df, keys) if self.hot_runs else HotKeys(keys)

    def join_runs(self, variables: DataFrame, runs: DataFrame) -> DataFrame:
        """Join variable-level rows to one row per run, salting skewed runs."""
        return self.hot_runs.join(
            variables, runs, ["run_id"], spread_by=["module_id", "var_position"]
        )


def selected_sources(flags: DataFrame) -> DataFrame:
    """Return one row per flagged run, with ``uses_backup`` true if any flag is exactly '1'."""
    uses_backup = F.bool_or(F.col("flag").eqNullSafe(BACKUP_FLAG))
    return flags.groupBy("run_id").agg(uses_backup.alias("uses_backup"))


def union_sources(live: DataFrame, backup: DataFrame) -> DataFrame:
    """Union the live and backup definitions, recording each row's source in ``def_source``."""
    return live.withColumn("def_source", F.lit("live")).unionByName(
        backup.withColumn("def_source", F.lit("backup"))
    )


def parse_definitions(definitions: DataFrame) -> DataFrame:
    """Add each definition's ``entries``, content ``markers``, ``status`` and spec.

    The status is 'valid', 'skip:<reason>' for a variable that needs no content, or
    'reject:<reason>' for a malformed one. The spec columns are null unless it is 'valid'.
    Malformed text never raises an error. Also supports streaming DataFrames.
    """
    entries = F.col("entries")
    markers = F.col("markers")
    extracted = definitions.withColumns(
        {
            "entries": templates.source_entries(F.col("var_source")),
            "markers": templates.content_markers(F.col("var_structure")),
        }
    ).withColumns(
        {
            "table_name": templates.token_prefix(entries[0]),
            "key_cols": join_names(templates.referenced_columns(entries)),
            "content_cols": join_names(
                sorted_set(templates.referenced_columns(markers))
            ),
        }
    )
    status = (
        F.when(F.col("var_source").isNull(), "skip:no_source")
        .when(entries.isNull(), "skip:no_table_ref")
        .when(templates.has_unqualified_token(entries), "reject:key_without_dot")
        .when(F.col("table_name") == "", "reject:empty_table_name")
        .when(F.col("var_structure").isNull(), "reject:null_template")
        .when(templates.has_unqualified_token(markers), "reject:token_without_dot")
        .when(F.col("key_cols") == "", "skip:empty_keys")
        .when(F.col("content_cols") == "", "skip:no_content_cols")
        .otherwise("valid")
    )
    spec_cols = (
        F.when(is_valid(), F.col(name)).alias(name)
        for name in SPEC_COLUMNS
        if name not in VARIABLE_KEY
    )
    # Predicate pushdown would copy the parsing expressions into every filter on a projected
    # column. A generator acts as an optimization barrier, so each definition is parsed once.
    results = F.inline(F.array(F.struct("status", *spec_cols)))
    return extracted.withColumn("status", status).select(
        *definitions.columns, "entries", "markers", results
    )


def extract_specs(parsed: DataFrame) -> DataFrame:
    """Return the spec of every valid definition, including duplicates."""
    return parsed.filter(is_valid()).select(*SPEC_COLUMNS)


def classify_definitions(definitions: DataFrame) -> DataFrame:
    """Deduplicate definitions and return each with its status and input row count."""
    deduplicated = definitions.groupBy(*DEFINITION_COLUMNS).agg(
        F.count("*").alias("row_count")
    )
    return parse_definitions(deduplicated).select(
        *DEFINITION_COLUMNS, "status", "row_count"
    )


def with_disposition(classified: DataFrame) -> DataFrame:
    """Add ``disposition``: 'quarantine' for malformed definitions, 'accepted' for the others."""
    disposition = F.when(is_rejected(), "quarantine").otherwise("accepted")
    return classified.withColumn("disposition", disposition)


def is_valid() -> Column:
    """Check whether a parsed definition produces a spec."""
    return F.col("status") == "valid"


def is_rejected() -> Column:
    """Check whether a parsed definition is malformed."""
    return F.col("status").startswith("reject")


def has_scope() -> Column:
    """Check whether both point-of-sale columns are non-null."""
    return F.col("tpid").isNotNull() & F.col("eapid").isNotNull()
