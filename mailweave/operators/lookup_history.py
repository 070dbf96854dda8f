"""Point-in-time lookups and the changes between consecutive launches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.operators.as_of import join_winners_as_of
from mailweave.operators.comparisons import count_differences
from mailweave.operators.gates import filter_successful_runs
from mailweave.operators.lookups import (
    LOOKUP_ID_COLUMNS,
    Lookups,
    explode_entries,
    slot_value,
)
from mailweave.operators.sequences import with_previous
from mailweave.operators.skew import HotKeys, repartition_by_keys

SERIES_KEY = ["env_type", "locale_name", "cpgn_type"]


def entries_as_of(lookups: Lookups) -> DataFrame:
    """Return each run's entries, using the content as of the run's submission time.

    `lookups` must be restricted to runs that include a ``submitted_at`` column.
    """
    return explode_entries(join_winners_as_of(lookups, lookups.specs))


def build_launch_series(outcomes: DataFrame) -> DataFrame:
    """Return the successful production runs, each with the previous one for the same mailing."""
    launches = filter_successful_runs(outcomes).filter(F.col("job_type") == "prod")
    order_columns = ["submitted_at", "run_id"]
    return with_previous(
        launches.select(*SERIES_KEY, *order_columns),
        SERIES_KEY,
        order_columns,
        "run_id",
    ).select(*order_columns, F.col("previous").alias("previous_run_id"))


def compare_launches(lookups: Lookups, series: DataFrame) -> DataFrame:
    """Count the entries added, removed, changed and unchanged since the previous launch.

    Each pair of runs is compared once per table and list of key columns. The counts are then
    applied to every variable and column that uses the lookup, which avoids building the entries.
    """
    run_pairs = series.filter(F.col("previous_run_id").isNotNull()).select(
        "run_id", "previous_run_id"
    )
    comparison_sides = run_pairs.select(
        F.col("run_id").alias("launch_id"),
        F.stack(F.lit(2), "run_id", F.lit(True), "previous_run_id", F.lit(False)).alias(
            "run_id", "is_new"
        ),
    )
    spec_columns = HotKeys.find(lookups.specs, ["run_id"]).join(
        lookups.served, comparison_sides, ["run_id"], spread_by=["content_id"]
    )
    comparison_key = ["launch_id", "table_name", "key_cols"]
    is_new = F.col("is_new")

    snapshot_keys = spec_columns.select(
        "launch_id", "is_new", *LOOKUP_ID_COLUMNS, "submitted_at"
    ).distinct()
    # Each launch appears in two comparisons, and each key has at most one row per side.
    paired_values = (
        repartition_by_keys(
            join_winners_as_of(lookups, snapshot_keys),
            2 * lookups.task_count,
            ["lookup_key", *comparison_key],
        )
        .groupBy("lookup_key", *comparison_key)
        .agg(
            F.any_value(F.when(~is_new, F.col("values")), True).alias("old"),
            F.any_value(F.when(is_new, F.col("values")), True).alias("new"),
        )
    )
    diff_counts = count_differences(paired_values, comparison_key, lookups.slots)

    column_counts = (
        spec_columns.groupBy(*comparison_key, "slot", "content_id", "col_name")
        .agg(F.bool_or(is_new).alias("in_new"), F.bool_or(~is_new).alias("in_old"))
        .groupBy(*comparison_key, "slot")
        .agg(
            F.count_if(~F.col("in_old")).alias("gained"),
            F.count_if(~F.col("in_new")).alias("lost"),
            F.count_if(F.col("in_old") & F.col("in_new")).alias("common"),
        )
    )
    added = F.col("added")
    removed = F.col("removed")
    retained = F.col("kept")
    common = F.col("common")
    changed = slot_value("changed")
    totals = (
        column_counts.join(diff_counts, comparison_key)
        .groupBy(F.col("launch_id").alias("run_id"))
        .agg(
            F.sum(common * added + F.col("gained") * (added + retained)).alias("added"),
            F.sum(common * removed + F.col("lost") * (removed + retained)).alias(
                "removed"
            ),
            F.sum(common * changed).alias("changed"),
            F.sum(common * (retained - changed)).alias("unchanged"),
        )
    )
    return run_pairs.join(totals, "run_id", "left").fillna(0)
