"""Apply a change feed to a content table and compute its effect on the lookups.

A feed has ``change_id`` and ``op``, followed by the columns of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.operators.comparisons import count_differences, value_changed
from mailweave.operators.id_lists import flag_matches, anti_join_ids
from mailweave.operators.lookups import (
    LOOKUP_ID_COLUMNS,
    LOOKUP_ROW_KEY,
    SHARED_KEY,
    Lookups,
    slot_value,
)
from mailweave.operators.sequences import latest_per_key
from mailweave.workspace import materialize


def has_known_op() -> Column:
    """Check whether ``op`` is 'upsert' or 'delete'. Changes with other or null ops are ignored."""
    return F.coalesce(F.col("op").isin("upsert", "delete"), F.lit(False))


def is_delete() -> Column:
    """Check whether a change deletes its row."""
    return F.col("op") == "delete"


def unknown_changes(changes: DataFrame) -> DataFrame:
    """Return changes with an unknown op for quarantine, deduplicated by ``change_id``."""
    return changes.filter(~has_known_op()).dropDuplicates(["change_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the last committed change per row, regardless of feed order. Supports streaming."""
    return latest_per_key(changes.filter(has_known_op()), ["row_id"], ["change_id"])


def apply_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return `target` with the upserts and deletes in `latest_changes` applied."""
    return anti_join_ids(target, latest_changes, ["row_id"]).unionByName(
        _upsert_rows(latest_changes, target)
    )


def changed_winners(lookups: Lookups, table: str, changes: DataFrame) -> DataFrame:
    """Return `table`'s lookup keys whose winning row the feed changes, with old and new values.

    A key's winning row is the one with the highest ``row_id``. Only the old and new keys of changed
    rows are re-ranked, using ``row_id`` alone. Text values are fetched last, for the winning rows
    that changed. The output ``row_id`` is that of the new winning row.
    """
    target = lookups.content[table]
    latest_changes = materialize(get_latest_changes(changes))
    flagged = flag_matches(target, latest_changes, ["row_id"], "_changed")
    existing = flagged.withColumn("in_new", ~F.col("_changed")).drop("_changed")
    upserted = _upsert_rows(latest_changes, target).withColumn("in_new", F.lit(True))
    versions = existing.withColumn("in_old", F.lit(True)).unionByName(
        upserted.withColumn("in_old", F.lit(False))
    )
    flag_cols = ["in_old", "in_new"]
    candidates = materialize(
        lookups.candidates(content={table: versions}, keep=[*flag_cols, "slots"])
        .select(*LOOKUP_ROW_KEY, "row_id", *flag_cols, "slots")
        .withColumn("key_hash", F.xxhash64(*LOOKUP_ROW_KEY))
    )
    affected_keys = (
        candidates.filter(F.col("in_old") != F.col("in_new"))
        .select("key_hash")
        .distinct()
    )

    def select_winner(flag_col: str) -> Column:
        return F.max(F.when(F.col(flag_col), F.struct("row_id", *flag_cols)))

    ranked = (
        candidates.join(affected_keys, "key_hash", "left_semi")
        .groupBy(*LOOKUP_ROW_KEY)
        .agg(
            F.array(*map(select_winner, flag_cols)).alias("both"),
            F.any_value("slots").alias("slots"),
        )
    )
    winners = materialize(
        ranked.filter(~F.col("both")[0].eqNullSafe(F.col("both")[1]))
        .select(
            *LOOKUP_ROW_KEY,
            "slots",
            F.posexplode("both.row_id").alias("side", "row_id"),
        )
        .filter(F.col("row_id").isNotNull())
    )
    winning_versions = flag_matches(versions, winners, ["row_id"], "_wins").filter(
        "_wins"
    )
    old, new = (
        lookups.with_values(
            winners.filter(F.col("side") == side),
            {table: winning_versions.filter(flag_col)},
        )
        for side, flag_col in enumerate(flag_cols)
    )

    def get_side_value(side: int, col_name: str) -> Column:
        return F.any_value(F.when(F.col("side") == side, F.col(col_name)), True)

    return (
        old.unionByName(new)
        .groupBy(*LOOKUP_ROW_KEY, "slots")
        .agg(
            get_side_value(1, "row_id").alias("row_id"),
            get_side_value(0, "values").alias("old"),
            get_side_value(1, "values").alias("new"),
        )
    )


def shared_lookup_changes(lookups: Lookups, changed_keys: DataFrame) -> DataFrame:
    """Return the shared lookup rows affected by `changed_keys`, the output of `changed_winners`.

    ``change_kind`` is 'added', 'removed' or 'changed', or null if the value is unchanged.
    """
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(value_changed("slot"), "changed")
    )
    return lookups.per_column(changed_keys).select(
        *SHARED_KEY,
        change_kind.alias("change_kind"),
        slot_value("old").alias("old_value"),
        slot_value("new").alias("new_value"),
        "row_id",
    )


def find_stale_folders(lookups: Lookups, changed_keys: DataFrame) -> DataFrame:
    """Return the affected folders with their counts of added, removed and changed entries.

    `changed_keys` is the output of `changed_winners`. `lookups` must be restricted to runs that
    include their ``folder``.
    """
    differences = count_differences(changed_keys, LOOKUP_ID_COLUMNS, lookups.slots)
    return (
        lookups.join_totals(lookups.served, differences, LOOKUP_ID_COLUMNS)
        .groupBy("folder", "run_id")
        .agg(
            F.sum("added").alias("added"),
            F.sum("removed").alias("removed"),
            F.sum(slot_value("changed")).alias("changed"),
        )
        .filter(F.greatest("added", "removed", "changed") > 0)
    )


def _upsert_rows(latest_changes: DataFrame, target: DataFrame) -> DataFrame:
    return latest_changes.filter(~is_delete()).select(*target.columns)
