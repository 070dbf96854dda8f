"""Sync stored content, the shared lookup and published folders with a change feed (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.jobs.preparation import active_definitions
from mailweave.jobs.serving import ServingOptions, serve_requests
from mailweave.operators import changes as feed
from mailweave.operators.lookups import Lookups
from mailweave.sinks.publication import Publication
from mailweave.sinks.stored_table import StoredTable, store_table
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize, scratch_space


class StoredContent:
    """A content table at `path` that merges change feed batches in any order.

    The table is initialised from `start`. The last applied ``change_id`` is tracked for each row,
    including deleted rows, so a change that arrives after a newer one is ignored.
    """

    def __init__(self, start: DataFrame, path: str):
        spark, self.path = start.sparkSession, path
        self.rows = StoredTable(spark, f"{path}/table", start.schema, ["row_id"])
        versions_schema = StructType.fromDDL("row_id bigint, change_id bigint")
        self.versions = StoredTable(
            spark, f"{path}/versions", versions_schema, ["row_id"]
        )
        if not self.rows.exists():
            self.rows.replace(start)

    def quarantine(self, changes: DataFrame) -> StoredTable:
        """Return the quarantine table for unknown operations, using the schema of `changes`."""
        path = f"{self.path}/quarantine"
        return StoredTable(changes.sparkSession, path, changes.schema, ["change_id"])

    def deciding(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each row, unless a newer one has already been merged."""
        merged_versions = self.versions.read().toDF("row_id", "merged_id")
        latest = feed.get_latest_changes(changes).join(
            merged_versions, "row_id", "left"
        )
        is_current = F.col("merged_id").isNull() | (
            F.col("change_id") >= F.col("merged_id")
        )
        return latest.filter(is_current).drop("merged_id")

    def merge(self, changes: DataFrame) -> None:
        """Apply the upserts and deletes in `changes`, and quarantine all other changes.

        Only changed rows are written. To recover from a crash, merge the same batch again.
        """
        false = F.lit(False)
        self.quarantine(changes).merge(
            feed.unknown_changes(changes).withColumn("deleted", false)
        )
        effective_changes = self.deciding(changes)
        self.versions.merge(effective_changes.withColumn("deleted", false))
        self.rows.merge(effective_changes.withColumn("deleted", feed.is_delete()))


def refresh_lookup(
    target: StoredTable,
    lookups: Lookups,
    table_name: str,
    changes: DataFrame,
    diff_path: str,
) -> DataFrame:
    """Incrementally update `target`, the shared lookup of `lookups`, from a table's `changes`.

    Returns the added, removed and changed values, which are also written to `diff_path` for
    downstream consumers. If an entry's new source row has the same value, only its ``row_id`` is
    updated.
    """
    winners = feed.changed_winners(lookups, table_name, changes)
    diff = store_table(feed.shared_lookup_changes(lookups, winners), diff_path)
    change_kind = F.col("change_kind")
    updates = {
        "col_value": F.col("new_value"),
        "deleted": change_kind.eqNullSafe("removed"),
    }
    target.merge(diff.withColumns(updates))
    return diff.filter(change_kind.isNotNull()).drop("row_id")


def republish_stale(
    tables: Tables,
    publication: Publication,
    table_name: str,
    content: StoredContent,
    changes: DataFrame,
    options: ServingOptions = ServingOptions(),
) -> None:
    """Merge `changes` into `content`, the stored `table_name`, and republish runs made stale.

    Folders are republished before the merge. If the job fails in between, replaying the batch
    detects them as stale again.
    """
    with scratch_space(tables.spark):
        snapshot = content.rows.read()
        effective_changes = materialize(content.deciding(changes))
        folder_owners = publication.holders().select("run_id", "folder")
        lookups = Lookups(
            active_definitions(tables), {table_name: snapshot}, folder_owners
        )
        winners = feed.changed_winners(lookups, table_name, effective_changes)
        stale_folders = materialize(feed.find_stale_folders(lookups, winners))
        if not stale_folders.isEmpty():
            updated = tables.replacing(
                {table_name: feed.apply_changes(snapshot, effective_changes)}
            )
            requests = tables["run_requests"].join(stale_folders, "run_id", "left_semi")
            serve_requests(updated, publication, requests, options)
        content.merge(changes)
