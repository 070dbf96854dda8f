"""Stored tables that support overwrites, and upserts and deletes by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.operators.sequences import latest_per_key
from mailweave.sinks.batches import Batch, BatchStore

MERGES_BEFORE_COMPACTION = 32
BUCKETS = 32


class StoredTable:
    """A merge-on-read table at `path`: the latest full snapshot plus subsequent deltas.

    `key` lists the primary key columns, which are compared with null-safe equality. It is only
    required for tables that use `merge`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self.store = BatchStore(spark, path)
        self.schema = schema
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(self.store.pages_backwards())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with `df`. Readers see the previous version until the commit."""
        self.store.append("full", "rows", df.select(*self.schema.names), partition_by)

    def merge(self, changes: DataFrame, once_for: str | None = None) -> None:
        """Upsert the rows of `changes`, or delete their keys where ``deleted`` is true.

        `changes` must have at most one row per key. Merging the same changes is idempotent. For
        changes derived from stored values, pass an idempotency key as `once_for` to skip replays.
        """
        append = self.store.append_once if once_for else self.store.append
        append(
            once_for or "merge",
            "changes",
            changes.select(*self.schema.names, "deleted"),
        )
        if len(self._current_batches()[1]) >= MERGES_BEFORE_COMPACTION:
            self._compact()

    def read(self) -> DataFrame:
        """Read the current table version. Later writes don't affect the returned DataFrame."""
        snapshot, deltas = self._current_batches()
        return self._merged(self.store.read("rows", self.schema, snapshot), deltas)

    def _compact(self) -> None:
        self.replace(self.read())

    def _changes(self, deltas: Sequence[Batch]) -> DataFrame:
        schema = StructType(list(self.schema)).add("deleted", "boolean")
        return self.store.read("changes", schema, deltas)

    def _merged(self, snapshot_df: DataFrame, deltas: Sequence[Batch]) -> DataFrame:
        base_df = snapshot_df.select(*self.schema.names)
        if not deltas:
            return base_df
        changes = self._changes(deltas)
        latest = (
            latest_per_key(changes, self.key, ["batch"]) if len(deltas) > 1 else changes
        )
        upserts = latest.filter(~F.col("deleted")).select(*base_df.columns)
        join_condition = [base_df[name].eqNullSafe(changes[name]) for name in self.key]
        return base_df.join(changes, join_condition, "left_anti").unionByName(upserts)

    def _current_batches(self) -> tuple[list[Batch], list[Batch]]:
        deltas: list[Batch] = []
        for batch in (
            batch for page in self.store.pages_backwards() for batch in reversed(page)
        ):
            if batch.label == "full":
                return [batch], deltas
            deltas.append(batch)
        return [], deltas


class BucketedTable(StoredTable):
    """A stored table that supports bucket pruning and compacts only the changed buckets.

    Rows are bucketed by a hash of `bucket_by`, a subset of the key columns. The number of `buckets`
    must stay fixed for the table's lifetime; aim for a few hundred megabytes per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        bucket_by: Sequence[str],
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, path, schema, key)
        self.buckets = buckets
        bucket_columns = (F.col(name).cast(schema[name].dataType) for name in bucket_by)
        self._bucket = F.pmod(F.xxhash64(*bucket_columns), buckets).alias("bucket")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._rewrite(df, self._homes([]), partition_by)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current table version, or only the buckets that the rows of `near` hash to."""
        snapshot, deltas = self._current_batches()
        manifest = self._homes(snapshot)
        if near is not None:
            bucket_ids = [
                bucket for (bucket,) in near.select(self._bucket).distinct().collect()
            ]
            manifest = manifest.filter(F.col("bucket").isin(bucket_ids))
        paths = []
        for bucket, batch_name, num_buckets in manifest.collect():
            if num_buckets != self.buckets:
                raise ValueError(
                    f"{self.store.path} has {num_buckets} buckets, not {self.buckets}"
                )
            paths.append(
                f"{Batch(self.store, batch_name).folder('rows')}/bucket={bucket}"
            )
        df = self._merged(self.store.read_folders("rows", self.schema, paths), deltas)
        return df if near is None else df.filter(self._bucket.isin(bucket_ids))

    def _compact(self) -> None:
        snapshot, deltas = self._current_batches()
        changes = self._changes(deltas)
        unchanged = self._homes(snapshot).join(
            changes.select(self._bucket), "bucket", "left_anti"
        )
        self._rewrite(self.read(near=changes), unchanged)

    def _homes(self, snapshot: Sequence[Batch]) -> DataFrame:
        """Return the manifest that maps each non-empty bucket to the batch storing its rows."""
        manifest = self.store.read(
            "homes", "bucket bigint, home string, buckets int", snapshot
        )
        return manifest.drop("batch")

    def _rewrite(
        self, df: DataFrame, kept: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Commit a snapshot of `df` plus the buckets in `kept`, which are referenced in place."""
        batch = self.store.begin("full")
        bucketed = df.select(*self.schema.names, self._bucket).hint(
            "rebalance", "bucket"
        )
        written = batch.write("rows", bucketed, ["bucket", *partition_by])
        manifest = written.select(
            "bucket", F.lit(batch.name), F.lit(self.buckets)
        ).distinct()
        batch.write("homes", kept.union(manifest))
        batch.commit()


def store_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to `path`, replacing any existing table, and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df, partition_by)
    return table.read()
