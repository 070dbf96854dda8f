"""Atomic batch writes using commit markers.

A batch writes each of its tables to ``<path>/<table>/batch=<name>`` and then creates the empty
marker file ``<path>/_commits/<page>/<name>``. Readers see only batches with a commit marker. No
folder is renamed, so this is as safe on an object store as on a file system, and a failed job
leaves no partial output visible. Markers are paginated sequentially, so recent commits can be
found without a full listing.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.session import default_settings
from mailweave.sources.tables import empty_table
from mailweave.workspace import create_marker, exists, list_folder

PAGE_SIZE = 32
# If this setting is unset, Spark starts one listing task per partition folder.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class BatchStore:
    """A folder of batches whose names sort in creation order."""

    spark: SparkSession
    path: str

    def committed(self, first_page: int = 0) -> list[Batch]:
        """Return the committed batches from `first_page` onward, oldest first."""
        pages = range(max(first_page, 0), self.last_page() + 1)
        names = {name for page in pages for name in self._markers(page)}
        return [Batch(self, name) for name in sorted(names)]

    def pages_backwards(self) -> Iterator[list[Batch]]:
        """Yield pages of committed batches, newest page first. Pages are listed lazily."""
        for page in range(self.last_page(), -1, -1):
            yield [Batch(self, name) for name in self._markers(page)]

    def last_page(self) -> int:
        """Find the latest page number by binary search."""

        def is_missing(page: int) -> bool:
            return not exists(self.spark, f"{self.path}/_commits/{page}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def begin(self, label: str) -> Batch:
        """Start a batch with a unique name, so concurrent writers don't conflict."""
        page = self.last_page()
        return Batch(
            self, f"{page:08d}{len(self._markers(page)):04d}-{label}-{uuid.uuid4().hex}"
        )

    def mark(self, name: str) -> None:
        """Add a commit marker to one of the last two pages; older ones may already be compacted."""
        while True:
            page = self.last_page()
            page += len(self._markers(page)) >= PAGE_SIZE
            create_marker(self.spark, f"{self.path}/_commits/{page}/{name}")
            if page >= self.last_page() - 1:
                return

    def append(
        self, label: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write and commit `df` as a new batch."""
        batch = self.begin(label)
        batch.write(table, df, partition_by)
        batch.commit()

    def append_once(
        self, label: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` unless a recent batch has this label, e.g. on a micro-batch replay."""
        if all(batch.label != label for batch in self.committed(self.last_page() - 1)):
            self.append(label, table, df, partition_by)

    def read(
        self,
        table: str,
        schema: StructType | str,
        batches: Sequence[Batch] | None = None,
    ) -> DataFrame:
        """Read `table` from `batches` (default: all committed), including the ``batch`` column."""
        batches = self.committed() if batches is None else batches
        return self.read_folders(
            table, schema, [batch.folder(table) for batch in batches]
        )

    def read_folders(
        self, table: str, schema: StructType | str, folders: list[str]
    ) -> DataFrame:
        """Read `table` from the given folders, including the ``batch`` column."""
        schema = _with_batch_field(schema)
        if not folders:
            return empty_table(self.spark, schema)
        parallelism = self.spark.sparkContext.defaultParallelism
        with default_settings(self.spark, {LISTING_PARALLELISM_KEY: parallelism}):
            df = self.spark.read.load(
                folders, "parquet", schema, basePath=f"{self.path}/{table}"
            )
        return df.select(*schema.names)

    def read_summarized(self, table: str, schema: StructType | str) -> DataFrame:
        """Return the same rows as `read`, from the latest compacted snapshot and recent batches."""
        pages = range(self.last_page() - 1, 0, -1)
        candidates = (
            (page, self._summaries(table, page).committed()) for page in pages
        )
        page, snapshots = next(
            (candidate for candidate in candidates if candidate[1]), (0, [])
        )
        recent = self.committed(page)
        df = self.read(table, schema, recent)
        if not snapshots:
            return df
        snapshot_df = self.spark.read.schema(_with_batch_field(schema)).parquet(
            snapshots[0].folder(table)
        )
        return snapshot_df.filter(
            ~F.col("batch").isin([batch.name for batch in recent])
        ).union(df)

    def summarize(self, table: str, schema: StructType | str, order: str) -> None:
        """Write a compacted snapshot of `table` once per page, sorted by the `order` column."""
        page = self.last_page() - 1
        if page > 0 and not (snapshots := self._summaries(table, page)).committed():
            snapshots.append(
                "summary", table, self.read_summarized(table, schema).orderBy(order)
            )

    def _markers(self, page: int) -> list[str]:
        return list_folder(self.spark, f"{self.path}/_commits/{page}")

    def _summaries(self, table: str, page: int) -> BatchStore:
        """Return the store of `table` snapshots that cover at least the batches before `page`."""
        return BatchStore(self.spark, f"{self.path}/{table}_before/{page}")


@dataclass(frozen=True)
class Batch:
    """A single batch in a `BatchStore`."""

    store: BatchStore
    name: str

    @property
    def label(self) -> str:
        """The label passed to `BatchStore.begin`."""
        return self.name.partition("-")[2].rpartition("-")[0]

    def folder(self, table: str) -> str:
        """Return the path of this batch's partition of `table`."""
        return f"{self.store.path}/{table}/batch={self.name}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to this batch's partition of `table` and read it back."""
        df.write.parquet(
            self.folder(table), partitionBy=list(partition_by), compression="zstd"
        )
        return self.store.spark.read.schema(df.schema).parquet(self.folder(table))

    def has(self, table: str) -> bool:
        """Return whether the batch has written `table`."""
        return exists(self.store.spark, self.folder(table))

    def commit(self) -> None:
        """Atomically make all of the batch's writes visible to readers."""
        self.store.mark(self.name)

    def is_committed(self) -> bool:
        """Return whether the batch has a commit marker."""
        return self in self.store.committed(first_page=int(self.name[:8]))


def _with_batch_field(schema: StructType | str) -> StructType:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(list(fields)).add("batch", "string")
