"""Published lookup tables and their audit trail.

Each batch contains three tables, which are committed atomically:

``entries``
    The lookup entries of runs that become folder owners, written in the order they are generated.
    This keeps duplicate values together and avoids sorting the job's largest table.
``runs``
    The history of completed requests. Records which run owns each folder and lists its data files.
``audit``
    The audit rows, partitioned by audit table.

Folders share data files, because one directory each for millions of small folders would overload
the file system. A folder can still be read and replaced independently: a read opens only the files
listed for its run, and a replacement appends a batch in which a later run owns the folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.operators.audit_events import CENTRAL_LOG, audit_rows
from mailweave.operators.gates import notices, filter_successful_runs
from mailweave.operators.id_lists import anti_join_ids
from mailweave.operators.requests import REQUEST_ORDER
from mailweave.operators.sequences import latest_per_key
from mailweave.sinks.batches import Batch, BatchStore
from mailweave.sources.schemas import AUDIT_COLUMNS
from mailweave.sources.tables import empty_table

ENTRIES_SCHEMA = (
    "folder string, run_id bigint, content_id string, col_name string, lookup_key string, "
    "col_value string"
)
RUNS_SCHEMA = (
    "run_id bigint, submitted_at timestamp_ntz, folder string, outcome string, job_type string, "
    "env_type string, test_type string, locale_name string, country string, process_id bigint, "
    "process_name string, error_code int, table_names string, entry_count bigint, "
    "files array<string>"
)
AUDIT_SCHEMA = f"run_id bigint, seq int, log_table string, {AUDIT_COLUMNS}"

# Identifies the entries written by a single execution of a run.
BATCH_RUN_KEY = ["batch", "run_id"]


class Publication:
    """Reads and writes the published lookups at `path`.

    `provenance` is a DDL string, such as ``"updated_at timestamp_ntz"``, listing columns of the
    selected content rows to store with each entry.
    """

    def __init__(self, spark: SparkSession, path: str, provenance: str | None = None):
        self.store = BatchStore(spark, path)
        self.provenance = StructType.fromDDL(provenance) if provenance else StructType()
        self.entry_schema = StructType(
            [*StructType.fromDDL(ENTRIES_SCHEMA), *self.provenance]
        )

    def runs(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Return the processed requests and their outcomes, one row per execution."""
        if batches is None:
            return self.store.read_summarized("runs", RUNS_SCHEMA)
        return self.store.read("runs", RUNS_SCHEMA, batches)

    def last_outcomes(self) -> DataFrame:
        """Return the latest ``outcome`` for each ``run_id``."""
        outcome = F.max_by("outcome", F.struct("batch", F.col("outcome") == "ok"))
        return self.runs().groupBy("run_id").agg(outcome.alias("outcome"))

    def holders(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Return each folder's owner: the most recent `runs` row of its latest successful run."""
        return _latest_successful_runs(self.runs(batches))

    def holder(self, folder: str) -> Row | None:
        """Return the `runs` row of the run that owns `folder`, or None if it has no owner."""
        return self.holders().filter(F.col("folder") == folder).first()

    def entries(self) -> DataFrame:
        """Return the current entries of all folders."""
        batches = self.store.committed()
        entries = self._stored_entries(batches)
        if len(batches) > 1:
            runs = self.runs(batches)
            nonempty = runs.filter(F.col("entry_count") > 0)
            superseded = nonempty.join(
                _latest_successful_runs(runs), BATCH_RUN_KEY, "left_anti"
            )
            entries = anti_join_ids(entries, superseded, BATCH_RUN_KEY)
        return entries.select(*self.entry_schema.names)

    def folder_entries(self, folder: str) -> DataFrame:
        """Return the entries of one folder, reading only the files that contain them."""
        owner = self.holder(folder)
        if owner is None or not owner.files:
            return empty_table(self.store.spark, self.entry_schema)
        entries_dir = Batch(self.store, owner.batch).folder("entries")
        paths = (f"{entries_dir}/{name}" for name in owner.files)
        entries = self.store.spark.read.schema(self.entry_schema).parquet(*paths)
        return entries.filter(F.col("run_id") == owner.run_id)

    def folder_sizes(self) -> DataFrame:
        """Return each folder's ``run_id`` and its ``entry_count``, computed from the data files."""
        counts = (
            self._stored_entries(self.store.committed()).groupBy(*BATCH_RUN_KEY).count()
        )
        return (
            self.holders()
            .join(counts, BATCH_RUN_KEY, "left")
            .select("folder", "run_id", F.zeroifnull("count").alias("entry_count"))
        )

    def audit(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Return the rows of all audit tables. Filter on ``log_table`` to prune partitions."""
        return self.store.read("audit", AUDIT_SCHEMA, batches).drop("batch")

    def notices(self) -> DataFrame:
        """Return the alerts for a mailer to send."""
        return notices(self.runs())

    def report(self, batches: Sequence[Batch]) -> DataFrame:
        """Return the runs in `batches`, with counts of failures logged there and current entries."""
        is_central = F.col("log_table").startswith(CENTRAL_LOG)
        failure_counts = (
            self.audit(batches)
            .filter(F.col("is_complete") == 0)
            .groupBy("run_id")
            .agg(
                F.count_if(~is_central).alias("detail_failures"),
                F.count_if(is_central).alias("central_failures"),
            )
        )
        sizes = self.folder_sizes().select(
            "run_id", F.col("entry_count").alias("stored_entries")
        )
        runs = self.runs(batches).select("run_id", "outcome")
        return (
            runs.join(failure_counts, "run_id", "left")
            .join(sizes, "run_id", "left")
            .fillna(0)
        )

    def takeovers(self, outcomes: DataFrame) -> DataFrame:
        """Return the runs in `outcomes` that would own their ``folder`` once published."""
        columns = ["folder", *REQUEST_ORDER]
        candidates = new_runs = filter_successful_runs(outcomes).select(
            *columns, F.lit(True).alias("is_new")
        )
        if any(self.store.pages_backwards()):
            # The summary of earlier runs is sorted by folder, so a range filter skips most of it.
            in_range = F.col("folder").between(
                *new_runs.agg(F.min("folder"), F.max("folder")).first()
            )
            existing_runs = filter_successful_runs(self.runs()).filter(in_range)
            candidates = new_runs.union(existing_runs.select(*columns, F.lit(False)))
        latest = latest_per_key(candidates, ["folder"], [*REQUEST_ORDER, "is_new"])
        return latest.filter("is_new").select("run_id", "folder")

    def stage(self, outcomes: DataFrame, entries: DataFrame) -> Batch:
        """Stage the entries and run records. They are not visible to readers until `publish`."""
        batch = self.store.begin("runs")
        manifest = (
            batch.write("entries", entries.select(*self.entry_schema.names))
            .groupBy("run_id", "_metadata.file_name")
            .count()
            .groupBy("run_id", F.lit("ok").alias("outcome"))
            .agg(
                F.sum("count").alias("entry_count"),
                F.collect_list("file_name").alias("files"),
            )
        )
        runs = outcomes.join(manifest, ["run_id", "outcome"], "left").fillna(
            {"entry_count": 0}
        )
        batch.write("runs", runs.select(*StructType.fromDDL(RUNS_SCHEMA).names))
        return batch

    def stage_failures(self, outcomes: DataFrame) -> Batch:
        """Stage a batch of only failed runs, without accessing the entries directory."""
        batch = self.store.begin("failures")
        defaults = {"entry_count": F.lit(0), "files": F.lit(None)}
        batch.write(
            "runs", outcomes.withColumns(defaults).to(StructType.fromDDL(RUNS_SCHEMA))
        )
        return batch

    def publish(self, batch: Batch, timestamps: Sequence[datetime]) -> None:
        """Write the audit rows for `timestamps` to a staged batch, then commit it."""
        batch.write(
            "audit",
            audit_rows(self.runs([batch]), timestamps),
            partition_by=["log_table"],
        )
        batch.commit()
        self.store.summarize("runs", RUNS_SCHEMA, order="folder")

    def compact_into(
        self,
        target: Publication,
        copy_hooks: Sequence[Callable[[Publication, Batch], None]] = (),
    ) -> None:
        """Compact into a single batch in the empty `target`, dropping superseded entries.

        `copy_hooks` write additional tables to that batch. This publication can be retired once
        readers and writers have switched to `target`.
        """
        if target.store.committed():
            raise ValueError(f"{target.store.path} isn't empty")
        runs = self.runs().withColumn("is_ok", F.col("outcome") == "ok")
        latest_runs = latest_per_key(runs, ["run_id", "folder", "is_ok"], ["batch"])
        batch = target.stage(latest_runs.drop("entry_count", "files"), self.entries())
        batch.write("audit", self.audit(), partition_by=["log_table"])
        for hook in copy_hooks:
            hook(self, batch)
        batch.commit()

    def _stored_entries(self, batches: Sequence[Batch]) -> DataFrame:
        entry_batches = [batch for batch in batches if batch.label == "runs"]
        return self.store.read("entries", self.entry_schema, entry_batches)


def get_folder_owners(outcomes: DataFrame) -> DataFrame:
    """Return the ``run_id`` that owns each ``folder`` once all `outcomes` are published."""
    candidates = filter_successful_runs(outcomes).select("folder", *REQUEST_ORDER)
    return latest_per_key(candidates, ["folder"], REQUEST_ORDER).select(
        "run_id", "folder"
    )


def _latest_successful_runs(runs: DataFrame) -> DataFrame:
    return latest_per_key(
        filter_successful_runs(runs), ["folder"], [*REQUEST_ORDER, "batch"]
    )
