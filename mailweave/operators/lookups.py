"""Build the content lookups for all runs in a single query plan.

Many runs and modules request the same data, so it is computed once per *lookup*: a combination of
point of sale, content table and list of key columns.

1. Each content row becomes a *candidate* for every lookup on its point of sale and table. A
   candidate has a ``lookup_key`` and a ``values`` array with one *slot* per content column in use.
2. Candidates are deduplicated per lookup and key, keeping the highest ``row_id`` (the *winner*).
3. Only then are the deduplicated rows joined to the runs and variables that requested them.

Content scans read only the columns in use. The values of a non-skewed point of sale are shuffled
once, to a single task that runs all three steps. Skewed points of sale are scanned separately and
distributed across many tasks at each step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.functions import templates
from mailweave.functions.text import (
    select_by_name,
    concat_key_parts,
    lookup_text,
    names_array,
    elements_at,
    split_names,
)
from mailweave.operators.definitions import (
    SCOPE_COLUMNS,
    VARIABLE_KEY,
    Definitions,
    extract_specs,
)
from mailweave.operators.gates import Content, has_all_columns
from mailweave.operators.screens import mask_unrequested_parts, prefilter_rows_by_parts
from mailweave.operators.sequences import latest_by_row_id
from mailweave.operators.skew import HotKeys, repartition_by_keys, join_prepartitioned
from mailweave.workspace import materialize

OWN_CONTENT_BRAND = "HOUSE"
CONTENT_ROWS_PER_TASK = 100_000

SCOPED_TABLE_KEY = [*SCOPE_COLUMNS, "table_name"]
LOOKUP_ID_COLUMNS = [*SCOPED_TABLE_KEY, "key_cols"]
LOOKUP_ROW_KEY = ["lookup_key", *LOOKUP_ID_COLUMNS]
ENTRY_COLUMNS = ["run_id", "content_id", "col_name", "lookup_key", "col_value"]
SHARED_KEY = [*LOOKUP_ID_COLUMNS, "col_name", "lookup_key"]
# If a content table has this column, it is used instead of ``row_id``.
ARRIVAL_ORDER_COLUMN = "_arrival"

Measure = Callable[[Column], Column]


@dataclass(frozen=True)
class TableRequirements:
    """The combined requirements of all runs for one content table. Size is bounded by the schema.

    The defaults describe an unused table: null bounds match no rows.
    """

    key_names: Sequence[str] = ("tpid",)
    longest_key: int = 1
    value_names: Sequence[str] = ("tpid",)
    tpid_bounds: Sequence[int | None] = (None, None)
    eapid_bounds: Sequence[int | None] = (None, None)

    def may_need_row(self) -> Column:
        """Build a range predicate for the scan. For a single run it matches exactly its point of sale."""
        return F.col("tpid").between(*self.tpid_bounds) & F.col("eapid").between(
            *self.eapid_bounds
        )


class Lookups:
    """The lookups requested by `definitions`, evaluated against the tables in `content`.

    `runs` optionally restricts the lookups to certain runs. It has one row per ``run_id``; its other
    columns are passed through to `specs` and the entries. Key parts are concatenated without a
    delimiter, as template renderers expect, unless `key_separator` is set. For tables without a
    ``row_id``, `order_columns` names the sort column for deduplication; see `with_arrival_order`.

    Attributes:
        specs: One row per run and ``content_id``, with the lookup it resolves to. ``columns``
            lists each ``col_name`` with the ``slot`` of its value.
        served: `specs` exploded to one row per column.
        demand: The `TableRequirements` of each content table.
        key_names: The lowercased names of the key columns across all tables.
        in_share: For a subset created by `by_size`, the predicate that selects its points of sale.
        is_ordinary: Whether this is the non-skewed subset, where each point of sale fits in one task.
    """

    in_share: Column | None = None
    is_ordinary = False

    def __init__(
        self,
        definitions: Definitions,
        content: Content,
        runs: DataFrame | None = None,
        key_separator: str = "",
        order_columns: Mapping[str, str] | None = None,
    ):
        specs = materialize(_resolve_specs(definitions, content, runs))
        # If there are no content tables, an unused placeholder provides the schema for empty results.
        self.content = dict(content) or {
            "": specs.select(F.col("run_id").alias("row_id"), *SCOPE_COLUMNS)
        }
        self.key_separator = key_separator
        self.demand = {
            name: TableRequirements() for name in self.content
        } | _collect_table_requirements(specs)
        self._order_columns = {
            table: column
            for table, column in (order_columns or {}).items()
            if table in content
        }
        self._numbered: dict[str, DataFrame] = {}
        self.key_names = sorted(
            {
                name
                for requirements in self.demand.values()
                for name in requirements.key_names
            }
        )
        self._value_names = _names_for_table(
            {
                name: requirements.value_names
                for name, requirements in self.demand.items()
            }
        )

        def with_slot(name: Column) -> Column:
            slot = _array_index(self._value_names, F.lower(name))
            return F.struct(name.alias("col_name"), slot.alias("slot"))

        self.specs = specs.withColumn("columns", F.transform("columns", with_slot))
        self.served = explode_columns(self.specs)

    @cached_property
    def hot_scopes(self) -> HotKeys:
        """The points of sale with enough content rows to require salted joins."""
        scopes = (
            df.filter(self.demand[table].may_need_row()).select(*SCOPE_COLUMNS)
            for table, df in self.content.items()
        )
        return HotKeys.find(reduce(DataFrame.unionByName, scopes), SCOPE_COLUMNS)

    @cached_property
    def busy_scopes(self) -> HotKeys:
        """The points of sale with enough specs to require salted joins."""
        return HotKeys.find(self.specs, SCOPE_COLUMNS)

    @cached_property
    def task_count(self) -> int:
        """The number of tasks needed to process all candidates without running out of memory."""
        scopes = reduce(
            DataFrame.union, (df.select(*SCOPE_COLUMNS) for df in self.content.values())
        )
        parallelism = scopes.sparkSession.sparkContext.defaultParallelism
        return max(scopes.count() // CONTENT_ROWS_PER_TASK, parallelism)

    @property
    def slots(self) -> range:
        """The range of slot indexes across all tables."""
        return range(
            max(len(requirements.value_names) for requirements in self.demand.values())
        )

    def by_size(self, build_fn: Callable[[Lookups], DataFrame]) -> DataFrame:
        """Apply `build_fn` separately to non-skewed and skewed points of sale, and union the results.

        All output of a salted join needs another shuffle, including unsalted rows. Processing
        the non-skewed `candidates` separately keeps them partitioned by point of sale and table.
        """
        if self.in_share is not None:
            return build_fn(self)
        is_skewed = (self.hot_scopes.slice_count() > 1) | (
            self.busy_scopes.slice_count() > 1
        )
        non_skewed = self._share(~is_skewed)
        non_skewed.is_ordinary = True
        non_skewed.hot_scopes = non_skewed.busy_scopes = HotKeys(SCOPE_COLUMNS)
        if not (self.hot_scopes or self.busy_scopes):
            return build_fn(non_skewed)
        return build_fn(non_skewed).unionByName(build_fn(self._share(is_skewed)))

    def wanted(self, *aggregates: Column) -> DataFrame:
        """Return the distinct lookups with their requested ``slots`` and `aggregates` over `served`."""
        return self.served.groupBy(*LOOKUP_ID_COLUMNS).agg(
            F.collect_set("slot").alias("slots"), *aggregates
        )

    def candidates(
        self,
        requested: DataFrame | None = None,
        content: Content | None = None,
        keep: Sequence[str] = (),
        measure: Measure = lambda text: text,
    ) -> DataFrame:
        """Return one row per content row and matching lookup, with its key and values.

        `requested` and `content` override this instance's lookups and content. `keep` lists columns
        of either to pass through, or ``key_pieces``. If only a property of each value is needed,
        such as its length, pass it as `measure` to avoid shuffling the full strings.
        """
        requested = self.wanted() if requested is None else requested
        content_columns = [
            name for name in keep if name not in (*requested.columns, "key_pieces")
        ]
        requested = self.with_key_places(requested)
        if self.is_ordinary:
            texts = self._gathered_texts(requested, content, content_columns, measure)
            joined = join_prepartitioned(texts, requested, SCOPED_TABLE_KEY)
        else:
            texts = self._as_texts(
                content or self._numbered_content(), content_columns, measure
            )
            joined = self.hot_scopes.join(
                texts,
                requested,
                SCOPED_TABLE_KEY,
                spread_by=["row_id"],
                on_all_cores=True,
            )
        return self.with_lookup_key(joined).select(
            *LOOKUP_ROW_KEY, "row_id", self._values(), *keep
        )

    def with_values(
        self,
        candidates: DataFrame,
        content: Content | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Join ``values`` onto candidates that were shuffled with only their ``slots``."""
        join_keys = ["row_id", "table_name"]
        texts = self._as_texts(content or self._numbered_content()).select(
            *join_keys, "texts"
        )
        joined = repartition_by_keys(candidates, tasks, join_keys).join(
            texts, join_keys
        )
        return joined.select(*candidates.columns, self._values())

    def key_texts(self, columns: Sequence[str], row: Column | None = None) -> Column:
        """Build ``key_texts``: the string value of each of `key_names`, or null if not in `columns`."""
        columns_by_key = {name.lower(): name for name in columns}
        null_string = F.lit(None).cast("string")
        texts = (
            (
                lookup_text(columns_by_key[key], row)
                if key in columns_by_key
                else null_string
            )
            for key in self.key_names
        )
        return F.array(*texts).alias("key_texts")

    def with_key_places(self, lookups: DataFrame) -> DataFrame:
        """Add ``key_places``: the indexes of the row's ``key_cols`` in `key_texts`."""
        key_index = partial(_array_index, names_array(self.key_names))
        return lookups.withColumn(
            "key_places", F.transform(split_names("key_cols"), key_index)
        )

    def with_lookup_key(self, df: DataFrame) -> DataFrame:
        """Add ``key_pieces`` and ``lookup_key``, derived from ``key_texts`` and ``key_places``."""
        max_key_parts = max(
            requirements.longest_key for requirements in self.demand.values()
        )
        return df.withColumn(
            "key_pieces", elements_at("key_texts", "key_places", max_key_parts)
        ).withColumn("lookup_key", concat_key_parts("key_pieces", self.key_separator))

    def winners(
        self, keep: Sequence[str] = (), measure: Measure = lambda text: text
    ) -> DataFrame:
        """Return the latest candidate per lookup and key. Null keys are treated as a single key."""

        def deduplicate(subset: Lookups) -> DataFrame:
            candidates = subset.candidates(keep=keep, measure=measure)
            return latest_by_row_id(candidates, [*LOOKUP_ID_COLUMNS, "lookup_key"])

        return self.by_size(deduplicate)

    def keys(self) -> DataFrame:
        """Return the distinct non-null keys of each lookup, without reading any value columns."""
        keys = self.candidates().select(*LOOKUP_ROW_KEY).distinct()
        return keys.filter(F.col("lookup_key").isNotNull())

    def hand_out(
        self,
        lookup_rows: DataFrame,
        specs: DataFrame,
        spread_by: str = "row_id",
        on: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Join `lookup_rows` to `specs` on the lookup id columns and any extra columns in `on`."""
        join_keys = [*LOOKUP_ID_COLUMNS, *on]
        return self.hot_scopes.join(
            lookup_rows,
            specs,
            join_keys,
            spread_by=[spread_by],
            hot_in_small=self.busy_scopes,
            tasks=tasks,
        )

    def join_totals(
        self, specs: DataFrame, totals: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join spec-level rows to the few `totals` rows of their lookup, salting skewed points of sale."""
        return self.busy_scopes.join(
            specs, totals, on, how, spread_by=["run_id", "content_id"]
        )

    def entries(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return one *entry* per run, content id, column and key, with ``col_value`` and ``row_id``."""

        def join_specs(subset: Lookups) -> DataFrame:
            if subset.is_ordinary:
                return join_prepartitioned(
                    subset.winners(keep), subset.specs, SCOPED_TABLE_KEY, ["key_cols"]
                )
            return subset.hand_out(subset.winners(keep), subset.specs)

        return explode_entries(self.by_size(join_specs))

    def without_specs(self, runs: DataFrame) -> DataFrame:
        """Return the `runs` that have no specs and therefore an empty dictionary."""
        return runs.join(self.specs.select("run_id").distinct(), "run_id", "left_anti")

    def shared(self) -> DataFrame:
        """Return each requested value once per lookup, regardless of how many runs and modules use it."""
        cells = self.per_column(self.winners(keep=["slots"]))
        return cells.select(*SHARED_KEY, slot_value().alias("col_value"), "row_id")

    def per_column(self, df: DataFrame) -> DataFrame:
        """Explode ``slots`` into one row per slot, adding ``slot`` and ``col_name``."""
        return df.withColumn("slot", F.explode("slots")).withColumn(
            "col_name", F.get(self._value_names, "slot")
        )

    def _share(self, predicate: Column) -> Lookups:
        subset = copy(self)
        subset.in_share = predicate
        subset.content = {
            table: df.filter(predicate) for table, df in self.content.items()
        }
        subset.specs, subset.served = self.specs.filter(predicate), self.served.filter(
            predicate
        )
        subset._numbered = {}
        return subset

    def _needed_rows(self, table: str) -> DataFrame:
        return self.content[table].filter(self.demand[table].may_need_row())

    def _numbered_content(self) -> Content:
        """Return the content, using a cached `with_arrival_order` copy of tables with an order column."""
        for table, column in self._order_columns.items():
            if table not in self._numbered:
                self._numbered[table] = with_arrival_order(
                    self._needed_rows(table), column
                )
        return self.content | self._numbered

    def _gathered_texts(
        self,
        requested: DataFrame,
        content: Content | None,
        keep: Sequence[str],
        measure: Measure,
    ) -> DataFrame:
        """Prefilter the `_as_texts` rows by `requested` and partition them by point of sale and table.

        Rows are only deduplicated within these groups, so tables with an order column are shuffled
        as raw rows in the ``values`` struct, then numbered and converted to strings after the shuffle.
        """
        order_columns = {} if content else self._order_columns
        content_with_ids = {
            table: (
                df.limit(0).withColumn(ARRIVAL_ORDER_COLUMN, F.lit(0))
                if table in order_columns
                else df
            )
            for table, df in (content or self.content).items()
        }
        texts = self._as_texts(content_with_ids, keep, measure)
        for table, column in order_columns.items():
            row_struct = F.struct(F.col(column).alias(ARRIVAL_ORDER_COLUMN), "*").alias(
                table
            )
            packed_rows = self._needed_rows(table).select(
                F.lit(table).alias("table_name"),
                *SCOPE_COLUMNS,
                F.struct(row_struct).alias("values"),
                *keep,
            )
            texts = texts.unionByName(packed_rows, allowMissingColumns=True)
        texts = repartition_by_keys(
            self._screened(texts, requested), self._gathering_tasks(), SCOPED_TABLE_KEY
        )
        return self._unpacked(texts, measure) if order_columns else texts

    def _screened(self, texts: DataFrame, requested: DataFrame) -> DataFrame:
        """Prune the rows and values that no lookup for their point of sale requests."""
        key_indexes = range(len(self.slots), len(self.slots) + len(self.key_names))
        requested_parts = F.concat(
            "slots", F.transform("key_places", lambda index: index + key_indexes.start)
        )
        filtered = prefilter_rows_by_parts(
            texts, requested, SCOPED_TABLE_KEY, requested_parts
        )
        masked_columns = {
            "texts": mask_unrequested_parts("texts", self.slots),
            "key_texts": mask_unrequested_parts("key_texts", key_indexes),
        }
        return filtered.withColumns(masked_columns).drop("asked_parts")

    def _gathering_tasks(self) -> int:
        """Compute a task count like `task_count`, from only the required content rows plus the specs."""
        scopes = (
            df.select(*SCOPE_COLUMNS)
            for df in (self.specs, *map(self._needed_rows, self.content))
        )
        parallelism = self.specs.sparkSession.sparkContext.defaultParallelism
        return max(
            reduce(DataFrame.union, scopes).count() // CONTENT_ROWS_PER_TASK,
            parallelism,
        )

    def _unpacked(self, partitioned_df: DataFrame, measure: Measure) -> DataFrame:
        """Derive ``row_id``, ``key_texts`` and ``texts`` for rows packed in the ``values`` struct."""
        key_texts = F.col("key_texts")
        texts = F.col("texts")
        for table in self._order_columns:
            requirements, row_struct = self.demand[table], F.col("values")[table]
            table_texts = F.array(
                *(
                    measure(lookup_text(name, row_struct))
                    for name in requirements.value_names
                )
            )
            is_from_table = F.col("table_name") == table
            key_texts = F.when(
                is_from_table, self.key_texts(requirements.key_names, row_struct)
            ).otherwise(key_texts)
            texts = F.when(is_from_table, table_texts).otherwise(texts)
        row_number = F.row_number().over(
            Window.partitionBy(*SCOPED_TABLE_KEY).orderBy("values")
        )
        row_id = F.when(F.col("values").isNotNull(), row_number).otherwise(
            F.col("row_id")
        )
        columns = {"row_id": row_id, "key_texts": key_texts, "texts": texts}
        return partitioned_df.withColumns(columns).drop("values")

    def _as_texts(
        self,
        content: Content,
        keep: Sequence[str] = (),
        measure: Measure = lambda text: text,
    ) -> DataFrame:
        """Project the required rows of each table in `content` to a common schema and union them."""

        def project_table(table: str) -> DataFrame:
            requirements = self.demand[table]
            filtered = content[table].filter(requirements.may_need_row())
            texts = (measure(lookup_text(name)) for name in requirements.value_names)
            return filtered.select(
                F.lit(table).alias("table_name"),
                *SCOPE_COLUMNS,
                F.col(
                    ARRIVAL_ORDER_COLUMN
                    if ARRIVAL_ORDER_COLUMN in filtered.columns
                    else "row_id"
                ).alias("row_id"),
                self.key_texts(requirements.key_names),
                F.array(*texts).alias("texts"),
                *keep,
            )

        return reduce(DataFrame.unionByName, map(project_table, content))

    def _values(self) -> Column:
        """Build ``values`` from the row's ``texts``, nulling out slots not requested for its lookup."""
        masked_values = (
            F.when(F.array_contains("slots", slot), F.get("texts", slot))
            for slot in self.slots
        )
        return F.array(*masked_values).alias("values")


def slot_value(values: str = "values") -> Column:
    """Return the element of the array column `values` at the row's ``slot``."""
    return F.get(values, "slot")


def explode_columns(specs: DataFrame) -> DataFrame:
    """Explode ``columns`` into one row per column, with ``col_name`` and ``slot``."""
    # ``columns`` is never empty. A plain inline would evaluate it again just to check that.
    return specs.select("*", F.inline_outer("columns")).drop("columns")


def explode_entries(matches: DataFrame) -> DataFrame:
    """Explode rows with a spec's ``columns`` and a lookup row's ``values`` to one per ``col_value``."""
    return explode_columns(matches).withColumn("col_value", slot_value())


def with_arrival_order(df: DataFrame, order_column: str) -> DataFrame:
    """Assign increasing ids by `order_column`, breaking ties by all columns in order, nulls first."""
    # Exact duplicates can be in any order, so the partition id lets them spread across tasks.
    sorted_df = df.withColumn(ARRIVAL_ORDER_COLUMN, F.spark_partition_id()).orderBy(
        order_column, *df.columns, ARRIVAL_ORDER_COLUMN
    )
    return materialize(
        sorted_df.withColumn(ARRIVAL_ORDER_COLUMN, F.monotonically_increasing_id())
    )


def filter_by_brand(
    content: Content, brand: str = OWN_CONTENT_BRAND
) -> dict[str, DataFrame]:
    """Filter each content table to the rows for `brand`."""
    return {name: df.filter(F.col("brand") == brand) for name, df in content.items()}


def _resolve_specs(
    definitions: Definitions, content: Content, runs: DataFrame | None
) -> DataFrame:
    """Return the specs that `content` can satisfy, merging those that differ only in ``columns``."""
    merged_specs = (
        extract_specs(definitions.parsed)
        .filter(has_all_columns(content))
        .withColumn("col_name", F.explode(split_names("content_cols")))
        .groupBy(*VARIABLE_KEY, "table_name", "key_cols")
        .agg(F.sort_array(F.collect_set("col_name")).alias("columns"))
    )
    scoped_runs = definitions.scopes().select("run_id", *SCOPE_COLUMNS)
    if runs is not None:
        scoped_runs = scoped_runs.join(runs, "run_id")
    return definitions.join_runs(merged_specs, scoped_runs).withColumns(
        {"content_id": templates.content_id(), "key_cols": F.lower("key_cols")}
    )


def _collect_table_requirements(specs: DataFrame) -> dict[str, TableRequirements]:
    requirements_df = (
        specs.select(
            "*", F.posexplode(split_names("key_cols")).alias("key_no", "key_name")
        )
        .withColumn("col_name", F.explode("columns"))
        .groupBy("table_name")
        .agg(
            F.sort_array(F.collect_set("key_name")),
            F.max("key_no") + 1,
            F.sort_array(F.collect_set(F.lower("col_name"))),
            F.array(F.min("tpid"), F.max("tpid")),
            F.array(F.min("eapid"), F.max("eapid")),
        )
    )
    return {
        table: TableRequirements(*fields)
        for table, *fields in requirements_df.collect()
    }


def _names_for_table(names: Mapping[str, Sequence[str]]) -> Column:
    """Select the list in `names` for the row's ``table_name``, as an array column."""
    arrays_by_table = {
        table: names_array(column_names) for table, column_names in names.items()
    }
    return select_by_name(F.col("table_name"), arrays_by_table, "array<string>")


def _array_index(names: Column, name: Column) -> Column:
    return F.array_position(names, name).cast("int") - 1
