"""Salted joins for skewed data, where a few keys account for most of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and it decides based on input size. That misses joins against an aggregate and joins that fan out,
which covers most joins here. These are salted instead: the rows of a hot key are distributed across
salt buckets, and the matching rows on the other side are replicated once per bucket. Other keys are
unaffected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.workspace import input_bytes

# Only keys with at least MIN_HOT_ROWS rows are salted, up to MAX_HOT_KEYS of them.
MIN_HOT_ROWS = 1_000
MAX_HOT_KEYS = 1_000
# Sampling this fraction of the rows is enough to detect a hot key.
PROBE_SHARE = 0.02

SALT_BUCKETS_PER_PARTITION = 4
MAX_SALT_BUCKETS = 4_096

# A single task can process an input within these limits in seconds.
SMALL_INPUT_BYTES = 16 << 20
SMALL_INPUT_FILES = 64

# Files can only be split at row group boundaries, although far less data justifies its own task.
ROW_GROUP_BYTES = 64 << 20
TASK_BYTES = 128 << 10

# With a few key columns per row, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The values of the `keys` columns that would overload a shuffle partition.

    Hot keys are identified by `key_hash` and grouped by the number of salt buckets they need.
    """

    keys: Sequence[str]
    key_hash: Column | None = None
    hashes_by_slices: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> HotKeys:
        """Estimate which keys of ``transform(df)`` would fill at least half an average partition.

        The estimate only affects how a join is balanced, never its result. Small inputs are
        skipped because they can't overload a task.
        """
        if is_small_input(df):
            return cls(keys)
        sampled_keys = transform(df.sample(PROBE_SHARE, seed=0)).select(*keys)
        key_hash = _hash_of_columns(sampled_keys)
        counts = sampled_keys.select(key_hash.alias("hash")).rollup("hash").count()
        frequent = counts.filter(F.col("count") >= MIN_HOT_ROWS * PROBE_SHARE)
        top_counts = dict(
            frequent.orderBy(F.desc("count"), "hash").take(MAX_HOT_KEYS + 1)
        )
        total = top_counts.pop(None, 0)
        return cls(
            keys,
            key_hash,
            _group_hashes_by_salt_count(df.sparkSession, top_counts, total),
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> HotKeys:
        """Like `find`, but use exact row counts from `count_col` of the materialized `counts`."""
        key_hash = _hash_of_columns(counts.select(*keys))
        frequent = counts.filter(F.col(count_col) >= MIN_HOT_ROWS).select(
            key_hash.alias("hash"), count_col
        )
        top_counts = dict(
            frequent.orderBy(F.desc(count_col), "hash").take(MAX_HOT_KEYS)
        )
        total = counts.agg(F.sum(count_col)).first()[0] if top_counts else 0
        return cls(
            keys,
            key_hash,
            _group_hashes_by_salt_count(counts.sparkSession, top_counts, total),
        )

    def __bool__(self) -> bool:
        """Return whether there are any hot keys."""
        return bool(self.hashes_by_slices)

    def slice_count(self) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        count_expr = F.lit(1)
        for num_buckets, hashes in self.hashes_by_slices.items():
            count_expr = F.when(self.key_hash.isin(hashes), num_buckets).otherwise(
                count_expr
            )
        return count_expr

    def slice_no(self, spread_by: Sequence[Column | str]) -> Column:
        """Return the row's salt, hashed rather than random so task retries are deterministic."""
        return F.pmod(F.xxhash64(*spread_by), self.slice_count()).cast("int")

    def join(
        self,
        large_df: DataFrame,
        small_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[Column | str],
        hot_in_small: HotKeys | None = None,
        on_all_cores: bool = False,
        tasks: int | None = None,
    ) -> DataFrame:
        """Return ``large_df.join(small_df, on, how)``, salting the hot keys of `large_df`.

        `on` must include the key columns. `spread_by` lists columns of `large_df` that vary within
        a key. If `small_df` may be skewed too, pass its hot keys as `hot_in_small` to salt them as
        well (inner joins only). Set `on_all_cores` when expensive processing follows the join; see
        `ensure_parallelism`. For `tasks`, see `repartition_by_keys`.
        """
        if how != "inner" and (hot_in_small or not how.startswith("left")):
            raise ValueError(f"a {how} join would return the repeated rows")
        if not set(self.keys) <= set(on):
            raise ValueError(f"the join columns must include {self.keys}")
        salt_cols = []
        if self:
            salt_cols.append(_unique_salt_column(large_df, small_df))
            large_df, small_df = self._deal(
                salt_cols[-1], large_df, spread_by, small_df
            )
        if hot_in_small:
            salt_cols.append(_unique_salt_column(large_df, small_df))
            small_df, large_df = hot_in_small._deal(
                salt_cols[-1], small_df, small_df.columns, large_df
            )
        if on_all_cores:
            large_df = ensure_parallelism(large_df, [*on, *salt_cols])
        return (
            repartition_by_keys(large_df, tasks, [*on, *salt_cols])
            .join(small_df, [*on, *salt_cols], how)
            .drop(*salt_cols)
        )

    def _deal(
        self,
        salt_col: str,
        skewed_df: DataFrame,
        spread_by: Sequence[Column | str],
        other_df: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Add `salt_col` to `skewed_df` and replicate the rows of `other_df` per salt bucket."""
        salted_df = skewed_df.withColumn(salt_col, self.slice_no(spread_by))
        salt_values = F.sequence(F.lit(0), self.slice_count() - 1)
        return salted_df, other_df.withColumn(salt_col, F.explode(salt_values))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files of `df` are few and small enough for a single task."""
    return input_bytes(df, SMALL_INPUT_FILES) <= SMALL_INPUT_BYTES


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Detect the hot keys of `large_df` and join it with `small_df`; see `HotKeys.join`."""
    return HotKeys.find(large_df, on).join(
        large_df, small_df, on, how, spread_by=spread_by
    )


def join_prepartitioned(
    large_df: DataFrame,
    small_df: DataFrame,
    partition_keys: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner join without shuffling or sorting `large_df`, already partitioned by `partition_keys`.

    All pairs of rows sharing a partition key are compared on `extra_keys`, so the partition keys
    must not be skewed.
    """
    aliases = {name: f"_own_{name}" for name in (*partition_keys, *extra_keys)}
    key_conditions = [F.col(aliases[name]) == F.col(name) for name in partition_keys]
    # Spark would treat an equality as an additional join key and reshuffle both sides.
    extra_conditions = [
        F.col(aliases[name]).between(F.col(name), F.col(name)) for name in extra_keys
    ]
    joined = large_df.withColumnsRenamed(aliases).join(
        small_df.hint("shuffle_hash"), key_conditions + extra_conditions
    )
    return joined.drop(*aliases).withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if its row count is within the limit.

    This triggers a count and expects a narrow, materialized table.
    """
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df


def ensure_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` if it is small or has fewer row groups than there are cores.

    With broadcast joins, all work would otherwise run in the few tasks that read the input.
    Other inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df, SMALL_INPUT_FILES)
    if size_bytes > SMALL_INPUT_BYTES:
        size_bytes = input_bytes(df, max_files=num_cores - 1)
    if size_bytes > num_cores * ROW_GROUP_BYTES:
        return df
    return df.repartition(min(size_bytes // TASK_BYTES + 1, num_cores), *keys)


def repartition_by_keys(
    df: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, if given, before a join, window or aggregate.

    AQE sizes partitions by compressed bytes. Rows consisting mostly of keys compress so well that
    the resulting partitions can take gigabytes of memory to sort.
    """
    return df.repartition(tasks, *keys) if tasks else df


def _unique_salt_column(*dfs: DataFrame) -> str:
    """Return a salt column name that doesn't collide with any column in `dfs`."""
    name = "_slice"
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def _hash_of_columns(keys: DataFrame) -> Column:
    # Equal values of different numeric types hash differently, so cast all sides to the same type.
    return F.xxhash64(*(F.col(key.name).try_cast(key.dataType) for key in keys.schema))


def _group_hashes_by_salt_count(
    spark: SparkSession, rows_by_hash: Mapping[int, int], total: int
) -> dict[int, list[int]]:
    """Group the hashes of hot keys by the number of salt buckets they need.

    A key is hot if it exceeds half of an average shuffle partition, given `total` rows overall.
    """
    rows_per_partition = total / int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in rows_by_hash.items():
        if row_count > rows_per_partition / 2:
            num_buckets = min(
                SALT_BUCKETS_PER_PARTITION * row_count / rows_per_partition,
                MAX_SALT_BUCKETS,
            )
            hashes_by_salt_count[2 ** math.ceil(math.log2(num_buckets))].append(
                key_hash
            )
    return dict(hashes_by_salt_count)
