"""Window operations over groups that may be too large for a single task.

A window function sorts each group in a single task. If any group is skewed, the groups are
therefore split into *blocks* of consecutive rows. Each block is processed independently, and a
second pass combines only one or two rows per block.

If the ordering columns are unique within a group, the caller passes a `block` expression that
increases monotonically with them, such as the date of a timestamp. Otherwise blocks come from range
partitioning, which balances any distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.operators.skew import HotKeys, repartition_by_keys
from mailweave.workspace import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by`, plus any per-key `aggregates`.

    Partial aggregation reduces the data before the shuffle, no matter how many rows a key has.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    latest = F.max_by(F.struct(*non_key_cols), sort_key).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a large group is never sorted in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_by_row_id(content: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``row_id`` for each key; see `top_n_per_group`."""
    return top_n_per_group(content, keys, [F.desc("row_id")], 1, "_rank").drop("_rank")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    block: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of `amount`, including the current row, and its total per group.

    The new columns are ``running_total`` and ``group_total``. Keys must not be null. For `tasks`,
    see `repartition_by_keys`.
    """
    group_window = Window.partitionBy(*keys)
    if not _needs_blocks(df, keys, block):
        return running_total_single_task(
            repartition_by_keys(df, tasks, keys), keys, order_by, amount
        )
    with_blocks = _with_blocks(df, keys, order_by, block, tasks)
    subtotals = with_blocks.groupBy(*keys, "_block").agg(
        F.sum(amount).alias("_subtotal")
    )
    offsets = subtotals.select(
        *keys,
        "_block",
        (
            F.sum("_subtotal").over(group_window.orderBy("_block")) - F.col("_subtotal")
        ).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("group_total"),
    )
    block_running_total = F.sum(amount).over(
        _cumulative_window([*keys, "_block"], order_by)
    )
    return (
        repartition_by_keys(with_blocks, tasks, [*keys, "_block"])
        .join(offsets, [*keys, "_block"])
        .withColumn("running_total", F.col("_offset") + block_running_total)
        .drop("_block", "_offset")
    )


def running_total_single_task(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Compute `running_total` when each group is known to fit in a single task."""
    windows = {
        "running_total": _cumulative_window(keys, order_by),
        "group_total": Window.partitionBy(*keys),
    }
    return df.withColumns(
        {name: F.sum(amount).over(window) for name, window in windows.items()}
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add ``previous``, the preceding row's `value_col`, or null for the first row of a group.

    The keys and `value_col` must not be null.
    """
    group_window = Window.partitionBy(*keys)
    if not _needs_blocks(df, keys, block):
        return df.withColumn(
            "previous", F.lag(value_col).over(group_window.orderBy(*order_by))
        )
    with_blocks = _with_blocks(df, keys, order_by, block)
    block_last_values = with_blocks.groupBy(*keys, "_block").agg(
        F.max_by(value_col, F.struct(*order_by)).alias("_carried")
    )
    prev_block_values = block_last_values.withColumn(
        "_carried", F.lag("_carried").over(group_window.orderBy("_block"))
    )
    lag_in_block = F.lag(value_col).over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return (
        with_blocks.join(prev_block_values, [*keys, "_block"])
        .withColumn("previous", F.coalesce(lag_in_block, "_carried"))
        .drop("_block", "_carried")
    )


def collapse_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same `value_col`, using null-safe equality.

    Returns the first row of each streak with ``streak_length`` and ``following``, a struct of
    the row after the streak (null for the last streak). `block` may be null for all rows of a
    group that is known to be small, which skips the second pass for that group.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    streak_defaults = {
        "streak_length": F.lit(1),
        "following": F.when(F.lit(False), F.struct(*non_key_cols)),
    }
    if not _needs_blocks(df, keys, block):
        streaks = _merge_adjacent_streaks(
            df.withColumns(streak_defaults), keys, order_by, value_col, non_key_cols
        )
        return streaks.drop("_streak_no")
    initial_streaks = _with_blocks(df, keys, order_by, block).withColumns(
        streak_defaults
    )
    block_streaks = _merge_adjacent_streaks(
        initial_streaks, [*keys, "_block"], order_by, value_col, non_key_cols
    )
    is_boundary = F.col("_block").isNotNull() & (
        (F.col("_streak_no") == 1) | F.col("following").isNull()
    )
    merged_streaks = _merge_adjacent_streaks(
        block_streaks.filter(is_boundary), keys, order_by, value_col, non_key_cols
    )
    interior_streaks = block_streaks.filter(~is_boundary).drop("_block")
    return interior_streaks.unionByName(merged_streaks).drop("_streak_no")


def _merge_adjacent_streaks(
    streaks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    non_key_cols: Sequence[str],
) -> DataFrame:
    """Merge each open streak (``following`` is null) with the next one if their values match."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    row = F.struct(*non_key_cols)
    previous_is_open = F.lag(F.col("following").isNull()).over(window)
    continues_streak = previous_is_open & F.lag(value_col).over(window).eqNullSafe(
        F.col(value_col)
    )
    flagged = streaks.withColumns(
        {
            "_starts": F.when(continues_streak, 0).otherwise(1),
            "following": F.coalesce("following", F.lead(row).over(window)),
        }
    )
    return (
        flagged.withColumn(
            "_streak_no", F.sum("_starts").over(_cumulative_window(keys, order_by))
        )
        .groupBy(*keys, "_streak_no")
        .agg(
            F.min_by(row, F.struct(*order_by)).alias("_first"),
            F.sum("streak_length").alias("streak_length"),
            F.max_by("following", F.struct(*order_by)).alias("following"),
        )
        .select("*", "_first.*")
        .drop("_first")
    )


def _needs_blocks(df: DataFrame, keys: Sequence[str], block: Column | None) -> bool:
    return block is not None or bool(HotKeys.find(df, keys))


def _with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    tasks: int | None = None,
) -> DataFrame:
    if block is not None:
        return df.withColumn("_block", block)
    # Range boundaries vary between evaluations, so materialize to keep the block ids stable.
    partitioned = df.repartitionByRange(*([tasks] if tasks else []), *keys, *order_by)
    return materialize(partitioned.withColumn("_block", F.spark_partition_id()))


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]):
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
