"""A Bloom filter stored as a DataFrame, so it scales with the key count and needs no broadcast.

This is a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): all bits of a key fall in one block, stored as one row. The filter is built with an
aggregation and probed with a join on the block number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.operators.skew import salted_join
from mailweave.workspace import materialize

# Each block takes 40 bytes including its block number. That gives 2.5 bytes per key and a false
# positive rate of about 0.15%.
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
KEYS_PER_BLOCK = 16
MAX_BROADCAST_BLOCKS = 500_000


def build_bloom_filter(
    df: DataFrame, key: Sequence[str], max_blocks: int | None = None
) -> DataFrame:
    """Build a Bloom filter of the keys in `df`, sized as if every row had a distinct key.

    If `max_blocks` caps the size, the false positive rate increases.
    """
    block_count = df.count() // KEYS_PER_BLOCK + 1
    block_count = min(block_count, max_blocks or block_count)
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
    blocks = df.groupBy(_block_no(key, block_count)).agg(*word_aggs)
    return blocks.withColumn("block_count", F.lit(block_count).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, key: Sequence[str], bloom_filter: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``may_exist``: true for every key in `bloom_filter`, with occasional false positives.

    The key columns must have the types that the filter was built with. A null in any key column
    yields false. `spread_by` names the columns to salt by; they should vary within a key.
    """
    first_block = bloom_filter.select("block_count").first()
    has_complete_key = reduce(
        lambda left, right: left & right, (F.isnotnull(name) for name in key)
    )
    block_no = F.when(
        has_complete_key, _block_no(key, first_block.block_count if first_block else 1)
    )
    probe_df = df.withColumn("block_no", block_no)
    bit_checks = (
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(key).items()
    )
    return salted_join(
        probe_df, bloom_filter, ["block_no"], "left", spread_by=spread_by
    ).select(
        *df.columns,
        reduce(lambda left, right: left & right, bit_checks).alias("may_exist"),
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows that match `keys_df` on `key`, plus some false positives, without shuffling `df`."""
    bloom_filter = F.broadcast(
        materialize(build_bloom_filter(keys_df, key, MAX_BROADCAST_BLOCKS))
    )
    return (
        probe_bloom_filter(df, key, bloom_filter, spread_by=key)
        .filter("may_exist")
        .drop("may_exist")
    )


def _block_no(key: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *key), F.lit(block_count)).alias(
        "block_no"
    )


def _bit_masks(key: Sequence[str]) -> dict[str, Column]:
    """Build a two-bit mask per word of the block, taking each position from six bits of the key hash."""
    key_hash = F.xxhash64(F.lit("bits"), *key)

    def single_bit_mask(hash_index: int) -> Column:
        position = (
            F.shiftrightunsigned(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }
