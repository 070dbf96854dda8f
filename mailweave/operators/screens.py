"""Prefilter join inputs to drop non-matching rows before the shuffle.

The requested keys are hashed into a fixed number of buckets, so they can be broadcast regardless
of cardinality. As with a Bloom filter, hash collisions can cause false positives but never false
negatives, so the exact join is still required afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.operators.id_lists import MAX_BROADCAST_PAIRS

BUCKETS = MAX_BROADCAST_PAIRS
# Bitmask width. Higher part numbers wrap around and share bits, just as keys share buckets.
PART_BITS = 64


def prefilter_rows(
    df: DataFrame, requested_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that may have a match in `requested_keys`."""
    bucket = _bucket(requested_keys, on)
    buckets = F.broadcast(requested_keys.select(bucket).distinct())
    return df.select("*", bucket).join(buckets, "_bucket", "left_semi").drop("_bucket")


def prefilter_rows_by_parts(
    df: DataFrame, requested_keys: DataFrame, on: Sequence[str], parts: Column
) -> DataFrame:
    """Prefilter like `prefilter_rows`, and also track which parts are requested.

    `parts` is an array column of `requested_keys` listing the required part numbers. The result
    includes the bitmask column ``asked_parts``, which `mask_unrequested_parts` reads.
    """
    bucket = _bucket(requested_keys, on)
    part_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("part") % PART_BITS
    )
    buckets = (
        requested_keys.select(bucket, F.explode_outer(parts).alias("part"))
        .groupBy("_bucket")
        .agg(F.bit_or(part_bit).alias("asked_parts"))
    )
    return df.select("*", bucket).join(F.broadcast(buckets), "_bucket").drop("_bucket")


def mask_unrequested_parts(array_col: str, parts: range) -> Column:
    """Set unrequested elements of `array_col` to null; `parts` gives each element's part number."""
    requested_flags = (
        F.getbit("asked_parts", F.lit(part % PART_BITS)) == 1 for part in parts
    )
    return F.array(
        *(
            F.when(is_requested, F.get(array_col, i))
            for i, is_requested in enumerate(requested_flags)
        )
    )


def _bucket(requested_keys: DataFrame, on: Sequence[str]) -> Column:
    # Equal values of different numeric types hash differently, so cast both sides to the same type.
    keys = (F.col(name).try_cast(requested_keys.schema[name].dataType) for name in on)
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("_bucket")
