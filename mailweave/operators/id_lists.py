"""Match the rows of a wide table against a list of ids without shuffling the table.

The list is encoded as a bitmap of 64-bit words, one bit per id. The bitmap is exact for any ids and
never has more rows than the list. A shuffle join is used only if it is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.operators.skew import broadcast_if_small
from mailweave.workspace import materialize

# A hash table of this many rows with two numeric columns takes about 100 MB.
MAX_BROADCAST_PAIRS = 2_000_000


def flag_matches(
    df: DataFrame, ids_df: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add `flag_column`: whether the row has a match in `ids_df`. `on` must end with an integer id."""
    *group_columns, id_column = on
    id_value = F.col(id_column).cast("bigint")
    word_index = F.shiftright(id_value, 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_value.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        ids_df.groupBy(*group_columns, word_index).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    bitmap = broadcast_if_small(bitmap, MAX_BROADCAST_PAIRS)
    is_match = F.zeroifnull(F.col("_bits").bitwiseAND(bit_mask)) != 0
    joined = df.select("*", word_index).join(bitmap, [*group_columns, "_word"], "left")
    return joined.select(*df.columns, is_match.alias(flag_column))


def anti_join_ids(df: DataFrame, ids_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that have no match in `ids_df`; see `flag_matches`."""
    return (
        flag_matches(df, ids_df, on, "_listed")
        .filter(~F.col("_listed"))
        .drop("_listed")
    )
