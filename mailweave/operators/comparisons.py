"""Count the differences between two snapshots of a lookup.

Each row holds a key's values from both snapshots, in the arrays ``old`` and ``new``. An array is
null if the key doesn't exist in that snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_changed(slot: Column | str | int) -> Column:
    """Check whether the key exists in both snapshots with different values in `slot`."""
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return in_both & ~F.get("old", slot).eqNullSafe(F.get("new", slot))


def count_differences(
    pairs: DataFrame, group_cols: Sequence[str], slots: Iterable[int]
) -> DataFrame:
    """Count the keys ``added``, ``removed`` and ``kept`` in each group.

    ``changed`` is an array that counts, for each slot, the kept keys whose value differs.
    """
    in_old = F.col("old").isNotNull()
    in_new = F.col("new").isNotNull()
    return pairs.groupBy(*group_cols).agg(
        F.count_if(in_new & ~in_old).alias("added"),
        F.count_if(in_old & ~in_new).alias("removed"),
        F.count_if(in_old & in_new).alias("kept"),
        F.array(*(F.count_if(value_changed(slot)) for slot in slots)).alias("changed"),
    )
