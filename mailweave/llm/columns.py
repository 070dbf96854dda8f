"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside higher-order functions, and re-evaluates
    every expression a lambda references for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` as needed to avoid a collision with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, replacing existing columns with the same names.

    The struct passes through a generator so that a downstream filter on a field does not evaluate
    it again, while filters on other columns are still pushed down to the scan.
    """
    temp_name = unique_column_name(df, "result")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    field_names = exploded_df.schema[temp_name].dataType.names
    return exploded_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
