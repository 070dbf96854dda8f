"""Column expressions for string formatting, column name lists and lookup keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = "##"
# Delimits composite key parts wherever no consumer expects plain concatenation.
READABLE_SEPARATOR = "|"

# Spark interprets lambdas row by row, so short arrays are unrolled into per-element expressions.
MAX_UNROLLED_ELEMENTS = 8


def join_names(names: Column | str) -> Column:
    """An array of column names as one string, such as ``hotel_id##locale``."""
    return F.array_join(names, NAME_SEPARATOR)


def split_names(names: Column | str) -> Column:
    """Split a string from `join_names` back into an array."""
    return F.split(names, NAME_SEPARATOR)


def names_array(names: Iterable[str]) -> Column:
    """Build a constant array of column names, using one string literal for faster planning."""
    return split_names(F.lit(NAME_SEPARATOR.join(names)))


def contains_only_names(names: Column | str, allowed: Iterable[str]) -> Column:
    """Check whether a string from `join_names` contains only `allowed` names, ignoring case."""
    allowed_pattern = "|".join(re.escape(name.lower()) for name in allowed)
    terminated_names = F.concat(F.lower(names), F.lit(NAME_SEPARATOR))
    return terminated_names.rlike(rf"\A(?:(?:{allowed_pattern}){NAME_SEPARATOR})++\z")


def sorted_set(names: Column) -> Column:
    """Deduplicate an array of strings and sort it by code point."""
    return F.sort_array(F.array_distinct(names))


def as_text(name: str, row: Column | None = None) -> Column:
    """Cast column `name` to the string shown in e-mails: 12, 1.50, true or 2024-01-02 03:04:05.

    If `row` is given, the field is read from that struct.
    """
    value = F.col("`" + name.replace("`", "``") + "`") if row is None else row[name]
    return value.cast("string")


def lookup_text(name: str, row: Column | None = None) -> Column:
    """Cast column `name` to a string for use in a lookup, lowercasing the locale column."""
    return (
        F.lower(as_text(name, row)) if name.lower() == "locale" else as_text(name, row)
    )


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only spaces. Returns null for null input."""
    return F.trim(text) == ""


def select_by_name(
    name: Column, options: Mapping[str, Column], data_type: str = "string"
) -> Column:
    """Return the option matching `name`, or null if none does. Only that option is evaluated."""
    case_expr = F.when(F.lit(False), F.lit(None).cast(data_type))
    for option, value in options.items():
        case_expr = case_expr.when(name == option, value)
    return case_expr


def lookup_key(*names: str) -> Column:
    """Concatenate the key columns as strings. Returns null if any of them is null."""
    return F.concat(*map(lookup_text, names))


def elements_at(texts: Column | str, indices: Column | str, max_indices: int) -> Column:
    """Return the elements of `texts` at `indices`, an array of at most `max_indices` entries."""
    if max_indices > MAX_UNROLLED_ELEMENTS:
        return F.transform(indices, lambda index: F.get(texts, index))
    elements = (F.get(texts, F.get(indices, i)) for i in range(max_indices))
    return F.slice(F.array(*elements), 1, F.size(indices))


def concat_key_parts(parts: Column | str, separator: str = "") -> Column:
    """Join an array of strings into a key using `separator`. Returns null if any part is null."""
    without_nulls = F.array_join(parts, separator)
    return F.when(
        without_nulls == F.array_join(parts, separator, "null"), without_nulls
    )
