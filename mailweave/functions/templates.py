"""Column expressions for parsing variable definitions.

A source such as ``tbl|hotels.id;hotels.locale`` lists *entries*, which reference a table's key
columns. A template such as ``Hi %%traveler.first_name%%, see %%hotels.name%%`` contains *markers*,
placeholders for the values to substitute. Both have the form ``prefix.column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailweave.functions.text import NAME_SEPARATOR

RECIPIENT_PREFIX = "traveler"

# Delimiters are paired left to right, across lines; a final unmatched delimiter is literal text.
MARKER_PATTERN = r"(?s)%%(.*?)%%"


def second_segment(text: Column, separator: str) -> Column:
    """Return the second segment of `text` split on `separator`, or null if it has no separator."""
    first_two_segments = F.substring_index(text, separator, 2)
    return F.when(
        text.contains(separator), F.substring_index(first_two_segments, separator, -1)
    )


def token_prefix(token: Column) -> Column:
    """Return the part of an entry or marker before the first dot."""
    return F.substring_index(token, ".", 1)


def column_of(token: Column) -> Column:
    """Return the column name referenced by an entry or marker, or null if it has no dot."""
    return second_segment(token, ".")


def is_recipient_marker(marker: Column) -> Column:
    """Check whether a marker references recipient data rather than content."""
    return token_prefix(marker) == RECIPIENT_PREFIX


def source_entries(source: Column) -> Column:
    """Split a variable's source into entries. Returns null if it references no table."""
    return F.split(second_segment(source, "|"), ";")


def markers(template: Column) -> Column:
    """Extract all markers from a template in order, without their delimiters."""
    return F.regexp_extract_all(template, F.lit(MARKER_PATTERN), 1)


def content_markers(template: Column) -> Column:
    """Extract the template markers that reference content."""
    return F.filter(markers(template), lambda marker: ~is_recipient_marker(marker))


def literal_segments(template: Column) -> Column:
    """Return the literal text around the markers: always n + 1 segments for n markers."""
    return F.split(template, MARKER_PATTERN)


def referenced_columns(tokens: Column) -> Column:
    """Return the non-empty column names referenced by an array of entries or markers, in order."""
    return F.filter(F.transform(tokens, column_of), lambda name: name != "")


def has_unqualified_token(tokens: Column) -> Column:
    """Check whether any entry or marker in an array is not of the form ``prefix.column``."""
    return F.exists(tokens, lambda token: ~token.contains("."))


def content_id() -> Column:
    """Build the id that the template renderer uses to find the lookup for the row's spec."""
    key_names = F.replace(F.col("key_cols"), F.lit(NAME_SEPARATOR), F.lit(""))
    return F.concat(
        F.col("module_id").cast("string"),
        F.col("table_name"),
        key_names,
        F.col("var_position").cast("string"),
    )
