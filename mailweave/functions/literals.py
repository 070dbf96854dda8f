"""Column expressions that format values like Python's ``repr``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

# Python escapes control, format, unassigned and separator characters, except for the space.
UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"
SHORT_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def string_literal(text: Column) -> Column:
    """Format a string as its Python ``repr``. Null is formatted as ``None``."""
    quote = F.when(text.contains("'") & ~text.contains('"'), '"').otherwise("'")
    escaped = text
    for character, escape in SHORT_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    escaped = F.replace(escaped, quote, F.concat(F.lit("\\"), quote))
    fully_escaped = F.array_join(
        F.transform(F.split(escaped, ""), _escape_unprintable), ""
    )
    body = F.when(escaped.rlike(UNPRINTABLE), fully_escaped).otherwise(escaped)
    return F.coalesce(F.concat(quote, body, quote), F.lit("None"))


def value_literal(text: Column, data_type: DataType, is_partly_null: Column) -> Column:
    """Return the ``repr`` of a pandas column value, given its string form and SQL type.

    pandas stores integers as floats when a column mixes nulls and values (`is_partly_null`).
    """
    null_repr = F.lit("None")
    if isinstance(data_type, IntegralType):
        literal = F.when(is_partly_null, F.concat(text, F.lit(".0"))).otherwise(text)
        null_repr = F.when(is_partly_null, "nan").otherwise(null_repr)
    elif isinstance(data_type, DecimalType):
        literal = F.concat(F.lit("Decimal('"), text, F.lit("')"))
    elif isinstance(data_type, FractionalType):
        literal = F.replace(F.lower(text), F.lit("infinity"), F.lit("inf"))
        null_repr = F.lit("nan")
    elif isinstance(data_type, BooleanType):
        literal = F.initcap(text)
    elif isinstance(data_type, DateType):
        literal = F.regexp_replace(
            text, r"0*(\d+)-0?(\d+)-0?(\d+)", "datetime.date($1, $2, $3)"
        )
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        padded = F.when(
            text.contains("."), F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
        )
        literal = F.concat(F.lit("Timestamp('"), padded.otherwise(text), F.lit("')"))
        null_repr = F.lit("NaT")
    else:
        return string_literal(text)
    return F.coalesce(literal, null_repr)


def _escape_unprintable(character: Column) -> Column:
    code_point = F.ascii(character)
    return (
        F.when(~character.rlike(UNPRINTABLE), character)
        .when(code_point <= 0xFF, F.format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, F.format_string(r"\u%04x", code_point))
        .otherwise(F.format_string(r"\U%08x", code_point))
    )
