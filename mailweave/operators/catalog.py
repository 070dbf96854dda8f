"""Schema metadata for the content tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mailweave.functions.text import names_array
from mailweave.operators.gates import Content


def column_catalog(content: Content) -> DataFrame:
    """Return one row per content table and column, with ``table_name`` and ``col_name``."""
    spark = next(iter(content.values())).sparkSession
    tables = (
        F.struct(
            F.lit(table).alias("table_name"), names_array(df.columns).alias("names")
        )
        for table, df in content.items()
    )
    return spark.tvf.inline(F.array(*tables)).select(
        "table_name", F.explode("names").alias("col_name")
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in `df`."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
