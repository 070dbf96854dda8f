"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailweave.sources.schemas import FIXED_SCHEMAS

CONTENT_TABLES = ("hotel_content", "destination_content", "config_loyalty")
# Exceptions that Spark raises for a missing, corrupt or unreachable table.
READ_ERRORS = (Py4JJavaError, PySparkException)

_logger = logging.getLogger(__name__)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with no rows that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def file_version(df: DataFrame) -> str:
    """Return a fingerprint that changes when a file of `df` is added, removed or rewritten."""
    fields = ("file_path", "file_size", "file_modification_time")
    file_hashes = df.select(
        F.xxhash64(*(f"_metadata.{name}" for name in fields)).alias("file")
    )
    return file_hashes.distinct().agg(F.hex(F.zeroifnull(F.bit_xor("file")))).first()[0]


class Tables:
    """Lazily loads tables by name: ``Tables(spark, folder)["run_requests"]``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        content_names: Sequence[str] = CONTENT_TABLES,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.content_names = tuple(content_names)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read
            if name in FIXED_SCHEMAS:
                reader = reader.schema(FIXED_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._opened[name]

    @property
    def content(self) -> dict[str, DataFrame]:
        """The content tables by name."""
        return {name: self[name] for name in self.content_names}

    def with_readable_content(self, scan: bool = False) -> Tables:
        """Return a copy without content tables that fail to open or, with `scan`, to read fully."""
        content = {}
        for name in self.content_names:
            try:
                if scan:
                    self[name].write.save(format="noop", mode="append")
                content[name] = self[name]
            except READ_ERRORS:
                _logger.warning("can't read the content table %s", name, exc_info=True)
        return self.with_content(content)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a copy in which `overrides` replace the tables with the same names."""
        tables = Tables(self.spark, self.folder, self.content_names)
        tables._opened = {**self._opened, **overrides}
        return tables

    def with_content(self, content: Mapping[str, DataFrame]) -> Tables:
        """Return a copy with different content tables, such as tables read from a database."""
        tables = self.replacing(content)
        tables.content_names = tuple(content)
        return tables

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, including any files added later."""
        reader = self.spark.readStream.schema(
            FIXED_SCHEMAS.get(name) or self[name].schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a directory, whereas a glob also matches a single-file table.
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")
