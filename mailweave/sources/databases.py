"""JDBC access to relational databases. URLs and credentials always come from the caller."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from mailweave.operators.gates import resolve_stores

ROWS_PER_CONNECTION = 100_000
FETCH_SIZE = 10_000
ROUTES_QUERY = "SELECT route_id, env_type, table_name, server_name FROM {table}"
PROCESSES_QUERY = "SELECT id, process_name, locale, brand FROM {table}"


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC.

    Attributes:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as the user and password.
        namespace: The qualifier for table names, such as ``content`` or ``content.dbo``.
        max_connections: The maximum number of tasks that may use the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    namespace: str = ""
    max_connections: int = 8

    def qualified(self, table: str) -> str:
        """Qualify `table`, which must be a plain identifier because it is interpolated into SQL."""
        if not re.fullmatch(r"\w+", table):
            raise ValueError(f"{table!r} isn't a plain table name")
        return f"{self.namespace}.{table}" if self.namespace else table

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Return the result of running `sql` in the database.

        Predicate pushdown is disabled because the database's collation may ignore case and padding.
        """
        reader = self._reader(spark).options(query=sql, pushDownPredicate=False)
        return _lower_case_columns(reader.load())

    def table(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel over ranges of the integer column `split_by` if given.

        Filters and projections on the result are pushed down to the database.
        """
        full_name = self.qualified(name)
        reader = self._reader(spark).option("dbtable", full_name)
        if split_by:
            stats_sql = (
                f"MIN({split_by}) AS low, MAX({split_by}) AS high, COUNT(*) AS total"
            )
            low, high, total = self.query(
                spark, f"SELECT {stats_sql} FROM {full_name}"
            ).first()
            if total:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=min(
                        math.ceil(total / ROWS_PER_CONNECTION), self.max_connections
                    ),
                )
        return _lower_case_columns(reader.load())

    def append(self, df: DataFrame, name: str) -> None:
        """Append `df` to a table, creating the table if it doesn't exist."""
        options = {
            "url": self.url,
            "numPartitions": self.max_connections,
            **self.options,
        }
        df.write.save(
            format="jdbc", mode="append", dbtable=self.qualified(name), **options
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {
            "url": self.url,
            "fetchsize": FETCH_SIZE,
            "preferTimestampNTZ": True,
        }
        return spark.read.format("jdbc").options(**{**defaults, **self.options})


@dataclass(frozen=True)
class ContentStores:
    """The databases of one environment.

    `environment` contains the process config, the routing table and the one table that needs no
    route. Every other content table is routed to either `linked` or `default`.
    """

    environment: Database
    default: Database
    linked: Database

    @classmethod
    def from_settings(cls, settings: Mapping[str, Mapping[str, Any]]) -> ContentStores:
        """Build the stores from a mapping of store names to `Database` fields, e.g. parsed JSON."""
        return cls(**{store: Database(**fields) for store, fields in settings.items()})

    def routes(self, spark: SparkSession) -> DataFrame:
        """Read the routing table."""
        sql = ROUTES_QUERY.format(table=self.environment.qualified("table_routes"))
        return self.environment.query(spark, sql)

    def processes(self, spark: SparkSession) -> DataFrame:
        """Read the process config table."""
        sql = PROCESSES_QUERY.format(table=self.environment.qualified("process_config"))
        return self.environment.query(spark, sql)

    def locate(self, env_type: str, table_names: DataFrame) -> dict[str, str]:
        """Map each ``table_name`` in `table_names` to its store, omitting unrouted tables."""
        routes = self.routes(table_names.sparkSession)
        tables = table_names.select(
            "table_name", F.lit(env_type).alias("env_type")
        ).distinct()
        routed = resolve_stores(tables, routes).filter(F.col("store").isNotNull())
        return dict(sorted(routed.select("table_name", "store").collect()))

    def open(self, spark: SparkSession, store: str, name: str) -> DataFrame:
        """Read the content table `name` from the `store` returned by `locate`."""
        database: Database = getattr(self, store)
        has_row_ids = "row_id" in database.table(spark, name).columns
        return database.table(spark, name, split_by="row_id" if has_row_ids else "tpid")


def _lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since their casing varies between databases."""
    return df.toDF(*(name.lower() for name in df.columns))
