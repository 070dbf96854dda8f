"""Utilities for shared storage directories and materializing intermediate results."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{shared_folder(spark)}/mailweave/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    temp_dir = new_folder(spark, "scratch")
    fs, path = _locate(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def materialize(
    frame: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `frame` to Parquet on shared storage and return a DataFrame that reads it back.

    Unlike cached data, the files survive executor loss. This also truncates the lineage and gives
    the optimizer accurate size statistics. The files are deleted when the enclosing
    `scratch_space` exits, or otherwise when the application exits.

    `reader` is the session used to read the result and defaults to the session of `frame`.
    `compression` overrides the session's codec; text-heavy data benefits from a stronger one.
    """
    spark = reader or frame.sparkSession
    path = f"{_scratch_folder.get() or temporary_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope `materialize` output to a scratch directory that is deleted when the block exits."""
    scratch_dir = new_folder(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, path = _locate(spark, scratch_dir)
        fs.delete(path, True)


def input_bytes(frame: DataFrame, max_files: int) -> float:
    """Return the total size of the input files of `frame`, using only file metadata.

    Returns infinity if there are more than `max_files` files, or none (e.g. a database table).
    """
    spark = frame.sparkSession
    # PySpark's inputFiles() would copy every path from the JVM, regardless of the file count.
    files = frame._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return math.inf
    resolved_paths = (_locate(spark, unquote(uri)) for uri in files)
    return sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it doesn't exist."""
    fs, path = _locate(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert `location` to a URI that Python tasks can open with an Arrow file system."""
    fs, path = _locate(spark, location)
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def create_marker(spark: SparkSession, location: str, overwrite: bool = False) -> None:
    """Create an empty marker file. Fails if it already exists, unless `overwrite` is set."""
    fs, path = _locate(spark, location)
    fs.create(path, overwrite).close()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local sessions, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="mailweave-", ignore_cleanup_errors=True)


def _locate(spark: SparkSession, location: str):
    """Resolve `location` to a Hadoop FileSystem and Path. Supports any scheme Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
