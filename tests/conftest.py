"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from mailweave.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import large_input_paths, write_tables

# On tiny inputs the overhead of the JVM's optimising JIT compiler outweighs the speedup.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.driver.memory": "4g",
            # Fail on a missing join condition instead of computing a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset of mostly edge-case rows and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def like_a_cluster(spark):
    """Force small test inputs through the code paths used for large inputs."""
    with large_input_paths(spark):
        yield
