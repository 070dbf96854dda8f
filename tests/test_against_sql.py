"""Every query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from mailweave.queries import all_queries
from mailweave.statements import has_statement, load_statement
from tests.support import assert_matches_sql, large_input_paths, write_tables

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def comparisons(request, spark, odd_dir, data_root, tmp_path_factory):
    """Compare each selected query with its reference SQL on one dataset; return futures by name.

    Planning dominates the runtime of small queries, so they run concurrently. The edge-case
    dataset uses the large-input code paths.
    """
    data_dir = {
        "odd": odd_dir,
        "sample": f"{data_root}/sf0.001",
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }[request.param]
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_statement(name)
        )

    overrides = large_input_paths(spark) if request.param == "odd" else nullcontext()
    with overrides, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
