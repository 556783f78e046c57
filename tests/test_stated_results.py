"""Check each query's result against its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from firegrid.commands import discover_queries
from firegrid.sql_files import list_sql_queries
from tests.support.compare import assert_same_table, run_reference_query

CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def results(request, spark, sample_data, awkward_data, empty_data):
    """Yield a future per selected test. Small queries mostly wait, so they run concurrently."""
    data_dirs = {"sample": sample_data, "awkward": awkward_data, "empty": empty_data}
    queries = discover_queries()

    def run_query(query: str, data: str):
        return queries[query](spark, data_dirs[data]).toArrow(), data_dirs[data]

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list_sql_queries())
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_result_matches_reference_sql(results, query, data):
    actual, data_dir = results[query, data].result()
    assert_same_table(actual, run_reference_query(query, data_dir))


@pytest.mark.parametrize(
    "query", sorted(discover_queries().keys() - list_sql_queries())
)
@pytest.mark.parametrize("data", ["empty"])
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    results, query, data
):
    actual, _ = results[query, data].result()
    assert actual.num_rows == 0
