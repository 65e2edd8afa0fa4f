"""Check every deterministic query against its independent reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from branchtally.catalog import QUERIES
from branchtally.statements import definitions, build_statement
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    **{name: name for name in QUERIES if name in definitions()},
    "incremental_fact_load": "enriched_fact",
    "approx_frequent_customers": "frequent_customers",
}


@pytest.fixture(scope="module", params=["odd_dir", "empty_dir", "small_dir"])
def comparisons(request, spark):
    """Submit the selected comparisons for one dataset and yield their futures, keyed by query name.

    They run concurrently because a single comparison leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def assert_matches_reference(name: str) -> None:
        assert_same_table(
            QUERIES[name](spark, data_dir),
            run_sql(build_statement(STATEMENTS[name]), data_dir),
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(assert_matches_reference, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
