"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logtally.plans.catalog import get_reference_sql, discover_queries
from tests.support import assert_same_table, run_duckdb

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since each one uses only about one core on small tables."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_duckdb(
        request.getfixturevalue(tables), get_reference_sql(QUERIES[name])
    )
    assert_same_table(results[name, tables].result(), expected)
