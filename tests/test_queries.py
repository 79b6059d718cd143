"""Tests for every catalog query on sample, edge-case and empty data, using reference SQL if any."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from gapwright.plans.catalog import get_all_queries
from tests.support import assert_same_rows, run_sql, get_reference_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""
    folder = request.getfixturevalue(tables)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_items)
    query_names = [case["name"] for case in cases if case["tables"] == tables]

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def columns(table: pa.Table):
    return [(field.name, field.type) for field in table.schema]


@pytest.mark.parametrize("name", QUERIES)
def test_query(request, results, tables, name):
    actual = results[name].result()
    if sql := get_reference_sql(QUERIES[name]):
        expected = run_sql(request.getfixturevalue(tables), sql)
        assert columns(actual) == columns(expected)
        assert_same_rows(actual, expected)
    elif tables == "empty":
        assert actual.num_rows == 0
    assert actual.num_rows or tables == "empty"
