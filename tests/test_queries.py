"""Test every catalog query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tradeloom.queries.catalog import all_queries

QUERIES = all_queries()
FORBIDDEN_PLAN_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def check(spark, query, data_dir, has_rows):
    result_df = query.run(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    if query.sql:
        assert_matches_sql(result_df, data_dir, query.sql)
    else:
        assert result_df.toArrow().num_rows > 0 or not has_rows


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Submit all selected checks to a thread pool up front, as single-threaded query planning dominates their runtime."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            check, spark, QUERIES[name], data_dirs[tables], tables != "empty"
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    checks[name, tables].result()
