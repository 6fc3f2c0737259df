"""Tests that every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from meterlake.catalog import EXTRACT_QUERIES
from meterlake.definitions import get_sql_path
from tests.support import assert_same_rows, run_reference_sql, precompute_concurrently

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in EXTRACT_QUERIES.items()
    if get_sql_path(query).exists()
}


@pytest.fixture(scope="module")
def awkward_results(request, spark, odd_extract):
    return precompute_concurrently(
        request,
        lambda name: QUERIES_WITH_REFERENCE_SQL[name](spark, odd_extract).toArrow(),
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, small_extract):
    return precompute_concurrently(
        request,
        lambda name: QUERIES_WITH_REFERENCE_SQL[name](spark, small_extract).toArrow(),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases(awkward_results, odd_extract, name):
    assert_same_rows(
        awkward_results[name].result(),
        run_reference_sql(QUERIES_WITH_REFERENCE_SQL[name], odd_extract),
    )
