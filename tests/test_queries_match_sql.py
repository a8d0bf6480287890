"""Check each query that has reference SQL against it, on regular, edge-case and empty tables."""

import pytest

from snapshotlake import queries
from snapshotlake.queries import (
    analytics_sql,
    audits_sql,
    lake_sql,
    landing_sql,
    reports_sql,
    streams_sql,
    warehouse_sql,
)
from tests.support import assert_matches_sql, run_queries

SQL_MODULES = (
    streams_sql,
    landing_sql,
    lake_sql,
    warehouse_sql,
    reports_sql,
    audits_sql,
    analytics_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in queries.get_queries_by_name()
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["regular", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the queries selected in this test session and return their outcomes."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    }
    return run_queries(
        spark, data_dir, filter(selected_names.__contains__, REFERENCE_SQL)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_its_sql(outcomes, data_dir, name):
    assert_matches_sql(outcomes[name].result(), REFERENCE_SQL[name], data_dir)
