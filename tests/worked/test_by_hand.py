"""Test queries against hand-computed results, covering ties, nulls and boundary values."""

import pytest

from tests.worked import audiences, catalog, crawl, histories, loads, streams
from tests.worked.cases import run_cases

CASES = {
    name: case
    for module in (loads, streams, histories, audiences, catalog, crawl)
    for name, case in module.CASES.items()
}


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    return run_cases(spark, CASES, request, tmp_path_factory)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    CASES[name].check(outcomes[name].result())
