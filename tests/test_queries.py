"""Tests for catalog queries on generated, edge-case and empty tables, against equivalent SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.plans.catalog import QUERIES, get_equivalent_sql
from tests.helpers import assert_tables_equal, run_sql

SETUPS = {
    "generated": ("spark", "small_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_at_scale": ("spark_at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_equivalent_sql(name)]


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield futures for the selected queries. They run concurrently because they mostly wait on tiny tables."""

    def run_query(query, session, data_dir):
        return query(session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["setup"]): pool.submit(
            run_query,
            QUERIES[params["name"]],
            *map(request.getfixturevalue, SETUPS[params["setup"]])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(name, setup, outcomes, request):
    data_dir = request.getfixturevalue(SETUPS[setup][1])
    assert_tables_equal(
        outcomes[name, setup].result(), run_sql(data_dir, get_equivalent_sql(name))
    )
