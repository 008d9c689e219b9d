"""Check that every query with an exact result matches its reference SQL."""

import pytest

from shelfcast.plans import steps
from shelfcast.plans.catalog import all_queries
from tests.comparison import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    run_queries,
    run_sql,
    load_reference_sql,
)

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if load_reference_sql(query)
}
END_TO_END_QUERY_NAMES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__ != steps.__name__
]


def get_selected_queries(request):
    """Return the queries for the selected tests that use the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [QUERIES_WITH_SQL[item.callspec.params["name"]] for item in test_items]


@pytest.fixture(scope="module")
def typical_results(request, spark, small_data):
    return run_queries(spark, get_selected_queries(request), small_data)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data):
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONFIG.items():
        session.conf.set(key, value)
    return run_queries(session, get_selected_queries(request), odd_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_data(typical_results, small_data, name):
    assert_same_rows(
        typical_results[name].result(),
        run_sql(load_reference_sql(QUERIES_WITH_SQL[name]), small_data),
    )


@pytest.mark.parametrize("name", END_TO_END_QUERY_NAMES)
def test_query_matches_sql_on_edge_cases_without_broadcasts(
    odd_results, odd_data, name
):
    expected = run_sql(load_reference_sql(QUERIES_WITH_SQL[name]), odd_data)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize(
    "change",
    ["id + 1, 0.5", "id, 0.500001", "id, NULL", "id::INT, 0.5", "0::BIGINT, 0.5"],
)
def test_assert_same_rows_detects_small_differences(change, tmp_path):
    sql = "SELECT id, value::DOUBLE AS value FROM (SELECT {} FROM range(2) t(id)) t(id, value)"
    with pytest.raises(AssertionError):
        assert_same_rows(
            run_sql(sql.format(change), str(tmp_path)),
            run_sql(sql.format("id, 0.5"), str(tmp_path)),
        )
