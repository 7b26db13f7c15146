"""Test that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import Future
from importlib import import_module

import pytest

from ballast.queries.catalog import QUERIES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_frames_equal,
    run_duckdb_sql,
    settings,
    run_concurrently,
)

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

SKEW_AWARE_QUERIES = [
    "history_sorted",
    "last_n_bars",
    "rolling_momentum",
    "momentum_score",
    "momentum_leaders_daily",
    "momentum_decile_returns",
    "momentum_rank_correlation",
    "equal_weight_rebalance",
    "pretrade_checks",
    "expected_returns",
    "holdings_value_at_risk",
    "order_fill_rates",
    "realized_profit_fifo",
    "account_daily_profit",
]


def outcomes(request, spark, input_dir: str) -> dict[str, Future]:
    """Run the queries needed by the selected tests that use the requesting fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = sorted({test.callspec.params["name"] for test in tests})
    return run_concurrently(
        lambda name: QUERIES[name](spark, input_dir).toArrow(), query_names
    )


@pytest.fixture(scope="module")
def results(request, spark, market):
    return outcomes(request, spark, market)


@pytest.fixture(scope="module")
def results_if_huge(request, spark, awkward):
    with settings(spark, LARGE_DATA_SETTINGS):
        return outcomes(request, spark, awkward)


@pytest.fixture(scope="module")
def results_if_empty(request, spark, empty):
    return outcomes(request, spark, empty)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, market, name):
    expected = run_duckdb_sql(market, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_frames_equal(results[name].result(), expected)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_handling_preserves_results(results_if_huge, awkward, name):
    assert_frames_equal(
        results_if_huge[name].result(), run_duckdb_sql(awkward, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results_if_empty, empty, name):
    expected = (
        run_duckdb_sql(empty, SQL_STATEMENTS[name]).num_rows
        if name in SQL_STATEMENTS
        else 0
    )
    assert results_if_empty[name].result().num_rows == expected
