"""Test that huge budgets, wide portfolios and non-convergence are handled or fail explicitly."""

import pytest
from pyspark.sql.functions import col, explode, format_string, lit

from ballast.functions import weights
from ballast.operators import learning, optimiser, orders, picks
from ballast.queries import accounts, market, portfolios, trading
from tests.awkward import LAST_BAR_DAY, QUOTE_DATES, SESSION_DATES, make_quote, session
from tests.support import make_df, rows_of, write_tables


@pytest.fixture(scope="module")
def rich(spark, tmp_path_factory) -> str:
    """Write one ticker at 2.0. Account 1 can afford 5e15 shares; account 2 overflows a bigint."""
    return write_tables(
        tmp_path_factory.mktemp("rich"),
        quotes_history=[make_quote(date, "AAA", 2.0) for date in QUOTE_DATES[-5:]],
        market_calendar=map(session, SESSION_DATES),
        universe_members=[(1, "AAA")],
        accounts=[(1, 1, 0.0, False, 1, 1e16), (2, 1, 0.0, False, 1, 2.0**64)],
        positions=[(1, "AAA", "-7", None), (2, "AAA", "7", None)],
    )


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (
            portfolios.share_allocation,
            "allocation leftover",
            [(5 * 10**15, 0.0), (None, None)],
        ),
        (
            portfolios.target_allocation,
            "allocation status",
            [(5 * 10**15, "ok"), (None, "failed")],
        ),
        (trading.equal_weight_rebalance, "account_id qty", [(1, 5 * 10**15 + 7)]),
        (trading.rebalance_orders, "account_id qty", [(1, 5 * 10**15 + 7)]),
    ],
)
def test_share_counts_are_exact_within_bigint_range(
    spark, rich, query, columns, expected
):
    assert rows_of(query(spark, rich), *columns.split()) == expected


def test_backtest_stays_in_cash_on_share_count_overflow(spark, rich):
    last_day = portfolios.daily_rebalance_backtest(spark, rich).filter(
        col("date") == QUOTE_DATES[-1]
    )
    assert rows_of(last_day, "account_id", "n_holdings", "cash") == [
        (1, 1, 0.0),
        (2, 0, 2.0**64),
    ]


def test_net_flow_returns_null_on_bigint_overflow(spark):
    rows = [("AAA", "buy", 2**62)] * 3 + [("AAA", "sell", 2**62), ("AAA", "sell", 1)]
    orders_df = make_df(spark, "ticker string, side string, qty bigint", rows)
    net_flow = orders.compute_net_flow(
        orders_df, make_df(spark, "ticker string, mean_volume double", [])
    )
    assert rows_of(net_flow, "buy_qty", "sell_qty", "net_qty") == [
        (None, 2**62 + 1, 2**63 - 1)
    ]


def test_unconverged_optimisation_is_marked_failed(spark, monkeypatch):
    monkeypatch.setattr(weights, "MAX_STEPS", 1)
    models = make_df(
        spark,
        "status string, tickers array<string>, mu array<double>, cov array<double>",
        [
            ("ok", ["A"], [0.1], [0.04]),
            ("ok", ["B", "C"], [1e8, 0.1], [1e16, 0.0, 0.0, 0.04]),
        ],
    )
    result = optimiser.explode_portfolios(
        optimiser.optimise_weights(models, gamma=lit(0))
    )
    assert rows_of(result, "ticker", "status", "weight") == [
        ("A", "ok", 1.0),
        ("B", "failed", None),
        ("C", "failed", None),
    ]


def test_unconverged_kmeans_raises(spark, sample, monkeypatch):
    monkeypatch.setattr(learning, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="k-means"):
        market.ticker_clusters(spark, sample)


def test_large_portfolio_size_only_affects_its_own_universe(spark, monkeypatch):
    tickers = spark.range(50).select(format_string("T%02d", "id").alias("ticker"), "id")
    scores = tickers.select(
        "ticker",
        lit(LAST_BAR_DAY).alias("as_of"),
        (-1.0 * tickers.id).alias("momentum"),
    )
    members = tickers.select("ticker", explode(lit([1, 2, 3, 4])).alias("universe_id"))
    portfolio_keys = [(1, 2), (1, 3), (2, 7), (3, 1), (3, 1_000_000)]
    ranked_counts = []
    original_portfolios_of = picks.portfolios_of

    def spy_portfolios_of(ranked, size):
        ranked_counts.extend(rows_of(ranked.groupBy("universe_id").count()))
        return original_portfolios_of(ranked, size)

    monkeypatch.setattr(picks, "portfolios_of", spy_portfolios_of)
    accounts_df = make_df(spark, "universe_id int, portfolio_size int", portfolio_keys)
    actual = rows_of(
        picks.build_account_portfolios(scores, members, accounts_df),
        *picks.PORTFOLIO,
        "tickers",
    )
    assert actual == [
        (*key, [f"T{n:02}" for n in range(50)][: key[1]]) for key in portfolio_keys
    ]
    assert ranked_counts == [(1, 3), (2, 7), (3, 50)]


def test_exposure_includes_total_row_without_holdings(spark, empty):
    assert rows_of(accounts.exposure_by_exchange(spark, empty)) == [
        ("total", "*", "*", 0, 0.0, 0.0)
    ]
