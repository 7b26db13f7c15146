"""Tests for batch job outputs, idempotency and failure recovery."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ballast.cli import main
from ballast.operators import broker, orders
from ballast.operators.optimiser import explode_portfolios
from ballast.plans import refresh
from ballast.plans.allocation import Allocator
from ballast.plans.daily import run_day
from ballast.plans.history import History
from ballast.plans.rebalance import Rebalancer
from ballast.plans.warehouse import Warehouse
from ballast.queries import (
    accounts,
    executions,
    ingest,
    ingest_sql,
    portfolios,
    trading,
)
from ballast.sources.inputs import RAW_QUOTES_SCHEMA, InputTables
from tests import awkward as made_up
from tests import by_hand
from tests.awkward import LAST_BAR_DAY, NAN, bar, make_bar_frame
from tests.support import (
    Interrupted,
    assert_frames_equal,
    day,
    make_df,
    interrupted_at,
    to_pandas,
    rows_of,
    run_duckdb_sql,
    write_tables,
)


@pytest.fixture
def inputs(spark, awkward) -> InputTables:
    return InputTables(spark, awkward)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


def variant(tmp_path, **overrides) -> str:
    return write_tables(tmp_path / "variant", **made_up.build_tables() | overrides)


def assert_lines_reach_targets(
    order_lines: pd.DataFrame, targets: pd.DataFrame, data_dir: str
) -> None:
    positions = by_hand.table(data_dir, "positions")
    expected = []
    for account_id, picks in targets[targets.status == "ok"].groupby("account_id"):
        account_positions = positions[positions.account_id == account_id]
        if not account_positions.qty.str.fullmatch("-?[0-9]{1,15}").all():
            continue
        current_qty = dict(
            zip(account_positions.symbol, map(int, account_positions.qty))
        )
        target_qty = dict(zip(picks.ticker, picks.allocation))
        quantities = {
            ticker: (current_qty.get(ticker, 0), target_qty.get(ticker, 0))
            for ticker in sorted(current_qty | target_qty)
        }
        sells = [
            ticker
            for ticker, (current, target) in quantities.items()
            if current > target
        ]
        buys = [
            ticker
            for ticker, (current, target) in quantities.items()
            if target > max(current, 0)
        ]
        for ticker, (current, target) in quantities.items():
            trade = "", 0, 0
            if ticker in sells + buys:
                side = "sell" if ticker in sells else "buy"
                trade = side, abs(target - current), (sells + buys).index(ticker) + 1
            expected.append(
                (account_id, ticker, current, target, *trade, "market", "gtc")
            )
    actual = (
        order_lines.drop(columns="as_of")
        .fillna({"side": "", "seq": 0})
        .itertuples(index=False)
    )
    assert sorted(map(tuple, actual)) == expected != []


def assert_tickets_match(warehouse: Warehouse, order_lines, date: dt.date) -> None:
    stored = warehouse["order_tickets"].read([date])
    assert_frames_equal(stored, order_lines.where("qty > 0").select(*stored.columns))


def test_load_overwrites_table_and_drops_extra_columns(spark, warehouse):
    rows = [("2024-07-05", ticker, 1.0, 2.0, 3.0, -1.0, 9) for ticker in "ABC"]
    for batch in (rows, rows[:2]):
        quotes = make_df(spark, f"{RAW_QUOTES_SCHEMA}, volume int", batch)
        report = refresh.store_quotes(quotes, warehouse["daily_quotes"])
    assert (report.rows, report.columns) == (2, 6)


@pytest.mark.parametrize(
    "column, value",
    [
        ("close", None),
        ("low", NAN),
        ("open", "n/a"),
        ("tickr", None),
        ("date", "2024-13-01"),
    ],
)
def test_invalid_value_fails_load_and_preserves_existing_table(
    spark, warehouse, column, value
):
    quotes = make_df(
        spark, RAW_QUOTES_SCHEMA, [("2024-07-05", "A", 1.0, 2.0, 3.0, 1.0)]
    )
    table = warehouse["daily_quotes"]
    refresh.store_quotes(quotes, table)
    with pytest.raises(PySparkException, match=f"valid {column}"):
        refresh.store_quotes(quotes.withColumn(column, lit(value)), table)
    assert_frames_equal(table.read(), quotes)


def test_refresh_quarantines_incomplete_bars(inputs, warehouse):
    refresh.refresh_quotes(inputs, warehouse, "daily_quotes", LAST_BAR_DAY, 0)
    rejects = rows_of(
        warehouse["daily_quotes_rejects"].read(), "ticker", "frame_id", "faults"
    )
    assert rejects == [("DDD", 1001, ["low"]), ("EEE", 1002, ["high"])]
    assert warehouse["daily_quotes"].read().where("tickr IN ('DDD', 'EEE')").isEmpty()


def test_refresh_respects_run_date_and_bar_limit(inputs, warehouse):
    refresh.refresh_quotes(
        inputs, warehouse, "quotes_history", day("2024-05-29"), 30, bar_limit=3
    )
    dates = rows_of(warehouse["quotes_history"].read().select("date").distinct())
    assert dates == [("2024-05-24",), ("2024-05-28",), ("2024-05-29",)]


def test_non_trading_day_overwrites_nothing(spark, inputs, warehouse, tmp_path):
    previous_lines = run_day(inputs, warehouse).lines
    saturday_frame = make_bar_frame(2000, day("2024-07-06"), bar("AAA", 1.0))
    data_dir = variant(tmp_path, bar_frames=[*made_up.bar_frames(), saturday_frame])
    files_before = set(tmp_path.glob("warehouse/**/*"))

    assert ingest.refresh_daily_quotes(spark, data_dir, warehouse.folder).isEmpty()
    empty_df = previous_lines.drop(*orders.PRICE_FIELDS).limit(0)
    assert_frames_equal(
        trading.daily_trading_run(spark, data_dir, warehouse.folder), empty_df
    )
    assert set(tmp_path.glob("warehouse/**/*")) == files_before


@pytest.mark.parametrize("step", [1, 3])
def test_rerun_completes_interrupted_merge(awkward, inputs, warehouse, step):
    with interrupted_at(step), pytest.raises(Interrupted):
        refresh.merge_bars(inputs, warehouse)
    assert warehouse["merged_history"].read().count() in (
        0,
        inputs["quotes_history"].count(),
    )

    expected = run_duckdb_sql(awkward, ingest_sql.QUOTES_HISTORY_UPSERT)
    assert_frames_equal(refresh.merge_bars(inputs, warehouse), expected)
    assert_frames_equal(
        refresh.merge_bars(inputs, warehouse).drop("outcome"), expected.drop("outcome")
    )
    rejects = warehouse["merged_history_rejects"].read()
    assert rows_of(rejects, "ticker") == [("DDD",), ("EEE",), ("HHH",)]


def test_incremental_loads_are_order_independent(awkward, inputs, warehouse):
    for predicate in (
        "load_id = 1",
        "load_id = 2",
        "load_id >= 3",
        "load_id <= 2",
        "load_id = 1",
    ):
        stored = refresh.store_loads(inputs["quote_loads"].where(predicate), warehouse)
    assert_frames_equal(stored, run_duckdb_sql(awkward, ingest_sql.STORE_QUOTE_LOADS))


def test_load_preserves_files_of_other_destinations(inputs, warehouse):
    quote_loads = inputs["quote_loads"]
    files_before = set(
        refresh.store_loads(
            quote_loads.where("universe_id != 2"), warehouse
        ).inputFiles()
    )
    files_after = set(
        refresh.store_loads(
            quote_loads.where("universe_id = 2"), warehouse
        ).inputFiles()
    )
    assert files_before and files_before < files_after


def test_invalid_rows_are_quarantined_with_validation_errors(inputs, warehouse):
    refresh.report_loads(inputs["quote_loads"], warehouse)
    errors_by_load = dict(
        rows_of(warehouse["loaded_quotes_rejects"].read(), "load_id", "faults")
    )
    assert errors_by_load.pop(3) == ["date", "tickr", "open", "close", "high", "low"]
    assert errors_by_load == {30: ["date"]} | {
        load_id: ["close"] for load_id in range(10, 18)
    }


def test_rebalance_sells_first_and_covers_only_shorts_in_target(spark):
    holdings = {"A": 10, "B": 5, "C": 2, "E": 7, "F": -5, "G": -5}
    positions = make_df(
        spark,
        "account_id int, symbol string, qty string",
        [(1, t, str(q)) for t, q in holdings.items()],
    )
    targets = make_df(
        spark,
        "account_id int, as_of date, status string, tickers array<string>, shares array<bigint>",
        [(1, LAST_BAR_DAY, "ok", list("GEDCA"), [2, 7, 3, 9, 4])],
    )
    order_lines = orders.with_submission_sequence(
        orders.compute_rebalance_trades(targets, positions), split=False
    )
    assert rows_of(order_lines, "seq", "ticker", "side", "qty") == [
        (1, "A", "sell", 6),
        (2, "B", "sell", 5),
        (3, "C", "buy", 7),
        (4, "D", "buy", 3),
        (5, "G", "buy", 7),
        (None, "E", None, 0),
        (None, "F", None, 0),
    ]


def test_limit_order_type_and_limit_price_must_be_set_together(spark):
    for terms in ({"order_type": "limit"}, {"limit_price": lit(1.0)}):
        with pytest.raises(ValueError):
            orders.build_tickets(spark.range(1), **terms)


def test_rebalance_publishes_orders_that_reach_targets(spark, market, warehouse):
    order_lines = trading.rebalance_orders(spark, market, warehouse.folder)
    assert_lines_reach_targets(
        to_pandas(order_lines),
        to_pandas(portfolios.target_allocation(spark, market)),
        market,
    )
    market_orders = order_lines.withColumns(
        dict.fromkeys(orders.PRICE_FIELDS, lit(None).cast("double"))
    )
    assert_tickets_match(warehouse, market_orders, day("2024-06-28"))


@pytest.mark.parametrize(
    "query, skipped",
    [
        (trading.rebalance_orders, "skipped_accounts"),
        (trading.equal_weight_rebalance, "equal_weight_skipped"),
    ],
)
def test_oversized_budget_skips_only_affected_account(
    spark, awkward, tmp_path, warehouse, query, skipped
):
    data_dir = variant(
        tmp_path,
        accounts=[*made_up.accounts(), (50, 1, 0.0, False, 100, 1e300)],
        positions=[*made_up.positions(), (50, "AAA", "-5", "1")],
    )
    assert_frames_equal(query(spark, data_dir, warehouse.folder), query(spark, awkward))
    assert (50, "too_many_shares") in rows_of(
        warehouse[skipped].read(), "account_id", "reason"
    )


def test_every_skipped_account_has_a_reason(spark, awkward):
    # The report must be read-only, so a failure injected at the first table write never fires.
    with interrupted_at(1):
        skipped = trading.skipped_accounts(spark, awkward)
    assert dict(rows_of(skipped, "account_id", "reason")) == {
        **dict.fromkeys([5, 8, 10], "allocation_failed"),
        7: "no_picks",
        11: "blocked",
        **dict.fromkeys([12, 13, 14, 18], "bad_settings"),
        **dict.fromkeys([15, 16], "no_universe"),
        17: "bad_position",
    }


def test_rerun_after_fills_clears_only_run_date_tickets(
    spark, inputs, warehouse, tmp_path
):
    history_through_may = History(inputs["quotes_history"].where("date < '2024-06'"))
    may_allocator = Allocator(history_through_may, inputs["universe_members"])
    may_tickets = (
        Rebalancer(inputs, may_allocator).publish_equal_weight(warehouse).toArrow()
    )
    assert may_tickets.num_rows > 0

    holdings = {
        (account_id, ticker): qty for account_id, ticker, qty, _ in made_up.positions()
    }
    for ticket in Rebalancer(inputs).publish_equal_weight(warehouse).collect():
        key = ticket.account_id, ticket.ticker
        signed_qty = ticket.qty if ticket.side == "buy" else -ticket.qty
        holdings[key] = str(int(holdings.get(key, 0)) + signed_qty)
    post_fill_dir = variant(
        tmp_path, positions=[(*key, qty) for key, qty in holdings.items()]
    )

    assert trading.equal_weight_rebalance(
        spark, post_fill_dir, warehouse.folder
    ).isEmpty()
    assert_frames_equal(warehouse["equal_weight_tickets"].read(), may_tickets)


def test_daily_run_rebalances_from_refreshed_history(spark, market, warehouse):
    inputs = InputTables(spark, market)
    run = run_day(inputs, warehouse)
    history = warehouse["quotes_history"].read()
    assert_frames_equal(
        warehouse["daily_quotes"].read(),
        run_duckdb_sql(market, ingest_sql.REFRESH_DAILY_QUOTES),
    )
    assert_frames_equal(
        history, run_duckdb_sql(market, ingest_sql.REFRESH_QUOTES_HISTORY)
    )
    assert (run.day, run.loads["quotes_history"].rows) == (
        LAST_BAR_DAY,
        history.count(),
    )

    allocator = Allocator(History(history), inputs["universe_members"])
    targets = to_pandas(explode_portfolios(allocator.targets(inputs["accounts"])))
    assert_lines_reach_targets(
        to_pandas(run.lines.drop(*orders.PRICE_FIELDS)), targets, market
    )
    assert_tickets_match(warehouse, run.lines, LAST_BAR_DAY)


def test_daily_run_writes_tickets_exactly_once_after_failure_at_any_step(
    inputs, warehouse
):
    previous_day = day("2024-07-04")
    previous_lines = run_day(inputs, warehouse, previous_day).lines
    for step in range(1, 7):
        with interrupted_at(step), pytest.raises(Interrupted):
            run_day(inputs, warehouse)
        assert warehouse["order_tickets"].partitions() == [str(previous_day)]

    first, second = (run_day(inputs, warehouse).lines for _ in range(2))
    assert_frames_equal(first, second)
    assert_tickets_match(warehouse, first, LAST_BAR_DAY)
    assert_tickets_match(warehouse, previous_lines, previous_day)


def test_strict_mode_raises_on_blocked_account(spark, awkward, inputs, warehouse):
    with pytest.raises(broker.BlockedAccountError, match="account 11"):
        accounts.account_gate(spark, awkward, strict=True)
    with pytest.raises(broker.BlockedAccountError):
        run_day(inputs, warehouse, strict=True)
    assert warehouse["daily_quotes"].partitions() == []
    broker.require_unblocked(inputs["accounts"].where("account_id != 11"))


def test_empty_exchange_filter_returns_all_active_assets(spark, awkward):
    active = [asset for asset in made_up.assets() if asset[4] == "active"]
    assert accounts.active_assets(spark, awkward, exchanges=()).count() == len(active)


def test_orders_are_filtered_by_current_state(spark, awkward):
    all_orders = executions.orders_by_status(spark, awkward)
    for state in ("open", "closed"):
        assert_frames_equal(
            executions.orders_by_status(spark, awkward, state),
            all_orders.where(col("state") == state),
        )
    with pytest.raises(ValueError):
        executions.orders_by_status(spark, awkward, "filled")


def test_cli_runs_daily_job_and_saves_query_result(
    spark, awkward, warehouse, tmp_path, capsys
):
    path_args = ["--data", awkward, "--output", warehouse.folder]
    main(
        [
            "daily",
            *path_args,
            "--day",
            "2024-07-03",
            "--lookback-days",
            "90",
            "--portfolio-size",
            "2",
        ]
    )
    tickets = to_pandas(warehouse["order_tickets"].read())
    assert f"2024-07-03: {len(tickets)} tickets" in capsys.readouterr().out
    assert np.sum((tickets.account_id == 19) & (tickets.side == "buy")) == 2

    main(["query", "top_momentum", "--data", awkward, "--save", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
