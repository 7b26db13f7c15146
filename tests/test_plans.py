"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql import DataFrame

from ballast import session
from ballast.plans.history import History
from ballast.queries.catalog import QUERIES
from ballast.sources.tables import Table
from tests.support import LARGE_DATA_SETTINGS, settings, run_concurrently

JVM_ONLY_QUERIES = [
    "rolling_momentum",
    "top_momentum",
    "expected_returns",
    "equal_weight_rebalance",
]


def get_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def plans_of(spark, awkward, monkeypatch):
    """Return a function that captures the plans of named queries, including checkpoints and writes."""
    plans = []

    def with_plan_capture(original, df_arg_index: int):
        def wrapper(*args, **kwargs):
            plans.append(get_plan(args[df_arg_index]))
            return original(*args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, 0)
    )
    monkeypatch.setattr(Table, "_write", with_plan_capture(Table._write, 1))
    monkeypatch.setattr(
        session, "_write_scratch", with_plan_capture(session._write_scratch, 0)
    )

    def capture_plans(*names: str) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            futures = run_concurrently(
                lambda name: get_plan(QUERIES[name](spark, awkward)), names
            )
        return "\n".join([*plans, *(future.result() for future in futures.values())])

    return capture_plans


def test_no_cross_join_global_window_or_row_at_a_time_udf(spark, plans_of):
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = plans_of(*QUERIES)
    assert (
        re.findall(
            "(?:CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython).*", plans
        )
        == []
    )
    assert (
        re.findall(
            r"windowspecdefinition\((?:\S+ (?:ASC|DESC)|specifiedwindow).*", plans
        )
        == []
    )


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_non_optimiser_queries_use_no_python_udfs(plans_of, name):
    assert not re.search("Python|Arrow", plans_of(name))


def test_scoring_prunes_scan_to_three_columns(plans_of):
    assert "ReadSchema: struct<date:string,tickr:string,close:double>" in plans_of(
        "top_momentum"
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("lookback_range", "GreaterThanOrEqual(date,2024-02-24)"),
        ("refresh_daily_quotes", "GreaterThanOrEqual(bar_time,2024-07-05"),
    ],
)
def test_date_filters_are_pushed_down(plans_of, name, pushed):
    assert pushed in plans_of(name)


def test_window_group_limit_applies_to_hot_ticker_before_shuffle(spark, plans_of):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert re.search(
            r"WindowGroupLimit \[ticker.*125, Partial", plans_of("expected_returns")
        )


@pytest.mark.parametrize("name", ["top_momentum", "universe_picks"])
def test_selection_queries_apply_window_group_limit_before_shuffle(plans_of, name):
    assert re.search(r"WindowGroupLimit \[ticker.*125, Partial", plans_of(name))


@pytest.mark.parametrize(
    "name", ["latest_cross_section", "lookback_range", "top_momentum"]
)
def test_latest_date_lookup_does_not_count_rows(plans_of, name, monkeypatch):
    for attr_name in ("has_hot_ticker", "rows_by_date"):
        monkeypatch.delattr(History, attr_name)
    assert plans_of(name)


@pytest.mark.parametrize(
    "name", ["target_allocation", "momentum_walk_forward", "market_beta"]
)
def test_history_is_scanned_and_shuffled_once(spark, awkward, name):
    final_plan = get_final_plan(QUERIES[name](spark, awkward))
    assert len(re.findall(r"FileScan parquet \[date#\d+,tickr", final_plan)) == 1


@pytest.mark.parametrize("name", ["expected_returns", "daily_returns"])
def test_return_queries_score_tickers_once(spark, awkward, name):
    final_plan = get_final_plan(QUERIES[name](spark, awkward))
    assert len(re.findall(r"WindowGroupLimit \[ticker.*125, Final", final_plan)) == 1


def test_refresh_explodes_bar_frames_once_for_both_quote_tables(plans_of):
    assert plans_of("refresh_quotes").count("Generate posexplode(bars") == 1


def test_bar_version_resolution_uses_one_shuffle_and_one_sort(plans_of):
    plan = plans_of("bars_to_long")
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
