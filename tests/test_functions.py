"""Tests for the cleaning, time, array and momentum column expressions."""

import datetime as dt
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import max_by

from ballast.functions import cleaning, clock
from ballast.functions.arrays import map_portfolios
from ballast.operators import momentum
from ballast.strategy import Strategy
from tests import by_hand
from tests.awkward import INF, NAN, random_walk
from tests.support import make_df, moment, rows_of, settings, weekdays


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [result for _, result in rows_of(df.select("place", expression("value")))]


def closes(spark, **series):
    rows = [
        (ticker, date, close)
        for ticker, values in series.items()
        for date, close in zip(weekdays("2001-01-01", len(values)), values)
    ]
    return make_df(spark, "ticker string, date date, close double", rows)


def test_is_iso_date_accepts_only_valid_iso_dates(spark):
    # Fuzz a valid date by replacing, deleting or inserting a character at up to two positions.
    replacements = ["", "0", "3", "-", "+", " ", "T", "\n", "٣"]
    chars = ["", *"2024-02-29", ""]
    candidates = {"0000-01-01", "0001-01-01", "9999-12-31", "1582-10-10", "epoch"}
    for i, j, a, b in product(
        range(len(chars)), range(len(chars)), replacements, replacements
    ):
        candidates.add(
            "".join({i: a, j: b}.get(index, char) for index, char in enumerate(chars))
        )
    candidates = sorted(candidates)
    expected = [by_hand.real_day(text) is not None for text in candidates]
    assert evaluate_expression(
        spark, "string", [*candidates, None], cleaning.is_iso_date
    ) == [*expected, False]


def test_prices_are_finite_and_positive(spark):
    values = [1e-300, 0.0, -1.0, INF, -INF, NAN, None]
    assert (
        evaluate_expression(spark, "double", values, cleaning.is_price)
        == [True] + [False] * 6
    )
    assert (
        evaluate_expression(spark, "double", values, cleaning.is_finite)
        == [True] * 3 + [False] * 4
    )


def test_malformed_quantities_parse_to_null(spark):
    values = ["-12", "9" * 15, "9" * 16, "7.0", "12.5", "+1", " 1", "1\n", "", None]
    assert (
        evaluate_expression(spark, "string", values, cleaning.whole_number)
        == [-12, 10**15 - 1] + [None] * 8
    )


def test_money_rounds_half_away_from_zero(spark):
    actual = evaluate_expression(
        spark, "string", ["1.005", "-1.005", "1.00499", "1e2"], cleaning.money
    )
    assert actual == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_buckets_ignore_session_time_zone(spark, zone):
    timestamps = [moment("2024-03-10 02:44:59.999999"), moment("1969-12-31 23:59:59.5")]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        bucket_start = clock.period_start(clock.time_bucket("value", 1800), 1800)
        starts = evaluate_expression(
            spark, "timestamp_ntz", timestamps, lambda _: bucket_start
        )
        micros = evaluate_expression(
            spark, "timestamp_ntz", timestamps, clock.microseconds
        )
    assert starts == [moment("2024-03-10 02:30"), moment("1969-12-31 23:30")]
    assert micros[0] - micros[1] == (timestamps[0] - timestamps[1]) // dt.timedelta(
        microseconds=1
    )


def test_map_portfolios_handles_mixed_array_lengths(spark):
    arrays = [[1.0, 2.0], None, [3.0], [], [4.0, 5.0]]
    doubled = evaluate_expression(
        spark, "array<double>", arrays, lambda v: map_portfolios(lambda x: 2 * x, v)
    )
    assert doubled == [[2, 4], None, [6], None, [8, 10]]


def test_known_momentum_scores(spark):
    quotes = closes(
        spark,
        steady=[100 * 1.001**i for i in range(5)],
        rising=[100, 101, 103, 102, 105],
        falling=[105, 102, 103, 101, 100],
        flat=[100, 100, 100],
        zeroed=[100, 0, 103],
        single=[100],
        explosive=[1, 1000],
    )
    scores = momentum.compute_full_history_scores(quotes, split=False)
    assert dict(rows_of(scores, "ticker", "momentum")) == pytest.approx(
        {"steady": 28.643404, "rising": 1146.576784, "falling": -76.495654, "flat": 0}
        | dict.fromkeys(["zeroed", "single", "explosive"])
    )


def test_rolling_window_expands_from_min_rows_then_slides(spark):
    scores = momentum.compute_rolling_scores(
        closes(spark, A=[100, 101, 103, 102, 105]), Strategy(3, 2), split=False
    )
    assert [
        score for _, score in rows_of(scores, "row_no", "momentum")
    ] == pytest.approx([None, 1127.400210, 3905.681659, 62.114480, 436.968001])


def test_low_variance_window_keeps_precision_after_long_history(spark):
    series = random_walk(1, 8000, 5.0) + [70_000.0] * 70 + [70_000.01] * 70
    rolling = momentum.compute_rolling_scores(closes(spark, A=series), split=False)
    scores = dict(rows_of(rolling, "row_no", "momentum"))
    for end in range(7900, len(series) + 1):
        expected = by_hand.momentum(np.array(series[end - 125 : end]))
        assert scores[end] == pytest.approx(expected, rel=1e-10, abs=1e-10)


def test_momentum_is_identical_for_equal_windows_and_scale_invariant(spark):
    shared_window = random_walk(2, 125)
    quotes = closes(
        spark,
        A=random_walk(3, 50) + shared_window,
        B=random_walk(4, 333) + shared_window,
        C=[7 * p for p in shared_window],
    )
    rolling = momentum.compute_rolling_scores(quotes, split=False)
    latest_scores = rolling.groupBy("ticker").agg(max_by("momentum", "row_no"))
    (_, a), (_, b), (_, c) = rows_of(latest_scores)
    assert a == b == pytest.approx(c, abs=1e-9)


@pytest.mark.parametrize(
    "changes", [{"min_rows": 1}, {"window": 10}, {"budget": 0}, {"gamma": -1}]
)
def test_strategy_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Strategy(**changes)
