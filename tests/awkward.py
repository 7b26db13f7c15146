"""A small market dataset covering every rule. All rows, including malformed ones, are synthetic."""

import datetime as dt
from itertools import count

import numpy as np

from tests.support import day, moment, weekdays

NAN, INF = float("nan"), float("inf")

HOLIDAY = day("2024-05-27")
EARLY_CLOSE = day("2024-07-03")
SESSION_DATES = [date for date in weekdays("2023-11-01", 190) if date != HOLIDAY]
QUOTE_DATES = [date for date in SESSION_DATES if date <= day("2024-06-28")]
LAST_BAR_DAY = day("2024-07-05")

REGULAR_TICKERS = [
    "AAA",
    "BB.B",
    "CC-C",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "aaa",
    "ÉÉÉ",
    "Ｚ",
    "😀",
]


def random_walk(seed: int, length: int, start: float = 50.0) -> list[float]:
    log_returns = np.random.default_rng(seed).normal(0.001, 0.015, length)
    return (start * np.exp(log_returns.cumsum())).round(2).tolist()


def make_quote(date: dt.date | str, ticker: str, close: float) -> tuple:
    return str(date), ticker, close, close, close + 0.5, close - 0.001


def session(date: dt.date) -> tuple:
    close_time = "13:00" if date == EARLY_CLOSE else "16:00"
    return date, moment(f"{date} 09:30"), moment(f"{date} {close_time}")


def bar(ticker: str | None, close: float | None, **overrides) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close"], close)
    return {"tickr": ticker, **prices, "volume": 1000} | overrides


def make_bar_frame(frame_id: int, date: dt.date, *bars: dict | None) -> tuple:
    return frame_id, moment(f"{date} 17:00"), moment(f"{date} 00:00"), list(bars)


def make_order_record(
    record_id: int, order_id: int, status: str, updated: str, **overrides
) -> dict:
    defaults = {
        "account_id": 1,
        "symbol": "AAA",
        "side": "buy",
        "qty": 10,
        "order_type": "market",
        "time_in_force": "gtc",
        "filled_qty": 0,
        "submitted_at": moment(updated[:10] + " 10:00"),
    }
    required_fields = {"record_id": record_id, "order_id": order_id, "status": status}
    return defaults | required_fields | {"updated_at": moment(updated)} | overrides


def quotes_history() -> list[tuple]:
    n = len(QUOTE_DATES)
    series = {
        ticker: random_walk(seed, n, 10.0 + 30 * seed)
        for seed, ticker in enumerate(REGULAR_TICKERS)
    }
    series |= {
        "TWIN": series["AAA"],
        "FLAT": [20.0] * n,
        "FLAT2": [7.5] * n,
        "PINNED": random_walk(20, 20, 9.0) + [900.0] * (n - 50) + [900.01] * 30,
        "SPLIT": random_walk(21, n - 30, 400.0) + random_walk(22, 30, 40.0),
        "DEAR": random_walk(23, n, 30_000.0),
        "ZEROED": random_walk(24, 15) + [0.0] + random_walk(25, n - 16),
        "ENDS_BAD": random_walk(26, n - 1) + [NAN],
        "NEVER": [-1.0, INF, NAN] * (n // 3) + [0.0] * (n % 3),
        "GONE": random_walk(27, n - 25),
    }
    rows = [
        make_quote(d, ticker, close)
        for ticker, closes in series.items()
        for d, close in zip(QUOTE_DATES, closes)
    ]
    for ticker, length in {
        "NEW1": 1,
        "NEW2": 2,
        "NEW3": 3,
        "NEW40": 40,
        "NEW41": 41,
    }.items():
        rows += [
            make_quote(d, ticker, close)
            for d, close in zip(QUOTE_DATES[-length:], random_walk(length, length))
        ]
    sparse_dates = [
        date for i, date in enumerate(QUOTE_DATES[:-1]) if i % 7 and date.month != 3
    ] + QUOTE_DATES[-1:]
    rows += [
        make_quote(d, "PATCHY", close)
        for d, close in zip(sparse_dates, random_walk(28, n))
    ]
    rows += [
        make_quote(QUOTE_DATES[-1], "DDD", series["DDD"][-1]),
        *[make_quote(QUOTE_DATES[60], "EEE", series["EEE"][60])] * 3,
        make_quote(day("2024-04-30"), "FFF", 150.0),
        make_quote(day("2024-02-29"), "GGG", NAN),
        make_quote("2024-06-15", "HHH", 250.0),
        (str(QUOTE_DATES[5]), "INVERTED", 5.0, 5.0, 4.0, 6.0),
    ]
    malformed_dates = [
        "2024-02-30",
        "2024-7-01",
        "2024-07-1 ",
        "2024-07-01\n",
        "07/01/2024",
        "",
        "0000-01-01",
    ]
    return rows + [
        make_quote(text, ticker, 1.0)
        for text in malformed_dates
        for ticker in ("AAA", "UNDATED")
    ]


def universe_members() -> list[tuple]:
    universes = {
        1: [
            *REGULAR_TICKERS,
            "AAA",
            "TWIN",
            "PINNED",
            "SPLIT",
            "PATCHY",
            "GONE",
            " AAA",
            "",
            "UNKNOWN",
        ],
        2: [
            "AAA",
            "TWIN",
            "FLAT",
            "ZEROED",
            "ENDS_BAD",
            "NEW3",
            "NEW40",
            "NEW41",
            "PATCHY",
            "DEAR",
        ],
        3: ["AAA", "NEW1", "NEW2"],
        4: ["FLAT", "FLAT2"],
        5: ["UNKNOWN", "GONE"],
        6: ["NEVER"],
        7: ["DEAR"],
        8: ["NEVER", "BB.B", "PATCHY"],
    }
    return [
        (universe_id, ticker)
        for universe_id, tickers in universes.items()
        for ticker in tickers
    ]


def accounts() -> list[tuple]:
    return [
        (1, 1, 2000.0, False, None, None),
        (2, 1, None, None, 3, 5000.0),
        (3, 1, NAN, False, 100, 250_000.0),
        (4, 2, -50.0, False, 10, 1e6),
        (5, 3, 1e6, False, None, None),
        (6, 4, INF, False, 2, 300.0),
        (7, 5, 10.0, False, None, None),
        (8, 6, 10.0, False, None, None),
        (9, 7, 10.0, False, None, None),
        (10, 8, 1e5, False, None, None),
        (11, 1, 10.0, True, 0, None),
        (12, 1, 10.0, False, 0, None),
        (13, 1, 10.0, False, None, NAN),
        (14, 1, 10.0, False, None, 0.0),
        (15, None, 10.0, False, None, None),
        (16, 99, 10.0, False, None, None),
        (17, 1, 10.0, False, 1, None),
        (18, 1, 10.0, False, None, INF),
        (19, 1, 0.0, False, None, None),
    ]


def positions() -> list[tuple]:
    return [
        *[(1, "AAA", "500", "1234.565")] * 3,
        (1, "GONE", "7", "-0.005"),
        (1, "UNKNOWN", "3", None),
        (1, "FLAT", "-4", "1e3"),
        (1, "NEW1", "0", "0." + "4" * 60),
        *[
            (3, ticker, str(40 * i - 100), "12.")
            for i, ticker in enumerate(REGULAR_TICKERS)
        ],
        (4, "PATCHY", "-0", "999999999999999.999"),
        (4, "NEVER", "007", "1,5"),
        (5, "AAA", "10", " 1"),
        (7, "AAA", "10", "1" * 16),
        (9, "AAA", "10", "10"),
        (9, "DEAR", "-1", "10"),
        (11, "AAA", "7.0", "10"),
        *[
            (17, f"T{i}", qty, "1")
            for i, qty in enumerate(["12.5", "+1", "1\n", "", "٣", "1" * 16])
        ],
        (17, "AAA", "5", "1"),
        (404, "BB.B", "5", "1"),
    ]


def assets() -> list[tuple]:
    regular_assets = [
        (i, ticker, ticker, ["NORX", "HARB", "MERX"][i % 3], "active", True)
        for i, ticker in enumerate(REGULAR_TICKERS)
    ]
    return regular_assets + [
        (100, "BB.B", None, "norx", "active", None),
        (101, "DDD", "Relisted", None, "inactive", True),
        (102, "GONE", "Gone", "HARB ", "active", False),
        (103, "UNKNOWN", "Unquoted", "*", "active", True),
    ]


def bar_frames() -> list[tuple]:
    days = [date for date in SESSION_DATES if date <= LAST_BAR_DAY]
    closes = {
        ticker: random_walk(50 + seed, len(days))
        for seed, ticker in enumerate([*REGULAR_TICKERS, "UNLISTED"])
    }
    closes["FLAT"] = [20.0] * len(days)
    rows = [
        make_bar_frame(
            i,
            date,
            *(
                bar(ticker, series[i], volume=i % 5 * 100)
                for ticker, series in closes.items()
            ),
        )
        for i, date in enumerate(days)
    ]
    corrections = [
        make_bar_frame(
            1000, LAST_BAR_DAY, bar("AAA", 1.0), bar("AAA", 61.0), bar(None, 3.0), None
        ),
        make_bar_frame(
            1001,
            LAST_BAR_DAY,
            bar("BB.B", NAN),
            bar("CC-C", None),
            bar("DDD", 9.0, low=None),
        ),
        make_bar_frame(
            1002, LAST_BAR_DAY, bar("EEE", 9.0, high=INF), bar("FFF", 0.0, volume=None)
        ),
        make_bar_frame(
            1003, day("2024-06-28"), bar("GGG", 55.0), bar("HHH", 5.0, open=NAN)
        ),
        make_bar_frame(1004, day("2024-03-02"), bar("AAA", 50.0)),
        make_bar_frame(1005, LAST_BAR_DAY),
        make_bar_frame(-1, LAST_BAR_DAY, bar("GGG", 1.0), bar("NEW1", 4.0)),
    ]
    return rows + corrections + corrections[:2]


def ticks() -> list[tuple]:
    rng = np.random.default_rng(7)
    trades = [
        (
            ticker,
            moment(f"{date} 09:00") + dt.timedelta(seconds=int(second)),
            price,
            100,
        )
        for date in ["2024-07-02", "2024-07-03", "2024-07-05", "2024-07-06"]
        for seed, (ticker, n) in enumerate(
            {"AAA": 400, "BB.B": 40, "UNLISTED": 5}.items()
        )
        for second, price in zip(
            np.sort(rng.integers(0, 27_000, n)), random_walk(seed, n)
        )
    ]
    trades += [
        ("AAA", moment("2024-07-02 10:00"), price, None) for price in (51.0, 49.0, 50.0)
    ]
    trades += [
        ("AAA", moment("2024-07-02 10:00"), price, 5)
        for price in (None, NAN, INF, 0.0, -2.0)
    ]
    boundary_times = [
        "09:29:59.999999",
        "09:30",
        "09:34:59.999999",
        "09:35",
        "12:59:59.999999",
        "13:00",
    ]
    trades += [
        ("CC-C", moment(f"2024-07-03 {time}"), 10.0 + i, -5)
        for i, time in enumerate(boundary_times)
    ]
    trades += [
        ("DDD", moment("2024-07-02 23:59:59"), 30.0, 1),
        ("DDD", moment("2024-07-03 00:10"), 20.0, 1),
        ("DDD", moment("2024-03-10 02:30:30"), 20.0, 1),
        ("DDD", moment("1969-12-31 23:59:59.5"), 20.0, 1),
    ]
    rows = [(i, *trade, trade[1]) for i, trade in enumerate(trades)]
    return rows + rows[::50] + [rows[200]] * 300


def order_log() -> list[dict]:
    rng = np.random.default_rng(11)
    record_ids = count(1000)
    rows = []
    for order_id in range(100, 400):
        date = rng.choice(["2024-05-14", "2024-06-04", "2024-07-02", "2024-07-03"])
        submitted_at = moment(f"{date} 09:00") + dt.timedelta(
            milliseconds=int(rng.integers(27e6))
        )
        is_limit = order_id % 2 == 0
        qty = int(rng.integers(1, 60))
        order_fields = {
            "account_id": int(rng.choice([1, 1, 3, 404])),
            "symbol": str(rng.choice(["AAA", "AAA", "BB.B", "UNKNOWN"])),
            "side": str(rng.choice(["buy", "sell"])),
            "qty": qty,
            "order_type": "limit" if is_limit else "market",
            "limit_price": round(rng.uniform(40, 60), 2) if is_limit else None,
            "submitted_at": submitted_at,
        }
        rows.append(
            make_order_record(
                next(record_ids), order_id, "new", str(submitted_at), **order_fields
            )
        )
        status = str(
            rng.choice(["filled", "filled", "canceled", "expired", "partially_filled"])
        )
        updated_at = submitted_at + dt.timedelta(
            milliseconds=500 * int(rng.integers(20))
        )
        fill = {
            "filled_qty": qty if status == "filled" else qty // 2,
            "filled_avg_price": 40.0 + qty / 3,
        }
        rows.append(
            make_order_record(
                next(record_ids),
                order_id,
                status,
                str(updated_at),
                **order_fields,
                **fill,
            )
        )

    full_fill = {"filled_qty": 10, "filled_avg_price": 50.5}
    overnight = {"symbol": "DDD", "order_type": "limit", "limit_price": 25.0}
    rows += [
        make_order_record(1, 1, "filled", "2024-07-02 10:05", **full_fill),
        make_order_record(2, 1, "new", "2024-07-02 10:00"),
        make_order_record(
            3, 2, "filled", "2024-07-02 10:05", filled_qty=10, filled_avg_price=NAN
        ),
        make_order_record(4, 3, "new", "2024-07-02 10:05", account_id=2, filled_qty=15),
        make_order_record(
            5, 4, "rejected", "2023-01-02 10:05", qty=0, reason="made up\nfor this test"
        ),
        make_order_record(
            6, 5, "filled", "2025-01-02 10:05", side="short", **full_fill
        ),
        make_order_record(7, 6, "NEW", "2024-05-27 10:05", account_id=17, symbol="T0"),
        make_order_record(
            8,
            7,
            "new",
            "2024-07-02 23:50",
            submitted_at=moment("2024-07-02 23:50"),
            **overnight,
        ),
        make_order_record(
            9,
            8,
            "new",
            "2024-07-02 23:40",
            submitted_at=moment("2024-07-02 23:40"),
            **overnight,
        ),
        make_order_record(
            10, 9, "new", "2024-07-02 10:00", order_type="limit", limit_price=NAN
        ),
        make_order_record(
            11, 10, "new", "2024-07-02 10:00", order_type="limit", limit_price=50.0
        ),
        make_order_record(
            12, 11, "filled", "2024-07-03 00:06", symbol="DDD", **full_fill
        )
        | {"submitted_at": moment("2024-07-03 00:05")},
        make_order_record(
            13, 12, "new", "2024-07-03 09:30", submitted_at=moment("2024-07-03 09:30")
        ),
        make_order_record(
            14, 13, "new", "2024-07-03 13:00", submitted_at=moment("2024-07-03 13:00")
        ),
        make_order_record(
            15, 14, "filled", "2024-07-03 10:05", account_id=5, **full_fill
        ),
        make_order_record(16, 15, "canceled", "2024-07-03 10:05", order_type="limit"),
    ]
    return rows + rows[::40]


def quote_loads() -> list[tuple]:
    valid_quote = ("2024-06-28", "AAA", "1.5", "-2", "0", "0.25", "n/a")
    lines = [
        (1, 1, "daily_quotes", *valid_quote),
        *[(2, 1, "daily_quotes", "2024-06-27", "", *valid_quote[2:])] * 2,
        (3, 1, "daily_quotes", *valid_quote),
        (3, 1, "daily_quotes", "2024-02-30", None, "NaN", "1,5", " 1", None, None),
        (3, 1, "quotes_history", *valid_quote),
        (3, 2, "daily_quotes", *valid_quote),
    ]
    for load_id, invalid_close in enumerate(
        ["", "1.", ".5", "+1", "1e3", "inf", "1\n", "１"], start=10
    ):
        lines.append(
            (load_id, 3, "a/b=c", *valid_quote[:3], invalid_close, *valid_quote[4:])
        )
    lines.append((30, 3, "daily_quotes", None, *valid_quote[1:]))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def build_tables() -> dict[str, list]:
    return {
        "quotes_history": quotes_history(),
        "market_calendar": [session(date) for date in SESSION_DATES],
        "universe_members": universe_members(),
        "accounts": accounts(),
        "positions": positions(),
        "assets": assets(),
        "bar_frames": bar_frames(),
        "ticks": ticks(),
        "order_log": order_log(),
        "quote_loads": quote_loads(),
    }
