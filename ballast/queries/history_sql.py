"""DuckDB reference SQL for the `history` queries."""

from ballast.queries.shared_sql import (
    BAR_AGGREGATES,
    BARS_CTES,
    QUOTES_CTES,
    TRADES_CTES,
    nan_to_null_sql,
    parse_date_sql,
    usable,
)

_ALL_PRICES_USABLE = " AND ".join(map(usable, ["open", "close", "high", "low"]))
_PRICE_COLUMNS = nan_to_null_sql("open", "close", "high", "low")

BARS_TO_LONG = f"""
WITH {BARS_CTES}
SELECT date::VARCHAR AS date, tickr, open, close, high, low, volume, versions
FROM newest_bars
JOIN (SELECT tickr, date, count(DISTINCT frame_id) AS versions FROM entries GROUP BY ALL)
USING (tickr, date)"""

BARS_SCAN = f"""
WITH {BARS_CTES}
SELECT tickr AS ticker, date, open, close, high, low, volume
FROM newest_bars JOIN last_bar_day ON date BETWEEN as_of - 125 AND as_of
WHERE tickr IN (SELECT ticker FROM universe_members)"""

BAR_REQUEST = f"""
WITH {BARS_CTES}, {TRADES_CTES},
asked(request, timeframe, first_ago, last_ago, num_bars) AS (
    VALUES (1, 'day', 0, 0, 200), (2, 'day', 125, 7, 60), (3, '5min', 7, 1, 200),
           (4, '1min', 0, 0, 200)
),
built AS (
    SELECT length || 'min' AS timeframe, ticker,
           time_bucket(to_minutes(length), ts) AS bar_start, {BAR_AGGREGATES}
    FROM (SELECT *, unnest([1, 5]) AS length FROM session_trades) GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'day', tickr, date::TIMESTAMP, open, high, low, close, volume, 0 FROM newest_bars
)
SELECT request, timeframe, ticker, bar_start, bar_start::DATE::VARCHAR AS date,
       open, high, low, close, volume
FROM built JOIN asked USING (timeframe)
JOIN last_bar_day ON bar_start::DATE BETWEEN as_of - first_ago AND as_of - last_ago
WHERE ticker IN (SELECT ticker FROM universe_members)
QUALIFY row_number() OVER (PARTITION BY request, ticker ORDER BY bar_start DESC) <= num_bars"""

QUOTES_HISTORY_SCAN = (
    f"WITH {QUOTES_CTES} SELECT date, ticker, {nan_to_null_sql('close')} FROM quotes"
)

HISTORY_SORTED = f"""
SELECT row_number() OVER (ORDER BY date, ticker, close NULLS LAST) AS row_no, *
FROM ({QUOTES_HISTORY_SCAN})"""

LOOKBACK_RANGE = f"""
WITH {QUOTES_CTES}
SELECT ticker, date, {_PRICE_COLUMNS} FROM quotes WHERE date >= (SELECT max(date) - 125 FROM quotes)"""

LATEST_CROSS_SECTION = f"""
WITH {QUOTES_CTES}
SELECT ticker, date, {_PRICE_COLUMNS} FROM quotes WHERE date = (SELECT max(date) FROM quotes)"""

LAST_N_BARS = f"""
WITH {QUOTES_CTES}
SELECT ticker, date, dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC)::INT AS recency,
       {_PRICE_COLUMNS}
FROM quotes
WHERE date >= (SELECT max(date) - 365 FROM quotes) AND ticker IN (SELECT ticker FROM members)
QUALIFY recency <= 200"""

QUOTES_RESAMPLE = f"""
WITH {QUOTES_CTES}
SELECT timeframe, ticker, date_trunc(timeframe, date)::DATE AS period_start,
       first(open ORDER BY date, open DESC) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date, close) AS close, count(DISTINCT date) AS n_days
FROM (SELECT *, unnest(['week', 'month']) AS timeframe FROM quotes WHERE {_ALL_PRICES_USABLE})
GROUP BY ALL"""

LATEST_PRICES = f"WITH {QUOTES_CTES} SELECT * FROM last_cells"

QUOTE_GAPS = f"""
WITH {QUOTES_CTES},
quoted AS (SELECT * FROM prices WHERE date IN (SELECT date FROM market_calendar)),
spans AS (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM quoted GROUP BY ALL),
expected AS (
    SELECT ticker, date, last_day FROM spans JOIN market_calendar ON date >= first_day
    WHERE date <= (SELECT max(date) FROM quoted)
),
runs AS (
    SELECT *, count(price) OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM expected LEFT JOIN quoted USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_sessions,
       min(date) > min(last_day) AS still_open
FROM runs WHERE price IS NULL GROUP BY ticker, run"""

QUOTE_ANOMALIES = f"""
WITH {QUOTES_CTES},
steps AS (
    SELECT ticker AS tickr, date::VARCHAR AS date, price, lag(price) OVER w AS previous,
           list(price) OVER (w ROWS 4 PRECEDING) AS recent
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY prices.date)
)
SELECT tickr, date, 'bad_date' AS issue FROM quotes_history WHERE {parse_date_sql("date")} IS NULL
UNION SELECT ticker, date::VARCHAR, 'no_session' FROM quotes ANTI JOIN market_calendar USING (date)
UNION SELECT tickr, date, 'duplicate' FROM quotes_history GROUP BY tickr, date HAVING count(*) > 1
UNION SELECT tickr, date, 'bad_price' FROM quotes_history WHERE NOT ({_ALL_PRICES_USABLE})
UNION SELECT tickr, date, 'bad_range' FROM quotes_history
      WHERE {_ALL_PRICES_USABLE} AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
UNION SELECT tickr, date, 'jump' FROM steps WHERE price > 1.5 * previous OR price < 0.6 * previous
UNION SELECT tickr, date, 'stale' FROM steps WHERE recent = [price, price, price, price, price]"""

UNIVERSE_COVERAGE = f"""
WITH {QUOTES_CTES},
tickers AS (
    SELECT ticker, count(*) AS n_rows, max(date) AS last_day,
           max(date) = (SELECT max(date) FROM quotes) AS is_current
    FROM quotes GROUP BY ticker
)
SELECT universe_id, count(*) AS n_members, count(n_rows) AS n_quoted,
       count(*) FILTER (is_current) AS n_current,
       count(*) FILTER (is_current AND n_rows >= 40) AS n_ready, max(last_day) AS latest_date
FROM members LEFT JOIN tickers USING (ticker) GROUP BY ALL"""
