"""DuckDB SQL equivalents of the `trades` queries."""

from ballast.queries.shared_sql import (
    BAR_AGGREGATES,
    BARS_CTES,
    LOG_CLOSE,
    TRADES_CTES,
    rolling_scores_sql,
    usable,
)

MARKET_IS_OPEN = """
SELECT DISTINCT tick_id, ticker, ts,
       CASE WHEN date IS NULL THEN 'closed' WHEN ts < open_ts THEN 'before'
            WHEN ts < close_ts THEN 'regular' ELSE 'after' END AS phase,
       phase = 'regular' AS is_open
FROM ticks LEFT JOIN market_calendar ON ts::DATE = date"""

MARKET_CLOCK = """
WITH instants AS (
    SELECT unnest(range(min(date)::TIMESTAMP, (max(date) + 1)::TIMESTAMP, INTERVAL 15 MINUTE)) AS ts
    FROM market_calendar
)
SELECT ts, ts::DATE AS date, open_ts, close_ts,
       coalesce(open_ts <= ts AND ts < close_ts, false) AS is_open,
       (SELECT min(c.open_ts) FROM market_calendar c WHERE c.open_ts > ts) AS next_open,
       (SELECT min(c.close_ts) FROM market_calendar c WHERE c.close_ts > ts) AS next_close
FROM instants LEFT JOIN market_calendar ON ts::DATE = market_calendar.date"""

BARS_RESAMPLE = f"""
WITH {TRADES_CTES},
copies AS (
    SELECT *, unnest(['5min', '15min', 'day']) AS timeframe, unnest([5, 15, 1440]) AS length
    FROM session_trades
)
SELECT timeframe, ticker, time_bucket(to_minutes(length), ts) AS bar_start, {BAR_AGGREGATES}
FROM copies GROUP BY ALL"""

INTRADAY_MOMENTUM = f"""
WITH {TRADES_CTES},
closes AS (
    SELECT ticker, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
           last(price ORDER BY ts, tick_id) AS close
    FROM session_trades GROUP BY ALL
),
numbered AS (
    SELECT *, {LOG_CLOSE}, row_number() OVER (PARTITION BY ticker ORDER BY bar_start) AS row_no
    FROM closes
)
SELECT ticker, bar_start, close, momentum FROM ({rolling_scores_sql(125)})"""

BARS_TICKS_RECONCILIATION = f"""
WITH {BARS_CTES}, {TRADES_CTES},
traded AS (
    SELECT ticker, ts::DATE AS date, last(price ORDER BY ts, tick_id) AS tick_close
    FROM session_trades GROUP BY ALL
),
reported AS (
    SELECT tickr AS ticker, date, close AS bar_close FROM newest_bars
    WHERE {usable("close")} AND date IN (SELECT date FROM traded)
)
SELECT ticker, date, bar_close, tick_close,
       CASE WHEN bar_close IS NULL THEN 'no_bar' WHEN tick_close IS NULL THEN 'no_ticks'
            WHEN abs(tick_close / bar_close - 1) > 0.005 THEN 'differs' ELSE 'agrees' END AS verdict
FROM reported FULL JOIN traded USING (ticker, date)"""
