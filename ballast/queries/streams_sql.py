"""DuckDB SQL equivalents of the `streams` queries after all input has been processed."""

from ballast.queries.shared_sql import (
    BAR_AGGREGATES,
    BARS_CTES,
    BROKER_CTES,
    IS_COMPLETE_BAR,
    LOG_CLOSE,
    TRADES_CTES,
    rolling_scores_sql,
)

_VALID_BARS = f"""{BARS_CTES},
valid_bars AS (
    SELECT * FROM entries WHERE {IS_COMPLETE_BAR}
    QUALIFY row_number() OVER (PARTITION BY tickr, date ORDER BY frame_id DESC, place DESC) = 1
)"""

STREAM_QUOTES_INGEST = f"""
WITH {_VALID_BARS}
SELECT date::VARCHAR AS date, tickr, open, close, high, low, frame_id FROM valid_bars"""

STREAM_MOMENTUM = f"""
WITH {_VALID_BARS},
numbered AS (
    SELECT tickr AS ticker, date, {LOG_CLOSE},
           row_number() OVER (PARTITION BY tickr ORDER BY date) AS row_no
    FROM valid_bars
)
SELECT ticker, date AS last_date, n::INT AS n_rows, momentum FROM ({rolling_scores_sql(125)})
QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

STREAM_MINUTE_BARS = f"""
WITH {TRADES_CTES}
SELECT ticker, date_trunc('minute', ts) AS bar_start, {BAR_AGGREGATES} FROM trades GROUP BY ALL"""

STREAM_ACCOUNT_VALUE = f"""
WITH {TRADES_CTES}, {BROKER_CTES},
marks AS (
    SELECT * FROM trades
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, tick_id DESC) = 1
)
SELECT account_id, count(*) AS n_marked, sum(qty * price) AS net_value, max(ts) AS marked_at
FROM holdings JOIN marks USING (ticker) GROUP BY ALL"""

STREAM_ORDER_FILLS = f"""
WITH {BROKER_CTES}
SELECT account_id, symbol, count(*) AS n_orders, count(*) FILTER (is_open) AS n_open,
       sum(if(side = 'buy', filled_qty, 0))::BIGINT AS bought,
       sum(if(side = 'sell', filled_qty, 0))::BIGINT AS sold,
       sum(if(side = 'buy' AND is_open, greatest(qty - filled_qty, 0), 0))::BIGINT AS working_buy,
       sum(if(side = 'sell' AND is_open, greatest(qty - filled_qty, 0), 0))::BIGINT AS working_sell
FROM current_orders GROUP BY ALL"""

STREAM_LIMIT_TOUCHES = f"""
WITH {TRADES_CTES}
SELECT record_id, order_id, symbol, tick_id, ts AS touch_ts, price AS touch_price
FROM order_log JOIN trades
  ON ticker = symbol AND ts >= submitted_at AND ts < submitted_at + INTERVAL 30 MINUTE
WHERE status = 'new' AND order_type = 'limit' AND isfinite(limit_price)
  AND (side = 'buy' AND price <= limit_price OR side = 'sell' AND price >= limit_price)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ts, tick_id) = 1"""
