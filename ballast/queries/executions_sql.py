"""DuckDB reference SQL for the `executions` queries."""

from ballast.queries.shared_sql import BROKER_CTES, QUOTES_CTES, TRADES_CTES

ORDERS_BY_STATUS = f"""
WITH {BROKER_CTES}
SELECT order_id, account_id, symbol, side, qty, order_type, time_in_force, limit_price, status,
       if(is_open, 'open', 'closed') AS state, filled_qty, submitted_at, updated_at
FROM current_orders"""

MARKET_HOURS = f"""
WITH {BROKER_CTES}
SELECT order_id, submitted_at, open_ts, close_ts,
       coalesce(open_ts <= submitted_at AND submitted_at < close_ts, false) AS is_open,
       (SELECT min(c.open_ts) FROM market_calendar c WHERE c.open_ts > submitted_at) AS next_open
FROM current_orders LEFT JOIN market_calendar ON submitted_at::DATE = date"""

ORDER_FILL_RATES = f"""
WITH {BROKER_CTES}
SELECT date_trunc('month', submitted_at)::DATE AS month_start, order_type, time_in_force,
       count(*) AS n_orders, count(*) FILTER (status = 'filled') AS n_filled,
       count(*) FILTER (status = 'rejected') AS n_rejected, count(*) FILTER (is_open) AS n_open,
       sum(filled_qty) / nullif(sum(qty), 0) AS share_filled,
       median((epoch_us(updated_at) - epoch_us(submitted_at)) / 1e6) FILTER (status = 'filled')
           AS median_seconds
FROM current_orders GROUP BY ALL"""

ORDER_SLIPPAGE = f"""
WITH {BROKER_CTES}, {TRADES_CTES},
arrivals AS (
    SELECT order_id, last(price ORDER BY ts, tick_id) AS arrival_price
    FROM fills
    JOIN trades ON ticker = symbol AND ts::DATE = submitted_at::DATE AND ts <= submitted_at
    GROUP BY ALL
),
compared AS (
    SELECT *, if(side = 'buy', 1, -1) * (filled_avg_price - arrival_price) AS worse_by
    FROM fills LEFT JOIN arrivals USING (order_id)
)
SELECT order_id, account_id, symbol, side, arrival_price,
       10000 * worse_by / arrival_price AS slippage_bps, worse_by * filled_qty AS cost
FROM compared"""

PAPER_TRADE_ORDERS = f"""
WITH {BROKER_CTES}, {TRADES_CTES},
live AS (
    SELECT order_id, symbol, side, qty, order_type, time_in_force, limit_price, submitted_at,
           (SELECT min(close_ts) FROM market_calendar
            WHERE time_in_force = 'day' AND close_ts > submitted_at
               OR time_in_force = 'opg' AND open_ts >= submitted_at) AS closes
    FROM current_orders
    WHERE side IN ('buy', 'sell') AND order_type IN ('market', 'limit') AND qty > 0
      AND submitted_at >= (SELECT min(ts)::DATE FROM ticks)
),
seen AS (
    SELECT * FROM live JOIN session_trades ON ticker = symbol AND ts >= submitted_at
    WHERE shares > 0 AND (time_in_force NOT IN ('day', 'opg') OR ts::DATE = closes::DATE)
    QUALIFY time_in_force <> 'opg'
         OR row_number() OVER (PARTITION BY order_id ORDER BY ts, tick_id) = 1
),
offers AS (
    SELECT order_id, ts, price, least(
        shares, qty + shares - sum(shares) OVER (PARTITION BY order_id ORDER BY ts, tick_id)
    ) AS taken
    FROM seen
    WHERE order_type = 'market'
       OR isfinite(limit_price) AND if(side = 'buy', price <= limit_price, price >= limit_price)
),
executed AS (
    SELECT order_id, sum(taken)::BIGINT AS total, fsum(taken * price) AS cost, max(ts) AS last_fill_at
    FROM offers WHERE taken > 0 GROUP BY ALL
)
SELECT order_id,
       CASE WHEN total = qty THEN 'filled'
            WHEN closes <= (SELECT max(ts) FROM ticks) THEN 'expired' ELSE 'open' END AS status,
       coalesce(total, 0) AS filled_qty, cost / total AS filled_avg_price, last_fill_at
FROM live LEFT JOIN executed USING (order_id)"""

POSITIONS_RECONCILIATION = f"""
WITH {BROKER_CTES},
traded AS (
    SELECT account_id, symbol AS ticker,
           sum(CASE side WHEN 'buy' THEN filled_qty WHEN 'sell' THEN -filled_qty ELSE 0 END) AS net
    FROM current_orders GROUP BY ALL
)
SELECT account_id, ticker AS symbol, if(p.ticker IS NULL, 0, qty) AS held,
       coalesce(net, 0)::BIGINT AS net_filled, held - net_filled AS difference,
       CASE WHEN held IS NULL THEN 'bad_qty' WHEN p.ticker IS NULL THEN 'no_position'
            WHEN net IS NULL THEN 'no_orders' ELSE 'mismatch' END AS issue
FROM typed_positions p FULL JOIN traded USING (account_id, ticker)
WHERE difference IS DISTINCT FROM 0"""

REALIZED_PROFIT_FIFO = f"""
WITH {BROKER_CTES},
single_shares AS (
    SELECT account_id, symbol, side, filled_avg_price AS price,
           row_number() OVER (
               PARTITION BY account_id, symbol, side ORDER BY updated_at, order_id
           ) AS k
    FROM (SELECT *, unnest(range(filled_qty)) FROM fills)
),
matches AS (
    SELECT account_id, symbol, k, max(price) FILTER (side = 'buy') AS paid,
           max(price) FILTER (side = 'sell') AS received
    FROM single_shares GROUP BY ALL
)
SELECT account_id, symbol, count(received - paid) AS matched_qty,
       coalesce(fsum(received - paid), 0) AS profit, count(paid) - count(received) AS open_qty,
       avg(coalesce(paid, received)) FILTER (paid IS NULL OR received IS NULL) AS open_price
FROM matches GROUP BY ALL"""

ACCOUNT_DAILY_PROFIT = f"""
WITH {BROKER_CTES}, {QUOTES_CTES},
held AS (
    SELECT account_id, symbol, date, sum(if(side = 'buy', 1, -1) * filled_qty) AS shares,
           fsum(if(side = 'buy', 1, -1) * filled_qty * filled_avg_price) AS paid,
           last(filled_avg_price ORDER BY updated_at, order_id) AS fill_price
    FROM fills JOIN market_calendar ON updated_at::DATE <= date
    WHERE date <= (SELECT max(date) FROM quotes)
    GROUP BY ALL
),
valued AS (
    SELECT account_id, held.date, fsum(paid) AS net_invested,
           fsum(shares * coalesce(price, fill_price)) AS market_value
    FROM held ASOF LEFT JOIN prices ON symbol = ticker AND held.date >= prices.date
    GROUP BY ALL
)
SELECT *, market_value - net_invested AS total_profit,
       total_profit - lag(total_profit, 1, 0) OVER (PARTITION BY account_id ORDER BY date)
           AS day_profit
FROM valued"""
