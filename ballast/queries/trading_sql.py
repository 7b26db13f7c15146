"""DuckDB SQL equivalents of the equal-weight `trading` queries."""

from ballast.queries.shared_sql import BARS_CTES, BROKER_CTES, SCORES_CTES, usable

_SUBMISSION_WINDOW = "PARTITION BY account_id ORDER BY side = 'buy', ticker"

_PROPOSED_ORDERS_CTES = f"""{SCORES_CTES}, {BROKER_CTES},
investable AS (
    SELECT account_id, universe_id, coalesce(portfolio_size, 10) AS size,
           coalesce(portfolio_value, 10000) AS budget
    FROM accounts
    WHERE trading_blocked IS NOT TRUE AND size > 0 AND {usable("budget")}
      AND account_id NOT IN (SELECT account_id FROM typed_positions WHERE qty IS NULL)
),
targets AS (
    SELECT account_id, ticker,
           floor(budget / count(*) OVER (PARTITION BY account_id) / price)::BIGINT AS target
    FROM investable JOIN ranked USING (universe_id) JOIN last_cells USING (ticker)
    WHERE rank <= size
),
sells AS (
    SELECT account_id, ticker, qty AS held, coalesce(target, 0) AS target, 'sell' AS side
    FROM holdings LEFT JOIN targets USING (account_id, ticker)
    WHERE account_id IN (SELECT account_id FROM targets) AND qty > coalesce(target, 0)
),
buys AS (
    SELECT account_id, ticker, coalesce(qty, 0) AS held, target, 'buy' AS side
    FROM targets LEFT JOIN holdings USING (account_id, ticker) WHERE target > 0 AND target > held
),
proposed AS (
    SELECT account_id, (SELECT max(date) FROM quotes) AS as_of, ticker, held, target, side,
           abs(target - held) AS qty, row_number() OVER ({_SUBMISSION_WINDOW})::INT AS seq
    FROM (SELECT * FROM sells UNION ALL SELECT * FROM buys)
)"""

EQUAL_WEIGHT_REBALANCE = f"""
WITH {_PROPOSED_ORDERS_CTES}
SELECT account_id, as_of, seq, ticker, side, qty, 'market' AS order_type, 'gtc' AS time_in_force
FROM proposed"""

SELL_ORDERS = f"WITH {_PROPOSED_ORDERS_CTES} SELECT * EXCLUDE (seq) FROM proposed WHERE side = 'sell'"

BUY_ORDERS = f"WITH {_PROPOSED_ORDERS_CTES} SELECT * EXCLUDE (seq) FROM proposed WHERE side = 'buy'"

LIMIT_ORDER_TICKETS = f"""
WITH {_PROPOSED_ORDERS_CTES},
working AS (
    SELECT account_id, symbol AS ticker, side, sum(greatest(qty - filled_qty, 0))::BIGINT AS covered
    FROM current_orders WHERE is_open GROUP BY ALL
)
SELECT account_id, row_number() OVER ({_SUBMISSION_WINDOW})::INT AS seq, ticker, side,
       qty - coalesce(covered, 0) AS qty, coalesce(covered, 0) AS working_qty,
       'limit' AS order_type, 'opg' AS time_in_force, price AS limit_price
FROM proposed JOIN last_cells USING (ticker) LEFT JOIN working USING (account_id, ticker, side)
WHERE proposed.qty > coalesce(covered, 0)"""

PRETRADE_CHECKS = f"""
WITH {_PROPOSED_ORDERS_CTES},
screened AS (
    SELECT p.*, price, if(isnan(buying_power), NULL, buying_power) AS funds,
           CASE WHEN ticker NOT IN (SELECT ticker FROM listings
                                    WHERE status = 'active' AND tradable)
                THEN 'not_tradable'
                WHEN EXISTS (SELECT * FROM current_orders o
                             WHERE is_open AND o.account_id = p.account_id AND o.symbol = p.ticker)
                THEN 'open_order'
                WHEN price IS NULL THEN 'no_price' END AS obstacle
    FROM proposed p JOIN accounts USING (account_id) LEFT JOIN last_cells USING (ticker)
),
costed AS (
    SELECT *, sum(if(side = 'buy', qty, -qty) * price) FILTER (obstacle IS NULL)
                  OVER (PARTITION BY account_id ORDER BY seq) AS spent
    FROM screened
)
SELECT account_id, ticker, seq, side, qty,
       CASE WHEN obstacle IS NOT NULL THEN obstacle
            WHEN side = 'buy' AND spent > coalesce(funds, 0) + 0.00005 THEN 'no_funds'
            ELSE 'ok' END AS verdict
FROM costed"""

NET_ORDER_FLOW = f"""
WITH {_PROPOSED_ORDERS_CTES}, {BARS_CTES},
recent AS (
    SELECT tickr AS ticker, volume FROM newest_bars WHERE volume > 0
    QUALIFY row_number() OVER (PARTITION BY tickr ORDER BY date DESC) <= 20
),
sides AS (
    SELECT ticker, count(*) AS n_accounts, sum(if(side = 'buy', qty, 0))::BIGINT AS buy_qty,
           sum(if(side = 'sell', qty, 0))::BIGINT AS sell_qty
    FROM proposed GROUP BY ALL
)
SELECT sides.*, buy_qty - sell_qty AS net_qty, least(buy_qty, sell_qty) AS crossed_qty, mean_volume,
       abs(net_qty) / mean_volume AS participation
FROM sides LEFT JOIN (SELECT ticker, avg(volume) AS mean_volume FROM recent GROUP BY ALL)
USING (ticker)"""
