"""DuckDB reference SQL for the `accounts` queries."""

from ballast.queries.shared_sql import BROKER_CTES, QUOTES_CTES, usable

_MARKET_VALUE_CTES = f"""{QUOTES_CTES}, {BROKER_CTES},
valued AS (SELECT *, qty * price AS worth FROM holdings LEFT JOIN last_prices USING (ticker))"""

_LONG_SHORT_AGGREGATES = """
    coalesce(sum(worth) FILTER (worth > 0), 0) AS long_value,
    coalesce(sum(-worth) FILTER (worth < 0), 0) AS short_value"""

ACCOUNT_GATE = f"""
WITH {BROKER_CTES}
SELECT account_id, buying_power,
       CASE WHEN trading_blocked THEN 'blocked'
            WHEN portfolio_size < 1 OR NOT {usable("coalesce(portfolio_value, 1)")}
            THEN 'bad_settings'
            WHEN (universe_id IN (SELECT universe_id FROM universe_members)) IS NOT TRUE
            THEN 'no_universe'
            WHEN account_id IN (SELECT account_id FROM typed_positions WHERE qty IS NULL)
            THEN 'bad_position'
            ELSE 'ok' END AS verdict
FROM accounts"""

POSITIONS_TYPED = f"""
WITH {BROKER_CTES}
SELECT DISTINCT t.account_id, ticker, t.qty,
       CASE WHEN regexp_full_match(market_value, '-?[0-9]{{1,15}}([.][0-9]+)?')
            THEN market_value::DECIMAL(18, 2) END AS market_value,
       t.qty IS NOT NULL AS valid
FROM typed_positions t JOIN positions p ON t.account_id = p.account_id AND ticker = symbol"""

ACTIVE_ASSETS = """
SELECT asset_id, symbol, asset_name, exchange, tradable FROM assets
WHERE status = 'active' AND exchange IN ('NORX', 'HARB')"""

TRADABLE_LOOKUP = f"""
WITH {BROKER_CTES}
SELECT DISTINCT universe_id, ticker, asset_id, coalesce(tradable, false) AS tradable
FROM universe_members LEFT JOIN listings USING (ticker)"""

ACCOUNT_VALUATION = f"""
WITH {_MARKET_VALUE_CTES}
SELECT account_id, count(ticker) AS n_holdings, count(ticker) - count(price) AS n_unpriced,
       {_LONG_SHORT_AGGREGATES}, max(abs(worth)) / nullif(long_value + short_value, 0) AS top_share
FROM accounts LEFT JOIN valued USING (account_id) GROUP BY account_id"""

EXPOSURE_BY_EXCHANGE = f"""
WITH {_MARKET_VALUE_CTES},
placed AS (
    SELECT account_id, worth, ticker AS held, coalesce(exchange, 'unknown') AS venue
    FROM valued LEFT JOIN listings USING (ticker)
)
SELECT CASE grouping(venue, held) WHEN 0 THEN 'ticker' WHEN 1 THEN 'exchange'
            ELSE 'total' END AS level,
       coalesce(venue, '*') AS exchange, coalesce(held, '*') AS ticker,
       count(DISTINCT account_id) AS n_accounts, {_LONG_SHORT_AGGREGATES}
FROM placed GROUP BY ROLLUP (venue, held)"""

HOLDINGS_VALUE_AT_RISK = f"""
WITH {_MARKET_VALUE_CTES},
gains AS (
    SELECT account_id, date, sum(worth * ret) AS gain FROM valued JOIN returns USING (ticker)
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY gain) AS place,
           ceil(count(*) OVER (PARTITION BY account_id) / 20) AS tail
    FROM gains
)
SELECT account_id, count(*) AS n_days, stddev_samp(gain) AS gain_sd,
       -max(gain) FILTER (place = tail) AS value_at_risk,
       -avg(gain) FILTER (place <= tail) AS expected_shortfall
FROM placed GROUP BY account_id HAVING n_days >= 40"""
