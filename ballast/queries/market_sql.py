"""DuckDB reference SQL for the `market` queries."""

from ballast.queries.shared_sql import QUOTES_CTES

ROLLING_VOLATILITY = f"""
WITH {QUOTES_CTES}
SELECT ticker, date,
       CASE WHEN count(*) OVER w >= 40 THEN sqrt(252) * stddev_samp(ret) OVER w END AS volatility,
       CASE WHEN volatility >= 0.0001 THEN (252 * avg(ret) OVER w - 0.02) / volatility END AS sharpe
FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 62 PRECEDING)"""

TICKER_DRAWDOWNS = f"""
WITH {QUOTES_CTES},
falls AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY date) AS peak, 1 - price / peak AS fall
    FROM prices
),
worst AS (
    SELECT ticker, fall AS max_drawdown, peak AS lost_peak, if(fall > 0, date, NULL) AS trough_date
    FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1
)
SELECT ticker, max_drawdown,
       max(date) FILTER (date < trough_date AND price = lost_peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND price >= lost_peak) AS recovery_date,
       arg_max(fall, date) AS current_drawdown
FROM falls JOIN worst USING (ticker) GROUP BY ALL"""

MARKET_BETA = f"""
WITH {QUOTES_CTES},
paired AS (SELECT *, avg(ret) OVER (PARTITION BY date) AS market FROM returns)
SELECT ticker, count(*) AS n_returns,
       CASE WHEN min(market) < max(market) THEN regr_slope(ret, market) END AS beta,
       252 * (avg(ret) - beta * avg(market)) AS alpha,
       CASE WHEN min(market) < max(market) AND min(ret) < max(ret)
            THEN corr(ret, market) ** 2 END AS r2
FROM paired GROUP BY ticker HAVING n_returns >= 40"""

UNIVERSE_CORRELATED_PAIRS = f"""
WITH {QUOTES_CTES},
pairs AS (
    SELECT universe_id, a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM members a JOIN members b USING (universe_id) WHERE a.ticker < b.ticker
),
measured AS (
    SELECT ticker_a, ticker_b, count(*) AS n_dates, corr(a.ret, b.ret) AS correlation
    FROM (SELECT DISTINCT ticker_a, ticker_b FROM pairs)
    JOIN returns a ON a.ticker = ticker_a JOIN returns b ON b.ticker = ticker_b AND b.date = a.date
    GROUP BY ticker_a, ticker_b
    HAVING n_dates >= 40 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT universe_id, row_number() OVER (
           PARTITION BY universe_id ORDER BY round(correlation, 12) DESC, ticker_a, ticker_b
       )::INT AS rank, ticker_a, ticker_b, n_dates, correlation
FROM pairs JOIN measured USING (ticker_a, ticker_b) QUALIFY rank <= 5"""
