"""DuckDB SQL equivalents of the `portfolios` queries that do not require a solver."""

from ballast.queries.shared_sql import SCORES_CTES, nan_to_null_sql

_ALIGNED_RETURNS_CTES = f"""{SCORES_CTES},
universe_dates AS (SELECT DISTINCT universe_id, date FROM picks JOIN cells USING (ticker)),
filled AS (
    SELECT universe_id, ticker, date,
           last_value(price IGNORE NULLS) OVER (
               PARTITION BY universe_id, ticker ORDER BY date
           ) AS price
    FROM picks JOIN universe_dates USING (universe_id) LEFT JOIN cells USING (ticker, date)
),
aligned AS (
    SELECT *, price / lag(price) OVER (PARTITION BY universe_id, ticker ORDER BY date) - 1 AS ret
    FROM filled
)"""

UNIVERSE_HISTORY = f"""
WITH {SCORES_CTES}
SELECT ticker, date, {nan_to_null_sql("close")} FROM quotes SEMI JOIN picks USING (ticker)"""

PRICE_MATRIX = f"""
WITH {SCORES_CTES}
SELECT universe_id, date,
       {", ".join(f"sum(price) FILTER (rank = {rank}) AS close_{rank}" for rank in range(1, 11))}
FROM picks JOIN cells USING (ticker) GROUP BY ALL"""

DAILY_RETURNS = f"WITH {_ALIGNED_RETURNS_CTES} SELECT * FROM aligned"

EXPECTED_RETURNS = f"""
WITH {_ALIGNED_RETURNS_CTES}
SELECT universe_id, ticker, count(ret) AS n_returns, 252 * avg(ret) AS mu,
       product(1 + ret) ** (252 / nullif(count(ret), 0)) - 1 AS mu_compounded
FROM picks LEFT JOIN aligned USING (universe_id, ticker) GROUP BY ALL"""

SAMPLE_COVARIANCE = f"""
WITH {_ALIGNED_RETURNS_CTES},
series AS (SELECT * FROM picks LEFT JOIN aligned USING (universe_id, ticker))
SELECT a.universe_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(a.ret + b.ret) AS n_dates,
       252 * covar_samp(a.ret, b.ret) AS cov
FROM series a JOIN series b ON a.universe_id = b.universe_id AND a.date IS NOT DISTINCT FROM b.date
GROUP BY ALL"""
