"""DuckDB SQL equivalents of the `signals` queries."""

from ballast.queries.shared_sql import (
    SCORES_CTES,
    last_row_scores_sql,
    rolling_scores_sql,
)


def _month_end_scores_ctes(*windows: int) -> str:
    scores_sql = " UNION ALL ".join(
        f"SELECT {window} AS window_rows, * FROM ({last_row_scores_sql(window)})"
        for window in windows
    )
    return f"""{SCORES_CTES},
    month_ends AS (
        SELECT as_of, lag(as_of) OVER w AS previous_end, lead(as_of) OVER w AS next_end
        FROM (SELECT max(date) AS as_of FROM quotes GROUP BY date_trunc('month', date))
        WINDOW w AS (ORDER BY as_of)
    ),
    monthly AS (
        SELECT window_rows, ticker, as_of, previous_end, next_end, momentum, price,
               (SELECT arg_max(later.price, later.date) FROM prices later
                WHERE later.ticker = scored.ticker AND later.date <= next_end
               ) / price - 1 AS forward_return
        FROM ({scores_sql}) scored JOIN prices USING (ticker, date) JOIN month_ends ON date = as_of
        WHERE momentum IS NOT NULL
    ),
    monthly_picks AS (
        SELECT * FROM monthly JOIN members USING (ticker) WHERE next_end IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY universe_id, window_rows, as_of ORDER BY momentum DESC, ticker
        ) <= 10
    ),
    walks AS (
        SELECT p.universe_id, p.window_rows, p.as_of, count(*)::INT AS n_picks,
               (count(*) - count(kept.ticker))::INT AS n_new,
               avg(p.forward_return) AS period_return,
               product(1 + period_return) OVER (
                   PARTITION BY p.universe_id, p.window_rows ORDER BY p.as_of
               ) AS growth
        FROM monthly_picks p LEFT JOIN monthly_picks kept
          ON kept.universe_id = p.universe_id AND kept.window_rows = p.window_rows
         AND kept.ticker = p.ticker AND kept.as_of = p.previous_end
        GROUP BY p.universe_id, p.window_rows, p.as_of
    )"""


ROLLING_MOMENTUM = f"""
WITH {SCORES_CTES} SELECT ticker, row_no, date, momentum FROM ({rolling_scores_sql(125)})"""

MOMENTUM_SCORE = f"""
WITH {SCORES_CTES},
fits AS (
    SELECT ticker, count(*) AS n_rows, n_rows >= 2 AND count(log_close) = n_rows AS scorable,
           min(close) = max(close) AS flat,
           CASE WHEN scorable THEN if(flat, 0, regr_slope(log_close, row_no)) END AS slope,
           CASE WHEN scorable THEN if(flat, 0, regr_r2(log_close, row_no)) END AS r2,
           100 * (exp(252 * slope) - 1) * r2 AS score
    FROM numbered GROUP BY ticker
)
SELECT ticker, n_rows, slope, r2, CASE WHEN isfinite(score) THEN score END AS momentum FROM fits"""

TOP_MOMENTUM = f"""
WITH {SCORES_CTES}
SELECT row_number() OVER (ORDER BY momentum DESC NULLS LAST, ticker)::INT AS rank, *
FROM latest_scores QUALIFY rank <= 10"""

UNIVERSE_PICKS = f"WITH {SCORES_CTES} SELECT * FROM picks"

MOMENTUM_LEADERS_DAILY = f"""
WITH {SCORES_CTES},
placed AS (
    SELECT *, row_number() OVER (
               PARTITION BY date ORDER BY momentum DESC NULLS LAST, ticker
           )::INT AS rank, rank <= 10 AND momentum IS NOT NULL AS leads
    FROM scores
),
runs AS (
    SELECT *, count(*) FILTER (NOT leads) OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM placed
)
SELECT date, ticker, rank, momentum,
       row_number() OVER (PARTITION BY ticker, run ORDER BY date) AS streak
FROM runs WHERE leads"""

MOMENTUM_DECILE_RETURNS = f"""
WITH {_month_end_scores_ctes(125)},
deciles AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY as_of ORDER BY momentum, ticker) - 1)
              // count(*) OVER (PARTITION BY as_of) + 1 AS decile
    FROM monthly WHERE next_end IS NOT NULL
)
SELECT as_of, decile::INT AS decile, count(*) AS n_tickers, avg(forward_return) AS mean_return,
       avg((forward_return > 0)::INT) AS share_up
FROM deciles GROUP BY ALL"""

MOMENTUM_RANK_CORRELATION = f"""
WITH {SCORES_CTES},
outcomes AS (
    SELECT ticker, date, horizon,
           lead(price, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date) / price - 1 AS y
    FROM (SELECT *, unnest([1, 5, 21]) AS horizon FROM prices)
),
pairs AS (
    SELECT date, horizon, momentum AS x, y FROM outcomes JOIN scores USING (ticker, date)
    WHERE momentum IS NOT NULL AND y IS NOT NULL
),
ranks AS (
    SELECT date, horizon,
           rank() OVER (PARTITION BY date, horizon ORDER BY x)
               + (count(*) OVER (PARTITION BY date, horizon, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY date, horizon ORDER BY y)
               + (count(*) OVER (PARTITION BY date, horizon, y) - 1) / 2 AS rank_y
    FROM pairs
)
SELECT date, horizon, count(*) AS n_tickers,
       CASE WHEN count(*) >= 3 AND min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y)
            THEN corr(rank_x, rank_y) END AS correlation
FROM ranks GROUP BY ALL"""

MOMENTUM_WALK_FORWARD = (
    f"WITH {_month_end_scores_ctes(125)} SELECT * EXCLUDE (window_rows) FROM walks"
)

MOMENTUM_WINDOW_SWEEP = f"""
WITH {_month_end_scores_ctes(40, 60, 90, 125, 200)}
SELECT universe_id, window_rows, count(*)::INT AS n_months, avg(period_return) AS mean_return,
       stddev_samp(period_return) AS sd_return, arg_max(growth, as_of) AS growth,
       sum(n_new) / sum(n_picks) AS turnover
FROM walks GROUP BY ALL"""

NEXT_MONTH_RETURN_MODEL = f"""
WITH {_month_end_scores_ctes(125)},
samples AS (
    SELECT m.ticker, as_of, momentum AS a, m.price / p.price - 1 AS b, forward_return AS y
    FROM monthly m JOIN prices p ON p.ticker = m.ticker AND p.date = previous_end
),
fits AS (
    SELECT e.as_of, count(y) AS n_train,
           var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2 AS determinant,
           n_train >= 30 AND determinant > 1e-12 * var_pop(a) * var_pop(b) AS is_unique,
           (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b))
               / determinant AS per_a,
           (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b))
               / determinant AS per_b,
           avg(y) - per_a * avg(a) - per_b * avg(b) AS intercept
    FROM month_ends e LEFT JOIN samples s ON s.as_of < e.as_of GROUP BY e.as_of
)
SELECT ticker, as_of, n_train,
       CASE WHEN is_unique THEN intercept + per_a * a + per_b * b END AS prediction
FROM samples JOIN fits USING (as_of)"""
