"""Common table expressions (CTEs) and helpers shared by the SQL versions of the queries.

They use the DuckDB dialect and are written for readability rather than scalability.
"""


def usable(value: str) -> str:
    """Return a SQL predicate that checks whether `value` is finite and positive."""
    return f"coalesce(isfinite({value}) AND {value} > 0, false)"


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses `column` as a yyyy-MM-dd date, or null if invalid."""
    format_check = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({column} AS DATE) END"


def nan_to_null_sql(*columns: str) -> str:
    """Return a SQL select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
        for column in columns
    )


def rolling_scores_sql(window_size: int, table: str = "numbered") -> str:
    """Return a query that adds a rolling `momentum` score to `table`.

    `table` must have `ticker`, `row_no` and `log_close` columns. Each window is scored
    independently from its own list of values, so identical windows get exactly equal scores.
    """
    return f"""
        SELECT * EXCLUDE (ys), n * (n * n - 1) / 12 AS sxx,
               n * list_var_pop(list_transform(ys, lambda y: y - log_close)) AS syy,
               list_sum(list_transform(ys, lambda y, x: (x - (n + 1) / 2) * (y - log_close)))
                   AS sxy,
               CASE WHEN n < 40 OR list_count(ys) < n THEN NULL WHEN syy = 0 THEN 0
                    ELSE 100 * (exp(252 * sxy / sxx) - 1) * sxy * sxy / (sxx * syy) END AS momentum
        FROM (
            SELECT *, list(log_close) OVER w AS ys, count(*) OVER w AS n FROM {table}
            WINDOW w AS (PARTITION BY ticker ORDER BY row_no ROWS {window_size - 1} PRECEDING)
        )"""


def last_row_scores_sql(window_size: int) -> str:
    """Return a query for the rolling momentum of the last row per ticker and date."""
    return f"""
        SELECT ticker, date, momentum FROM ({rolling_scores_sql(window_size)})
        QUALIFY row_no = max(row_no) OVER (PARTITION BY ticker, date)"""


LOG_CLOSE = f"ln(CASE WHEN {usable('close')} THEN close END) AS log_close"

IS_COMPLETE_BAR = (
    "isfinite(open) AND isfinite(close) AND isfinite(high) AND isfinite(low)"
)

QUOTES_CTES = f"""
quotes AS (
    SELECT * FROM (
        SELECT tickr AS ticker, {parse_date_sql("date")} AS date, open, close, high, low
        FROM quotes_history
    ) WHERE date IS NOT NULL
),
priced AS (SELECT * FROM quotes WHERE {usable("close")}),
prices AS (SELECT ticker, date, max(close) AS price FROM priced GROUP BY ALL),
cells AS (SELECT ticker, date, sum(close) AS price FROM priced GROUP BY ALL),
last_prices AS (SELECT ticker, arg_max(price, date) AS price FROM prices GROUP BY ALL),
last_cells AS (
    SELECT ticker, max(date) AS price_date, arg_max(price, date) AS price FROM cells GROUP BY ALL
),
returns AS (
    SELECT ticker, date, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM prices QUALIFY ret IS NOT NULL
),
members AS (SELECT DISTINCT universe_id, ticker FROM universe_members)"""

SCORES_CTES = f"""{QUOTES_CTES},
numbered AS (
    SELECT ticker, date, close, {LOG_CLOSE},
           row_number() OVER (PARTITION BY ticker ORDER BY date, close) AS row_no
    FROM quotes
),
scores AS ({last_row_scores_sql(125)}),
latest_scores AS (
    SELECT ticker, date AS as_of, momentum FROM scores WHERE date = (SELECT max(date) FROM quotes)
),
ranked AS (
    SELECT universe_id, ticker, as_of, row_number() OVER (
               PARTITION BY universe_id ORDER BY momentum DESC NULLS LAST, ticker
           )::INT AS rank, momentum
    FROM members JOIN latest_scores USING (ticker)
),
picks AS (SELECT * FROM ranked WHERE rank <= 10)"""

BARS_CTES = f"""
entries AS (
    SELECT * FROM (
        SELECT frame_id, place, date, tickr, {nan_to_null_sql("open", "close", "high", "low")}, volume
        FROM (
            SELECT frame_id, generate_subscripts(bars, 1) AS place, bar_time::DATE AS date,
                   unnest(bars, recursive := true)
            FROM bar_frames
        )
    ) WHERE tickr IS NOT NULL AND coalesce(open, close, high, low) IS NOT NULL
),
newest_bars AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY tickr, date ORDER BY frame_id DESC, place DESC) = 1
),
last_bar_day AS (SELECT max(bar_time)::DATE AS as_of FROM bar_frames)"""

TRADES_CTES = f"""
trades AS (SELECT DISTINCT tick_id, ticker, ts, price, shares FROM ticks WHERE {usable("price")}),
session_trades AS (
    SELECT trades.* FROM trades
    JOIN market_calendar ON ts::DATE = date AND open_ts <= ts AND ts < close_ts
)"""

BAR_AGGREGATES = """
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close,
    coalesce(sum(shares) FILTER (shares > 0), 0)::BIGINT AS volume, count(*) AS n_ticks"""

BROKER_CTES = f"""
typed_positions AS (
    SELECT DISTINCT account_id, symbol AS ticker,
           CASE WHEN regexp_full_match(qty, '-?[0-9]{{1,15}}') THEN qty::BIGINT END AS qty
    FROM positions
),
holdings AS (SELECT * FROM typed_positions WHERE qty IS NOT NULL),
listings AS (
    SELECT symbol AS ticker, * FROM assets
    QUALIFY asset_id = max(asset_id) OVER (PARTITION BY symbol)
),
current_orders AS (
    SELECT *, status IN ('new', 'partially_filled') AS is_open FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, record_id DESC) = 1
),
fills AS (
    SELECT * FROM current_orders
    WHERE side IN ('buy', 'sell') AND filled_qty > 0 AND {usable("filled_avg_price")}
)"""
