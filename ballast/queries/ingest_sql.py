"""DuckDB reference SQL for the `ingest` queries, assuming the output tables start empty."""

from ballast.queries.shared_sql import BARS_CTES, IS_COMPLETE_BAR, parse_date_sql

_REFRESHED_CTES = f"""{BARS_CTES},
refreshed AS (
    SELECT date::VARCHAR AS date, tickr, open, close, high, low,
           newest_bars.date = as_of AS is_today
    FROM newest_bars JOIN last_bar_day ON newest_bars.date >= as_of - 125
    WHERE as_of IN (SELECT date FROM market_calendar)
      AND tickr IN (SELECT ticker FROM universe_members) AND {IS_COMPLETE_BAR}
)"""

_PRICE_ERROR_FLAGS = ", ".join(
    f"NOT coalesce(regexp_full_match({name}, '-?[0-9]+([.][0-9]+)?'), false) AS bad_{name}"
    for name in ("open", "close", "high", "low")
)

_VALIDATION_CTES = f"""
checked AS (
    SELECT *, {parse_date_sql("date")} IS NULL AS bad_date, tickr IS NULL AS bad_tickr, {_PRICE_ERROR_FLAGS},
           bad_date OR bad_tickr OR bad_open OR bad_close OR bad_high OR bad_low AS bad
    FROM quote_loads
)"""

_COLUMNS = ("date", "tickr", "open", "close", "high", "low")

REFRESH_DAILY_QUOTES = f"""
WITH {_REFRESHED_CTES} SELECT * EXCLUDE (is_today) FROM refreshed WHERE is_today"""

REFRESH_QUOTES_HISTORY = (
    f"WITH {_REFRESHED_CTES} SELECT * EXCLUDE (is_today) FROM refreshed"
)

REFRESH_QUOTES = f"WITH {_REFRESHED_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name,
           EXISTS (SELECT * FROM last_bar_day JOIN market_calendar c ON as_of = c.date) AS replaced,
           count(*) AS n_rows, 6 AS n_columns, min(date) AS first_date, max(date) AS last_date
    FROM refreshed WHERE {predicate}"""
    for table, predicate in {
        "daily_quotes": "is_today",
        "quotes_history": "true",
    }.items()
)

QUOTES_HISTORY_UPSERT = f"""
WITH {BARS_CTES},
arriving AS (
    SELECT date::VARCHAR AS date, tickr, open, close, high, low
    FROM newest_bars WHERE {IS_COMPLETE_BAR}
)
SELECT *, 'kept' AS outcome FROM quotes_history ANTI JOIN arriving USING (date, tickr)
UNION ALL SELECT *, 'updated' FROM arriving SEMI JOIN quotes_history USING (date, tickr)
UNION ALL SELECT *, 'inserted' FROM arriving ANTI JOIN quotes_history USING (date, tickr)"""

QUOTES_VALIDATE = f"WITH {_VALIDATION_CTES}" + " UNION ALL ".join(f"""
    SELECT line_id, universe_id, table_name, load_id, '{name}' AS column_name, {name} AS text
    FROM checked WHERE bad_{name}""" for name in _COLUMNS)

QUOTE_LOAD_REPORT = f"""
WITH {_VALIDATION_CTES}
SELECT universe_id, table_name, load_id, count(*) AS n_lines, count(*) FILTER (bad) AS bad_lines,
       {", ".join(f"count(*) FILTER (bad_{name}) AS bad_{name}" for name in _COLUMNS)},
       bad_lines = 0 AS accepted, if(accepted, n_lines, 0) AS rows_loaded,
       if(accepted, 6, 0) AS columns_loaded
FROM checked GROUP BY universe_id, table_name, load_id"""

STORE_QUOTE_LOADS = f"""
WITH {_VALIDATION_CTES},
accepted AS (
    SELECT * FROM checked
    QUALIFY NOT bool_or(bad) OVER (PARTITION BY universe_id, table_name, load_id)
)
SELECT universe_id, table_name, load_id, date, tickr, open::DOUBLE AS open, close::DOUBLE AS close,
       high::DOUBLE AS high, low::DOUBLE AS low
FROM accepted QUALIFY load_id = max(load_id) OVER (PARTITION BY universe_id, table_name)"""
