"""Readers for market data and broker records with explicit schemas.

Timestamps are in the market's local time. `ticker`, `tickr` and `symbol` all hold a ticker
symbol. Symbol matching is exact: it is sensitive to both case and whitespace.
"""

from pyspark.sql import DataFrame, SparkSession

RAW_QUOTES_SCHEMA = (
    "date string, tickr string, open double, close double, high double, low double"
)

SCHEMAS = {
    # Trade ticks in arrival order. Rows with the same tick_id are duplicates.
    "ticks": """
        tick_id bigint, ticker string, ts timestamp_ntz, price double, shares bigint,
        received_at timestamp_ntz""",
    # The broker's daily bars, one row per response and day. A higher frame_id is newer.
    "bar_frames": """
        frame_id bigint, fetched_at timestamp_ntz, bar_time timestamp_ntz,
        bars array<struct<
            tickr: string, open: double, high: double, low: double, close: double, volume: bigint
        >>""",
    # Batches of quotes to load into the warehouse, as unvalidated strings.
    "quote_loads": """
        line_id bigint, load_id bigint, universe_id bigint, table_name string, date string,
        tickr string, open string, close string, high string, low string, volume string""",
    # Historical daily quotes. Values are non-null but otherwise unvalidated.
    "quotes_history": RAW_QUOTES_SCHEMA,
    # One row per trading session.
    "market_calendar": "date date, open_ts timestamp_ntz, close_ts timestamp_ntz",
    # The broker's asset listings. For each symbol, the highest asset_id is the current listing.
    "assets": """
        asset_id bigint, symbol string, asset_name string, exchange string, status string,
        tradable boolean""",
    # Manually maintained lists of the tickers that a strategy may buy.
    "universe_members": "universe_id bigint, ticker string",
    # One row per account. Null settings fall back to the strategy's defaults.
    "accounts": """
        account_id bigint, universe_id bigint, buying_power double, trading_blocked boolean,
        portfolio_size int, portfolio_value double""",
    # Raw holdings from the broker. Rows with the same account and symbol are duplicates.
    "positions": "account_id bigint, symbol string, qty string, market_value string",
    # Order status records. Fills are cumulative; rows with the same record_id are duplicates.
    "order_log": """
        record_id bigint, order_id bigint, account_id bigint, symbol string, side string,
        qty bigint, order_type string, time_in_force string, limit_price double, status string,
        filled_qty bigint, filled_avg_price double, submitted_at timestamp_ntz,
        updated_at timestamp_ntz, reason string""",
}


class InputTables:
    """Reads input tables stored as `<folder>/<name>.parquet`, either a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream, with at most `files_per_batch` files per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
