"""Definitions of the tables that the batch and streaming jobs write under one output folder."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, expr

from ballast.session import new_scratch_path
from ballast.sources.inputs import SCHEMAS, RAW_QUOTES_SCHEMA
from ballast.sources.keyed import KeyedTable
from ballast.sources.tables import Table

REJECTED_BARS_SCHEMA = """
    date date, ticker string, open double, close double, high double, low double,
    frame_id bigint, place int, faults array<string>"""

LOADED_QUOTES_SCHEMA = (
    f"universe_id bigint, table_name string, load_id bigint, {RAW_QUOTES_SCHEMA}"
)

TICKETS_SCHEMA = """
    account_id bigint, as_of date, seq int, ticker string, side string, qty bigint,
    order_type string, time_in_force string, limit_price double, stop_price double"""

LIMIT_TICKETS_SCHEMA = """
    account_id bigint, seq int, ticker string, side string, qty bigint, working_qty bigint,
    order_type string, time_in_force string, limit_price double"""

SKIPPED_ACCOUNTS_SCHEMA = "account_id bigint, as_of date, reason string"

ALLOCATIONS_SCHEMA = """
    universe_id bigint, as_of date, ticker string, status string, weight double, price double,
    allocation bigint"""

CLOSES_SCHEMA = "ticker string, date date, close double, frame_id bigint, place int"
LIVE_QUOTES_SCHEMA = f"{CLOSES_SCHEMA}, open double, high double, low double"
SCORES_SCHEMA = "ticker string, last_date date, n_rows int, momentum double"
TICKS_SCHEMA = (
    "tick_id bigint, ticker string, ts timestamp_ntz, price double, shares bigint"
)

MINUTE_BARS_SCHEMA = """
    ticker string, bar_start timestamp_ntz, open double, high double, low double, close double,
    volume bigint, n_ticks bigint"""

ACCOUNT_VALUES_SCHEMA = """
    account_id bigint, n_marked bigint, net_value double, marked_at timestamp_ntz,
    batch_id bigint"""

LIMIT_ORDERS_SCHEMA = """
    record_id bigint, order_id bigint, symbol string, side string, limit_price double,
    submitted_at timestamp_ntz"""

TOUCHES_SCHEMA = """
    record_id bigint, order_id bigint, symbol string, tick_id bigint, touch_ts timestamp_ntz,
    touch_price double"""

# Hourly bucket index of a timestamp, consistent with `clock.time_bucket`.
HOUR_PARTITION_TEMPLATE = (
    "floor(bigint({} - timestamp_ntz '0001-01-01 00:00:00') / 3600)"
)
MONTH_PARTITION_EXPR = (
    "coalesce(cast(trunc(try_cast(date AS date), 'month') AS string), 'undated')"
)
DESTINATION_BUCKET_EXPR = "pmod(xxhash64(bigint(universe_id), table_name), 32)"

# State that scales with the size of the market is hash-bucketed. IDs that increase over time are
# range-bucketed instead, so that a batch of recent IDs touches few partitions.
HASH_BUCKET_TEMPLATE = "pmod(xxhash64({}), 16)"
RANGE_BUCKET_TEMPLATE = "pmod(shiftright({}, 16), 1024)"
BY_TICKER = HASH_BUCKET_TEMPLATE.format("ticker")
BY_ACCOUNT = HASH_BUCKET_TEMPLATE.format("account_id")


class TableSpec(NamedTuple):
    """A table's schema, optional partition expression and optional upsert keys.

    Rows with the same key are deduplicated by keeping the first when ordered by the `latest`
    columns descending, then the `earliest` columns ascending.
    """

    schema: str
    partition: str | None = None
    keys: str = ""
    latest: str = ""
    earliest: str = ""


TABLES = {
    "daily_quotes": TableSpec(RAW_QUOTES_SCHEMA),
    "daily_quotes_rejects": TableSpec(REJECTED_BARS_SCHEMA),
    "quotes_history": TableSpec(RAW_QUOTES_SCHEMA),
    "quotes_history_rejects": TableSpec(REJECTED_BARS_SCHEMA),
    "merged_history": TableSpec(
        f"{RAW_QUOTES_SCHEMA}, outcome string", MONTH_PARTITION_EXPR
    ),
    "merged_history_rejects": TableSpec(REJECTED_BARS_SCHEMA),
    "loaded_quotes": TableSpec(LOADED_QUOTES_SCHEMA, DESTINATION_BUCKET_EXPR),
    "loaded_quotes_rejects": TableSpec(
        f"{SCHEMAS['quote_loads']}, faults array<string>"
    ),
    "order_tickets": TableSpec(TICKETS_SCHEMA, "as_of"),
    "skipped_accounts": TableSpec(SKIPPED_ACCOUNTS_SCHEMA, "as_of"),
    "equal_weight_tickets": TableSpec(TICKETS_SCHEMA, "as_of"),
    "equal_weight_skipped": TableSpec(SKIPPED_ACCOUNTS_SCHEMA, "as_of"),
    "limit_tickets": TableSpec(LIMIT_TICKETS_SCHEMA),
    "allocations": TableSpec(ALLOCATIONS_SCHEMA, "as_of"),
    "live_quotes": TableSpec(
        LIVE_QUOTES_SCHEMA, "trunc(date, 'month')", "ticker date", "frame_id place"
    ),
    "live_quotes_rejects": TableSpec(
        REJECTED_BARS_SCHEMA,
        RANGE_BUCKET_TEMPLATE.format("frame_id"),
        "frame_id place",
        earliest="date",
    ),
    "live_closes": TableSpec(CLOSES_SCHEMA, BY_TICKER, "ticker date", "frame_id place"),
    "live_scores": TableSpec(SCORES_SCHEMA, BY_TICKER),
    "live_ticks": TableSpec(
        TICKS_SCHEMA, HOUR_PARTITION_TEMPLATE.format("ts"), "tick_id", "ts"
    ),
    "minute_bars": TableSpec(
        MINUTE_BARS_SCHEMA, HOUR_PARTITION_TEMPLATE.format("bar_start")
    ),
    "marks": TableSpec(TICKS_SCHEMA, BY_TICKER, "ticker", "ts tick_id"),
    "account_values": TableSpec(
        ACCOUNT_VALUES_SCHEMA, BY_ACCOUNT, "account_id", "batch_id"
    ),
    "order_states": TableSpec(
        SCHEMAS["order_log"],
        RANGE_BUCKET_TEMPLATE.format("order_id"),
        "order_id",
        "updated_at record_id",
    ),
    "limit_orders": TableSpec(
        LIMIT_ORDERS_SCHEMA, "date(submitted_at)", "record_id", "submitted_at"
    ),
    "limit_touches": TableSpec(
        TOUCHES_SCHEMA,
        RANGE_BUCKET_TEMPLATE.format("record_id"),
        "record_id",
        earliest="touch_ts tick_id",
    ),
}


class Warehouse:
    """Look up output tables by name. `folder` defaults to a new scratch path on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark))

    def __getitem__(self, name: str) -> Table:
        spec = TABLES[name]
        partition_by = expr(spec.partition) if spec.partition else None
        table_args = self.spark, f"{self.folder}/{name}", spec.schema, partition_by
        if not spec.keys:
            return Table(*table_args)
        dedup_order = [*map(desc, spec.latest.split()), *spec.earliest.split()]
        return KeyedTable(*table_args, spec.keys.split(), dedup_order)
