"""Streaming jobs for order status records."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballast.functions.clock import SECONDS_PER_HOUR, time_bucket
from ballast.operators import broker
from ballast.operators.ticks import filter_priced_ticks
from ballast.operators.touches import find_first_touches, filter_new_limit_orders
from ballast.streaming.job import StreamJob

TICKS_PER_TASK = 500_000


class OrderFills(StreamJob):
    """Maintains each order's latest record in `order_states` and aggregates them per holding."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.orders = self.warehouse["order_states"]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.upsert(batch_df)

    def result(self) -> DataFrame:
        return broker.aggregate_orders(self.orders.read())


class LimitTouches(StreamJob):
    """Maintains `limit_touches`, the first trade to reach each new limit order's price.

    Either side of the join may arrive late, so both are stored. New trades are joined to orders
    from the same or previous hour, and new orders to stored trades from the same or next hour.
    The earliest touch is kept.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.orders, self.ticks = (
            self.warehouse["limit_orders"],
            self.warehouse["live_ticks"],
        )
        self.touches = self.warehouse["limit_touches"]

    @staticmethod
    def merge(order_log_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
        """Union new limit orders and priced ticks into one stream so they share a checkpoint."""
        orders_df = filter_new_limit_orders(order_log_df)
        return orders_df.unionByName(
            filter_priced_ticks(ticks_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_orders_df = batch_df.filter(col("record_id").isNotNull()).select(
            *self.orders.schema.names
        )
        new_ticks_df = batch_df.filter(col("tick_id").isNotNull()).select(
            *self.ticks.schema.names
        )
        submitted_hour = time_bucket("submitted_at", SECONDS_PER_HOUR)
        # Safe to collect: there is at most one row per calendar hour.
        order_hours = new_orders_df.select(submitted_hour).distinct().collect()
        stored_ticks_df = self.ticks.read(
            {hour + offset for (hour,) in order_hours for offset in (0, 1)}
        )

        self.orders.upsert(new_orders_df)
        tick_hours = self.ticks.upsert(new_ticks_df, rows_per_task=TICKS_PER_TASK)
        candidate_hours = {
            max(int(hour) - offset, 0) for hour in tick_hours for offset in (0, 1)
        }
        days = {dt.date.min + dt.timedelta(hours=hour) for hour in candidate_hours}
        stored_orders_df = self.orders.read(days).filter(
            submitted_hour.isin([*candidate_hours])
        )

        touches_df = find_first_touches(stored_orders_df, new_ticks_df).unionByName(
            find_first_touches(new_orders_df, stored_ticks_df)
        )
        self.touches.upsert(
            touches_df,
            self.touches.partitions_of(stored_orders_df.unionByName(new_orders_df)),
        )

    def result(self) -> DataFrame:
        return self.touches.read()
