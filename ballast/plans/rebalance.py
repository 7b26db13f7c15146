"""Jobs that publish order tickets. Tickets are written to a table; nothing is sent to a broker."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ballast.functions.clock import date_literal
from ballast.operators import broker, optimiser, orders
from ballast.operators.orders import MARKET_ORDER_TERMS, OrderTerms
from ballast.operators.skew import has_hot_group, skew_safe_join
from ballast.plans.allocation import Allocator
from ballast.plans.warehouse import Warehouse
from ballast.session import materialise
from ballast.sources.inputs import InputTables


class Rebalancer:
    """Converts an allocator's targets into orders for the input accounts and positions.

    Orders are dated `day`, which defaults to the allocator's latest quote date.
    """

    def __init__(
        self,
        inputs: InputTables,
        allocator: Allocator | None = None,
        day: dt.date | None = None,
    ) -> None:
        self.inputs = inputs
        self.allocator = allocator or Allocator.of(inputs)
        self.day = day or self.allocator.history.latest_date
        self._partitions = [self.day] if self.day else []

    def publish_optimised(
        self, warehouse: Warehouse, terms: OrderTerms = MARKET_ORDER_TERMS
    ) -> DataFrame:
        """Overwrite only the day's partitions of `order_tickets` and `skipped_accounts`.

        Orders use the given `terms`, except that a ticker with no price is sold at market.
        Returns a row for every ticker that an account holds or has picked, even if it needs no order.
        """
        targets = materialise(self._optimised_targets())
        trades = orders.compute_rebalance_trades(targets, self.inputs["positions"])
        lines = materialise(self._on_terms(self._numbered(trades), terms))
        self._publish(warehouse, targets, lines.filter("qty > 0"))
        return lines

    def publish_screened(
        self, warehouse: Warehouse, terms: OrderTerms = MARKET_ORDER_TERMS
    ) -> DataFrame:
        """Like `publish_optimised`, but write only the orders whose pre-trade `verdict` is 'ok'.

        Rejected orders are still returned and keep their `seq`.
        """
        targets = materialise(self._optimised_targets())
        trades = orders.compute_rebalance_trades(targets, self.inputs["positions"])
        priced = skew_safe_join(
            self.screen(trades), self.allocator.prices(), ["ticker"], "left"
        )
        tickets = orders.build_tickets(
            priced, terms.order_type, terms.time_in_force, **terms.prices()
        )
        ticket_cols = "seq", "order_type", "time_in_force", "stop_price", "limit_price"
        verdict = when(col("qty") > 0, col("verdict")).alias("verdict")
        lines = materialise(tickets.select(*trades.columns, *ticket_cols, verdict))
        self._publish(warehouse, targets, lines.filter(col("verdict") == "ok"))
        return lines

    def publish_tickets(
        self, warehouse: Warehouse, terms: OrderTerms = MARKET_ORDER_TERMS
    ) -> DataFrame:
        """Return the tickets of `publish_optimised` with a `verdict`, writing only those that pass."""
        targets = materialise(self._optimised_targets())
        screened = self.screen(self._on_terms(self._trades(targets), terms))
        tickets = materialise(
            screened.select(*warehouse["order_tickets"].schema.names, "verdict")
        )
        self._publish(warehouse, targets, tickets.filter(col("verdict") == "ok"))
        return tickets

    def skipped_accounts(self) -> DataFrame:
        """Return the accounts that an optimised rebalance skips, with reasons. Nothing is published."""
        return self._skipped(self._optimised_targets())

    def equal_weight_trades(self) -> DataFrame:
        """Return the trades to reach an equal-weight portfolio, a baseline that needs no optimiser."""
        return self._trades(self._equal_weight_targets())

    def publish_equal_weight(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite only the day's partitions of `equal_weight_tickets` and `equal_weight_skipped`.

        Returns the day's tickets, read back from the table.
        """
        targets = materialise(self._equal_weight_targets())
        tickets = orders.build_tickets(self._numbered(self._trades(targets)))
        skipped = self._skipped(targets)
        warehouse["equal_weight_skipped"].replace_partitions(skipped, self._partitions)
        table = warehouse["equal_weight_tickets"]
        table.replace_partitions(tickets, self._partitions)
        return table.read(self._partitions)

    def publish_limit_orders(
        self, proposed_trades: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        """Overwrite `limit_tickets` with `proposed_trades` as limit-on-open orders.

        Quantities already covered by open orders are subtracted, so a rerun does not trade twice.
        """
        remaining = orders.subtract_open_orders(proposed_trades, self._orders())
        priced = self._numbered(
            skew_safe_join(remaining, self.allocator.prices(), ["ticker"])
        )
        table = warehouse["limit_tickets"]
        table.replace(
            orders.build_tickets(priced, "limit", "opg", limit_price=col("price"))
        )
        return table.read()

    def screen(self, proposed_trades: DataFrame) -> DataFrame:
        """Run the pre-trade checks, adding `seq` and `verdict` to each proposed trade."""
        return orders.run_pre_trade_checks(
            proposed_trades,
            self.inputs["accounts"],
            self.inputs["assets"],
            self._orders(),
            self.allocator.prices(),
            split=self._has_huge_account,
        )

    @cached_property
    def _has_huge_account(self) -> bool:
        return has_hot_group(self.inputs["positions"], "account_id")

    def _orders(self) -> DataFrame:
        return broker.current_orders(self.inputs["order_log"])

    def _optimised_targets(self) -> DataFrame:
        return self._dated(self.allocator.targets(self.inputs["accounts"]))

    def _publish(
        self, warehouse: Warehouse, targets: DataFrame, tickets: DataFrame
    ) -> None:
        warehouse["skipped_accounts"].replace_partitions(
            self._skipped(targets), self._partitions
        )
        warehouse["order_tickets"].replace_partitions(tickets, self._partitions)

    def _equal_weight_targets(self) -> DataFrame:
        weighted = self.allocator.equally_weighted(self.inputs["accounts"])
        return self._dated(optimiser.allocate_floored_shares(weighted))

    def _trades(self, targets: DataFrame) -> DataFrame:
        return orders.compute_rebalance_trades(
            targets, self.inputs["positions"]
        ).filter("qty > 0")

    def _dated(self, targets: DataFrame) -> DataFrame:
        as_of = date_literal(self.day).alias("as_of")
        return orders.fail_overflowing_targets(targets).select(
            "account_id", as_of, "status", "tickers", "shares"
        )

    def _numbered(self, trades: DataFrame) -> DataFrame:
        return orders.with_submission_sequence(trades, split=self._has_huge_account)

    def _on_terms(self, trades: DataFrame, terms: OrderTerms) -> DataFrame:
        if not (prices := terms.prices()):
            return orders.build_tickets(trades, terms.order_type, terms.time_in_force)
        priced = skew_safe_join(trades, self.allocator.prices(), ["ticker"], "left")
        tickets = orders.build_tickets(
            priced.select(*trades.columns, "price"),
            terms.order_type,
            terms.time_in_force,
            **prices,
        )
        order_type = when(col("price").isNull(), "market").otherwise(col("order_type"))
        return tickets.withColumn("order_type", order_type).drop("price")

    def _skipped(self, targets: DataFrame) -> DataFrame:
        """Return the accounts that are not rebalanced, each with a `reason`."""
        eligibility = broker.check_account_eligibility(
            self.inputs["accounts"], self.inputs["positions"], self.allocator.members
        )
        reason = (
            when(col("verdict") != "ok", col("verdict"))
            .when(col("status").isNull(), "no_picks")
            .when(col("status") == "failed", "allocation_failed")
            .when(col("status") != "ok", col("status"))
        )
        return (
            eligibility.join(targets, "account_id", "left")
            .select(
                "account_id",
                date_literal(self.day).alias("as_of"),
                reason.alias("reason"),
            )
            .filter(col("reason").isNotNull() & col("as_of").isNotNull())
        )
