"""Compute each account's target from a quote history: picks, risk models, weights and whole shares."""

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ballast.operators import estimates, momentum, optimiser, picks, quotes
from ballast.operators.broker import filter_investable_accounts
from ballast.operators.skew import get_batch_count, has_hot_group
from ballast.plans.history import History
from ballast.session import materialise, materialise_as_parquet
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY, Strategy

PICKS_PER_BATCH = 200_000

# A task loads all of a batch's series into a single matrix.
SERIES_PER_BATCH = 4_000


class Allocator:
    """Applies the strategy as of the latest date in a quote history.

    Scores are computed once per ticker, picks once per universe and weights once per universe and
    portfolio size. Only the share counts are computed per account.
    """

    def __init__(
        self,
        history: History,
        members: DataFrame,
        strategy: Strategy = DEFAULT_STRATEGY,
    ) -> None:
        self.history = history
        self.members = members
        self.strategy = strategy

    @classmethod
    def of(
        cls, inputs: InputTables, strategy: Strategy = DEFAULT_STRATEGY
    ) -> "Allocator":
        """Create an allocator from the input quote history and universes."""
        return cls(History.of(inputs), inputs["universe_members"], strategy)

    def scores(self, *, alone: bool = False) -> DataFrame:
        """Return the momentum score of every eligible ticker.

        By default, scores reuse the full-history shuffle needed for returns or prices. Set `alone`
        when only scores are needed, to trim each ticker to its latest window first.
        """
        quotes_df = self.history.quotes if alone else self.history.by_ticker()
        return momentum.latest_scores(
            quotes_df, self.history.latest_date, self.strategy
        )

    def prices(self) -> DataFrame:
        """Return the `price` per `ticker` used to compute share counts."""
        return self._tickers.filter("price IS NOT NULL").select("ticker", "price")

    def universe_picks(self, *, alone: bool = False) -> DataFrame:
        """Return each universe's picks at the default portfolio size; see `scores` for `alone`."""
        scores = self.scores(alone=alone)
        return picks.select_top_members(
            scores, self.members, self.strategy.portfolio_size
        )

    def universe_models(self) -> DataFrame:
        """Return the risk model for each universe's picks."""
        size = self.strategy.portfolio_size
        return self._models(picks.portfolios_of(self.universe_picks(), size))

    def optimised(self, accounts: DataFrame) -> DataFrame:
        """Return one row per investable account, with its picks and their maximum-Sharpe weights."""
        investable = filter_investable_accounts(accounts, self.strategy)
        models = self._models(
            picks.build_account_portfolios(self.scores(), self.members, investable)
        )
        return optimiser.join_accounts(
            optimiser.optimise_weights(models, self.strategy), investable
        )

    def equally_weighted(self, accounts: DataFrame) -> DataFrame:
        """Return one row per investable account, with equal weights for its picks that have a price."""
        investable = filter_investable_accounts(accounts, self.strategy)
        scores = self._tickers.filter("as_of IS NOT NULL").select(
            "ticker", "as_of", "momentum"
        )
        portfolios = picks.build_account_portfolios(scores, self.members, investable)
        weighted = optimiser.assign_equal_weights(portfolios, self.prices())
        return optimiser.join_accounts(weighted, investable)

    def targets(self, accounts: DataFrame) -> DataFrame:
        """Return the result of `optimised` with the whole `shares` that each account should hold."""
        return optimiser.allocate_optimal_shares(self.optimised(accounts))

    def past_weights(
        self, dates: Sequence[dt.date], portfolio_sizes: DataFrame | None = None
    ) -> DataFrame:
        """Return the weighted portfolios that a daily run would have chosen on each of `dates`.

        Each date uses only the quotes in its own lookback window. There is one portfolio per
        universe, or one per `universe_id` and `portfolio_size` pair in `portfolio_sizes`.
        """
        strategy = self.strategy
        lookback_days = self.strategy.lookback_days
        history = self.history.leading_up_to(dates, lookback_days)
        scores = history.daily_scores(strategy, max_age_days=lookback_days, dates=dates)
        scores = scores.select("ticker", col("date").alias("as_of"), "momentum")
        if portfolio_sizes is None:
            top_members = picks.select_top_members(
                scores, self.members, strategy.portfolio_size
            )
            portfolios = picks.portfolios_of(top_members, strategy.portfolio_size)
        else:
            should_pack = not has_hot_group(
                self.members, "universe_id", fan_out=len(dates)
            )
            portfolios = picks.build_account_portfolios(
                scores, self.members, portfolio_sizes, pack=should_pack
            )
        num_batches = self._batches(len(dates))
        models = estimates.build_risk_models(
            materialise_as_parquet(portfolios),
            history.closes(),
            num_batches,
            strategy,
            lookback_days,
            len(dates),
        )
        return optimiser.optimise_weights(models, strategy)

    @cached_property
    def _tickers(self) -> DataFrame:
        """Scores and latest prices, materialised so that all consumers share one scan of the history."""
        prices = quotes.last_prices(self.history.closes())
        return materialise(self.scores().join(prices, "ticker", "full"))

    def _models(self, portfolios: DataFrame) -> DataFrame:
        closes = self.history.closes()
        return estimates.build_risk_models(
            portfolios, closes, self._batches(dates=1), self.strategy
        )

    def _batches(self, dates: int) -> int:
        """Return the number of estimation batches. The member count bounds the picks per date."""
        return get_batch_count(
            self.members, min(PICKS_PER_BATCH / max(dates, 1), SERIES_PER_BATCH)
        )
