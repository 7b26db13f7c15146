"""Prepare a stored quote history for per-ticker processing."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ballast.functions.clock import is_date_in
from ballast.operators import momentum, quotes
from ballast.operators.skew import (
    get_max_group_rows,
    approx_has_hot_group,
    repartition_by_keys,
)
from ballast.sources.inputs import InputTables
from ballast.strategy import DEFAULT_STRATEGY, Strategy


class History:
    """Derives time series from stored quotes. Statistics used for planning are computed lazily.

    Normally the quotes are repartitioned by ticker once, and all downstream steps reuse that
    shuffle. If a ticker has too many rows for one task, they are pre-aggregated or split first.
    """

    def __init__(self, stored: DataFrame) -> None:
        self.stored = stored
        self.quotes = quotes.parse_quotes(stored)

    @classmethod
    def of(cls, inputs: InputTables) -> "History":
        """Create a history from the `quotes_history` input table."""
        return cls(inputs["quotes_history"])

    @cached_property
    def rows_by_date(self) -> dict[dt.date, int]:
        """The number of quotes on each date."""
        return dict(self.quotes.groupBy("date").count().collect())

    @property
    def dates(self) -> list[dt.date]:
        """The distinct quote dates, in ascending order."""
        return sorted(self.rows_by_date)

    @cached_property
    def latest_date(self) -> dt.date | None:
        """The latest quote date. A ticker without a quote on this date cannot be picked."""
        return self.quotes.agg(F.max("date")).first()[0]

    @property
    def month_ends(self) -> list[dt.date]:
        """The latest quote date of each month, in ascending order."""
        return list({(date.year, date.month): date for date in self.dates}.values())

    @cached_property
    def has_hot_ticker(self) -> bool:
        """Whether any ticker has too many rows to sort in one task."""
        return approx_has_hot_group(self.stored, "tickr")

    @property
    def has_hot_date(self) -> bool:
        """Whether any date has too many rows to rank in one task."""
        counts = self.rows_by_date.values()
        return max(counts, default=0) > get_max_group_rows(self.stored, sum(counts))

    def leading_up_to(self, dates: Sequence[dt.date], lookback_days: int) -> "History":
        """Return the history from `lookback_days` before the earliest of `dates` through the latest."""
        min_date = min(dates, default=None)
        max_date = max(dates, default=None)
        start_date = min_date and dt.date.fromordinal(
            max(min_date.toordinal() - lookback_days, 1)
        )
        return History(quotes.filter_stored_by_date(self.stored, start_date, max_date))

    def by_ticker(self) -> DataFrame:
        """Return the quotes, repartitioned by ticker unless there is a hot ticker."""
        return (
            self.quotes
            if self.has_hot_ticker
            else repartition_by_keys(self.quotes, "ticker")
        )

    def prices(self) -> DataFrame:
        """Return each ticker's highest valid close per date, for market statistics."""
        return quotes.get_daily_prices(self.by_ticker())

    def closes(self) -> DataFrame:
        """Return the sum of each ticker's valid closes per date, for allocation."""
        return quotes.sum_daily_closes(self.by_ticker())

    def returns(self) -> DataFrame:
        """Compute each ticker's returns from its consecutive `prices`."""
        return quotes.compute_returns(self.prices())

    def daily_scores(
        self,
        strategy: Strategy = DEFAULT_STRATEGY,
        windows: Mapping[str, int] | None = None,
        max_age_days: int | None = None,
        dates: Sequence[dt.date] | None = None,
    ) -> DataFrame:
        """Return each ticker's scores on `dates` (default: all); see `momentum.compute_rolling_scores`."""
        rolling_scores = momentum.compute_rolling_scores(
            self.by_ticker(), strategy, windows, max_age_days, split=self.has_hot_ticker
        )
        if dates is not None:
            rolling_scores = rolling_scores.filter(is_date_in(col("date"), dates))
        return momentum.daily_scores(rolling_scores, windows or ["momentum"])
