"""Configuration for the momentum strategy."""

from dataclasses import dataclass

TRADING_DAYS = 252


@dataclass(frozen=True)
class Strategy:
    """Parameters for momentum scoring, ticker selection and portfolio weighting.

    Attributes:
        window: Maximum number of closing prices in a momentum score's trailing window.
        min_rows: Minimum number of closing prices required to compute a score.
        lookback_days: Calendar days of history retained by a daily run.
        bar_limit: Maximum number of daily bars returned per ticker in a request.
        portfolio_size: Number of tickers to select, unless the account overrides it.
        budget: Amount to invest, unless the account overrides it.
        gamma: L2 penalty on the weights; higher values give a more diversified portfolio.
        risk_free_rate: Annual risk-free rate used in the Sharpe ratio.
        compounding: Estimate annual returns by compounding daily ones instead of averaging them.
    """

    window: int = 125
    min_rows: int = 40
    lookback_days: int = 125
    bar_limit: int = 200
    portfolio_size: int = 10
    budget: float = 10_000.0
    gamma: float = 1.0
    risk_free_rate: float = 0.02
    compounding: bool = False

    def __post_init__(self) -> None:
        if not 2 <= self.min_rows <= self.window:
            raise ValueError("min_rows must lie between 2 and window")
        if min(self.bar_limit, self.portfolio_size, self.budget) <= 0:
            raise ValueError("bar_limit, portfolio_size and budget must be positive")
        if min(self.lookback_days, self.gamma) < 0:
            raise ValueError("lookback_days and gamma must not be negative")


DEFAULT_STRATEGY = Strategy()
