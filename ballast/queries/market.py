"""Market-wide risk and correlation queries."""

from pyspark.sql import DataFrame, SparkSession

from ballast.operators import learning, market, similarity
from ballast.plans.history import History
from ballast.sources.inputs import InputTables


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's annualised volatility and Sharpe ratio over the trailing quarter."""
    return market.trailing_volatility(_load_returns(spark, folder))


def ticker_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return market.drawdowns(History.of(InputTables(spark, folder)).prices())


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's beta by regressing its daily returns on the market return."""
    return market.betas(_load_returns(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of returns across all tickers for each date."""
    return market.return_quantiles(_load_returns(spark, folder))


def universe_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five most correlated pairs in each universe, which add little diversification."""
    members = InputTables(spark, folder)["universe_members"]
    return similarity.find_most_correlated_pairs(members, _load_returns(spark, folder))


def lookalike_ticker_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker pairs across the market with near-identical returns, such as share classes."""
    return similarity.find_similar_pairs(
        similarity.build_return_vectors(_load_returns(spark, folder))
    )


def ticker_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into eight groups by return similarity, as a proxy for sectors."""
    return learning.cluster_tickers(
        similarity.build_return_vectors(_load_returns(spark, folder))
    )


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's loadings on the market's top three return factors."""
    return learning.compute_factor_loadings(
        similarity.build_return_vectors(_load_returns(spark, folder))
    )


def _load_returns(spark: SparkSession, folder: str) -> DataFrame:
    return History.of(InputTables(spark, folder)).returns()
