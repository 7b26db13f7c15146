"""Selection of the tickers with the strongest momentum.

Scores have the columns `ticker`, `as_of` and `momentum`. Negative and null scores stay
eligible; nulls rank last, and ties are broken by ticker in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ballast.operators.ranking import top_n
from ballast.operators.series import pack_series, unpack_series
from ballast.operators.skew import skew_safe_join, repartition_by_keys

# Portfolio key: accounts with equal values here hold the same tickers in the same weights.
PORTFOLIO = ("universe_id", "portfolio_size")

# Spark's pre-shuffle window group limit is one constant, so larger sizes are ranked separately.
ORDINARY_SIZE = 100


def select_top_scores(
    scores: DataFrame, size: int, keys: Sequence[str] = ("as_of",)
) -> DataFrame:
    """Return the top `size` scores of each group, with their `rank`."""
    ranked = top_n(scores, keys, [desc_nulls_last("momentum"), "ticker"], size)
    return ranked.withColumn("rank", col("rank").cast("int"))


def select_top_members(
    scores: DataFrame, members: DataFrame, size: int, keys: Sequence[str] = ("as_of",)
) -> DataFrame:
    """Return the top `size` distinct members of each universe by score, per value of `keys`."""
    candidates = skew_safe_join(
        members.select("universe_id", "ticker").distinct(), scores, ["ticker"]
    )
    return select_top_scores(candidates, size, ["universe_id", *keys])


def portfolios_of(picks: DataFrame, size: int) -> DataFrame:
    """Collect picks into one row per universe and `as_of`, with a `tickers` array in rank order."""
    ranked = sort_array(collect_list(struct("rank", "ticker")))
    return picks.groupBy("universe_id", "as_of").agg(
        lit(size).alias("portfolio_size"), ranked["ticker"].alias("tickers")
    )


def build_account_portfolios(
    scores: DataFrame, members: DataFrame, accounts: DataFrame, *, pack: bool = False
) -> DataFrame:
    """Build a portfolio for each distinct universe and size in `accounts`, on every scored date.

    Each universe is ranked once, up to its largest size, and each size takes a prefix of that
    ranking. With `pack`, scores are shuffled as one row per member, and one task ranks all dates
    of a universe.
    """
    size = col("portfolio_size")
    limits = accounts.agg(F.max(when(size <= ORDINARY_SIZE, size)), F.max(size)).first()
    universe_max_sizes = accounts.groupBy("universe_id").agg(
        F.max(size).alias("portfolio_size")
    )

    def select_picks(universes: DataFrame, limit: int) -> DataFrame:
        universe_members = skew_safe_join(
            members.select("universe_id", "ticker"), universes, ["universe_id"]
        )
        if pack:
            series = pack_series(scores.withColumnRenamed("as_of", "date"), "momentum")
            member_series = repartition_by_keys(
                skew_safe_join(universe_members.distinct(), series, ["ticker"]),
                "universe_id",
            )
            candidates = unpack_series(member_series, "momentum").withColumnRenamed(
                "date", "as_of"
            )
        else:
            candidates = skew_safe_join(universe_members.distinct(), scores, ["ticker"])
        return select_top_scores(candidates, limit, ["universe_id", "as_of"]).filter(
            col("rank") <= size
        )

    picks = select_picks(
        universe_max_sizes.filter(size <= ORDINARY_SIZE), limits[0] or 1
    )
    if limits[1] != limits[0]:
        picks = picks.union(
            select_picks(universe_max_sizes.filter(size > ORDINARY_SIZE), limits[1])
        )
    rankings = portfolios_of(picks, 0).drop("portfolio_size")
    portfolios = rankings.join(accounts.select(*PORTFOLIO).distinct(), "universe_id")
    return portfolios.withColumn(
        "tickers", F.slice("tickers", 1, col("portfolio_size"))
    )


def compute_leader_streaks(daily_scores: DataFrame, size: int) -> DataFrame:
    """Return each date's top `size` tickers, with their `streak` among the leaders.

    A streak counts consecutive dates on which the ticker itself was quoted.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    numbered = daily_scores.withColumn("day_no", row_number().over(ticker_window))
    leaders = select_top_scores(
        numbered.filter(col("momentum").isNotNull()), size, ["date"]
    )
    day_no = col("day_no")
    streak_start = when(~lag(day_no).over(ticker_window).eqNullSafe(day_no - 1), day_no)
    streak = day_no - F.max("joined_on").over(ticker_window) + 1
    return leaders.withColumn("joined_on", streak_start).select(
        "date", "ticker", "rank", "momentum", streak.cast("bigint").alias("streak")
    )
