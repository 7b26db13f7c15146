"""Account valuation and risk metrics. `holdings` has the columns `account_id`, `ticker` and `qty`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    grouping_id,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from ballast.functions.arrays import array_sum
from ballast.functions.cleaning import sum_if
from ballast.operators.broker import get_latest_listings
from ballast.operators.series import pack_series, unpack_series
from ballast.operators.skew import salt_groups, skew_safe_join, repartition_by_keys
from ballast.strategy import DEFAULT_STRATEGY

HOLDINGS_PER_BLOCK = 500


def with_market_value(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join `prices` on ticker and add `value`, which is null if the price is missing."""
    priced = skew_safe_join(holdings, prices, ["ticker"], "left")
    return priced.withColumn("value", col("qty") * col("price"))


def value_accounts(accounts: DataFrame, valued_holdings: DataFrame) -> DataFrame:
    """Compute each account's long and short value, and its largest holding's share of gross value."""
    totals = valued_holdings.groupBy("account_id").agg(
        count("*").alias("n_holdings"),
        count_if(col("value").isNull()).alias("n_unpriced"),
        *_long_short_aggregates(),
        try_divide(F.max(F.abs("value")), F.sum(F.abs("value"))).alias("top_share"),
    )
    all_accounts = accounts.select("account_id").join(totals, "account_id", "left")
    return all_accounts.fillna(
        0, ["n_holdings", "n_unpriced", "long_value", "short_value"]
    )


def compute_exposure(valued_holdings: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate account counts and value per ticker, per exchange and in total; `*` means "all"."""
    exchanges = get_latest_listings(assets).select("ticker", "exchange")
    with_exchange = skew_safe_join(
        valued_holdings, exchanges, ["ticker"], "left"
    ).fillna("unknown", ["exchange"])
    level = when(grouping_id() == 0, "ticker").otherwise("exchange")
    measures = [
        count_distinct("account_id").alias("n_accounts"),
        *_long_short_aggregates(),
    ]
    grouped = with_exchange.groupingSets(
        [["exchange", "ticker"], ["exchange"]], "exchange", "ticker"
    )
    # Unlike a rollup's grand total, a global aggregate returns a row even for empty input.
    total = valued_holdings.agg(lit("total").alias("level"), *measures).fillna(0)
    return (
        grouped.agg(level.alias("level"), *measures)
        .unionByName(total, allowMissingColumns=True)
        .fillna("*", ["exchange", "ticker"])
        .select(
            "level", "exchange", "ticker", "n_accounts", "long_value", "short_value"
        )
    )


def drift(valued_holdings: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the fraction of each account's long value to reallocate to reach its target weights.

    `targets` has a `weight` per account and picked ticker. Only the picks are collected into an
    array per account; all other holdings are aggregated into a single sum.
    """
    long_holdings = valued_holdings.filter(col("value") > 0).select(
        "account_id", "ticker", "value"
    )
    is_picked = col("weight").isNotNull()
    accounts = (
        long_holdings.join(targets, ["account_id", "ticker"], "full")
        .fillna(0, ["value"])
        .groupBy("account_id")
        .agg(
            F.sum("value").alias("long_value"),
            sum_if(~is_picked, col("value")).alias("unpicked"),
            collect_list(when(is_picked, struct("value", "weight"))).alias("picks"),
        )
        .filter(size("picks") > 0)
    )
    unpicked_share = try_divide("unpicked", "long_value")
    deviations = transform(
        "picks", lambda p: F.abs(try_divide(p.value, "long_value") - p.weight)
    )
    return accounts.select(
        "account_id",
        "long_value",
        unpicked_share.alias("unpicked_share"),
        ((unpicked_share + array_sum(deviations)) / 2).alias("drift"),
    )


def value_at_risk(
    holdings: DataFrame,
    returns: DataFrame,
    return_period: int = 20,
    min_days: int = DEFAULT_STRATEGY.min_rows,
    *,
    split: bool,
) -> DataFrame:
    """Compute historical VaR and expected shortfall at a tail probability of 1/`return_period`.

    Past returns are applied to current holdings. Each ticker's series is shuffled in packed form
    and only unpacked once an account's holdings are co-located, so daily P&L is summed within the
    partition. With `split`, large accounts are salted and summed block by block.
    """
    partition_keys = ["account_id"]
    if split:
        holdings = salt_groups(holdings, partition_keys, "ticker", HOLDINGS_PER_BLOCK)
        partition_keys = ["account_id", "block"]
    packed_returns = pack_series(returns, "ret", max_by("price", "date").alias("price"))
    daily_pnl = (
        unpack_series(
            repartition_by_keys(
                skew_safe_join(holdings, packed_returns, ["ticker"]), *partition_keys
            ),
            "ret",
        )
        .groupBy("account_id", "date")
        .agg(F.sum(col("qty") * col("price") * col("ret")).alias("gain"))
    )
    accounts = daily_pnl.groupBy("account_id").agg(
        count("*").alias("n_days"),
        stddev_samp("gain").alias("gain_sd"),
        sort_array(collect_list("gain")).alias("gains"),
    )
    tail_size = ceil(col("n_days") / return_period).cast("int")
    return accounts.filter(col("n_days") >= min_days).select(
        "account_id",
        "n_days",
        "gain_sd",
        (0 - element_at("gains", tail_size)).alias("value_at_risk"),
        (0 - array_sum(F.slice("gains", 1, tail_size)) / tail_size).alias(
            "expected_shortfall"
        ),
    )


def _long_short_aggregates() -> list[Column]:
    value = col("value")
    return [
        sum_if(value > 0, value).alias("long_value"),
        sum_if(value < 0, -value).alias("short_value"),
    ]
