"""Monte Carlo significance test of the momentum strategy against randomly selected portfolios.

Each month's candidates are indexed within their universe, and sampling is seeded by universe and
month. This lets a large universe be split into blocks: every block draws the same indices and
contributes the returns of the candidates it contains.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, max_by, product, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from ballast.operators.skew import salt_groups, skew_safe_join, repartition_by_keys
from ballast.session import materialise

# Enough draws to limit the standard error of a p-value to 0.011.
DRAWS = 2000

MEMBERS_PER_BLOCK = 20_000

# Relative floating-point tolerance when comparing simulated growth with the strategy's growth.
ROUNDING = 1e-9

# Single-block universes emit a p-value directly. The others emit partial monthly returns per block.
OUTCOMES = pa.schema(
    {
        "universe_id": pa.int64(),
        "p_value": pa.float64(),
        "growth": pa.float64(),
        "month_no": pa.int32(),
        "returns": pa.list_(pa.float64()),
    }
)


def _sample_without_replacement(
    universe_id: int, month_no: int, n_candidates: int, n_picks: int
) -> np.ndarray:
    """Sample distinct indices below `n_candidates` with Floyd's algorithm, one column per draw."""
    rng = np.random.default_rng([universe_id % 2**64, month_no])
    indices = np.empty((n_picks, DRAWS), np.int64)
    for i, max_index in enumerate(range(n_candidates - n_picks, n_candidates)):
        sampled = rng.integers(max_index + 1, size=DRAWS)
        indices[i] = np.where((indices[:i] == sampled).any(axis=0), max_index, sampled)
    return indices


def _compute_p_value(partials: list[dict]) -> pa.Table:
    """Combine a universe's partial monthly returns into the fraction of draws reaching `growth`."""
    monthly_growth = {}
    for row in partials:
        monthly_growth[row["month_no"]] = monthly_growth.get(
            row["month_no"], 1
        ) + np.asarray(row["returns"])
    reaches_growth = np.prod(list(monthly_growth.values()), axis=0) >= partials[0][
        "growth"
    ] * (1 - ROUNDING)
    result = {
        "universe_id": partials[0]["universe_id"],
        "p_value": reaches_growth.mean(),
    }
    return pa.Table.from_pylist([result], OUTCOMES)


def run_monte_carlo_test(
    backtests: DataFrame, scores: DataFrame, members: DataFrame, size: int
) -> DataFrame:
    """Compare each universe's backtest `growth` with picking `size` tickers at random each month.

    Tickers are sampled from the members that have a month-end row in `scores`. `random_growth` is
    the exact expected growth of a random portfolio, and `p_value` is the estimated probability
    that it matches or beats the backtest. Neither depends on row order.
    """

    def simulate_block(block: pa.Table) -> pa.Table:
        months = block.to_pylist()
        for month in months:
            n_picks = min(size, month["candidates"])
            padded_returns = np.array([0, *month["returns"], 0])
            indices = _sample_without_replacement(
                month["universe_id"], month["month_no"], month["candidates"], n_picks
            )
            month["returns"] = padded_returns.take(
                indices - month["first"] + 1, mode="clip"
            ).mean(axis=0)
        is_single_block = months[0]["blocks"] == 1
        return (
            _compute_p_value(months)
            if is_single_block
            else pa.Table.from_pylist(months, OUTCOMES)
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        return _compute_p_value(partials.to_pylist())

    distinct_members = members.select("universe_id", "ticker").distinct()
    salted_members = salt_groups(
        distinct_members, ["universe_id"], "ticker", MEMBERS_PER_BLOCK
    )
    blocks = materialise(
        skew_safe_join(
            salted_members, scores.where(col("forward_return").isNotNull()), ["ticker"]
        )
        .groupBy("universe_id", "month_no", "blocks", "block")
        .agg(
            sort_array(collect_list("forward_return")).alias("returns"),
            count("*").alias("n"),
            F.sum("forward_return").alias("total"),
        )
    )
    month_window = Window.partitionBy("universe_id", "month_no")
    block_keys = ["universe_id", "month_no", "block"]
    block_offsets = blocks.select(
        *block_keys,
        (F.sum("n").over(month_window.orderBy("block")) - col("n")).alias("first"),
        F.sum("n").over(month_window).alias("candidates"),
        (F.sum("total").over(month_window) / F.sum("n").over(month_window)).alias(
            "mean"
        ),
    )
    monthly_means = block_offsets.where(col("first") == 0).groupBy("universe_id")
    n_months = count("*").cast("int").alias("n_months")
    universe_stats = materialise(
        backtests.groupBy("universe_id")
        .agg(n_months, max_by("growth", "as_of").alias("growth"))
        .join(
            monthly_means.agg(product(1 + col("mean")).alias("random_growth")),
            "universe_id",
        )
    )
    indexed_blocks = blocks.join(block_offsets, block_keys).join(
        universe_stats, "universe_id"
    )
    by_block = repartition_by_keys(indexed_blocks, "universe_id", "block").groupBy(
        "universe_id", "block"
    )
    simulated = materialise(
        by_block.applyInArrow(simulate_block, from_arrow_schema(OUTCOMES))
    )
    is_partial = col("p_value").isNull()
    merged = (
        simulated.where(is_partial)
        .groupBy("universe_id")
        .applyInArrow(merge_partials, simulated.schema)
    )
    p_values = simulated.where(~is_partial).union(merged)
    return universe_stats.join(p_values.select("universe_id", "p_value"), "universe_id")
