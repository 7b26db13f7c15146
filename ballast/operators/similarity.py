"""Similarity search for tickers with correlated returns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    bit_count,
    col,
    desc,
    explode,
    posexplode,
    shiftright,
    size,
)

from ballast.functions.arrays import (
    Panel,
    to_list_array,
    align_series,
    to_numpy_array,
    dot,
)
from ballast.operators.series import pack_series
from ballast.operators.ranking import top_n
from ballast.operators.skew import (
    skew_safe_join,
    repartition_by_keys,
    replicate_to_tiles,
)
from ballast.session import materialise
from ballast.strategy import DEFAULT_STRATEGY

SKETCH_WORDS = 8
PAIR_SCHEMA = """
    universe_id bigint, ticker_a string, ticker_b string, n_dates bigint, correlation double"""


def build_return_series(
    returns: DataFrame, min_returns: int = DEFAULT_STRATEGY.min_rows
) -> DataFrame:
    """Pack returns by ticker, keeping non-constant series with at least `min_returns` values."""
    has_variance = array_min("values") != array_max("values")
    return pack_series(returns, "ret").filter(
        (size("values") >= min_returns) & has_variance
    )


def build_return_vectors(
    returns: DataFrame, min_returns: int = DEFAULT_STRATEGY.min_rows
) -> DataFrame:
    """Build a mean-centred unit `vector` of each ticker's returns, with 0 for missing dates.

    The dot product of two vectors is the tickers' correlation if they have the same dates.
    """
    series = materialise(build_return_series(returns, min_returns))
    date_axis = np.array(
        sorted(day for (day,) in series.select(explode("days")).distinct().collect())
    )

    @arrow_udf("array<double>")
    def unit_vector(days: pa.Array, values: pa.Array) -> pa.Array:
        matrix = align_series(days, values, date_axis)
        centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        return to_list_array(centred / np.linalg.norm(centred, axis=1, keepdims=True))

    return series.select("ticker", unit_vector("days", "values").alias("vector"))


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.005,
    block_size: int = 2000,
) -> DataFrame:
    """Find ticker pairs whose `similarity` (vector dot product) is at least `threshold`.

    Random hyperplane LSH (Charikar 2002) hashes tickers into buckets over several bands, so that a
    pair exactly at the threshold shares no bucket with probability `miss_rate`. Colliding pairs
    are filtered by the Hamming distance of short sketches during the self-join, and only the few
    remaining candidates are joined to their vectors for the exact test. A hot bucket is split into
    tiles, not truncated.
    """
    vectors = materialise(vectors)
    bit_mismatch_prob = math.acos(threshold) / math.pi
    bits_per_band = min(32, max(8, vectors.count().bit_length() + 2))
    n_bands = math.ceil(
        math.log(miss_rate)
        / math.log(max(1 - (1 - bit_mismatch_prob) ** bits_per_band, miss_rate))
    )
    sketch_bits = 64 * SKETCH_WORDS
    max_distance = sketch_bits * bit_mismatch_prob + 4 * math.sqrt(
        sketch_bits * bit_mismatch_prob * (1 - bit_mismatch_prob)
    )

    sketch_cols = [f"word_{i}" for i in range(SKETCH_WORDS)]
    signatures = materialise(
        vectors.select("ticker", _lsh_signature(n_bands + SKETCH_WORDS).alias("words"))
    )
    buckets = signatures.select(
        "ticker",
        *(col("words")[n_bands + i].alias(word) for i, word in enumerate(sketch_cols)),
        posexplode(F.slice("words", 1, n_bands)).alias("band", "bucket"),
    ).withColumn("bucket", shiftright("bucket", 64 - bits_per_band))
    tiled = replicate_to_tiles(buckets, ["band", "bucket"], "ticker", block_size)

    hamming_distance = sum(
        bit_count(col(f"a.{word}").bitwiseXOR(col(f"b.{word}"))) for word in sketch_cols
    )
    belongs_to_tile = (col("a.block") != col("b.block")) | (col("low") == col("high"))
    candidates = (
        tiled.alias("a")
        .join(tiled.alias("b").hint("merge"), ["band", "bucket", "low", "high"])
        .filter(
            (hamming_distance <= max_distance)
            & belongs_to_tile
            & (col("a.ticker") < col("b.ticker"))
        )
        .select(col("a.ticker").alias("ticker_a"), col("b.ticker").alias("ticker_b"))
        .distinct()
    )
    for side in "ab":
        candidates = skew_safe_join(
            candidates, vectors.toDF(f"ticker_{side}", side), [f"ticker_{side}"]
        )
    scored = candidates.select(
        "ticker_a", "ticker_b", dot("a", "b").alias("similarity")
    )
    return scored.filter(col("similarity") >= threshold)


def find_most_correlated_pairs(
    members: DataFrame,
    returns: DataFrame,
    n_pairs: int = 5,
    min_dates: int = DEFAULT_STRATEGY.min_rows,
    block_size: int = 500,
) -> DataFrame:
    """Find each universe's `n_pairs` most correlated member pairs, over each pair's common dates.

    The result is exact, but the full set of pairs is never expanded into rows: each tile of a
    universe is computed by matrix multiplication and emits only its own top pairs.
    """
    distinct_members = members.select("universe_id", "ticker").distinct()
    tile_keys = ["universe_id", "low", "high"]
    tiled = repartition_by_keys(
        replicate_to_tiles(distinct_members, ["universe_id"], "ticker", block_size),
        *tile_keys,
    )
    series = skew_safe_join(tiled, build_return_series(returns, min_dates), ["ticker"])

    def select_top_pairs(tile: pa.Table) -> pa.Table:
        return _top_pairs_in_tile(tile.sort_by("ticker"), n_pairs, min_dates)

    pairs = (
        repartition_by_keys(series, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(select_top_pairs, PAIR_SCHEMA)
    )
    ranked = top_n(
        pairs, ["universe_id"], [desc("correlation"), "ticker_a", "ticker_b"], n_pairs
    )
    return ranked.select(
        "universe_id", "rank", "ticker_a", "ticker_b", "n_dates", "correlation"
    )


def _lsh_signature(n_words: int) -> Column:
    """Hash `vector` to one sign bit per random hyperplane, packed into `n_words` 64-bit bigints."""

    @arrow_udf("array<bigint>")
    def signature(vectors: pa.Array) -> pa.Array:
        matrix = to_numpy_array(vectors).astype(np.float32)
        planes = np.random.default_rng(0).standard_normal(
            (n_words, matrix.shape[1], 64), np.float32
        )
        sign_bits = [
            np.packbits(matrix @ word_planes > 0, axis=1) for word_planes in planes
        ]
        return to_list_array(np.hstack(sign_bits).view(np.int64))

    return signature("vector")


def _top_pairs_in_tile(tile: pa.Table, n_pairs: int, min_dates: int) -> pa.Table:
    matrix = Panel.of(tile).values[:-1]
    present = (~np.isnan(matrix)).astype(float)
    returns = np.nan_to_num(matrix)
    n_dates = present @ present.T
    sums = returns @ present.T
    sum_squares = returns**2 @ present.T
    with np.errstate(all="ignore"):
        centred_sum_squares = sum_squares - sums**2 / n_dates
        correlation = (returns @ returns.T - sums * sums.T / n_dates) / np.sqrt(
            centred_sum_squares * centred_sum_squares.T
        )
    has_variance = centred_sum_squares > 1e-12 * sum_squares
    pair_mask = np.triu((n_dates >= min_dates) & has_variance & has_variance.T, 1)
    if tile["low"][0] != tile["high"][0]:
        block = tile["block"].to_numpy()
        pair_mask &= block[:, None] != block

    a, b = np.nonzero(pair_mask)
    # Round so that equal correlations tie regardless of floating-point summation order.
    correlation = correlation[a, b].round(12).clip(-1, 1)
    top_indices = np.argsort(-correlation, kind="stable")[:n_pairs]
    return pa.table(
        {
            "universe_id": tile["universe_id"].take(a[top_indices]),
            "ticker_a": tile["ticker"].take(a[top_indices]),
            "ticker_b": tile["ticker"].take(b[top_indices]),
            "n_dates": n_dates[a[top_indices], b[top_indices]].astype(np.int64),
            "correlation": correlation[top_indices],
        }
    )
