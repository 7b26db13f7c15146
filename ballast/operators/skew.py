"""Utilities for detecting hot keys and mitigating data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

MAX_GROUP_ROWS = "spark.ballast.maxGroupRows"

# Up to this size, processing a group in one task is faster than splitting it.
MIN_HOT_GROUP_ROWS = 50_000

HOT_GROUP_SAMPLE_ROWS = 200

# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19


def get_task_count(df: DataFrame) -> int:
    """Return the greater of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_batch_count(df: DataFrame, rows_per_batch: float) -> int:
    """Return the batch count for at most `rows_per_batch` rows each, as a multiple of the task count."""
    num_tasks = get_task_count(df)
    return num_tasks * (int(df.count() / rows_per_batch) // num_tasks + 1)


def get_max_group_rows(df: DataFrame, total_rows: int = 0) -> int:
    """Return the hot-group threshold: the configured value, or else one task's share of `total_rows`."""
    default_threshold = max(
        MIN_HOT_GROUP_ROWS, total_rows // max(get_task_count(df), 8)
    )
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS, str(default_threshold)))


def has_hot_group(df: DataFrame, *keys: Column | str, fan_out: int = 1) -> bool:
    """Return whether any group is too large for one task once each row expands to `fan_out` rows.

    Triggers a count that reads only the key columns.
    """
    group_sizes = df.groupBy(*keys).agg((count("*") * fan_out).alias("size"))
    max_size, total_rows = group_sizes.agg(F.max("size"), F.sum("size")).first()
    return max_size is not None and max_size > get_max_group_rows(df, total_rows)


def approx_has_hot_group(df: DataFrame, *keys: str) -> bool:
    """Approximate `has_hot_group` to within about 10%, using a small sample to minimise the shuffle.

    This is accurate enough to choose between plans that produce the same result.
    """
    scale_factor = max(get_max_group_rows(df) // HOT_GROUP_SAMPLE_ROWS, 1)
    return has_hot_group(
        df.select(*keys).sample(1 / scale_factor, seed=0), *keys, fan_out=scale_factor
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a derived `lookup_df` that grows with the data.

    Spark broadcasts a side that is small enough, and otherwise splits skewed partitions. However,
    it only splits them if both sides come directly from a shuffle (a table just aggregated on the
    join keys does not) and no downstream step relies on the partitioning. Adding a hash of the
    keys as an extra join key matches the same rows and satisfies both conditions.
    """
    left, right = (side.withColumn("_hash", F.hash(*keys)) for side in (df, lookup_df))
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for rows whose `keys` occur in `keys_df` and for false positives.

    The keys must have the same types on both sides. They are broadcast as a Bloom filter, so `df`
    is not shuffled. The false positive rate is about 2% at three million keys.
    """
    key_hash = xxhash64(*keys)
    word_col = f"{flag_col}_word"
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(flag_col)
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    return probed.withColumn(
        flag_col, col(flag_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(word_col)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by `with_bloom_flag`; a later join to `keys_df` must drop false positives."""
    return (
        with_bloom_flag(df, keys_df, keys, "_passes").filter("_passes").drop("_passes")
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all tasks, for work too compute-heavy to size partitions by bytes."""
    return df.repartition(get_task_count(df), *keys)


def salt_groups(
    df: DataFrame, keys: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Salt each group by size, hashing `member_col` into `blocks` blocks of about `block_size` rows."""
    block_counts = df.groupBy(*keys).agg(ceil(count("*") / block_size).alias("blocks"))
    return skew_safe_join(df, block_counts, keys).withColumn(
        "block", pmod(xxhash64(member_col), "blocks")
    )


def fan_out_join(
    members: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    member_col: str,
    fan_out: int,
) -> DataFrame:
    """Join each member to its group's `details`, of which there are about `fan_out` rows.

    Spark detects skew from join input sizes, which misses joins where each row expands to hundreds.
    The members of a large group are therefore salted, and its details replicated to every block.
    """
    salted = salt_groups(
        members,
        keys,
        member_col,
        max(get_max_group_rows(members) // max(fan_out, 1), 1),
    )
    salted_keys = [*keys, "block"]
    # Each of these groups fills a whole task, so there are few enough to broadcast.
    large_groups = salted.filter(col("blocks") > 1).select(*keys, "blocks").distinct()
    replicated = details.join(broadcast(large_groups), [*keys], "left").withColumn(
        "block", explode(sequence(lit(0), coalesce("blocks", lit(1)) - 1))
    )
    left, right = (
        repartition_by_keys(side.drop("blocks"), *salted_keys)
        for side in (salted, replicated)
    )
    return left.join(right.hint("shuffle_hash"), salted_keys).drop("block")


def replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Split the pairwise comparison of each group's members into tiles of bounded size.

    A tile is a pair of blocks (`low`, `high`). Each member is replicated to every tile that
    includes its own `block`. A small group has a single tile.
    """
    return (
        salt_groups(df, keys, member_col, block_size)
        .withColumn("_other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "_other"), "high": greatest("block", "_other")}
        )
        .drop("blocks", "_other")
    )
