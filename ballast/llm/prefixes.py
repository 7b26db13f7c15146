"""Split large groups of sets by their rarest tokens without losing any similar pair.

Texts generated from one template share all keys derived from it and differ only in the filled-in
values, which are the rare tokens within the group. With tokens ordered by ascending frequency in
the group, two similar sets must share a token early enough that the remaining tokens in both can
still reach the required overlap (prefix and positional filtering; Xiao et al., 2008).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, xxhash64

from ballast.llm.tables import broadcast_if_small, store
from ballast.operators.skew import skew_safe_join, repartition_by_keys


def prefix_buckets(
    members: DataFrame,
    percent: int,
    max_partner_size: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split groups into buckets (`group`, `id`, `host`) so every similar pair still shares one.

    `members` has columns `group`, `id` and `tokens` (distinct 64-bit values). Similar sets share at
    least `percent` of each set's tokens. `max_partner_size(size, overlap)` returns the size of the
    largest set that a set of `size` tokens can match with that overlap. In the bucket where two
    similar sets are paired, the smaller one is flagged as `host`.
    """

    def explode_tokens(df: DataFrame) -> DataFrame:
        exploded = df.select("group", "id", "size", explode("tokens"))
        return exploded.select(
            "group", "id", "size", xxhash64("group", "col").alias("bucket")
        )

    members = store(members.withColumn("size", F.size("tokens")))
    token_counts = store(
        explode_tokens(members).groupBy("bucket").count().filter(col("count") > 1)
    )
    size, max_overlap = col("size"), col("shared")
    by_frequency_desc = Window.partitionBy("group", "id").orderBy(
        desc("count"), "bucket"
    )
    prefixes = store(
        explode_tokens(repartition_by_keys(members, "group", "id"))
        .join(broadcast_if_small(token_counts, token_counts.count()), "bucket")
        .withColumn("shared", row_number().over(by_frequency_desc).cast("long"))
        .filter(100 * max_overlap >= percent * size.cast("long"))
        .select(
            "bucket", "id", "size", max_partner_size(size, max_overlap).alias("reach")
        )
    )
    size_bounds = prefixes.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    return (
        skew_safe_join(prefixes, size_bounds, ["bucket"])
        .filter((col("reach") >= col("smallest")) & (size <= col("farthest")))
        .select(
            col("bucket").alias("group"), "id", (col("reach") >= size).alias("host")
        )
    )
