"""Skew-safe top-N, row numbers, ranks and running sums that can spread a group across tasks.

A sort order must uniquely order the rows of a group, except for exact duplicates.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ballast.operators.skew import has_hot_group, skew_safe_join, get_task_count
from ballast.session import materialise

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `output_col`.

    Spark pushes the limit below the shuffle, so no task sends more than `n` rows of a group. Above
    the window group limit threshold it does not, so hot groups are range-partitioned instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    split = n > threshold and has_hot_group(df, *keys)
    return with_row_number(df, keys, order_by, output_col, split=split).filter(
        col(output_col) <= n
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group in sort order."""
    return top_n(df, keys, order_by, 1, "_first").drop("_first")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    *,
    split: bool,
) -> DataFrame:
    """Number each group's rows from 1. With `split`, a group may span any number of tasks."""
    if split:
        return with_running_sums(df, keys, order_by, {output_col: lit(1)}, split=True)
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    *,
    split: bool,
) -> DataFrame:
    """Add `running` sums and `totals` within each group. The amounts must not be null.

    Without `split` this is a plain window. With it, the rows are range-partitioned evenly across
    group boundaries. Each partition is summed independently, then offset by its group's sum over
    the preceding partitions.
    """
    totals = totals or {}
    if not split:
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in running.items()
            }
            | {
                name: F.sum(amount).over(group_window)
                for name, amount in totals.items()
            }
        )

    partitioned = _range_partition(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in running.items()))
        .withColumns({name: F.sum(name).over(preceding_window) for name in running})
        .dropna(subset=list(running))
        .select(*keys, "_slice", struct(*running).alias("_carried"))
    )
    repartitioned = partitioned.repartitionById(get_task_count(df), "_slice")
    summed = with_running_sums(
        repartitioned, ["_slice", *keys], ["_place"], running, split=False
    )
    # Only a partition's first group can start earlier, so `offsets` has at most one row for each.
    summed = summed.join(broadcast(offsets), [*keys, "_slice"], "left").withColumns(
        {name: col(name) + zeroifnull(col("_carried")[name]) for name in running}
    )
    if totals:
        total_aggs = (F.sum(amount).alias(name) for name, amount in totals.items())
        summed = skew_safe_join(
            summed, partitioned.groupBy(*keys).agg(*total_aggs), keys
        )
    return summed.select(*df.columns, *running, *totals)


def sort_with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, split_ties: bool = True
) -> DataFrame:
    """Sort all rows and number them from 1, with one shuffle and no single-partition window."""
    partitioned = _range_partition(df, order_by, split_ties)
    partition_stats = partitioned.groupBy("_slice").agg(
        F.min("_place").alias("first"), count("*").alias("n")
    )
    partition_stats = partition_stats.toArrow().sort_by("_slice")
    first_ids = partition_stats["first"].to_numpy()
    counts = partition_stats["n"].to_numpy()
    offsets = pa.table(
        {
            "_slice": partition_stats["_slice"],
            "_shift": counts.cumsum() - counts + 1 - first_ids,
        }
    )
    # `offsets` has one row per partition, so it is safe to broadcast.
    with_offsets = partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_slice", "left"
    )
    return with_offsets.select(
        (col("_place") + col("_shift")).alias(output_col), *df.columns
    )


def compute_mean_ranks(
    df: DataFrame, keys: Sequence[str], *value_cols: str, split: bool
) -> DataFrame:
    """Replace each of `value_cols` with its rank in the group; ties share their mean rank."""
    if not split:
        for value_col in value_cols:
            window = Window.partitionBy(*keys).orderBy(value_col)
            df = df.withColumn(
                value_col, (rank().over(window) + count("*").over(window)) / 2
            )
        return df

    ranked = df = materialise(df)
    for value_col in value_cols:
        value_counts = materialise(df.groupBy(*keys, value_col).count())
        value_counts = with_running_sums(
            value_counts, keys, [value_col], {"_last": col("count")}, split=True
        )
        mean_rank = col("_last") - (col("count") - 1) / 2
        ranks = value_counts.select(*keys, value_col, mean_rank.alias("_rank"))
        ranked = (
            skew_safe_join(ranked, ranks, [*keys, value_col])
            .drop(value_col)
            .withColumnRenamed("_rank", value_col)
        )
    return ranked


def _range_partition(
    df: DataFrame, order_by: SortOrder, split_ties: bool = True
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID `_slice` and a row ID `_place`.

    Row IDs are consecutive within a partition. Partition bounds come from a sample, so the result
    is materialised before anything relies on them.
    """
    if split_ties:
        # Sort first so that a retried task assigns each row the same ID, and so the same partition.
        df = (
            df.sortWithinPartitions(*order_by)
            .withColumn("_copy", monotonically_increasing_id())
            .repartitionByRange(*order_by, "_copy")
            .drop("_copy")
        )
    else:
        df = df.repartitionByRange(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialise(df.sortWithinPartitions(*order_by).withColumns(position_cols))
