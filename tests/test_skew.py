"""Tests that skew-aware operators split hot keys without changing the results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from ballast.operators import ranking, skew, touches
from ballast.queries import streams_sql
from ballast.sources.inputs import InputTables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_frames_equal,
    to_pandas,
    rows_of,
    run_duckdb_sql,
    settings,
)


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the rows have key 0 and a third share one (key, value) pair."""
    row_id = col("id")
    return spark.range(6000).select(
        "id",
        when(row_id < 3000, 0).otherwise(row_id % 97).alias("key"),
        when(row_id < 2000, 5).otherwise(xxhash64(row_id) % 50).alias("value"),
    )


def test_group_is_hot_only_above_row_threshold(spark, rows):
    with settings(spark, {skew.MAX_GROUP_ROWS: "3000"}):
        assert skew.has_hot_group(rows, "key") and not skew.has_hot_group(rows, "value")


def test_sampling_detects_only_hot_groups(spark, rows):
    with settings(spark, {skew.MAX_GROUP_ROWS: "1500"}):
        assert skew.approx_has_hot_group(rows, "key") and not skew.approx_has_hot_group(
            rows, "id"
        )


def test_fan_out_join_distributes_hot_key_across_tasks(spark):
    accounts = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id % 100) AS book")
    balances = spark.range(100 * 30).selectExpr("id % 100 AS book", "id AS balance")
    with settings(spark, {skew.MAX_GROUP_ROWS: "300"}):
        joined = skew.fan_out_join(accounts, balances, ["book"], "id", 30)
    assert_frames_equal(joined, accounts.join(balances, "book"))
    partition_ids = (
        to_pandas(joined.withColumn("task", spark_partition_id()))
        .query("book == 0")
        .task
    )
    assert (
        partition_ids.nunique() > 5
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )


def test_split_running_sums_match_window_sums(rows):
    sums = {"so_far": col("value"), "n": lit(1)}, {"total": col("value")}
    order_by = [desc("value"), "id"]
    assert_frames_equal(
        *(
            ranking.with_running_sums(rows, ["key"], order_by, *sums, split=split)
            for split in (True, False)
        )
    )


@pytest.mark.parametrize("split", [True, False])
def test_ties_share_their_mean_rank(rows, split):
    expected = to_pandas(rows).set_index("id").groupby("key").value.rank()
    ranked = to_pandas(
        ranking.compute_mean_ranks(rows, ["key"], "value", split=split)
    ).set_index("id")
    assert ranked.value.to_dict() == expected.to_dict()


def test_duplicates_get_consecutive_row_numbers_across_partitions(rows):
    numbered = ranking.sort_with_row_number(rows.drop("id"), ["key", "value"], "n")
    result = to_pandas(numbered.withColumn("task", spark_partition_id()))
    np.testing.assert_array_equal(result.n, np.arange(1, 6001))
    assert list(zip(result.key, result.value)) == rows_of(rows, "key", "value")
    assert result.task.value_counts().max() < 1200


def test_top_n_ranks_hot_key_correctly_for_large_n(rows):
    top = ranking.top_n(rows, ["key"], ["id"], 2500)
    assert rows_of(top.where("key = 0"), "id", "rank") == [
        (i, i + 1) for i in range(2500)
    ]


def test_join_to_aggregate_splits_skewed_partition(spark, rows):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with settings(spark, skew_join_conf):
        joined = skew.skew_safe_join(rows, rows.groupBy("key").count(), ["key"])
        partition_ids = (
            to_pandas(joined.withColumn("task", spark_partition_id()))
            .query("key == 0")
            .task
        )
    assert len(partition_ids) > 3000 > 2 * partition_ids.value_counts().max()


def test_tiling_generates_each_pair_once_with_bounded_tile_size(rows):
    tiled = to_pandas(
        skew.replicate_to_tiles(rows.where("id % 20 = 0"), ["key"], "id", 25)
    )
    assert tiled.groupby(["key", "low", "high"]).size().max() < 75
    pairs = tiled.merge(tiled, on=["key", "low", "high"])
    pairs = pairs.query("id_x < id_y and (block_x != block_y or low == high)")
    group_sizes = tiled.groupby("key").id.nunique()
    assert len(pairs) == (group_sizes * (group_sizes - 1) / 2).sum()
    assert not pairs.duplicated(["id_x", "id_y"]).any()


@pytest.mark.parametrize("ticks_per_cell", [64, 1])
def test_first_touches_are_independent_of_time_bucket_size(
    spark, market, ticks_per_cell
):
    inputs = InputTables(spark, market)
    orders = touches.filter_new_limit_orders(inputs["order_log"])
    actual = touches.find_first_touches(
        orders, inputs["ticks"], ticks_per_cell=ticks_per_cell
    )
    assert_frames_equal(
        actual, run_duckdb_sql(market, streams_sql.STREAM_LIMIT_TOUCHES)
    )
