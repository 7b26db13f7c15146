"""Streaming jobs for trade ticks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ballast.operators import broker, ticks
from ballast.operators.skew import skew_safe_join
from ballast.session import new_scratch_path
from ballast.streaming.job import StreamJob


class MinuteBars(StreamJob):
    """Maintains `minute_bars` by rebuilding each batch's hourly partitions from `live_ticks`."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.ticks, self.bars = (
            self.warehouse["live_ticks"],
            self.warehouse["minute_bars"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if hours := self.ticks.upsert(ticks.filter_priced_ticks(batch_df)):
            self.bars.replace_partitions(
                ticks.build_bars(self.ticks.read(hours), "minute"), hours
            )

    def result(self) -> DataFrame:
        return self.bars.read()


def _materialise_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Materialise `df` in shared storage, partitioned by `bucket` to allow partition pruning."""
    spark = df.sparkSession
    bucketed_df = df.withColumn("bucket", bucket.cast("string"))
    scratch_path = new_scratch_path(spark)
    bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
        scratch_path
    )
    return spark.read.schema(bucketed_df.schema).parquet(scratch_path)


class AccountValues(StreamJob):
    """Maintains each ticker's latest trade in `marks` and updates the affected `account_values`.

    A batch reads only the buckets for its tickers, the accounts holding them and their holdings.
    """

    def __init__(
        self, spark: SparkSession, positions: DataFrame, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.marks, self.values = (
            self.warehouse["marks"],
            self.warehouse["account_values"],
        )
        self.by_ticker = _materialise_by_bucket(
            broker.parse_holdings(positions), self.marks.partition_by
        )
        self.by_account = _materialise_by_bucket(
            self.by_ticker, self.values.partition_by
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def filter_holdings(
            holdings_df: DataFrame, buckets: list[str], keys_df: DataFrame
        ) -> DataFrame:
            pruned_df = holdings_df.filter(col("bucket").isin(buckets))
            return skew_safe_join(
                pruned_df, keys_df.distinct(), keys_df.columns, "left_semi"
            )

        trades_df = ticks.filter_priced_ticks(batch_df)
        repriced_df = filter_holdings(
            self.by_ticker, self.marks.upsert(trades_df), trades_df.select("ticker")
        )
        buckets = self.values.partitions_of(repriced_df)
        affected_df = filter_holdings(
            self.by_account, buckets, repriced_df.select("account_id")
        )
        values_df = (
            skew_safe_join(
                affected_df,
                self.marks.read(self.marks.partitions_of(affected_df)),
                ["ticker"],
            )
            .groupBy("account_id")
            .agg(
                count("*").alias("n_marked"),
                F.sum(col("qty") * col("price")).alias("net_value"),
                F.max("ts").alias("marked_at"),
                lit(batch_id).alias("batch_id"),
            )
        )
        self.values.upsert(values_df, buckets)

    def result(self) -> DataFrame:
        return self.values.read().drop("batch_id")
