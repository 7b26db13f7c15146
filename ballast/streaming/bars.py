"""Streaming jobs for broker bar frames. An invalid bar never overwrites an older valid one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ballast.operators import frames
from ballast.operators.momentum import compute_trailing_scores
from ballast.operators.ranking import top_n
from ballast.strategy import DEFAULT_STRATEGY, Strategy
from ballast.streaming.job import StreamJob


class QuoteIngest(StreamJob):
    """Upserts the latest valid bars into `live_quotes` and rejects into `live_quotes_rejects`."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.quotes = self.warehouse["live_quotes"]
        self.rejects = self.warehouse["live_quotes_rejects"]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df = frames.explode_frames(batch_df)
        self.rejects.upsert(frames.find_rejected_bars(bars_df))
        self.quotes.upsert(bars_df.filter(frames.is_storable()))

    def result(self) -> DataFrame:
        return frames.to_storage_schema(self.quotes.read(), "frame_id")


class LiveMomentum(StreamJob):
    """Maintains `live_scores` by recomputing each batch's ticker buckets from `live_closes`.

    Closes older than a ticker's trailing window are evicted, since they can never re-enter it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        strategy: Strategy = DEFAULT_STRATEGY,
    ) -> None:
        super().__init__(spark, folder)
        self.strategy = strategy
        self.closes, self.scores = (
            self.warehouse["live_closes"],
            self.warehouse["live_scores"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df = frames.explode_frames(batch_df).filter(frames.is_storable())
        if buckets := self.closes.upsert(bars_df, retain=self._last_window):
            scores_df = compute_trailing_scores(
                self.closes.read(buckets), self.strategy
            )
            self.scores.replace_partitions(scores_df, buckets)

    def result(self) -> DataFrame:
        return self.scores.read()

    def _last_window(self, closes_df: DataFrame) -> DataFrame:
        return top_n(closes_df, ["ticker"], [desc("date")], self.strategy.window)
