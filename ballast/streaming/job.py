"""Base class that handles query execution and table storage for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballast.plans.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job with a dedicated `folder`, by default a new path in shared storage.

    The directory holds the job's checkpoint and tables, which a `Warehouse` opens by name.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.warehouse = Warehouse(spark, folder)
        self.folder = self.warehouse.folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the job's result."""
        self.start(stream_df).awaitTermination()
        return self.result()
