"""Tables that support upserts and are deduplicated by key on write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ballast.operators.ranking import SortOrder, first_per_key
from ballast.operators.skew import get_batch_count
from ballast.sources.tables import Table, Transform


class KeyedTable(Table):
    """A table that keeps one row per key: the first of all upserted rows when sorted by `prefer`.

    Upserts are idempotent, and read and rewrite only the affected partitions. The key columns
    must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column,
        keys: Sequence[str],
        prefer: SortOrder,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.keys = keys
        self.prefer = prefer

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`, bounded by the calendar or bucket count."""
        return sorted(
            str(name) for (name,) in df.select(self.partition_by).distinct().collect()
        )

    def upsert(
        self,
        df: DataFrame,
        partitions: list[str] | None = None,
        retain: Transform = lambda df: df,
        rows_per_task: int | None = None,
    ) -> list[str]:
        """Upsert `df`, replacing an existing row when a new one ranks ahead of it by `prefer`.

        Returns the affected partitions, which may be passed as `partitions` if already known.
        `retain` filters the deduplicated rows of those partitions before they are written.

        By default each task sorts its entire input to deduplicate hot keys before the shuffle. When
        duplicates are rare, set `rows_per_task` to repartition by key to that target size instead.
        """
        affected_partitions = (
            self.partitions_of(df) if partitions is None else partitions
        )
        if affected_partitions:
            combined_df = self.read(affected_partitions).union(
                df.select(*self.schema.names)
            )
            if rows_per_task:
                combined_df = combined_df.repartition(
                    get_batch_count(combined_df, rows_per_task), *self.keys
                )
            self.replace_partitions(
                retain(first_per_key(combined_df, self.keys, self.prefer)),
                affected_partitions,
            )
        return affected_partitions
