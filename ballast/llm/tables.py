"""Helpers to read corpus tables and to materialise, join and sample intermediate results."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ballast.operators.skew import with_bloom_flag
from ballast.session import new_scratch_path

MAX_BROADCAST_ROWS_KEY = "spark.ballast.maxBroadcastRows"

# The tables that `store` has written within the innermost `temporary_tables` block.
_temporary_tables: ContextVar[list[tuple[DataFrame, str]]] = ContextVar("temporary")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store(rows: DataFrame, compressed: bool = True) -> DataFrame:
    """Materialise `rows` as Parquet in the shared scratch directory and read them back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike one, it
    supports column pruning and counting without a scan. Pass `compressed=False` for packed hashes,
    which compress poorly.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    # Most stored values are hashes, which do not benefit from dictionary encoding.
    writer = rows.write.option("parquet.enable.dictionary", "false")
    writer.parquet(path, compression=None if compressed else "none")
    stored_df = spark.read.schema(rows.schema).parquet(path)
    _temporary_tables.get([]).append((stored_df, path))
    return stored_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete only the tables that `store` created within the block."""
    created_tables = []
    token = _temporary_tables.set(created_tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table, table_dir in created_tables:
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step` to materialise its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_tables = _temporary_tables.get([])
        with temporary_tables():
            result, created_tables = step(*args, **kwargs), _temporary_tables.get()
            if not created_tables or result is not created_tables[-1][0]:
                result = store(result)
            outer_tables.append(created_tables.pop())
        return result

    return wrapper


def choose_num_partitions(rows: DataFrame, num_items: int, items_per_task: int) -> int:
    """Return one partition per `items_per_task` items, with a minimum of two per core."""
    return max(
        num_items // items_per_task,
        2 * rows.sparkSession.sparkContext.defaultParallelism,
    )


def can_broadcast(table: DataFrame, num_rows: int) -> bool:
    """Return whether `num_rows` is within `spark.ballast.maxBroadcastRows`."""
    return num_rows <= int(
        table.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, "1000000")
    )


def broadcast_if_small(table: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to `table` if `num_rows` is within the limit. Assumes narrow rows.

    This avoids shuffling the other side of the join, which usually holds full texts. Above
    `spark.ballast.maxBroadcastRows`, Spark picks the join strategy; the result is the same.
    """
    return broadcast(table) if can_broadcast(table, num_rows) else table


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    join_key: str,
    num_rows: int,
    *,
    outer: bool = False,
) -> DataFrame:
    """Join wide `rows` to a materialised `table` of `num_rows` rows that matches only some of them.

    If the table is too large to broadcast, a Bloom filter on its keys keeps most unmatched rows out
    of the shuffle. With `outer`, unmatched rows are returned too, which may scan `rows` twice.
    """
    how = "left" if outer else "inner"
    flag_col = temp_column_name()
    if can_broadcast(table, num_rows):
        return rows.join(broadcast(table), join_key, how)
    flagged = with_bloom_flag(rows, table, [join_key], flag_col)
    joined = flagged.filter(col(flag_col)).join(table, join_key, how)
    if outer:
        joined = joined.unionByName(
            flagged.filter(~col(flag_col)), allowMissingColumns=True
        )
    return joined.drop(flag_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sanitise_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key() -> Column:
    """Return a document key that sorts by `doc_id` and tolerates null or duplicate ids.

    Null ids sort last. Rows share a key only if both their id and text match.
    """
    id_is_null = col("doc_id").isNull().alias("missing")
    return struct(
        id_is_null, col("doc_id").alias("doc_id"), xxhash64("text").alias("version")
    )


def uniform(*values: Column | str) -> Column:
    """Hash `values` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)


def bounded_sample(
    rows: DataFrame, size: int, sample_key: Column, *columns: Column | str
) -> DataFrame:
    """Return `columns` for up to `size` distinct rows with the smallest `sample_key` (0 to 1).

    Rows above a threshold are filtered out before the shuffle, so the amount of shuffled data does
    not grow with the number of tasks.
    """
    threshold = (2 * size + 50) / max(rows.count(), 1)
    candidates = (
        rows.filter(sample_key < threshold)
        .select(sample_key.alias("draw"), *columns)
        .distinct()
    )
    return candidates.orderBy("draw").limit(size).drop("draw")
