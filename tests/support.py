"""Helpers for building input tables and comparing results."""

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballast.operators.skew import MAX_GROUP_ROWS
from ballast.sources.inputs import SCHEMAS
from ballast.sources.tables import Table

# Force large-data code paths on small tables: treat every group as skewed, and never auto-broadcast.
LARGE_DATA_SETTINGS = {
    MAX_GROUP_ROWS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle bytes its jobs write."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def run_concurrently(
    action: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `action` to completion for each name, using threads as small Spark jobs mostly wait."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(action, name) for name in names}


class Interrupted(Exception):
    """Raised to simulate a crash."""


@contextmanager
def interrupted_at(step: int, published: bool = False) -> Iterator[None]:
    """Simulate a crash just before the block's `step`-th table commit, or after if `published`."""
    original_publish = Table._publish
    call_counter = count(1)

    def publish_with_failure(table, folders):
        should_crash = next(call_counter) == step
        if published or not should_crash:
            original_publish(table, folders)
        if should_crash:
            raise Interrupted

    with patch.object(Table, "_publish", publish_with_failure):
        yield


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def weekdays(start: str, periods: int) -> list[dt.date]:
    return [timestamp.date() for timestamp in pd.bdate_range(start, periods=periods)]


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(input_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def run_duckdb_sql(input_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in `input_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are none.
            source = f"read_parquet('{files}', can_have_nan = true)"
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
        return pa.table(conn.sql(statement))


def to_pandas(df: DataFrame | pa.Table) -> pd.DataFrame:
    return (df.toArrow() if isinstance(df, DataFrame) else df).to_pandas()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use rtol = atol = 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for left, right in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert left == right
    for name in float_cols:
        left, right = actual[name], expected[name]
        np.testing.assert_allclose(
            left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=name
        )
        assert left.is_null().equals(right.is_null()), f"{name} mixes up null and NaN"
