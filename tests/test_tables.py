"""Tests for table commits and the shared directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit, raise_error, when

from ballast import session
from ballast.sources.keyed import KeyedTable
from ballast.sources.tables import Table
from tests.support import make_df, rows_of

SCHEMA = "shelf int, item string"


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path, items) -> Table:
    table = Table(spark, tmp_path / "a table", SCHEMA, col("shelf"))
    table.replace(items((1, "a"), (2, "b"), (3, "c")))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Table(spark, tmp_path, SCHEMA).read()
    assert df.dtypes == [("shelf", "int"), ("item", "string")] and df.count() == 0


def test_replace_preserves_snapshot_for_existing_readers(table, items):
    snapshot_df = table.read()
    table.replace(items((9, "z")))
    assert rows_of(table.read()) == [(9, "z")] and snapshot_df.count() == 3


def test_replace_partitions_overwrites_or_clears_only_target_partitions(table, items):
    table.replace_partitions(items((1, "new")), [1, 2])
    assert rows_of(table.read()) == [(1, "new"), (3, "c")]
    assert rows_of(table.read([2, 3, 4])) == [(3, "c")]
    assert table.partitions() == ["1", "2", "3"]


def test_replace_partitions_rejects_rows_outside_target_partitions(table, items):
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(items((1, "new"), (3, "stray")), [1])
    assert rows_of(table.read(), "item") == [("a",), ("b",), ("c",)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = when(col("id") < 99, "x").otherwise(raise_error("disk full"))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace_partitions(
            spark.range(100).select(lit(1).alias("shelf"), failing_col.alias("item")),
            [1],
        )
    assert rows_of(table.read(), "item") == [("a",), ("b",), ("c",)]


def test_upsert_deduplicates_by_key_and_rewrites_only_affected_partitions(
    spark, tmp_path, items
):
    keyed_table = KeyedTable(
        spark, tmp_path, SCHEMA, col("shelf") % 2, ["shelf"], [desc("item")]
    )
    assert keyed_table.upsert(items((1, "b"), (2, "b"), (3, "b"))) == ["0", "1"]
    even_partition_dirs = keyed_table.folders([0])
    for _ in range(2):
        assert keyed_table.upsert(items((1, "a"), (3, "c"), (3, "c"), (5, "a"))) == [
            "1"
        ]
    assert (
        keyed_table.upsert(items()) == []
        and keyed_table.folders([0]) == even_partition_dirs
    )
    stored_df = spark.read.parquet(*keyed_table.read().inputFiles())
    assert rows_of(stored_df) == [(1, "b"), (2, "b"), (3, "c"), (5, "a")]


def test_only_fully_replaced_writes_are_listed_as_unused(table, items):
    (first_write_dir,) = Path(table.path, "data").iterdir()
    table.replace_partitions(items(), [1, 2])
    assert str(first_write_dir) not in table.unused_folders()
    table.replace_partitions(items(), [3])
    assert str(first_write_dir) in table.unused_folders() and first_write_dir.exists()


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a SparkSession stub, since these settings cannot be changed on a running session."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_stub_session("yarn", {session.CHECKPOINT_DIR: "hdfs:///shared/"})
    first = session.new_scratch_path(spark)
    second = session.new_scratch_path(spark)
    assert first != second and first.startswith("hdfs:///shared/ballast-")


def test_checkpoint_dir_is_required_outside_local_mode():
    local_spark = make_stub_session("local[2]", {})
    assert Path(session.get_shared_dir(local_spark)).is_dir()
    assert (
        session.get_shared_dir(local_spark)
        == local_spark.sparkContext.getCheckpointDir()
    )
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(make_stub_session("yarn", {}))
