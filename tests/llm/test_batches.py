"""Tests for Python worker batch limits, oversized values and intermediate table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit, repeat

from ballast.llm.batches import map_chunks
from ballast.llm.settings import (
    CORPUS_SETTINGS,
    MAX_BATCH_BYTES_KEY,
    SHUFFLE_CLEANUP_KEY,
    entry_point,
)
from ballast.llm.tables import store, stores_result
from tests.support import rows_of, settings

BATCH_BYTES = int(CORPUS_SETTINGS[MAX_BATCH_BYTES_KEY])


def lengths(spark):
    text = repeat(lit("x"), (col("id") * BATCH_BYTES).cast("int"))
    byte_length = map_chunks(
        text, lambda: lambda texts: pc.binary_length(texts), pa.int32()
    )
    return store(spark.range(3).select(byte_length))


@pytest.mark.parametrize("own_limit", [None, "1000"])
def test_value_exceeding_batch_limit_is_not_truncated(spark, own_limit):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1000"}):
        if own_limit is None:
            spark.conf.unset(MAX_BATCH_BYTES_KEY)
        assert rows_of(entry_point(lengths)(spark)) == [
            (n * BATCH_BYTES,) for n in range(3)
        ]
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == (own_limit or str(BATCH_BYTES))
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_operators_preserve_session_config(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1000"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        original_conf = spark.conf.getAll
        lengths(spark)
        assert spark.conf.getAll == original_conf


def test_stores_result_deletes_only_intermediate_tables(spark):
    def get_table_folder(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    intermediate_folders = []

    @stores_result
    def run_step(df, depth):
        intermediate_df = run_step(df, depth - 1) if depth else store(df)
        intermediate_folders.append(get_table_folder(intermediate_df))
        return intermediate_df.select("id")

    input_df = store(spark.range(5))
    result = run_step(input_df, 2)
    assert len(intermediate_folders) == 3 and not any(
        folder.exists() for folder in intermediate_folders
    )
    assert rows_of(result) == rows_of(input_df) == [(n,) for n in range(5)]
    assert rows_of(stores_result(store)(input_df)) == rows_of(input_df)
