"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ballast.cli import main
from ballast.plans.warehouse import Warehouse
from ballast.queries import streams, streams_sql
from ballast.sources import tables
from ballast.sources.inputs import SCHEMAS, InputTables
from ballast.streaming.bars import LiveMomentum, QuoteIngest
from ballast.streaming.orders import LimitTouches, OrderFills
from ballast.streaming.trades import AccountValues, MinuteBars
from tests.support import (
    assert_frames_equal,
    make_df,
    interrupted_at,
    moment,
    rows_of,
    run_duckdb_sql,
)

FEEDS = ("ticks", "bar_frames", "order_log")

# Number of table commits per micro-batch for each streaming query.
EXPECTED_COMMIT_COUNTS = {
    "stream_quotes_ingest": 2,
    "stream_momentum": 2,
    "stream_minute_bars": 2,
    "stream_account_value": 2,
    "stream_order_fills": 1,
    "stream_limit_touches": 3,
}

# Output tables whose rows map one-to-one to the query result.
RESULT_TABLES = {
    "stream_quotes_ingest": "live_quotes",
    "stream_momentum": "live_scores",
    "stream_minute_bars": "minute_bars",
    "stream_account_value": "account_values",
    "stream_limit_touches": "limit_touches",
}


def write_feed_batch(
    source_dir: str, target_dir: Path, batch_index: int, num_batches: int
) -> str:
    """Write one random split of each feed to `target_dir`, so that most rows arrive late."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in FEEDS:
            shuffled = np.random.default_rng(0).permutation(table.num_rows)
            pq.write_table(
                table.take(shuffled[batch_index::num_batches]),
                table_dir / f"{batch_index}.parquet",
            )
        elif batch_index == 0:
            pq.write_table(table, table_dir / "all.parquet")
    return str(target_dir)


@pytest.mark.parametrize("name", EXPECTED_COMMIT_COUNTS)
def test_stream_matches_batch_result_after_late_data_and_crashes(
    spark, awkward, tmp_path, name
):
    query = getattr(streams, name)
    reference_sql = getattr(streams_sql, name.upper())
    for batch_index in range(4):
        input_dir = write_feed_batch(awkward, tmp_path / "in", batch_index, 4)
        if batch_index < 3:
            failing_commit = min(batch_index + 1, EXPECTED_COMMIT_COUNTS[name])
            with interrupted_at(failing_commit), pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                query(spark, input_dir, str(tmp_path / "out"))
        assert_frames_equal(
            query(spark, input_dir, str(tmp_path / "out")),
            run_duckdb_sql(input_dir, reference_sql),
        )

    stored_df = Warehouse(spark, tmp_path / "out")[
        RESULT_TABLES.get(name, "order_states")
    ].read()
    keys_sql = (
        reference_sql
        if name in RESULT_TABLES
        else "SELECT DISTINCT order_id FROM order_log"
    )
    assert (
        spark.read.parquet(*stored_df.inputFiles()).count()
        == run_duckdb_sql(input_dir, keys_sql).num_rows
    )


def test_batch_reads_only_affected_hourly_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    def make_ticks(*times: str):
        rows = [
            (hash(t) % 10**9, "AAA", moment(f"2024-07-02 {t}"), 10.0, 1) for t in times
        ]
        return make_df(spark, SCHEMAS["ticks"], rows)

    order = {
        "record_id": 1,
        "order_id": 1,
        "symbol": "AAA",
        "side": "buy",
        "status": "new",
    }
    order |= {
        "order_type": "limit",
        "limit_price": 10.0,
        "submitted_at": moment("2024-07-02 11:50"),
    }
    orders_df = make_df(spark, SCHEMAS["order_log"], [order])
    bars_job = MinuteBars(spark, tmp_path / "bars")
    touches_job = LimitTouches(spark, tmp_path / "touches")
    full_day_df = make_ticks(*(f"{hour}:05" for hour in range(10, 16)))
    bars_job.apply(full_day_df, 0)
    touches_job.apply(LimitTouches.merge(orders_df.limit(0), full_day_df), 0)

    original_read, hours_read = tables.Table.read, []

    def spy_read(table, partitions=None):
        if table.path.endswith("live_ticks"):
            hours_read.append(
                {ts.hour for (ts,) in rows_of(original_read(table, partitions), "ts")}
            )
        return original_read(table, partitions)

    monkeypatch.setattr(tables.Table, "read", spy_read)
    bars_job.apply(make_ticks("12:05:30"), 1)
    touches_job.apply(LimitTouches.merge(orders_df, make_ticks()), 1)
    assert hours_read == [{12}, {12}, {11, 12}]
    assert rows_of(touches_job.result(), "touch_ts") == [(moment("2024-07-02 12:05"),)]
    main(["show", "minute_bars", "--output", bars_job.folder])
    assert capsys.readouterr().out.count("2024-07-02 12:05:00") == 1


def test_single_ticker_batch_reads_one_bucket_per_table(spark, tmp_path, monkeypatch):
    all_tickers = [f"T{n}" for n in range(40)]
    noon = moment("2024-07-02 12:00")
    positions_df = make_df(
        spark,
        SCHEMAS["positions"],
        [(n, ticker, "2") for n, ticker in enumerate(all_tickers)],
    )
    values_job = AccountValues(spark, positions_df, tmp_path / "values")
    momentum_job = LiveMomentum(spark, tmp_path / "scores")

    def apply_batch(tickers: list[str], price: float, batch_id: int) -> None:
        ticks = [
            (100 * batch_id + n, ticker, noon, price, 1)
            for n, ticker in enumerate(tickers)
        ]
        bars = [(ticker, price, price, price, price, 1) for ticker in tickers]
        values_job.apply(make_df(spark, SCHEMAS["ticks"], ticks), batch_id)
        momentum_job.apply(
            make_df(spark, SCHEMAS["bar_frames"], [(batch_id, noon, noon, bars)]),
            batch_id,
        )

    apply_batch(all_tickers, 1.0, 0)
    original_read = tables.Table.read
    partition_counts = []

    def spy_read(table, partitions=None):
        partition_counts.append(len(table.folders(partitions)))
        return original_read(table, partitions)

    monkeypatch.setattr(tables.Table, "read", spy_read)
    apply_batch(all_tickers[:1], 5.0, 1)
    assert set(partition_counts) == {1} and len(values_job.marks.partitions()) > 8
    assert rows_of(values_job.result(), "net_value") == [(2.0,)] * 39 + [(10.0,)]
    assert momentum_job.result().count() == 40


@pytest.mark.parametrize("name", EXPECTED_COMMIT_COUNTS)
def test_replaying_uncheckpointed_batch_is_idempotent(spark, awkward, tmp_path, name):
    query = getattr(streams, name)
    with interrupted_at(EXPECTED_COMMIT_COUNTS[name], published=True), pytest.raises(
        StreamingQueryException
    ):
        query(spark, awkward, str(tmp_path))
    assert_frames_equal(
        query(spark, awkward, str(tmp_path)),
        run_duckdb_sql(awkward, getattr(streams_sql, name.upper())),
    )


def test_duplicate_invalid_bars_are_quarantined_once(spark, awkward, tmp_path):
    for batch_index in range(3):
        input_dir = write_feed_batch(awkward, tmp_path, batch_index, 3)
    ingest_job = QuoteIngest(spark)
    ingest_job.catch_up(
        InputTables(spark, input_dir).stream("bar_frames", files_per_batch=1)
    )
    assert rows_of(ingest_job.rejects.read(), "frame_id", "ticker", "faults") == [
        (1000, None, ["ticker"]),
        (1001, "DDD", ["low"]),
        (1002, "EEE", ["high"]),
        (1003, "HHH", ["open"]),
    ]


def test_processing_time_trigger_consumes_feed_and_stays_active(
    spark, awkward, tmp_path
):
    for batch_index in range(2):
        input_dir = write_feed_batch(awkward, tmp_path, batch_index, 2)
    fills_job = OrderFills(spark)
    query = fills_job.start(
        InputTables(spark, input_dir).stream("order_log", 1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_frames_equal(
            fills_job.result(), run_duckdb_sql(awkward, streams_sql.STREAM_ORDER_FILLS)
        )
    finally:
        query.stop()
