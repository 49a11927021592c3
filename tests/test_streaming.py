"""Tests for streaming queries under restarts, replayed micro-batches and late-arriving data."""

import random
from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.operators.forecasts import get_latest_valid_intervals
from quotemill.plans.refresh import fail_before_publish
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import bars, bars_sql, inbox, merging, monitors, monitors_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    day,
    make_df,
    run_sql,
    write_inputs,
)

INPUTS = generate_edge_case_tables(seed=1)


def follow_breaches(warehouse: Warehouse, folder: str) -> None:
    forecasts_df = make_df(
        warehouse.spark, "issued_forecasts", INPUTS["issued_forecasts"]
    )
    monitors.follow_breaches(
        warehouse, folder, get_latest_valid_intervals(forecasts_df)
    )


STREAMS = {
    bars.QUOTED_BARS: (bars.follow_quotes, bars_sql.STREAM_INGEST_QUOTES),
    bars.CURRENT_BARS: (bars.follow_bars, bars_sql.STREAM_UPSERT_BARS),
    bars.ANALYSIS: (bars.follow_analysis, bars_sql.STREAM_MARKET_ANALYSIS),
    bars.FORECAST: (bars.follow_forecasts, bars_sql.STREAM_FORECAST_REFRESH),
    bars.ALERTS: (bars.follow_alerts, bars_sql.STREAM_RETURN_ALERTS),
    bars.CLOSE_HISTORY: (bars.follow_close_history, bars_sql.STREAM_CLOSE_HISTORY),
    monitors.HOURLY_QUALITY: (
        monitors.follow_quality,
        monitors_sql.STREAM_QUALITY_WINDOWS,
    ),
    monitors.SILENCES: (monitors.follow_silences, monitors_sql.STREAM_SILENT_FEEDS),
    monitors.BREACHES: (follow_breaches, monitors_sql.STREAM_FORECAST_BREACHES),
}


@pytest.fixture
def arrive(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes rows to a new inbox file and returns the inbox path."""
    folder = tmp_path / "inbox"
    folder.mkdir()

    def write_batch(rows: list[dict], table: str = "bar_deliveries") -> str:
        pq.write_table(
            make_arrow_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return str(folder)

    return write_batch


def make_delivery(
    delivery_id: int, on: int, close: float, hour: int = 0, stock: str | None = "A"
) -> dict:
    fetched_at = day(200) + timedelta(hours=hour)
    ids = {"delivery_id": delivery_id, "run_id": 1, "feed_id": 1}
    timestamps = {"date": day(on), "fetched_at": fetched_at, "received_at": fetched_at}
    return {**ids, **timestamps, "stock": stock, "close": close}


@pytest.mark.parametrize("table", STREAMS)
def test_replaying_applied_but_uncommitted_batch_is_idempotent(
    warehouse, arrive, tmp_path, monkeypatch, table
):
    def drain_with_failure(warehouse, name, stream, apply_batch, **options):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        inbox.drain(warehouse, name, stream, apply_then_fail, **options)

    run_stream, reference_sql = STREAMS[table]
    source = "quote_documents" if table == bars.QUOTED_BARS else "bar_deliveries"
    run_stream(warehouse, arrive(INPUTS[source][::2], source))
    folder = arrive(INPUTS[source][1::2], source)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(bars, "drain", drain_with_failure)
        patch.setattr(monitors, "drain", drain_with_failure)
        run_stream(warehouse, folder)
    run_stream(Warehouse(warehouse.spark, warehouse.root), folder)
    assert_rows_equal(
        warehouse.read(table),
        run_sql(write_inputs(tmp_path, **INPUTS), reference_sql)[1],
    )


def test_replay_ingests_multiple_batches_exactly_once(spark, small_data, warehouse):
    first_run_df = bars.stream_ingest_quotes(spark, small_data, warehouse.root)
    state = warehouse.state(bars.QUOTED_BARS)
    assert len(state.parts) == inbox.REPLAY_ROUNDS
    assert_rows_equal(
        bars.stream_ingest_quotes(spark, small_data, warehouse.root), first_run_df
    )
    assert warehouse.state(bars.QUOTED_BARS) == state


def test_batch_compaction_does_not_drop_or_duplicate_rows(warehouse, monkeypatch):
    monkeypatch.setattr(merging, "PARTS_PER_FUSION", 3)
    # The first three batches are empty; batches 3 and 9 are replayed.
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10]:
        batch_df = warehouse.spark.range(
            batch_id, batch_id + (batch_id > 2), numPartitions=1
        )
        warehouse.append(
            "log", batch_df, merging.prepare_batch_partition(warehouse, batch_id, "log")
        )
    assert set(warehouse.state("log").parts) == {"batch-0", "batch-9", "batch-10"}
    assert_rows_equal(warehouse.read("log"), zip(range(3, 11)))


def test_alert_is_withdrawn_exactly_once_when_late_bar_fills_gap(
    spark, warehouse, arrive
):
    bars.follow_alerts(
        warehouse, arrive([make_delivery(1, on=1, close=100), make_delivery(2, 3, 150)])
    )
    assert_rows_equal(warehouse.read(bars.ALERTS), [("A", day(3), 150, 100, 50)])
    folder = arrive([make_delivery(3, on=2, close=125)])
    with pytest.raises(StreamingQueryException):
        failing_warehouse = Warehouse(
            spark, warehouse.root, fail_before_publish(bars.ALERTS)
        )
        bars.follow_alerts(failing_warehouse, folder)
    bars.follow_alerts(warehouse, folder)
    assert_rows_equal(warehouse.read(bars.ALERTS), [])
    assert_rows_equal(
        warehouse.read(bars.ALERT_EVENTS).select("batch", "event", "date"),
        [(0, "RAISED", day(3)), (1, "WITHDRAWN", day(3))],
    )


def test_late_delivery_splits_history_version(warehouse, arrive):
    earliest, late_arrival, latest = (
        make_delivery(n, on=1, close=c, hour=n) for n, c in enumerate([10, 11, 10])
    )
    bars.follow_close_history(warehouse, arrive([earliest, latest]))
    assert warehouse.read(bars.CLOSE_HISTORY).count() == 1
    bars.follow_close_history(warehouse, arrive([late_arrival]))
    first_ts, second_ts, third_ts = (
        delivery["fetched_at"] for delivery in (earliest, late_arrival, latest)
    )
    assert_rows_equal(
        warehouse.read(bars.CLOSE_HISTORY).drop("stock", "date"),
        [(10, first_ts, second_ts), (11, second_ts, third_ts), (10, third_ts, None)],
    )


@pytest.mark.parametrize("hours", [5, 72])
def test_feed_state_stores_one_row_per_activity_session(warehouse, arrive, hours):
    rng, seen_hours = random.Random(hours), {0, hours}
    for _ in range(3):
        batch_hours = [
            0,
            hours,
            *(rng.randrange(2 * hours, 30 * hours) for _ in range(15)),
        ]
        folder = arrive(
            [make_delivery(hour, on=1, close=1, hour=hour) for hour in batch_hours]
        )
        monitors.follow_silences(warehouse, folder, hours)
        seen_hours.update(batch_hours)
        gaps = [
            (end - start,)
            for start, end in pairwise(sorted(seen_hours))
            if end - start > hours
        ]
        assert_rows_equal(
            warehouse.read(monitors.SILENCES).select("silent_hours"), gaps
        )
        assert gaps and warehouse.read(monitors.FEED_ACTIVITY).count() == len(gaps) + 1
    with pytest.raises(ValueError, match=f"{hours} hours"):
        monitors.follow_silences(warehouse, folder, hours - 1)


def test_upsert_ignores_stale_delivery_and_skips_unaffected_months(warehouse, arrive):
    bars.follow_bars(
        warehouse,
        arrive([make_delivery(1, 1, 10), make_delivery(2, on=40, close=20, hour=5)]),
    )
    partitions = warehouse.state(bars.CURRENT_BARS).parts
    (january_label,) = (label for label in partitions if label.startswith("2024-1_"))
    stale = make_delivery(3, on=40, close=19)
    missing_stock = make_delivery(4, on=1, close=1, stock=None)
    bars.follow_bars(warehouse, arrive([stale, missing_stock]))
    assert_rows_equal(warehouse.read(bars.CURRENT_BARS).select("close"), [(10,), (20,)])
    assert (
        warehouse.state(bars.CURRENT_BARS).parts[january_label]
        == partitions[january_label]
    )
    rejected_df = warehouse.read(bars.REJECTED_DELIVERIES)
    assert_rows_equal(
        rejected_df.select("delivery_id", "reason"), [(4, "MISSING_STOCK")]
    )


def test_delivery_batch_is_scanned_only_twice(spark, warehouse, arrive, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    deliveries_df = make_df(
        spark,
        "bar_deliveries",
        [make_delivery(1, 1, 10), make_delivery(2, 1, 1, stock=None)],
    )
    batch_df = spark.createDataFrame(
        deliveries_df.rdd.map(count_read), deliveries_df.schema
    )
    monkeypatch.setattr(
        bars,
        "drain",
        lambda warehouse, name, stream, apply_batch: apply_batch(batch_df, 0),
    )
    bars.follow_bars(warehouse, arrive([]))
    assert rows_read.value == 2 * deliveries_df.count()


def test_empty_and_null_key_batches_leave_bars_unchanged(warehouse, arrive):
    bars.follow_bars(warehouse, arrive([]), buckets=1)
    bars.follow_bars(warehouse, arrive([make_delivery(1, on=1, close=10)] * 2))
    partitions = warehouse.state(bars.CURRENT_BARS).parts
    missing_stock = make_delivery(2, 1, 1, stock=None)
    missing_date = make_delivery(3, 1, 1) | {"date": None}
    for rows in ([missing_stock, missing_stock, missing_date], []):
        bars.follow_bars(warehouse, arrive(rows))
    assert warehouse.state(bars.CURRENT_BARS).parts == partitions
    assert_rows_equal(
        warehouse.read(bars.CURRENT_BARS).select("delivery_id", "close"), [(1, 10)]
    )
    assert_rows_equal(
        warehouse.read(bars.REJECTED_DELIVERIES).select("delivery_id", "reason"),
        [(2, "MISSING_STOCK"), (2, "MISSING_STOCK"), (3, "MISSING_DATE")],
    )


def test_analysis_evicts_bars_outside_lookback_window(warehouse, arrive):
    initial_deliveries = [make_delivery(n, on=n, close=n) for n in range(1, 91)] + [
        make_delivery(0, 1, 500, stock="B")
    ]
    bars.follow_analysis(warehouse, arrive(initial_deliveries))
    bars.follow_analysis(warehouse, arrive([make_delivery(91, on=91, close=91)]))
    assert_rows_equal(
        warehouse.read(bars.ANALYSIS).select("close"), zip([*range(2, 92), 500])
    )


@pytest.mark.parametrize(
    "table",
    [bars.CURRENT_BARS, bars.ANALYSIS, bars.FORECAST, bars.ALERTS, bars.CLOSE_HISTORY],
)
def test_single_stock_batch_does_not_read_or_rewrite_other_buckets(
    warehouse, arrive, tmp_path, table
):
    def get_bucket_folders() -> dict[tuple[str, str], str]:
        states = {name: warehouse.state(name) for name in warehouse.table_names()}
        return {
            (name, label.rpartition("_")[2]): folder
            for name, state in states.items()
            for label, folder in state.parts.items()
            if not label.startswith("batch-")
        }

    run_stream, _ = STREAMS[table]
    rows = [
        make_delivery(n, on=n % 3 + 1, close=2**n, stock=f"S{n // 3}")
        for n in range(48)
    ]
    run_stream(warehouse, arrive(rows), buckets=4)
    target_bucket = str(
        warehouse.spark.sql("SELECT pmod(xxhash64('S0'), 4)").first()[0]
    )
    folders_before = get_bucket_folders()
    assert len({bucket for _, bucket in folders_before}) == 4
    # Deliberately corrupt the other buckets so that reading any of them fails.
    for folder in (
        folder
        for (_, bucket), folder in folders_before.items()
        if bucket != target_bucket
    ):
        for path in (tmp_path / "warehouse" / folder).glob("*.parquet"):
            path.write_bytes(b"?" * path.stat().st_size)

    folder = arrive([make_delivery(99, on=4, close=50, stock="S0")])
    run_stream(warehouse, folder)
    changed_buckets = {
        key
        for key, bucket_folder in get_bucket_folders().items()
        if bucket_folder != folders_before[key]
    }
    assert changed_buckets == {key for key in folders_before if key[1] == target_bucket}
    with pytest.raises(ValueError, match="4 buckets"):
        run_stream(warehouse, folder, buckets=5)
