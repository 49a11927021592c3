"""Streams that maintain the bar tables and the tables derived from them.

Upserting the latest record for each bar is idempotent and independent of arrival order. Derived
rows are recomputed from those bars, so all these batches are safe to retry.

Tables are hash-partitioned by stock into ``buckets``, and per-bar tables are also partitioned by
month. A batch reads and rewrites only the partitions that its rows belong to.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.keys import HAS_BAR_KEY
from quotemill.functions.prices import is_large_move
from quotemill.models import drift
from quotemill.operators.analysis import analyse_unstaged
from quotemill.operators.budget import limit_to_document_quota
from quotemill.operators.deliveries import (
    current_bars,
    get_affected_stocks,
    find_missing_keys,
)
from quotemill.operators.quotes import read_entries
from quotemill.operators.series import with_returns
from quotemill.operators.snapshots import build_close_price_versions
from quotemill.plans.ingest import REJECT_COLUMNS
from quotemill.sources.inputs import BAR_COLUMNS, BAR_KEY, CLOSE_COLUMNS
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.inbox import drain, read_inbox_stream, replay_table
from quotemill.streaming.merging import (
    bar_partition_expr,
    prepare_batch_partition,
    collect_partition_labels,
    merge_rows,
    replace_rows_by_key,
    stock_bucket_expr,
)

QUOTED_BARS = "live_quoted_bars"
REJECTED_QUOTES = "live_rejected_quotes"
CURRENT_BARS = "live_bars"
REJECTED_DELIVERIES = "live_rejected_deliveries"
ANALYSIS = "live_analysis"
FORECAST = "live_forecast"
ALERTS = "live_alerts"
ALERT_EVENTS = "live_alert_events"
CLOSE_REPORTS = "live_close_reports"
CLOSE_HISTORY = "live_close_history"

_PROVENANCE = ("delivery_id", "fetched_at")


@dataclass(frozen=True)
class _AffectedStocks:
    """The stocks in one batch, with all their current closes and the partitions that hold them."""

    warehouse: Warehouse
    stocks: DataFrame
    closes: DataFrame
    part: str
    parts: list[str]

    def replace_in(self, table: str, df: DataFrame) -> None:
        """Replace all rows for these stocks in ``table`` with ``df``."""
        replace_rows_by_key(
            self.warehouse, table, self.stocks, df, self.part, self.parts
        )


def follow_quotes(warehouse: Warehouse, inbox: str) -> None:
    """Append the valid bars within each new document's quota, and record the rest as rejected."""

    def append_batch(documents_df: DataFrame, batch_id: int) -> None:
        entries_df = limit_to_document_quota(read_entries(documents_df))
        warehouse.distribute(
            entries_df.filter("entry_count IS DISTINCT FROM 0"),
            f"if(fault IS NULL, '{QUOTED_BARS}', '{REJECTED_QUOTES}')",
            {
                REJECTED_QUOTES: REJECT_COLUMNS,
                QUOTED_BARS: ("document_id", "run_id", *BAR_COLUMNS),
            },
            label=prepare_batch_partition(
                warehouse, batch_id, REJECTED_QUOTES, QUOTED_BARS
            ),
        )

    drain(
        warehouse,
        QUOTED_BARS,
        read_inbox_stream(warehouse, inbox, "quote_documents"),
        append_batch,
    )


def follow_bars(warehouse: Warehouse, inbox: str, buckets: int | None = None) -> None:
    """Upsert the latest record for each bar, and reject deliveries with no stock or date."""
    partition_expr = bar_partition_expr(warehouse, CURRENT_BARS, buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_rejects(df: DataFrame) -> None:
            label = prepare_batch_partition(warehouse, batch_id, REJECTED_DELIVERIES)
            warehouse.append(REJECTED_DELIVERIES, find_missing_keys(df), label)

        partitions = collect_partition_labels(
            batch_df, f"if({HAS_BAR_KEY}, {partition_expr}, NULL)", during=write_rejects
        )
        bars_df = batch_df.filter(HAS_BAR_KEY).select(*BAR_COLUMNS, *_PROVENANCE)
        merge_rows(
            warehouse,
            CURRENT_BARS,
            bars_df,
            partition_expr,
            current_bars,
            touched=partitions,
        )

    drain(
        warehouse,
        CURRENT_BARS,
        read_inbox_stream(warehouse, inbox, "bar_deliveries"),
        upsert_batch,
    )


def follow_analysis(
    warehouse: Warehouse, inbox: str, buckets: int | None = None
) -> None:
    """Recompute the analysis rows of each stock that has a new or corrected bar."""

    def refresh_analysis(affected: _AffectedStocks, batch_id: int) -> None:
        affected.replace_in(ANALYSIS, analyse_unstaged(affected.closes))

    _run_stock_refresh_stream(warehouse, inbox, ANALYSIS, buckets, refresh_analysis)


def follow_forecasts(
    warehouse: Warehouse, inbox: str, buckets: int | None = None
) -> None:
    """Refit and forecast each stock that has a new or corrected bar."""

    def refresh_forecasts(affected: _AffectedStocks, batch_id: int) -> None:
        predictions_df = drift.predict(drift.fit(affected.closes)).withColumnRenamed(
            "series", "stock"
        )
        affected.replace_in(FORECAST, predictions_df)

    _run_stock_refresh_stream(warehouse, inbox, FORECAST, buckets, refresh_forecasts)


def follow_alerts(warehouse: Warehouse, inbox: str, buckets: int | None = None) -> None:
    """Maintain the active alerts for large price moves, and log each one raised or withdrawn."""

    def refresh_alerts(affected: _AffectedStocks, batch_id: int) -> None:
        alerts_df = materialize(
            with_returns(affected.closes).filter(is_large_move("daily_return"))
        )
        # Write the event log first and only once: after the update, a retry would see an empty diff.
        label = prepare_batch_partition(warehouse, batch_id, ALERT_EVENTS)
        if label not in warehouse.state(ALERT_EVENTS).parts:
            is_first_batch = not warehouse.exists(ALERTS)
            stored_df = (
                alerts_df.limit(0)
                if is_first_batch
                else warehouse.read(ALERTS, affected.parts)
            )
            active_df = stored_df.join(affected.stocks, "stock", "left_semi")
            raised_df = alerts_df.subtract(active_df).selectExpr(
                "*", "'RAISED' AS event"
            )
            withdrawn_df = active_df.subtract(alerts_df).selectExpr(
                "*", "'WITHDRAWN' AS event"
            )
            events_df = raised_df.unionByName(withdrawn_df).selectExpr(
                "*", f"{batch_id}L AS batch"
            )
            warehouse.append(ALERT_EVENTS, events_df, label)
        affected.replace_in(ALERTS, alerts_df)

    _run_stock_refresh_stream(warehouse, inbox, ALERTS, buckets, refresh_alerts)


def follow_close_history(
    warehouse: Warehouse, inbox: str, buckets: int | None = None
) -> None:
    """Store every reported close, and rebuild the version history of the affected bars.

    Unchanged closes must be stored too: a late record between two of them can turn the second into
    a new version.
    """
    partition_expr = bar_partition_expr(warehouse, CLOSE_HISTORY, buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicate_by_fetch = partial(current_bars, keys=[*BAR_KEY, "fetched_at"])
        partitions = merge_rows(
            warehouse, CLOSE_REPORTS, batch_df, partition_expr, deduplicate_by_fetch
        )
        keys_df = materialize(batch_df.select(*BAR_KEY).distinct())
        reports_df = warehouse.read(CLOSE_REPORTS, partitions).join(
            keys_df, keys_df.columns, "left_semi"
        )
        replace_rows_by_key(
            warehouse,
            CLOSE_HISTORY,
            keys_df,
            build_close_price_versions(reports_df),
            partition_expr,
            partitions,
        )

    drain(
        warehouse,
        CLOSE_HISTORY,
        _closes(warehouse, inbox).filter("close IS NOT NULL"),
        upsert_batch,
    )


def stream_ingest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the bars from incoming quote documents to a table, exactly once per document.

    Each document is limited to its first 90 entries. Unused quota does not carry over, so the
    result is independent of batching.
    """
    warehouse = Warehouse(spark, output_dir)
    replay_table(warehouse, data_dir, "quote_documents", follow_quotes)
    return warehouse.read(QUOTED_BARS)


def stream_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert bars by stock and date, handling late, duplicate and corrected deliveries."""
    warehouse = Warehouse(spark, output_dir)
    replay_table(
        warehouse, data_dir, "bar_deliveries", partial(follow_bars, buckets=buckets)
    )
    return warehouse.read(CURRENT_BARS)


def stream_market_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain the analysis table, recomputing returns and averages when bars are corrected."""
    warehouse = Warehouse(spark, output_dir)
    replay_table(
        warehouse, data_dir, "bar_deliveries", partial(follow_analysis, buckets=buckets)
    )
    return warehouse.read(ANALYSIS)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Refresh each stock's drift forecast as new and corrected bars arrive."""
    warehouse = Warehouse(spark, output_dir)
    replay_table(
        warehouse,
        data_dir,
        "bar_deliveries",
        partial(follow_forecasts, buckets=buckets),
    )
    return warehouse.read(FORECAST)


def stream_return_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Raise alerts for large price moves, and withdraw them when a later delivery resolves them.

    Returns the active alerts. Every alert raised or withdrawn is logged in
    ``live_alert_events``.
    """
    warehouse = Warehouse(spark, output_dir)
    replay_table(
        warehouse, data_dir, "bar_deliveries", partial(follow_alerts, buckets=buckets)
    )
    return warehouse.read(ALERTS)


def stream_close_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of closes, inserting late records in event-time order."""
    warehouse = Warehouse(spark, output_dir)
    replay_table(
        warehouse,
        data_dir,
        "bar_deliveries",
        partial(follow_close_history, buckets=buckets),
    )
    return warehouse.read(CLOSE_HISTORY)


def _run_stock_refresh_stream(
    warehouse: Warehouse,
    inbox: str,
    stream_name: str,
    buckets: int | None,
    refresh: Callable[[_AffectedStocks, int], None],
) -> None:
    """Upsert each batch into the stream's own closes table, then ``refresh`` the affected stocks."""
    closes_table = f"{stream_name}_closes"
    partition_expr = stock_bucket_expr(warehouse, stream_name, buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = merge_rows(
            warehouse, closes_table, batch_df, partition_expr, current_bars
        )
        stocks_df = get_affected_stocks(batch_df)
        stored_df = warehouse.read(closes_table, partitions).select(*CLOSE_COLUMNS)
        closes_df = stored_df.join(stocks_df, "stock", "left_semi")
        refresh(
            _AffectedStocks(
                warehouse, stocks_df, closes_df, partition_expr, partitions
            ),
            batch_id,
        )

    drain(warehouse, stream_name, _closes(warehouse, inbox), upsert_batch)


def _closes(warehouse: Warehouse, inbox: str) -> DataFrame:
    deliveries_df = read_inbox_stream(warehouse, inbox, "bar_deliveries")
    return deliveries_df.filter(HAS_BAR_KEY).select(*CLOSE_COLUMNS, *_PROVENANCE)
