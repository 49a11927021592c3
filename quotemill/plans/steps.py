"""Individual pipeline steps, each runnable in isolation to trace how a value is derived."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.prices import price_position
from quotemill.models import drift
from quotemill.operators import analysis, budget, forecasts, quotes, snapshots, staging
from quotemill.operators.analysis import RECENT_BARS
from quotemill.operators.budget import ENTRIES_PER_DOCUMENT
from quotemill.plans import defaults, forecasting, tables, views
from quotemill.plans.ingest import load_documents
from quotemill.plans.inputs import read_bars, read_latest_documents
from quotemill.sources.inputs import BAR_COLUMNS, BAR_KEY, CLOSE_COLUMNS, read_input
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse

_ENTRY_COLUMNS = ("document_id", "entry_no", *BAR_COLUMNS)


def parse_quote_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document and return its parse error, or its entry count and first key."""
    return quotes.parse_documents(
        read_input(spark, data_dir, "quote_documents")
    ).selectExpr(
        "document_id",
        "unreadable",
        "array_size(entries) AS entry_count",
        "get(entries, 0).key AS first_key",
    )


def tag_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each entry with its feed's configured symbol, ignoring any symbol in the document."""
    return _read_entries(spark, data_dir).select(
        "document_id", "feed_id", "entry_key", "stock"
    )


def cast_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each entry to the bar schema; ``fault`` identifies the first field that failed."""
    return _read_entries(spark, data_dir).select(*_ENTRY_COLUMNS, "fault")


def first_n_per_feed(
    spark: SparkSession, data_dir: str, *, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Return the first ``share`` entries of each document, by position in the document."""
    return budget.limit_to_document_quota(_read_entries(spark, data_dir), share).select(
        *_ENTRY_COLUMNS
    )


def shared_row_budget(
    spark: SparkSession, data_dir: str, *, share: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Limit each run to its row budget, carrying unused quota over to the next document."""
    entries = materialize(
        quotes.read_entries(read_input(spark, data_dir, "quote_documents"))
    )
    within_budget = budget.limit_to_shared_budget(entries, share).filter(
        "entry_no IS NOT NULL"
    )
    return within_budget.select("run_id", *_ENTRY_COLUMNS)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bars from all feeds and runs, including duplicates."""
    valid_entries = _read_entries(spark, data_dir).filter("fault IS NULL")
    return valid_entries.select("run_id", "feed_id", *BAR_COLUMNS)


def load_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the raw table with the previous load, then fully overwrite it with the latest run."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(tables.RAW, read_bars(spark, data_dir))
    return load_documents(warehouse, read_latest_documents(spark, data_dir))


def scan_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table by name, with its declared schema."""
    return read_bars(spark, data_dir)


def materialize_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged closes as a view that is recomputed on every read."""
    return views.publish_view(
        Warehouse(spark, output_dir), tables.STAGED_CLOSES, data_dir
    )


def materialize_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the staged bars as a fully refreshed table for frequent queries."""
    staged_bars = staging.stage_bars(read_bars(spark, data_dir))
    return Warehouse(spark, output_dir).replace(tables.STAGED_BARS, staged_bars)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the close from the stock's previous row."""
    return _read_staged_closes(spark, data_dir).drop("daily_return")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its percentage change from the previous close."""
    return _read_staged_closes(spark, data_dir).drop("previous_close")


def nullif_safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each close by the previous close, returning null on division by zero."""
    growth_expr = "try_divide(close, previous_close) AS growth"
    return previous_close(spark, data_dir).selectExpr("*", growth_expr)


def abs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute daily return, which the range check compares with its threshold."""
    return _read_staged_closes(spark, data_dir).selectExpr(
        *BAR_KEY, "abs(daily_return) AS abs_return"
    )


def moving_avg_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its moving average over the current and up to 7 preceding rows."""
    return _read_moving_averages(spark, data_dir).select(
        *CLOSE_COLUMNS, "moving_avg_7d"
    )


def moving_avg_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its moving average over the current and up to 30 preceding rows."""
    return _read_moving_averages(spark, data_dir).select(
        *CLOSE_COLUMNS, "moving_avg_30d"
    )


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stock's closes by date, latest first."""
    return _read_moving_averages(spark, data_dir).select(*CLOSE_COLUMNS, "recency_rank")


def latest_n_per_stock(
    spark: SparkSession, data_dir: str, *, count: int = RECENT_BARS
) -> DataFrame:
    """Return the latest ``count`` closes per stock, as retained in the analysis table."""
    return analysis.get_latest_bars(
        read_bars(spark, data_dir).select(*CLOSE_COLUMNS), count
    )


def price_position_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each close as above or below its short moving average."""
    position_expr = f"{price_position('7d')} AS price_position_7d"
    return moving_avg_7d(spark, data_dir).selectExpr("*", position_expr)


def price_position_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each close as above or below its long moving average."""
    position_expr = f"{price_position('30d')} AS price_position_30d"
    return moving_avg_30d(spark, data_dir).selectExpr("*", position_expr)


def join_bars_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw closes to the analysis table's moving averages; older closes get nulls."""
    closes = read_bars(spark, data_dir).select(*CLOSE_COLUMNS)
    return analysis.attach_averages(closes, analysis.analyse_unstaged(closes))


def snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw bar's snapshot key, which is null if the stock or date is missing."""
    return snapshots.with_id(read_bars(spark, data_dir).select(*BAR_KEY))


def stamp_run_time(
    spark: SparkSession, data_dir: str, *, run_at: datetime = defaults.SNAPSHOT_AT
) -> DataFrame:
    """Add the same run timestamp to every raw close as ``updated_at``."""
    return snapshots.with_updated_at(
        read_bars(spark, data_dir).select(*CLOSE_COLUMNS), run_at
    )


def snapshot_source(
    spark: SparkSession, data_dir: str, *, run_at: datetime = defaults.SNAPSHOT_AT
) -> DataFrame:
    """Return the valid snapshot source rows: id, close, moving averages and run timestamp."""
    snapshot_rows = snapshots.build_snapshot_rows(read_bars(spark, data_dir), run_at)
    return snapshot_rows.filter("fault IS NULL").drop("fault")


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecast model's training columns: date, close and stock."""
    return drift.training_rows(read_bars(spark, data_dir))


def forecast_skip_bad_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stocks skipped in training, with their usable row count and skip reason."""
    model = drift.fit(training_projection(spark, data_dir))
    return model.filter("status != 'OK'").select("stock", "n", "status")


def forecast_intervals(
    spark: SparkSession, data_dir: str, *, level: float = drift.CONFIDENCE_LEVEL
) -> DataFrame:
    """Return forecasts with their prediction intervals and widths, without persisting them."""
    predictions = drift.predict(
        drift.fit(training_projection(spark, data_dir)), level=level
    )
    return predictions.selectExpr("*", "upper_bound - lower_bound AS width")


def persist_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the model, even if one is already stored, and write its predictions to a table."""
    warehouse = Warehouse(spark, output_dir)
    return forecasting.publish_forecast(
        warehouse, forecasting.train_baseline(warehouse, data_dir)
    )


def strip_series_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each issued forecast's stock by stripping the quotes from its series name."""
    return forecasts.add_stock_from_series(
        read_input(spark, data_dir, "issued_forecasts")
    )


def align_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all closes and issued forecasts, filling missing columns with nulls."""
    return forecasts.union_with_actuals(
        strip_series_quotes(spark, data_dir), read_bars(spark, data_dir)
    )


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = quotes.read_entries(read_input(spark, data_dir, "quote_documents"))
    return entries.filter("entry_no IS NOT NULL")


def _read_staged_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_closes(read_bars(spark, data_dir))


def _read_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.compute_moving_averages(read_bars(spark, data_dir))
