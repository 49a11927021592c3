"""Jobs that build the staging view and the analysis table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import aliased_columns
from quotemill.operators.analysis import (
    RECENT_BARS,
    analyse_trends,
    analyse_unstaged,
    compute_moving_averages,
)
from quotemill.operators.deliveries import (
    current_bars,
    get_affected_stocks,
    get_unmatched_bars,
)
from quotemill.plans import tables, views
from quotemill.plans.ingest import load_documents
from quotemill.plans.inputs import read_bars, read_latest_documents
from quotemill.sources.inputs import CLOSE_COLUMNS, read_input
from quotemill.sources.scratch import materialize, new_scratch_path
from quotemill.sources.views import read_view
from quotemill.sources.warehouse import Warehouse


def publish_analysis(
    warehouse: Warehouse, staged: DataFrame, count: int = RECENT_BARS
) -> DataFrame:
    """Rebuild the analysis table in full from a staging view."""
    return warehouse.replace(tables.ANALYSIS, analyse_trends(staged, count))


def update_analysis(
    warehouse: Warehouse, bars: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Recompute the stored analysis for stocks with deliveries, leaving the others unchanged."""
    affected_stocks = materialize(get_affected_stocks(deliveries))
    unmatched = get_unmatched_bars(bars.select(*CLOSE_COLUMNS), deliveries).join(
        affected_stocks, "stock", "left_semi"
    )
    recomputed = analyse_unstaged(
        unmatched.unionByName(current_bars(deliveries).select(*CLOSE_COLUMNS))
    )
    unchanged = warehouse.read(tables.ANALYSIS).join(
        affected_stocks, "stock", "left_anti"
    )
    return warehouse.replace(
        tables.ANALYSIS,
        recomputed.selectExpr("*", "true AS recomputed").unionByName(
            unchanged.selectExpr(*recomputed.columns, "false AS recomputed")
        ),
        report=["recomputed"],
    )


def stg_market_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staging view: every raw bar with its previous close and its return in percent.

    Rows are not filtered or deduplicated, so quality checks see the raw data. The return is null on
    a stock's first row, if either close is null, or if the previous close is zero. The view is not
    materialized and always reads the current raw table in ``output_dir``, falling back to ``data_dir``.
    """
    return views.publish_view(Warehouse(spark, output_dir), tables.STAGING, data_dir)


def lasting_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish persistent staging and training views and show that they reflect the next load.

    The raw bars are stored and read through both views as phase ``BEFORE``. The latest documents
    are then loaded, and a new session given only the warehouse path reads the views as ``AFTER``.
    Returns one row per phase and stock.
    """
    warehouse = Warehouse(spark, output_dir)
    summary_path = new_scratch_path(spark, "phases")
    warehouse.replace(tables.RAW, read_bars(spark, data_dir))
    for name in (tables.STAGING, tables.TRAINING):
        views.define(warehouse, name)
    before = _summarize_views(warehouse, "BEFORE")
    before.write.parquet(summary_path)
    load_documents(warehouse, read_latest_documents(spark, data_dir))
    after = _summarize_views(Warehouse(spark.newSession(), warehouse.root), "AFTER")
    after.write.parquet(summary_path, mode="append")
    return spark.read.schema(before.schema).parquet(summary_path)


def market_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = RECENT_BARS,
) -> DataFrame:
    """Rebuild the analysis table: return, moving averages and trend of each stock's latest bars.

    The latest ``count`` rows per stock are retained. Moving averages cover the current row and the
    7 or 30 preceding rows, including any that are not retained.
    """
    warehouse = Warehouse(spark, output_dir)
    staged = views.publish_view(warehouse, tables.STAGED_CLOSES, data_dir, marked=True)
    return publish_analysis(warehouse, staged, count)


def market_analysis_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the analysis table, recomputing only stocks affected by deliveries.

    The result equals a full rebuild on the raw bars with all deliveries upserted. ``recomputed``
    flags the rows of affected stocks. If the analysis table doesn't exist yet, it is first built
    from the raw bars.
    """
    warehouse = Warehouse(spark, output_dir)
    bars = read_bars(spark, data_dir)
    if not warehouse.exists(tables.ANALYSIS):
        warehouse.replace(tables.ANALYSIS, analyse_unstaged(bars))
    return update_analysis(
        warehouse, bars, read_input(spark, data_dir, "bar_deliveries")
    )


def moving_averages_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both moving averages and the recency rank over each stock's full history.

    Returns one row per raw bar, for charts and analyses that need more history than the analysis
    table retains.
    """
    return compute_moving_averages(read_bars(spark, data_dir)).select(
        "stock", "recency_rank", "date", "close", "moving_avg_7d", "moving_avg_30d"
    )


def _summarize_views(warehouse: Warehouse, phase: str) -> DataFrame:
    training = read_view(warehouse, tables.TRAINING).selectExpr(
        "stock", "date", "true AS trains"
    )
    staging = read_view(warehouse, tables.STAGING).select("stock", "daily_return")
    return (
        training.unionByName(staging, allowMissingColumns=True)
        .groupBy(*aliased_columns(phase=f"'{phase}'"), "stock")
        .agg(
            *aliased_columns(
                training_rows="count(trains)",
                last_date="max(date)",
                staging_rows="count_if(trains IS NULL)",
                return_count="count(daily_return)",
                largest_move="max(abs(daily_return))",
            )
        )
    )
