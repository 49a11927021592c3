"""Jobs that upsert, diff and reconcile feed deliveries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import deliveries
from quotemill.plans import tables
from quotemill.plans.inputs import read_bars
from quotemill.sources.inputs import BAR_COLUMNS, read_input
from quotemill.sources.warehouse import Warehouse


def upsert_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered bars into the raw table, applying corrections and keeping unmatched rows.

    Deliveries are deduplicated by latest fetch time, regardless of arrival order. Each row's
    ``outcome`` is ``KEPT``, ``REPLACED`` or ``INSERTED``.
    """
    warehouse = Warehouse(spark, output_dir)
    existing_df = warehouse.seed(tables.RAW, read_bars(spark, data_dir)).select(
        *BAR_COLUMNS
    )
    deliveries_df = read_input(spark, data_dir, "bar_deliveries")
    warehouse.replace(
        tables.REJECTED_DELIVERIES, deliveries.find_missing_keys(deliveries_df)
    )
    return warehouse.replace(
        tables.RAW, deliveries.upsert(existing_df, deliveries_df), report=["outcome"]
    )


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars added, dropped or changed between consecutive loads of each feed.

    Returns one row per feed and run, exposing changes that a full reload would apply silently.
    """
    return deliveries.diff_consecutive_loads(
        read_input(spark, data_dir, "bar_deliveries")
    )


def reconcile_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with conflicting closes and the most frequently reported close for each.

    Returns one row per conflicting stock and date. Duplicate deliveries are counted once.
    """
    return deliveries.find_conflicting_closes(
        read_input(spark, data_dir, "bar_deliveries")
    )


def distinct_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stocks and bars per run, and cumulative distinct bars, to size the history.

    Returns one row per run. ``row_count`` is exact; the estimates have a standard error below 1%.
    """
    return deliveries.estimate_distinct_counts(
        read_input(spark, data_dir, "bar_deliveries")
    )
