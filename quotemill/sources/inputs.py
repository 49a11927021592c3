"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.sources.files import Folder
from quotemill.sources.warehouse import Warehouse

BAR_KEY = ("stock", "date")
BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("stock", *BAR_VALUES, "date")
CLOSE_COLUMNS = (*BAR_KEY, "close")

_BAR_SCHEMA = (
    "stock STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "date TIMESTAMP_NTZ"
)

SCHEMAS = {
    "market_data": _BAR_SCHEMA,
    "quote_documents": (
        "document_id BIGINT, run_id BIGINT, feed_id BIGINT, stock STRING, "
        "fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "bar_deliveries": (
        f"delivery_id BIGINT, run_id BIGINT, feed_id BIGINT, {_BAR_SCHEMA}, "
        "fetched_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "market_data_snapshot": (
        "id STRING, stock STRING, date TIMESTAMP_NTZ, close DOUBLE, "
        "moving_avg_7d DOUBLE, moving_avg_30d DOUBLE, "
        "updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    ),
    "issued_forecasts": (
        "series STRING, ts TIMESTAMP_NTZ, forecast DOUBLE, lower_bound DOUBLE, "
        "upper_bound DOUBLE, issued_at TIMESTAMP_NTZ"
    ),
    "quote_feeds": "feed_id BIGINT, stock STRING, url STRING",
    "refresh_runs": "run_id BIGINT, run_at TIMESTAMP_NTZ, note STRING",
    "trading_days": "trade_date DATE, short_session BOOLEAN",
}


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists in ``data_dir`` as a published table or Parquet path."""
    is_published = Warehouse(spark, data_dir).exists(name)
    return is_published or Folder(spark, data_dir).exists(f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    A table published in ``data_dir`` takes precedence, so one job's output can be the next job's
    input. Otherwise, falls back to the file or directory ``<data_dir>/<name>.parquet``.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(name):
        return warehouse.read(name).to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_any(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_input``, using its stored schema if it isn't in ``SCHEMAS``."""
    if name in SCHEMAS:
        return read_input(spark, data_dir, name)
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(name):
        return warehouse.read(name)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
