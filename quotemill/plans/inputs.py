"""Readers for the inputs shared by most jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.profiles import build_return_profiles
from quotemill.operators.series import get_daily_closes
from quotemill.sources.inputs import read_input


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars, including duplicates and nulls."""
    return read_input(spark, data_dir, "market_data")


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one positive close per stock and date."""
    return get_daily_closes(read_bars(spark, data_dir))


def read_profiles(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    """Return a unit vector of recent returns for each stock with no missing returns."""
    trading_days = read_input(spark, data_dir, "trading_days")
    return build_return_profiles(read_closes(spark, data_dir), trading_days, today)


def get_latest_run_id(spark: SparkSession, data_dir: str) -> int | None:
    return (
        read_input(spark, data_dir, "quote_documents")
        .selectExpr("max(run_id)")
        .first()[0]
    )


def read_documents(spark: SparkSession, data_dir: str, run_id: int | None) -> DataFrame:
    """Read the quote documents for the given run."""
    return read_input(spark, data_dir, "quote_documents").filter(
        F.col("run_id") == run_id
    )


def read_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run's documents, resolving its ID first to allow predicate pushdown."""
    return read_documents(spark, data_dir, get_latest_run_id(spark, data_dir))
