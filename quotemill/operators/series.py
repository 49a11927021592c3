"""Deduplicated closing price time series per stock, used as input to analyses and models.

Duplicates are aggregated before any shuffle. Each stock ends up with one row per date (about 250 a
year, regardless of the number of feeds), so downstream windows by stock need no skew handling.
"""

from pyspark.sql import DataFrame

from quotemill.functions.keys import HAS_BAR_KEY
from quotemill.functions.prices import (
    BY_DATE,
    DAILY_RETURN,
    EXPANDING_WINDOW,
    previous_close,
)
from quotemill.functions.sql import aliased_exprs, aliased_columns


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the highest positive close for each stock and date."""
    valid_bars = bars.filter(f"{HAS_BAR_KEY} AND close > 0")
    return valid_bars.groupBy("stock", "date").agg(*aliased_columns(close="max(close)"))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return`` to rows that are unique by stock and date."""
    return closes.selectExpr("*", *aliased_exprs(previous_close(BY_DATE))).selectExpr(
        "*", DAILY_RETURN
    )


def with_streak_id(df: DataFrame, column: str) -> DataFrame:
    """Add ``spell``, a per-stock id for each streak of consecutive equal values in ``column``."""
    is_streak_start = f"NOT {column} <=> lag({column}) OVER ({BY_DATE})"
    return (
        df.selectExpr("*", f"{is_streak_start} AS starts")
        .selectExpr("*", f"count_if(starts) OVER ({EXPANDING_WINDOW}) AS spell")
        .drop("starts")
    )
