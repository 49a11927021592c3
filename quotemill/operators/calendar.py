"""Calendar operations: gap detection, forward fill, time windows, resampling and feed delays.

The trading calendar has only a few hundred rows a year, so an unpartitioned window numbers it.
"""

from datetime import date

from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    aliased_exprs,
    all_not_null,
    date_literal,
    aliased_columns,
    seconds_between,
)
from quotemill.operators.skew import keep_first, salted_join
from quotemill.sources.inputs import BAR_COLUMNS, BAR_KEY

_BY_DAY = "PARTITION BY stock ORDER BY day_no"
_MICROSECONDS_PER_DAY = 86_400_000_000


def number_trading_days(trading_days: DataFrame, today: date) -> DataFrame:
    """Return the trading days up to and including ``today``, with a 1-based ``day_no``."""
    return trading_days.filter(f"trade_date <= {date_literal(today)}").selectExpr(
        "trade_date", "row_number() OVER (ORDER BY trade_date) AS day_no"
    )


def find_gaps(bars: DataFrame, trading_days: DataFrame, today: date) -> DataFrame:
    """Find ranges of trading days with no close, between each stock's first and last close."""
    calendar = number_trading_days(trading_days, today).selectExpr(
        "*",
        "lag(trade_date) OVER (ORDER BY trade_date) AS day_before",
        "lead(trade_date) OVER (ORDER BY trade_date) AS day_after",
    )
    return (
        bars.filter("stock IS NOT NULL AND close IS NOT NULL")
        .selectExpr("stock", "CAST(date AS DATE) AS trade_date")
        .distinct()
        .join(calendar, "trade_date")
        .selectExpr(
            "stock",
            f"lag(day_after) OVER ({_BY_DAY}) AS gap_start",
            "day_before AS gap_end",
            f"day_no - lag(day_no) OVER ({_BY_DAY}) - 1L AS missing_days",
        )
        .filter("missing_days > 0")
    )


def fill_forward(bars: DataFrame, trading_days: DataFrame, today: date) -> DataFrame:
    """Forward-fill closes to cover every trading day between each stock's first and last close."""
    calendar = number_trading_days(trading_days, today)
    valid_closes = bars.filter(
        "stock IS NOT NULL AND date IS NOT NULL AND close > 0"
    ).selectExpr("stock", "date", "close", "CAST(date AS DATE) AS trade_date")
    return (
        keep_first(valid_closes, ["stock", "trade_date"], "date DESC, close DESC")
        .join(calendar, "trade_date")
        .selectExpr(
            "*", f"coalesce(lead(day_no) OVER ({_BY_DAY}) - 1, day_no) AS holds_until"
        )
        .selectExpr(
            "stock",
            "close",
            "trade_date AS observed_on",
            "explode(sequence(day_no, holds_until)) AS day_no",
        )
        .join(calendar, "day_no")
        .selectExpr(
            "stock",
            "trade_date",
            "close",
            "observed_on",
            "observed_on != trade_date AS filled",
        )
    )


def add_time_window_averages(
    closes: DataFrame, spans: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Add the mean and count of closes over each trailing window of ``spans`` days.

    The start of a window is exclusive. Spark recomputes a sliding frame for every row, which is
    quadratic for dense bars, so each window is computed as the difference of two running totals.
    Integer parts sum exactly and are totalled separately from the fractions to avoid precision loss.
    """
    window_prefix = (
        "PARTITION BY stock ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING"
    )
    metrics = {}
    for days in spans:
        integer_sum, fraction_sum, bar_count = (
            f"({aggregate} OVER ({window_prefix} AND CURRENT ROW) - coalesce("
            f"{aggregate} OVER ({window_prefix} AND {days * _MICROSECONDS_PER_DAY} PRECEDING), 0))"
            for aggregate in ("sum(whole)", "sum(close - whole)", "count(*)")
        )
        metrics[f"avg_{days}_days"] = f"({integer_sum} + {fraction_sum}) / {bar_count}"
        metrics[f"bars_{days}_days"] = bar_count
    epoch_seconds = seconds_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", "date")
    return closes.selectExpr(
        "*",
        f"CAST({epoch_seconds} * 1000000 AS BIGINT) AS instant",
        "rint(close) AS whole",
    ).selectExpr(*closes.columns, *aliased_exprs(metrics))


def resample(bars: DataFrame) -> DataFrame:
    """Resample complete daily bars to weekly and monthly, after deduplicating by stock and date."""
    complete_bars = bars.filter(
        f"{all_not_null(BAR_COLUMNS)} AND close > 0 AND volume >= 0"
    )
    periods = ", ".join(
        f"'{grain}', trunc(CAST(date AS DATE), '{grain}')"
        for grain in ("WEEK", "MONTH")
    )
    return (
        keep_first(
            complete_bars,
            BAR_KEY,
            "close DESC, volume DESC, open DESC, high DESC, low DESC",
        )
        .selectExpr("*", f"stack(2, {periods}) AS (grain, period_start)")
        .groupBy("stock", "grain", "period_start")
        .agg(
            *aliased_columns(
                open="min_by(open, date)",
                high="max(high)",
                low="min(low)",
                close="max_by(close, date)",
                volume="sum(volume)",
                bars="count(*)",
            )
        )
    )


def compute_feed_delays(
    feeds: DataFrame, validated_docs: DataFrame, trading_days: DataFrame, today: date
) -> DataFrame:
    """Compute each feed's last fetch with a valid entry, failures since, and lag in trading days.

    ``validated_docs`` comes from ``quotes.validate_documents`` and is scanned more than once.
    """
    feed_stats = validated_docs.groupBy("feed_id").agg(
        *aliased_columns(
            documents="count(*)",
            last_good_at="max(fetched_at) FILTER (WHERE newest_date IS NOT NULL)",
            newest_date="CAST(max(newest_date) AS DATE)",
        )
    )
    failed_fetches = validated_docs.filter("newest_date IS NULL").select(
        "feed_id", "fetched_at"
    )
    failure_counts = (
        salted_join(
            failed_fetches,
            feed_stats.select("feed_id", "last_good_at"),
            ["feed_id"],
            "inner",
        )
        .filter("last_good_at IS NULL OR fetched_at > last_good_at")
        .groupBy("feed_id")
        .agg(*aliased_columns(failures_since="count(*)"))
    )
    past_days = trading_days.filter(f"trade_date <= {date_literal(today)}")
    days_behind = "CAST(size(filter(past_days, day -> day > newest_date)) AS BIGINT)"
    return (
        feeds.join(feed_stats, "feed_id", "left")
        .join(failure_counts, "feed_id", "left")
        .withColumn(
            "past_days", past_days.selectExpr("collect_list(trade_date)").scalar()
        )
        .selectExpr(
            "feed_id",
            "stock",
            "coalesce(documents, 0) AS documents",
            "last_good_at",
            "coalesce(failures_since, 0) AS failures_since",
            "newest_date",
            f"if(newest_date IS NULL, NULL, {days_behind}) AS days_behind",
        )
    )
