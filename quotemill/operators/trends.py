"""Per-stock trend and risk metrics. All operators take the output of ``series.get_daily_closes``."""

from pyspark.sql import DataFrame

from quotemill.functions.prices import (
    BY_DATE,
    LONG_LOOKBACK,
    POSITION_LABELS,
    EXPANDING_WINDOW,
    is_above,
    moving_averages,
    percent_change,
    previous_close,
    price_position,
)
from quotemill.functions.sql import aliased_exprs, aliased_columns
from quotemill.operators.series import with_returns, with_streak_id


def with_averages(closes: DataFrame) -> DataFrame:
    """Add both moving averages and ``bar_no``, the 1-based row number within each stock."""
    window_exprs = {
        **moving_averages(BY_DATE),
        "bar_no": f"row_number() OVER ({BY_DATE})",
    }
    return closes.selectExpr("*", *aliased_exprs(window_exprs))


def find_crossovers(closes: DataFrame) -> DataFrame:
    """Return bars where the short moving average crosses the long one, once both windows are full."""
    direction = f"if({is_above('moving_avg_7d', 'moving_avg_30d')}, 'UP', 'DOWN')"
    return (
        with_averages(closes)
        .filter(f"bar_no > {LONG_LOOKBACK}")
        .selectExpr("*", f"{direction} AS direction")
        .selectExpr("*", f"lag(direction) OVER ({BY_DATE}) AS previous_direction")
        .filter("direction != previous_direction")
        .select(
            "stock", "date", "direction", "close", "moving_avg_7d", "moving_avg_30d"
        )
    )


def find_streaks(closes: DataFrame) -> DataFrame:
    """Return one row per streak of a stock closing above or below its long moving average."""
    label_column = "price_position_30d"
    labelled = with_averages(closes).selectExpr(
        "*", f"{price_position('30d')} AS {label_column}"
    )
    return (
        with_streak_id(labelled, label_column)
        .groupBy("stock", "spell", label_column)
        .agg(
            *aliased_columns(
                start_date="min(date)",
                end_date="max(date)",
                bars="count(*)",
                start_close="min_by(close, date)",
                end_close="max_by(close, date)",
            )
        )
        .select(
            "stock",
            "start_date",
            "end_date",
            label_column,
            "bars",
            "start_close",
            "end_close",
        )
    )


def compute_rolling_volatility(closes: DataFrame, window_size: int = 30) -> DataFrame:
    """Compute the rolling standard deviation of the last ``window_size`` returns.

    ``return_score`` is each bar's return divided by the previous bar's volatility.
    """
    frame = f"{BY_DATE} ROWS {window_size - 1} PRECEDING"
    has_full_frame = f"row_number() OVER ({BY_DATE}) > {window_size}"
    return (
        with_returns(closes)
        .selectExpr(
            "stock",
            "date",
            "daily_return",
            f"if({has_full_frame}, stddev_samp(daily_return) OVER ({frame}), NULL) AS volatility",
        )
        .selectExpr(
            "*",
            f"try_divide(daily_return, lag(volatility) OVER ({BY_DATE})) AS return_score",
        )
    )


def compute_performance(closes: DataFrame) -> DataFrame:
    """Compute each stock's total return and maximum drawdown, both in percent."""
    # Use min(struct(-value, date)) to find each maximum and break ties by earliest date.
    return (
        closes.selectExpr(
            "*",
            f"min(struct(-close AS negated, date)) OVER ({EXPANDING_WINDOW}) AS top",
        )
        .selectExpr(
            "stock", "date", "close", "-top.negated AS peak", "top.date AS peak_date"
        )
        .selectExpr("*", "(peak - close) / peak * 100 AS drawdown")
        .groupBy("stock")
        .agg(
            *aliased_columns(
                bars="count(*)",
                first_date="min(date)",
                last_date="max(date)",
                total_return=percent_change(
                    "min_by(close, date)", "max_by(close, date)"
                ),
                max_drawdown="max(drawdown)",
                worst="min(struct(-drawdown, date, peak_date)) FILTER (WHERE drawdown > 0)",
            )
        )
        .selectExpr("*", "worst.peak_date AS peak_date", "worst.date AS trough_date")
        .drop("worst")
    )


def backtest_signals(closes: DataFrame) -> DataFrame:
    """Backtest holding a stock only after it closes above a moving average against buy-and-hold."""
    lag_exprs, signals = previous_close(BY_DATE), []
    for period, (label, _) in POSITION_LABELS.items():
        is_above_average = is_above("close", f"moving_avg_{period}")
        lag_exprs[f"held_{period}"] = (
            f"lag({is_above_average}, 1, false) OVER ({BY_DATE})"
        )
        lag_exprs[f"held_before_{period}"] = (
            f"lag({is_above_average}, 2, false) OVER ({BY_DATE})"
        )
        signals.append(f"'{label}', held_{period}, held_before_{period}")
    unpivot_expr = f"stack({len(signals)}, {', '.join(signals)})"
    return (
        with_averages(closes)
        .selectExpr("*", *aliased_exprs(lag_exprs))
        .filter("bar_no > 1")
        .selectExpr("*", f"{unpivot_expr} AS (signal, held, held_before)")
        .groupBy("stock", "signal")
        .agg(
            *aliased_columns(
                held_steps="count_if(held)",
                entries="count_if(held AND NOT held_before)",
                signal_growth="exp(sum(if(held, ln(close / previous_close), 0)))",
                hold_growth="max_by(close, date) / min_by(previous_close, date)",
            )
        )
    )
