"""Momentum, range and volume indicators (Wilder, 1978; Granville, 1963)."""

from pyspark.sql import DataFrame

from quotemill.functions.keys import HAS_BAR_KEY
from quotemill.functions.prices import (
    BY_DATE,
    EXPANDING_WINDOW,
    moving_average,
    previous_close,
)
from quotemill.functions.sql import aliased_exprs
from quotemill.models.smoothing import apply_exponential_smoothing
from quotemill.operators.skew import keep_first
from quotemill.sources.inputs import BAR_KEY, CLOSE_COLUMNS

INDICATOR_PERIOD = 14

_PRICE_CHANGE_EXPRS = {
    "gain": "greatest(close - previous_close, 0)",
    "loss": "greatest(previous_close - close, 0)",
    "true_range": "greatest(high, previous_close) - least(low, previous_close)",
}


def compute_wilder_indicators(
    bars: DataFrame, period: int = INDICATOR_PERIOD
) -> DataFrame:
    """Compute ``rsi_<period>``, ``atr_<period>`` and ``on_balance_volume`` for each valid bar.

    A bar is valid if 0 < low <= close <= high and its volume is non-negative. Bars are deduplicated
    per stock and date, keeping the highest close. Smoothing is seeded with the mean of the first
    ``period`` price changes, so the first ``period`` bars have only an on-balance volume.
    """
    valid_bars = bars.filter(
        f"{HAS_BAR_KEY} AND low > 0 AND close BETWEEN low AND high AND volume >= 0"
    )
    daily_bars = keep_first(
        valid_bars.drop("open"), BAR_KEY, "close DESC, volume DESC, high DESC, low DESC"
    )
    seeded_exprs = {
        name: f"""CASE WHEN moves = {period} THEN {moving_average(BY_DATE, period - 1, expr)}
                       WHEN moves > {period} THEN {expr} END"""
        for name, expr in _PRICE_CHANGE_EXPRS.items()
    }
    signed_volume = (
        "coalesce(CAST(signum(close - previous_close) AS BIGINT) * volume, 0)"
    )
    series = (
        daily_bars.selectExpr("*", *aliased_exprs(previous_close(BY_DATE)))
        .selectExpr("*", f"row_number() OVER ({BY_DATE}) - 1 AS moves")
        .selectExpr(
            *CLOSE_COLUMNS,
            *aliased_exprs(seeded_exprs),
            f"sum({signed_volume}) OVER ({EXPANDING_WINDOW}) AS balance",
        )
        .sortWithinPartitions(*BAR_KEY)
    )
    mean_abs_change = "(mean_gain + mean_loss)"
    return apply_exponential_smoothing(
        series, {f"mean_{name}": (name, 1 / period) for name in _PRICE_CHANGE_EXPRS}
    ).selectExpr(
        *CLOSE_COLUMNS,
        f"if({mean_abs_change} = 0, 50, 100 * mean_gain / {mean_abs_change}) AS rsi_{period}",
        f"mean_true_range AS atr_{period}",
        "balance AS on_balance_volume",
    )
