"""Returns, moving averages and trend labels."""

BY_DATE = "PARTITION BY stock ORDER BY date"
EXPANDING_WINDOW = f"{BY_DATE} ROWS UNBOUNDED PRECEDING"

MOVING_AVG_COLUMNS = ("moving_avg_7d", "moving_avg_30d")

# Preceding rows in each moving average. With the current row, the frames span 8 and 31 rows.
SHORT_LOOKBACK = 7
LONG_LOOKBACK = 30

# Trend labels per moving average: (close is above it, all other cases).
POSITION_LABELS = {
    "7d": ("ABOVE_7D_MA", "BELOW_7D_MA"),
    "30d": ("ABOVE_30D_MA", "BELOW_30D_MA"),
}

# An absolute daily return above this percentage is suspicious.
LARGE_MOVE_THRESHOLD_PCT = 30

# Floating-point tolerance: the mean of identical closes must compare equal to them.
TIE_TOLERANCE = "1e-9"


def percent_change(old: str, new: str) -> str:
    """Return the percent change from ``old`` to ``new``; null if either is null or ``old`` is zero.

    Subtract first so that 100 to 130 is exactly 30 and doesn't exceed ``LARGE_MOVE_THRESHOLD_PCT``.
    """
    return f"(try_divide({new} - {old}, {old}) * 100)"


DAILY_RETURN = f"{percent_change('previous_close', 'close')} AS daily_return"


def previous_close(window: str) -> dict[str, str]:
    """Return the lagged close that ``DAILY_RETURN`` requires, keyed by column name."""
    return {"previous_close": f"lag(close) OVER ({window})"}


def is_large_move(pct_change: str, threshold: float = LARGE_MOVE_THRESHOLD_PCT) -> str:
    """True if the absolute percent change is strictly greater than ``threshold``."""
    return f"(abs({pct_change}) > {threshold})"


def moving_average(window: str, preceding: int, value: str = "close") -> str:
    """Average the non-null values over the current row and up to ``preceding`` rows before it."""
    return f"avg({value}) OVER ({window} ROWS {preceding} PRECEDING)"


def moving_averages(window: str, newest_first: bool = False) -> dict[str, str]:
    """Return the short and long moving averages of the close, keyed by column name."""
    frame = "BETWEEN CURRENT ROW AND {} FOLLOWING" if newest_first else "{} PRECEDING"
    return {
        name: f"avg(close) OVER ({window} ROWS {frame.format(lookback)})"
        for name, lookback in zip(
            MOVING_AVG_COLUMNS, (SHORT_LOOKBACK, LONG_LOOKBACK), strict=True
        )
    }


def is_above(value: str, threshold: str) -> str:
    """True if ``value`` exceeds ``threshold`` by at least ``TIE_TOLERANCE``."""
    return f"({value} - {threshold} >= {TIE_TOLERANCE})"


def price_position(period: str) -> str:
    """Label the close as above or below ``moving_avg_<period>``. Ties and nulls count as below."""
    above_label, below_label = POSITION_LABELS[period]
    return f"if({is_above('close', f'moving_avg_{period}')}, '{above_label}', '{below_label}')"
