"""Join key expressions shared across tables."""

# Bar ID in the history table, e.g. ``AAA_2024-01-02 00:00:00``; null if stock or date is null.
# Uses a cast because ``date_format`` would convert through the session time zone.
BAR_ID = "concat(stock, '_', substring_index(CAST(date AS STRING), '.', 1))"

# External forecasts double-quote their series names; strip all quotes to get the stock symbol.
SERIES_STOCK = """replace(series, '"', '')"""

# True if both key columns of a bar are non-null.
HAS_BAR_KEY = "(stock IS NOT NULL AND date IS NOT NULL)"


def same_bar_id(left: str, right: str) -> str:
    """True if two timestamps of a stock fall in the same second and so share a ``BAR_ID``."""
    return f"(abs({left} - {right}) < INTERVAL 1 SECOND AND second({left}) = second({right}))"
