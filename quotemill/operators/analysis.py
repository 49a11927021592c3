"""Build the analysis table from raw or staged bars.

Raw bars are not cleaned: duplicates and nulls are retained, ordered within each stock by date and
then close, nulls last. Rows with a null symbol are treated as one stock.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.prices import (
    MOVING_AVG_COLUMNS,
    DAILY_RETURN,
    LONG_LOOKBACK,
    moving_averages,
    price_position,
)
from quotemill.functions.sql import aliased_exprs, descending, union_by_name
from quotemill.operators.ordered import with_sliding_window
from quotemill.operators.skew import detect_skew, salted_join
from quotemill.sources.inputs import BAR_KEY, CLOSE_COLUMNS

# Number of most recent bars per stock kept in the analysis table.
RECENT_BARS = 90

BAR_ORDER = ("date", "close")


def compute_moving_averages(bars: DataFrame) -> DataFrame:
    """Return each bar's close with both moving averages and its ``recency_rank`` (1 is latest)."""
    return with_sliding_window(
        bars.select(*CLOSE_COLUMNS),
        ["stock"],
        BAR_ORDER,
        moving_averages,
        crowding=detect_skew(bars, ["stock"]),
        preceding=LONG_LOOKBACK,
        ranked=True,
    )


def get_latest_bars(
    bars: DataFrame, count: int = RECENT_BARS, order_by: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Return each stock's latest ``count`` bars with their ``recency_rank``.

    Spark applies the limit in each task before the shuffle, so skewed stocks are trimmed early.
    This only holds for counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = f"row_number() OVER ({_latest_first_window(order_by)})"
    return bars.selectExpr("*", f"{rank} AS recency_rank").filter(
        f"recency_rank <= {count}"
    )


def analyse_trends(staged: DataFrame, count: int = RECENT_BARS) -> DataFrame:
    """Compute daily returns, moving averages and trend labels for each stock's latest staged bars.

    Older bars still contribute to the averages. Skewed stocks (``is_crowded``) are processed
    separately, so that the rest keep their partitioning from staging and avoid a shuffle.
    """
    if "is_crowded" in staged.columns:
        subsets = (staged.filter("NOT is_crowded"), staged.filter("is_crowded"))
        return union_by_name(
            analyse_trends(subset.drop("is_crowded"), count) for subset in subsets
        )
    # Among bars tied on date and close, the one with the price change was staged first.
    order_by = (*BAR_ORDER, "close <=> previous_close")
    return _add_trend_indicators(
        get_latest_bars(staged, count + LONG_LOOKBACK, order_by), count, order_by
    )


def analyse_unstaged(bars: DataFrame, count: int = RECENT_BARS) -> DataFrame:
    """Compute the ``analyse_trends`` result from raw bars in a single scan, regardless of skew."""
    latest_bars = get_latest_bars(bars.select(*CLOSE_COLUMNS), count + LONG_LOOKBACK)
    previous_close = f"lead(close) OVER ({_latest_first_window(BAR_ORDER)})"
    staged = latest_bars.selectExpr("*", f"{previous_close} AS previous_close")
    return _add_trend_indicators(staged.selectExpr("*", DAILY_RETURN), count, BAR_ORDER)


def attach_averages(bars: DataFrame, analysis: DataFrame) -> DataFrame:
    """Left join the moving averages from ``analysis`` onto the bars by stock and date.

    Duplicate join keys in ``analysis`` produce one output row per match.
    """
    return salted_join(
        bars, analysis.select(*BAR_KEY, *MOVING_AVG_COLUMNS), BAR_KEY, "left"
    )


def _latest_first_window(order_by: Sequence[str]) -> str:
    return f"PARTITION BY stock ORDER BY {descending(order_by)}"


def _add_trend_indicators(
    ranked: DataFrame, count: int, order_by: Sequence[str]
) -> DataFrame:
    """Add moving averages and trend labels, reusing the latest-first rank order to avoid a sort."""
    return (
        ranked.selectExpr(
            "*",
            *aliased_exprs(
                moving_averages(_latest_first_window(order_by), newest_first=True)
            ),
        )
        .filter(f"recency_rank <= {count}")
        .selectExpr(
            *CLOSE_COLUMNS,
            "daily_return",
            *MOVING_AVG_COLUMNS,
            f"{price_position('7d')} AS price_position_7d",
            f"{price_position('30d')} AS price_position_30d",
        )
    )
