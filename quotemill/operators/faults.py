"""Time series quality checks for stale prices, bad prints and unadjusted splits.

All operators take the output of ``series.get_daily_closes``.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import BY_DATE, is_large_move, percent_change
from quotemill.functions.sql import aliased_exprs, double_literal, aliased_columns
from quotemill.operators.series import with_streak_id

# New shares per old share in common splits. Their inverses are the reverse splits.
SPLIT_RATIOS = (1.5, 2, 2.5, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
# 5:4 and 4:3, which are not used for reverse splits.
SMALL_SPLIT_RATIOS = (5 / 4, 4 / 3)

# Number of bars on each side of a jump used to estimate local volatility.
_VOLATILITY_BARS = 20
# A split's minimum jump and maximum deviation from its ratio, in units of local volatility.
_LEAST_JUMP, _GREATEST_MISS = 7, 3.5


def find_stale_price_runs(closes: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` equal closes; those at the last bar are ``ongoing``."""
    with_next_date = closes.selectExpr("*", f"lead(date) OVER ({BY_DATE}) AS next_date")
    return (
        with_streak_id(with_next_date, "close")
        .groupBy("stock", "spell")
        .agg(
            *aliased_columns(
                start_date="min(date)",
                end_date="max(date)",
                bars="count(*)",
                close="max(close)",
                ongoing="bool_or(next_date IS NULL)",
            )
        )
        .filter(f"bars >= {min_bars}")
        .drop("spell")
    )


def classify_large_moves(closes: DataFrame) -> DataFrame:
    """Return each large price move, classified by ``kind``.

    A ``SPIKE`` reverts on the next bar, whose move is then a ``REBOUND``. A ``LEVEL_SHIFT``
    persists, and a move on the last bar is ``UNCONFIRMED``.
    """

    def is_jump(old: str, new: str) -> str:
        return is_large_move(percent_change(old, new))

    kind_expr = f"""
        CASE
            WHEN {is_jump("before_2", "before_1")} AND NOT {is_jump("before_2", "close")} THEN 'REBOUND'
            WHEN after_1 IS NULL THEN 'UNCONFIRMED'
            WHEN NOT {is_jump("before_1", "after_1")} THEN 'SPIKE'
            ELSE 'LEVEL_SHIFT'
        END"""
    return (
        _with_neighbours(closes, before=2, after=1)
        .filter(is_jump("before_1", "close"))
        .selectExpr(
            "stock",
            "date",
            f"{percent_change('before_1', 'close')} AS daily_return",
            f"{kind_expr} AS kind",
        )
    )


def adjust_for_splits(closes: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Infer splits and back-adjust every close to the stock's latest share basis.

    A bar starts a split if its jump is near one of ``SPLIT_RATIOS`` or their inverses. To rule out
    a single bad print, the new level is confirmed by comparing the median of the three previous
    closes with that of the three starting at the bar. Both checks allow up to ``tolerance`` in log
    space. A drop of a third is far more likely to be a crash than a drop of 80%, so a small split
    must also be large relative to local volatility and match its ratio within a normal daily move.

    ``split_ratio`` is 1 on other bars. ``adjustment_factor`` is the reciprocal of the product of
    all later ratios, and ``adjusted_close`` is the close times that factor.
    """
    candidate_ratios = (
        *SMALL_SPLIT_RATIOS,
        *SPLIT_RATIOS,
        *(1 / ratio for ratio in SPLIT_RATIOS),
    )
    ratio_literals = ", ".join(map(double_literal, candidate_ratios))
    nearest_ratio = (
        f"array_min(transform(array({ratio_literals}), "
        "ratio -> struct(abs(jump - ln(ratio)) AS miss, ratio AS ratio))).ratio"
    )
    min_jump = math.log(min(SMALL_SPLIT_RATIOS)) * 0.8
    window = f"{BY_DATE} ROWS BETWEEN {_VOLATILITY_BARS} PRECEDING AND {_VOLATILITY_BARS} FOLLOWING"
    small_move = f"if(abs(jump) < {min_jump}, nullif(abs(jump), 0), NULL)"
    mean_abs_move = f"avg({small_move}) OVER ({window})"
    size_tolerance = f"{tolerance} * least(pow(ln(candidate), 2), 1)"
    volatility_tolerance = f"least({_GREATEST_MISS} * volatility, {tolerance})"
    median_before = _median_of_three(
        "before_1", "before_2", "coalesce(before_3, before_2)"
    )
    median_after = _median_of_three("close", "after_1", "coalesce(after_2, after_1)")
    is_split = f"""
        before_2 IS NOT NULL AND after_1 IS NOT NULL
        AND abs(jump) >= least({_LEAST_JUMP} * volatility, ln(2) - {tolerance})
        AND abs(jump - ln(candidate)) <= greatest({size_tolerance}, {volatility_tolerance})
        AND abs(ln({median_before} / {median_after}) - ln(candidate))
            <= least({tolerance}, abs(ln(candidate)) / 3)"""
    newest_first = Window.partitionBy("stock").orderBy(F.desc("date"))
    later_bars_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_neighbours(closes, before=3, after=2)
        .selectExpr("*", "ln(before_1 / close) AS jump")
        .selectExpr("*", f"coalesce({mean_abs_move}, 0) * sqrt(pi() / 2) AS volatility")
        .selectExpr(
            "*", f"if(abs(jump) >= {min_jump}, {nearest_ratio}, NULL) AS candidate"
        )
        .selectExpr(*closes.columns, f"if({is_split}, candidate, 1) AS split_ratio")
        .withColumn("later_splits", F.product("split_ratio").over(later_bars_window))
        .selectExpr(
            *closes.columns,
            "split_ratio",
            "1 / coalesce(later_splits, 1) AS adjustment_factor",
            "close / coalesce(later_splits, 1) AS adjusted_close",
        )
    )


def _with_neighbours(closes: DataFrame, before: int, after: int) -> DataFrame:
    lags = {
        f"before_{n}": f"lag(close, {n}) OVER ({BY_DATE})" for n in range(1, before + 1)
    }
    leads = {
        f"after_{n}": f"lead(close, {n}) OVER ({BY_DATE})" for n in range(1, after + 1)
    }
    return closes.selectExpr("*", *aliased_exprs(lags | leads))


def _median_of_three(a: str, b: str, c: str) -> str:
    return f"greatest(least({a}, {b}), least(greatest({a}, {b}), {c}))"
