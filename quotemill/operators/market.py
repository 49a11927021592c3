"""Cross-sectional market statistics. The operators take the output of ``series.get_daily_closes``.

Market-wide running totals are computed only after aggregating to one row per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import BY_DATE, is_above, is_large_move
from quotemill.functions.sql import aliased_exprs, aliased_columns
from quotemill.operators.quantiles import SKETCH_ACCURACY, compute_exact_percentile
from quotemill.operators.series import with_returns
from quotemill.operators.trends import with_averages
from quotemill.sources.scratch import materialize

_IS_NORMAL_RETURN = f"NOT {is_large_move('daily_return')}"
_PERCENTILES = (1, 5, 50, 95, 99)


def compute_breadth(closes: DataFrame) -> DataFrame:
    """Compute advancers, decliners, stocks above their 30d average and exact median return by date."""
    returns = materialize(
        with_returns(with_averages(closes)).selectExpr(
            "date", "daily_return", f"{is_above('close', 'moving_avg_30d')} AS above"
        )
    )
    counts = returns.groupBy("date").agg(
        *aliased_columns(
            stocks="count(*)",
            advancers="count_if(daily_return > 0)",
            decliners="count_if(daily_return < 0)",
            unchanged="count_if(daily_return = 0)",
            above_30d="count_if(above)",
        )
    )
    median_bounds = compute_exact_percentile(returns, ["date"], "daily_return", 50)
    # Unexpected time components can make date cardinality unbounded, so the advance-decline line
    # is accumulated across days first and then within each day.
    opening_totals = (
        returns.groupBy(*aliased_columns(day="CAST(date AS DATE)"))
        .agg(
            *aliased_columns(
                net="count_if(daily_return > 0) - count_if(daily_return < 0)"
            )
        )
        .selectExpr("day", "sum(net) OVER (ORDER BY day) - net AS opening")
    )
    intraday_total = "sum(advancers - decliners) OVER (PARTITION BY day ORDER BY date)"
    return (
        counts.join(median_bounds, "date", "left")
        .join(opening_totals, F.expr("day = CAST(date AS DATE)"))
        .selectExpr(
            *counts.columns,
            "(lower + upper) / 2 AS median_return",
            f"opening + {intraday_total} AS advance_decline_line",
        )
    )


def rank_top_movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top gainers and losers, excluding outliers and ranked before the shuffle."""
    rank = "row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, stock)"
    return (
        with_returns(closes)
        .filter(f"daily_return != 0 AND {_IS_NORMAL_RETURN}")
        .selectExpr("*", "if(daily_return > 0, 'GAINER', 'LOSER') AS side")
        .selectExpr(
            "date", "side", f"{rank} AS place", "stock", "close", "daily_return"
        )
        .filter(f"place <= {top_n}")
    )


def compute_equal_weight_index(closes: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compound each trading day's mean return, excluding outliers, into an index with base 100."""
    days = trading_days.selectExpr(
        "trade_date", "CAST(trade_date AS TIMESTAMP_NTZ) AS date"
    )
    index_level = "100 * exp(sum(log1p(mean_return / 100)) OVER (ORDER BY trade_date))"
    return (
        with_returns(closes)
        .filter(_IS_NORMAL_RETURN)
        .groupBy("date")
        .agg(*aliased_columns(members="count(*)", mean_return="avg(daily_return)"))
        .join(days, "date")
        .selectExpr(
            "trade_date", "members", "mean_return", f"{index_level} AS index_level"
        )
    )


def compute_betas(closes: DataFrame, benchmark: str, min_pairs: int = 20) -> DataFrame:
    """Regress each stock's returns on the benchmark's over matching periods, excluding outliers."""
    is_benchmark = F.col("stock") == benchmark
    # Materialize the benchmark so Spark knows its size and can broadcast it if it is small enough.
    benchmark_returns = materialize(
        _get_normal_returns(closes.filter(is_benchmark)).selectExpr(
            "since", "date", "move AS market"
        )
    )
    return (
        _get_normal_returns(closes.filter(~is_benchmark))
        .join(benchmark_returns, ["since", "date"])
        .groupBy("stock")
        .agg(
            *aliased_columns(
                pairs="count(*)",
                market_varies="min(market) < max(market)",
                beta="regr_slope(move, market)",
                alpha="regr_intercept(move, market)",
                correlation="if(min(move) < max(move), try_divide("
                "covar_pop(move, market), stddev_pop(move) * stddev_pop(market)), NULL)",
            )
        )
        .filter(f"pairs >= {min_pairs} AND market_varies")
        .drop("market_varies")
    )


def estimate_return_quantiles(closes: DataFrame) -> DataFrame:
    """Compute approximate return percentiles per month, and overall under the label ``ALL``."""
    fractions = ", ".join(str(percent / 100) for percent in _PERCENTILES)
    approx_percentiles = (
        f"percentile_approx(daily_return, array({fractions}), {SKETCH_ACCURACY})"
    )
    percentile_exprs = {
        f"p{percent:02d}": f"found[{i}]" for i, percent in enumerate(_PERCENTILES)
    }
    return (
        with_returns(closes)
        .filter("daily_return IS NOT NULL")
        .selectExpr("trunc(CAST(date AS DATE), 'MONTH') AS month", "daily_return")
        .rollup("month")
        .agg(*aliased_columns(return_count="count(*)", found=approx_percentiles))
        .filter("return_count > 0")
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'ALL') AS month_label",
            "return_count",
            *aliased_exprs(percentile_exprs),
        )
    )


def _get_normal_returns(closes: DataFrame) -> DataFrame:
    returns = with_returns(
        closes.selectExpr("*", f"lag(date) OVER ({BY_DATE}) AS since")
    )
    return returns.filter(_IS_NORMAL_RETURN).selectExpr(
        "stock", "since", "date", "daily_return AS move"
    )
