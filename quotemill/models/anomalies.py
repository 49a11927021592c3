"""Anomaly detection: fit per-stock baselines and score each bar's deviation from them."""

from pyspark.sql import DataFrame

from quotemill.functions.prices import BY_DATE
from quotemill.functions.sql import (
    aliased_exprs,
    bin_expr,
    double_literal,
    aliased_columns,
)
from quotemill.operators.series import get_daily_closes, with_streak_id
from quotemill.operators.skew import salted_join
from quotemill.sources.inputs import BAR_COLUMNS, BAR_KEY
from quotemill.sources.scratch import materialize

MAX_SCORE = 100
ANOMALY_THRESHOLD = 10

# Per-bar measures on a log scale. A close only counts as a jump if it is far from both of the
# previous two closes, so the day after a bad print is not flagged.
_MEASURES = {
    "close_jump": "least(abs(ln(close) - ln(neighbour_1)), abs(ln(close) - ln(neighbour_2)))",
    "open_to_close": "ln(close) - ln(open)",
    "day_range": "ln(high) - ln(low)",
    "volume_level": "log1p(volume)",
}
# Maximum absolute value of each measure's baseline, which determines the bin resolution.
_MEASURE_LIMITS = dict.fromkeys(_MEASURES, 1) | {"volume_level": 50}

_IS_INVALID_BAR = (
    "least(open, high, low, close) <= 0 OR volume < 0 "
    "OR greatest(open, close, low) > high OR least(open, close, high) < low"
)
_IS_PLAUSIBLE_BAR = f"({_IS_INVALID_BAR}) IS NOT TRUE"

# Shrinkage weight of the market-wide scale, as an equivalent number of bars.
_MARKET_WEIGHT = 20
# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
_INTERDECILE_SIGMAS = 2.563


def compute_bar_measures(bars: DataFrame) -> DataFrame:
    """Add the anomaly measures to every raw bar, with nulls where they can't be computed.

    At the start of a series, missing previous closes fall back to later ones. When a bar repeats
    the previous close, ``repeats`` is the total number of repeats in that streak, including later
    bars.
    """
    streak_window = "PARTITION BY stock, spell"
    neighbours = with_streak_id(
        get_daily_closes(bars.filter(_IS_PLAUSIBLE_BAR)), "close"
    ).selectExpr(
        *BAR_KEY,
        f"if(date > min(date) OVER ({streak_window}), count(*) OVER ({streak_window}) - 1, 0) AS repeats",
        f"coalesce(lag(close, 1) OVER ({BY_DATE}), lead(close, 2) OVER ({BY_DATE})) AS neighbour_1",
        f"coalesce(lag(close, 2) OVER ({BY_DATE}), lead(close, 1) OVER ({BY_DATE})) AS neighbour_2",
    )
    joined_df = salted_join(bars, neighbours, BAR_KEY, "left")
    return joined_df.selectExpr(*BAR_COLUMNS, *aliased_exprs(_MEASURES), "repeats")


def fit_baselines(bar_measures: DataFrame) -> DataFrame:
    """Estimate each measure's median (``_centre``) and robust scale (``_scatter``) per stock.

    Both use percentiles, so they are robust to the anomalies being detected. The scale is shrunk
    towards the market median so that small moves in a short or stale series are not flagged.
    ``repeat_chance`` is the probability that a new close repeats at least once, which is common for
    low-priced stocks.
    """
    deciles = {
        name: f"percentile({bin_expr(name, limit)}, array(0.1, 0.5, 0.9))"
        for name, limit in _MEASURE_LIMITS.items()
    }
    repeat_prob = (
        "(coalesce(sum(try_divide(1, repeats)), 0) + 1) / (count_if(repeats = 0) + 30)"
    )
    stock_stats = materialize(
        bar_measures.filter(f"stock IS NOT NULL AND {_IS_PLAUSIBLE_BAR}")
        .groupBy("stock")
        .agg(*aliased_columns(bars="count(*)", repeat_chance=repeat_prob, **deciles))
    )
    scales = {
        name: f"({name}[2] - {name}[0]) / {_INTERDECILE_SIGMAS}" for name in _MEASURES
    }
    market_stats = stock_stats.selectExpr(
        *(
            f"median({bin_expr(scales[name], _MEASURE_LIMITS[name])})"
            for name in _MEASURE_LIMITS
        )
    )
    baseline_exprs = {}
    for (name, scale), market_scale in zip(
        scales.items(), market_stats.first(), strict=True
    ):
        pooled = (
            f"bars * {scale} + {_MARKET_WEIGHT} * {double_literal(market_scale or 0)}"
        )
        baseline_exprs[f"{name}_centre"] = f"{name}[1]"
        baseline_exprs[f"{name}_scatter"] = (
            f"greatest(({pooled}) / (bars + {_MARKET_WEIGHT}), 1e-3)"
        )
    return stock_stats.selectExpr(
        "stock",
        *aliased_exprs(baseline_exprs),
        "round(repeat_chance, 9) AS repeat_chance",
    )


def score_bars(
    bar_measures: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every bar with its ``anomaly_score``, top-scoring ``cause`` and ``is_anomaly`` flag.

    The score is the bar's largest absolute robust z-score against its stock's baselines. For
    ``frozen_close`` it is the negative log probability of the repeat count. Bars with invalid
    values score ``MAX_SCORE``, and bars with no computable measures score 0.
    """
    z_scores = ", ".join(
        f"struct(abs({name} - {name}_centre) / {name}_scatter AS score, '{name}' AS cause)"
        for name in _MEASURES
    )
    stale_score = (
        "struct(-repeats * ln(repeat_chance) AS score, 'frozen_close' AS cause)"
    )
    invalid_score = (
        f"if({_IS_INVALID_BAR}, struct(double('inf') AS score, 'impossible_values' AS cause), "
        "struct(0D AS score, 'none' AS cause))"
    )
    return (
        salted_join(bar_measures, baselines, ["stock"], "left")
        .selectExpr(
            *BAR_COLUMNS,
            f"array_max(array({z_scores}, {stale_score}, {invalid_score})) AS worst",
        )
        .selectExpr(
            *BAR_COLUMNS,
            f"least(worst.score, {MAX_SCORE}) AS anomaly_score",
            "if(worst.score > 0, worst.cause, 'none') AS cause",
            f"worst.score > {threshold} AS is_anomaly",
        )
    )
