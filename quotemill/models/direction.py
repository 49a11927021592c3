"""Predict the probability of a higher next close with one logistic regression for all stocks.

Features are scaled by each stock's volatility (its recent mean absolute return), so low- and
high-volatility stocks can share the same weights.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from quotemill.functions.prices import (
    BY_DATE,
    LONG_LOOKBACK,
    moving_average,
    percent_change,
)
from quotemill.functions.sql import aliased_exprs, clip_expr, timestamp_literal
from quotemill.models.linear import fit_weights, weighted_sum
from quotemill.operators.series import with_returns
from quotemill.operators.trends import with_averages

# Cap on each absolute return in the volatility estimate, and floor on the estimate, in percent.
_MOVE_CEILING, _MOVE_FLOOR = 10, 0.05

_FEATURES = {
    "move": clip_expr("daily_return / typical_move", 3),
    "move_before": clip_expr("return_before / typical_move", 3),
    "off_short_average": clip_expr(
        f"{percent_change('moving_avg_7d', 'close')} / typical_move", 6
    ),
    "off_long_average": clip_expr(
        f"{percent_change('moving_avg_30d', 'close')} / typical_move", 12
    ),
    "unchanged": "CAST(daily_return = 0 AS DOUBLE)",
    "frozen": "CAST(daily_return = 0 AND return_before = 0 AS DOUBLE)",
    "unchanged_share": "unchanged_share",
}

# Clip log-odds to this magnitude so that probabilities never reach 0 or 1.
_MAX_LOG_ODDS = 7


def examples(closes: DataFrame) -> DataFrame:
    """Build features and the ``went_up`` label for bars with a full long lookback and a next bar."""
    lookback = LONG_LOOKBACK - 1
    mean_abs_return = moving_average(
        BY_DATE, lookback, f"least(abs(daily_return), {_MOVE_CEILING})"
    )
    window_exprs = {
        "typical_move": f"greatest({mean_abs_return}, {_MOVE_FLOOR})",
        "unchanged_share": moving_average(
            BY_DATE, lookback, "CAST(daily_return = 0 AS DOUBLE)"
        ),
        "return_before": f"lag(daily_return) OVER ({BY_DATE})",
        "next_date": f"lead(date) OVER ({BY_DATE})",
        "went_up": f"lead(close) OVER ({BY_DATE}) > close",
    }
    return (
        with_returns(with_averages(closes))
        .selectExpr("*", *aliased_exprs(window_exprs))
        .filter(f"bar_no > {LONG_LOOKBACK} AND next_date IS NOT NULL")
        .selectExpr("stock", "date", "next_date", "went_up", *aliased_exprs(_FEATURES))
    )


def fit(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit the model weights on examples whose label was known before ``cutoff``."""
    training_df = examples.filter(f"next_date < {timestamp_literal(cutoff)}")
    labelled_df = training_df.selectExpr("*", "CAST(went_up AS DOUBLE) AS label")
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
    return fit_weights(estimator, labelled_df, dict.fromkeys(_FEATURES, 0.0))


def score(model: DataFrame, examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ``probability_up`` for examples dated on or after ``cutoff``."""
    log_odds = clip_expr(weighted_sum(model), _MAX_LOG_ODDS)
    return examples.filter(f"date >= {timestamp_literal(cutoff)}").selectExpr(
        "stock", "date", "went_up", f"1 / (1 + exp(-{log_odds})) AS probability_up"
    )
