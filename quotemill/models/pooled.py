"""A forecast model pooled across all stocks, so that short series benefit from longer ones.

Log returns are scaled by each stock's volatility: its recent mean absolute return, shrunk towards
the market mean more strongly when it has fewer observations. For each forecast step, the model
estimates a coefficient on the latest return (``momentum``) and the prediction interval's
``half_width``.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.prices import BY_DATE
from quotemill.functions.sql import (
    bin_expr,
    clip_expr,
    double_literal,
    aliased_columns,
    timestamp_literal,
)
from quotemill.models.drift import HORIZON, CONFIDENCE_LEVEL

_RECENT_RETURNS = 40
# Shrinkage weight of the market-wide volatility, as an equivalent number of returns.
_MARKET_WEIGHT = 3
# Absolute log returns above this are treated as splits or bad prints, with no predictive value.
_JUMP_THRESHOLD = 0.3
# Defaults when there is no training data: a 1.5% mean absolute return and normal errors.
_UNTRAINED_MOVE, _UNTRAINED_WIDTH = 0.015, 2.5

_TYPICAL_MOVE = (
    f"((move_sum + {_MARKET_WEIGHT} * market_move) / (move_count + {_MARKET_WEIGHT}))"
)
_NORMALISED_MOVE = clip_expr(f"coalesce(move, 0) / {_TYPICAL_MOVE}", 4)


def build_forecast_origins(
    closes: DataFrame, cutoff: datetime, horizon: int = HORIZON
) -> DataFrame:
    """Build each bar's point-in-time features and ``later`` closes from data before ``cutoff``."""
    trailing_window = f"{BY_DATE} ROWS {_RECENT_RETURNS - 1} PRECEDING"
    future_closes = ", ".join(
        f"lead(close, {step}) OVER ({BY_DATE})" for step in range(1, horizon + 1)
    )
    return (
        closes.filter(f"date < {timestamp_literal(cutoff)}")
        .selectExpr("*", f"ln(close / lag(close) OVER ({BY_DATE})) AS change")
        .selectExpr("*", f"if(abs(change) <= {_JUMP_THRESHOLD}, change, NULL) AS move")
        .selectExpr(
            "stock",
            "close",
            "move",
            f"coalesce(sum(abs(move)) OVER ({trailing_window}), 0) AS move_sum",
            f"count(move) OVER ({trailing_window}) AS move_count",
            f"lead(date) OVER ({BY_DATE}) IS NULL AS is_last",
            f"array({future_closes}) AS later",
        )
    )


def fit(
    origins: DataFrame, horizon: int = HORIZON, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Fit the pooled model and return one row of parameters per forecast step."""
    market_volatility = double_literal(
        origins.selectExpr("avg(abs(move))").first()[0] or _UNTRAINED_MOVE
    )
    momentum = (
        f"try_divide(sum(impulse * {clip_expr('outcome', 15)}), sum(impulse * impulse))"
    )
    half_width = f"percentile({bin_expr('abs(outcome)', limit=100)}, {level})"
    fitted_params = (
        origins.selectExpr("*", f"{market_volatility} AS market_move")
        .selectExpr(
            "close",
            "later",
            f"{_TYPICAL_MOVE} AS typical_move",
            f"{_NORMALISED_MOVE} AS impulse",
        )
        .selectExpr("*", "posexplode(later) AS (place, actual)")
        .filter("actual IS NOT NULL")
        .selectExpr(
            "place + 1 AS step",
            "impulse",
            "ln(actual / close) / typical_move AS outcome",
        )
        .groupBy("step")
        .agg(*aliased_columns(momentum=momentum, half_width=half_width))
    )
    steps = origins.sparkSession.range(horizon, numPartitions=1).selectExpr(
        "int(id + 1) AS step"
    )
    return steps.join(fitted_params, "step", "left").selectExpr(
        "step",
        f"{market_volatility} AS market_move",
        "coalesce(momentum, 0) AS momentum",
        f"coalesce(half_width, {_UNTRAINED_WIDTH} * sqrt(step)) AS half_width",
    )


def predict(model: DataFrame, origins: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast every step from each stock's latest origin, with prediction intervals."""
    expected_return = f"momentum * {_NORMALISED_MOVE}"
    return (
        origins.filter("is_last")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS step")
        .join(model, "step")
        .selectExpr(
            "stock",
            "step",
            f"{_projected_price(expected_return)} AS forecast",
            f"{_projected_price(expected_return + ' - half_width')} AS lower_bound",
            f"{_projected_price(expected_return + ' + half_width')} AS upper_bound",
        )
    )


def join_actuals(
    forecasts: DataFrame, closes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Inner-join forecasts to the actual closes on or after ``cutoff``, by stock and step."""
    actuals = closes.filter(f"date >= {timestamp_literal(cutoff)}").selectExpr(
        "stock", f"row_number() OVER ({BY_DATE}) AS step", "date", "close AS actual"
    )
    return actuals.join(forecasts, ["stock", "step"])


def _projected_price(scaled_return: str) -> str:
    """Convert a volatility-scaled log return to a price, clipping the exponent to avoid overflow."""
    return f"close * exp({clip_expr(f'({scaled_return}) * {_TYPICAL_MOVE}', 20)})"
