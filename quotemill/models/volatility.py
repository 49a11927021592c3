"""One-step volatility forecasts from a heterogeneous autoregressive model pooled across stocks.

See Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility" (2009). The next variance
is a weighted sum of the mean squared returns over several windows. The label and features are
normalised by the mean of those values, so that the most volatile stocks don't dominate the fit.
"""

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from quotemill.functions.prices import BY_DATE, EXPANDING_WINDOW, is_large_move
from quotemill.functions.sql import aliased_exprs, timestamp_literal
from quotemill.models.linear import fit_weights, weighted_sum
from quotemill.operators.series import with_returns

MIN_EARLIER_RETURNS = 30
MIN_SIGMA = 0.5

_SPANS = {f"variance_{span}": span for span in (3, 8, 20, 50, 250)}


def examples(closes: DataFrame) -> DataFrame:
    """Compute trailing variances, divided by ``scale``, for each return with enough history.

    Large moves are excluded.
    """
    cumulative_squares = f"sum(daily_return * daily_return) OVER ({EXPANDING_WINDOW})"
    variances = {
        name: f"try_divide(lag(total) OVER ({BY_DATE}) - lag(total, {span + 1}, 0) "
        f"OVER ({BY_DATE}), least(earlier, {span}))"
        for name, span in _SPANS.items()
    }
    scale = f"greatest(({' + '.join(_SPANS)}) / {len(_SPANS)}, {MIN_SIGMA**2})"
    features = {name: f"{name} / scale" for name in _SPANS}
    return (
        with_returns(closes)
        .filter(f"NOT {is_large_move('daily_return')}")
        .selectExpr(
            "*",
            f"{cumulative_squares} AS total",
            f"row_number() OVER ({BY_DATE}) - 1 AS earlier",
        )
        .selectExpr("*", *aliased_exprs(variances))
        .filter(f"earlier >= {MIN_EARLIER_RETURNS}")
        .selectExpr("*", f"{scale} AS scale")
        .selectExpr("stock", "date", "daily_return", "scale", *aliased_exprs(features))
    )


def fit(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit the model weights on the returns dated before ``cutoff``."""
    training_set = examples.filter(f"date < {timestamp_literal(cutoff)}")
    labelled = training_set.selectExpr(
        "*", "daily_return * daily_return / scale AS label"
    )
    estimator = GeneralizedLinearRegression(fitIntercept=False, regParam=1e-3)
    return fit_weights(estimator, labelled, dict.fromkeys(_SPANS, 1 / len(_SPANS)))


def score(model: DataFrame, examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the standard deviation, ``sigma``, of each return dated on or after ``cutoff``."""
    # Floor the variance at a quarter of the scale in case a fitted weight is negative.
    variance = f"scale * greatest({weighted_sum(model)}, 0.25)"
    return examples.filter(f"date >= {timestamp_literal(cutoff)}").selectExpr(
        "stock",
        "date",
        "daily_return",
        f"greatest(sqrt({variance}), {MIN_SIGMA}) AS sigma",
    )
