"""Baseline forecast model: a random walk with drift for each stock.

See Hyndman and Athanasopoulos, "Forecasting: Principles and Practice", 3rd edition, chapter 5. For
closes y[1..n], the drift is (y[n] - y[1]) / (n - 1) and sigma is the sample standard deviation of
the first differences. Each observation is one step, regardless of gaps between dates.

On real prices the baseline fits drift to noise, and its prediction intervals are too narrow when
daily changes are positively autocorrelated. A ``tempered`` fit corrects both: it shrinks
statistically insignificant drift towards zero, and widens multi-step intervals using
``persistence``, the lag-1 autocorrelation of the first differences.
"""

from statistics import NormalDist
from typing import Literal

from pyspark.sql import DataFrame

from quotemill.functions.prices import (
    BY_DATE,
    LONG_LOOKBACK,
    SHORT_LOOKBACK,
    EXPANDING_WINDOW,
    TIE_TOLERANCE,
    moving_average,
)
from quotemill.functions.sql import aliased_exprs, double_literal, aliased_columns

# Default forecast horizon in periods, and nominal coverage of the prediction intervals.
HORIZON = 7
CONFIDENCE_LEVEL = 0.95

MIN_TRAINING_ROWS = 3
TRAINING_COLUMNS = ("date", "close", "stock")

# A tempered fit shrinks the drift by half when it is this many standard errors from zero.
_DRIFT_SIGNIFICANCE_THRESHOLD = 3

_CHANGE = f"close - lag(close) OVER ({BY_DATE})"
_PREVIOUS_CHANGE = f"lag(close, 1) OVER ({BY_DATE}) - lag(close, 2) OVER ({BY_DATE})"
_BARS_AFTER = (
    f"count(*) OVER ({BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) "
    f"- row_number() OVER ({BY_DATE})"
)
_RUNNING_DRIFT = f"try_divide(close - first(close) OVER ({EXPANDING_WINDOW}), count(*) OVER ({EXPANDING_WINDOW}) - 1)"

# Widen backtest bounds by this much so that rounding doesn't affect coverage on a flat series.
_BOUND_TOLERANCE = "1e-6"


def training_rows(bars: DataFrame) -> DataFrame:
    """Select the only columns the model may use: timestamp, target and series key."""
    return bars.select(*TRAINING_COLUMNS)


def fit(
    training: DataFrame,
    holdout: int = HORIZON,
    *,
    tempered: bool = False,
    on_error: Literal["skip", "abort"] = "skip",
) -> DataFrame:
    """Fit one row of parameters per stock, ignoring rows with a null date or close.

    An invalid series gets null parameters and a ``status`` of ``REPEATED_DATES`` or ``TOO_SHORT``,
    or fails the job if ``on_error="abort"``. The same pass builds the ``trial`` struct used by
    ``evaluate``: a second fit that excludes the last ``holdout`` closes, plus those held-out closes.
    """
    if on_error not in ("skip", "abort"):
        raise ValueError(f"on_error must be 'skip' or 'abort', not {on_error!r}.")
    status = f"""
        CASE
            WHEN max(copies) > 1 THEN 'REPEATED_DATES'
            WHEN sum(copies) < {MIN_TRAINING_ROWS} THEN 'TOO_SHORT'
            ELSE 'OK'
        END"""
    parameters = _parameter_exprs(tempered)
    model = (
        _deduplicate_observations(training)
        .selectExpr(
            "*",
            f"{_CHANGE} AS change",
            f"{_PREVIOUS_CHANGE} AS change_before",
            f"{holdout} - ({_BARS_AFTER}) AS ahead",
        )
        .groupBy("stock")
        .agg(
            *aliased_columns(
                n="sum(copies)", last_date="max(date)", status=status, **parameters
            ),
            *aliased_columns(trial=_holdout_fit_expr(holdout, tempered)),
        )
        .selectExpr(
            "stock",
            "n",
            "last_date",
            *(f"if(status = 'OK', {name}, NULL) AS {name}" for name in parameters),
            "status",
            "trial",
        )
    )
    if on_error == "abort":
        model = model.filter(
            "assert_true(status = 'OK', concat(stock, ' is ', status)) IS NULL"
        )
    return model


def predict(
    model: DataFrame, horizon: int = HORIZON, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Forecast the next ``horizon`` calendar days per fitted series, with prediction intervals."""
    return (
        model.filter("status = 'OK'")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, _forecast_steps(horizon)))})) AS step",
        )
        .selectExpr(
            "stock AS series",
            "last_date + make_dt_interval(step) AS ts",
            *aliased_exprs(_forecast_exprs(level)),
        )
    )


def evaluate(model: DataFrame, level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Compute holdout accuracy metrics for each stock with enough history for a holdout fit.

    Percentage errors exclude observations with a zero denominator.
    """
    abs_error = "abs(actual - forecast)"
    return (
        model.select("stock", "trial.*")
        .transform(_pair_with_actuals, level)
        .groupBy("stock")
        .agg(
            *aliased_columns(
                train_rows="max(n)",
                mae=f"avg({abs_error})",
                rmse=f"sqrt(avg({abs_error} * {abs_error}))",
                mape=f"avg(try_divide(100 * {abs_error}, abs(actual)))",
                smape=f"avg(try_divide(200 * {abs_error}, abs(actual) + abs(forecast)))",
                coverage="count_if(actual BETWEEN lower_bound AND upper_bound) / count(*)",
            )
        )
    )


def backtest(
    closes: DataFrame, horizon: int = HORIZON, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Run a rolling-origin backtest and return metrics per stock and forecast step.

    Expanding-window aggregates refit the model at every daily close in a single pass.
    """
    future_closes = ", ".join(
        f"lead(close, {step}) OVER ({BY_DATE})" for step in _forecast_steps(horizon)
    )
    is_covered = f"actual BETWEEN lower_bound - {_BOUND_TOLERANCE} AND upper_bound + {_BOUND_TOLERANCE}"
    return (
        closes.selectExpr("*", f"{_CHANGE} AS change")
        .selectExpr(
            "stock",
            "close AS last_close",
            f"count(*) OVER ({EXPANDING_WINDOW}) AS n",
            f"{_RUNNING_DRIFT} AS drift",
            f"stddev_samp(change) OVER ({EXPANDING_WINDOW}) AS sigma",
            "0D AS persistence",
            f"array({future_closes}) AS actuals",
        )
        .filter(f"n >= {MIN_TRAINING_ROWS}")
        .transform(_pair_with_actuals, level)
        .groupBy("stock", "step")
        .agg(
            *aliased_columns(
                origins="count(*)",
                mae="avg(abs(actual - forecast))",
                naive_mae="avg(abs(actual - last_close))",
                covered=f"count_if({is_covered})",
            )
        )
    )


def select_method(closes: DataFrame) -> DataFrame:
    """Select the one-step method with the lowest MAE per stock and return its next forecast.

    Scoring starts at the first bar where the longest moving average has a full window. Ties go to
    the simplest method.
    """
    methods = {
        "LAST": "close",
        "DRIFT": f"close + {_RUNNING_DRIFT}",
        f"MEAN_{SHORT_LOOKBACK + 1}": moving_average(BY_DATE, SHORT_LOOKBACK),
        f"MEAN_{LONG_LOOKBACK + 1}": moving_average(BY_DATE, LONG_LOOKBACK),
    }
    method_results = ", ".join(
        f"struct('{method}' AS method, avg(abs(actual - by_{method})) AS mae, "
        f"max_by(by_{method}, date) AS forecast)"
        for method in methods
    )
    best_result = f"filter(records, record -> record.mae - array_min(records.mae) <= {TIE_TOLERANCE})[0]"
    return (
        closes.selectExpr(
            "stock",
            "date",
            f"count(*) OVER ({EXPANDING_WINDOW}) AS n",
            f"lead(close) OVER ({BY_DATE}) AS actual",
            *(f"{prediction} AS by_{method}" for method, prediction in methods.items()),
        )
        .filter(f"n > {LONG_LOOKBACK}")
        .groupBy("stock")
        .agg(
            *aliased_columns(trials="count(actual)", records=f"array({method_results})")
        )
        .filter("trials > 0")
        .selectExpr("stock", "trials", f"{best_result} AS best")
        .select("stock", "trials", "best.*")
    )


def screen_stocks(
    closes: DataFrame, horizon: int = HORIZON, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return each stock's latest daily close, both moving averages and ``horizon``-step forecast.

    Stocks with too little history to fit are kept, with a null forecast.
    """
    forecast_exprs = {
        name: f"if(n >= {MIN_TRAINING_ROWS}, {expr}, NULL)"
        for name, expr in _forecast_exprs(level).items()
    }
    return (
        closes.selectExpr("*", f"{_CHANGE} AS change", f"{_BARS_AFTER} AS age")
        .groupBy("stock")
        .agg(
            *aliased_columns(
                n="count(*)",
                last_date="max(date)",
                moving_avg_7d=f"avg(close) FILTER (WHERE age <= {SHORT_LOOKBACK})",
                moving_avg_30d=f"avg(close) FILTER (WHERE age <= {LONG_LOOKBACK})",
                step=str(_forecast_steps(horizon)[-1]),
                **_parameter_exprs(tempered=False),
            )
        )
        .selectExpr(
            "stock",
            "last_date AS date",
            "last_close AS close",
            "moving_avg_7d",
            "moving_avg_30d",
            *aliased_exprs(forecast_exprs),
        )
    )


def _deduplicate_observations(training: DataFrame) -> DataFrame:
    """Deduplicate by stock and date, recording the number of observations in ``copies``.

    Rows missing a date or close collapse into one row with both null, so the stock is not dropped.
    """
    return (
        training.filter("stock IS NOT NULL")
        .selectExpr(
            "stock",
            "if(close IS NULL, NULL, date) AS date",
            "if(date IS NULL, NULL, close) AS close",
        )
        .groupBy("stock", "date")
        .agg(*aliased_columns(copies="count(close)", close="max(close)"))
    )


def _parameter_exprs(tempered: bool, filter_clause: str = "") -> dict[str, str]:
    """Build aggregate expressions for the model parameters, with an optional FILTER clause."""
    first, last = (
        f"{agg_func}(close, date) {filter_clause}" for agg_func in ("min_by", "max_by")
    )
    steps = f"(count(close) {filter_clause} - 1)"
    drift = f"try_divide({last} - {first}, {steps})"
    sigma = f"stddev_samp(change) {filter_clause}"
    autocorrelation = "0D"
    if tempered:
        signal = f"pow({drift}, 2) * {steps}"
        noise = f"pow({_DRIFT_SIGNIFICANCE_THRESHOLD} * {sigma}, 2)"
        drift = f"{drift} * coalesce(try_divide({signal}, {signal} + {noise}), 0)"
        covariance = f"covar_pop(change, change_before) {filter_clause}"
        autocorrelation = f"greatest(try_divide({covariance}, pow({sigma}, 2)), 0)"
    return {
        "last_close": last,
        "drift": drift,
        "sigma": sigma,
        "persistence": autocorrelation,
    }


def _holdout_fit_expr(holdout: int, tempered: bool) -> str:
    """Build an aggregate struct of the fit to the pre-holdout rows and the held-out ``actuals``.

    ``actuals`` is null if the series has duplicate dates or too few rows before the holdout.
    """
    train_filter = "FILTER (WHERE ahead <= 0)"
    n = f"count(close) {train_filter}"
    holdout_closes = ", ".join(
        f"max(close) FILTER (WHERE ahead = {step})" for step in _forecast_steps(holdout)
    )
    actuals = f"if(max(copies) = 1 AND {n} >= {MIN_TRAINING_ROWS}, array({holdout_closes}), NULL)"
    fields = aliased_exprs(
        {"n": n, "actuals": actuals, **_parameter_exprs(tempered, train_filter)}
    )
    return f"struct({', '.join(fields)})"


def _forecast_exprs(level: float) -> dict[str, str]:
    """Build forecast and prediction interval SQL for ``step``, including drift estimation error."""
    if not 0 < level < 1:
        raise ValueError(
            f"The interval level must lie strictly between 0 and 1, not {level}."
        )
    z = double_literal(NormalDist().inv_cdf((1 + level) / 2))
    forecast = "last_close + step * drift"
    variance_factor = (
        "step * (1 + try_divide(step, n - 1)) + 2 * persistence * (step - 1)"
    )
    margin = f"{z} * sigma * sqrt({variance_factor})"
    return {
        "forecast": forecast,
        "lower_bound": f"{forecast} - {margin}",
        "upper_bound": f"{forecast} + {margin}",
    }


def _pair_with_actuals(fits: DataFrame, level: float) -> DataFrame:
    """Explode each fit's non-null ``actuals`` into rows and add the forecast for each step."""
    return (
        fits.selectExpr("*", "posexplode(actuals) AS (place, actual)")
        .filter("actual IS NOT NULL")
        .selectExpr("*", "place + 1 AS step")
        .selectExpr("*", *aliased_exprs(_forecast_exprs(level)))
    )


def _forecast_steps(horizon: int) -> range:
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}.")
    return range(1, horizon + 1)
