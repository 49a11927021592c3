"""Jobs that forecast with the drift baseline and evaluate forecasts from an external service."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import drift
from quotemill.models.drift import HORIZON, CONFIDENCE_LEVEL
from quotemill.operators import forecasts
from quotemill.plans import tables, views
from quotemill.plans.inputs import read_bars, read_closes
from quotemill.session import run_concurrently
from quotemill.sources.inputs import read_input
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_baseline(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Publish the training view, fit the baseline on it and overwrite the stored baseline."""
    training_df = views.publish_view(warehouse, tables.TRAINING, data_dir)
    return warehouse.replace(tables.BASELINE_MODEL, drift.fit(training_df))


def publish_metrics(warehouse: Warehouse, level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Overwrite the stored model's per-stock holdout metrics and log a summary."""
    metrics_df = drift.evaluate(warehouse.read(tables.MODEL), level)
    metrics_df = warehouse.replace(tables.MODEL_METRICS, metrics_df)
    if log.isEnabledFor(logging.INFO):
        summary_df = metrics_df.selectExpr(
            "count(*)", "percentile_approx(mape, 0.5)", "avg(coverage)"
        )
        log.info(
            "Held-out accuracy of %s stocks: median MAPE %s%%, coverage %s",
            *summary_df.first(),
        )
    return metrics_df


def publish_forecast(
    warehouse: Warehouse,
    model_df: DataFrame,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Overwrite the forecast table with a stored model's predictions, without reading any bars."""
    return warehouse.replace(tables.FORECAST, drift.predict(model_df, horizon, level))


def train_and_forecast(
    warehouse: Warehouse,
    training_df: DataFrame,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    on_error: str = "skip",
) -> DataFrame:
    """Fit the model and overwrite the model, holdout metrics, forecast and chart tables.

    Published forecasts use the tempered fit (drift shrinkage), which is more robust than the plain
    baseline. The two models are stored in separate tables so they cannot be mixed up.
    """
    model_df = drift.fit(training_df, horizon, tempered=True, on_error=on_error)
    model_df = warehouse.replace(tables.MODEL, model_df)

    def publish_chart() -> DataFrame:
        predictions_df = publish_forecast(warehouse, model_df, horizon, level)
        chart_df = forecasts.union_with_actuals(
            predictions_df.withColumnRenamed("series", "stock"), training_df
        )
        return warehouse.replace(tables.ACTUALS_AND_FORECASTS, chart_df)

    evaluate = partial(publish_metrics, warehouse, level)
    chart_df, _ = run_concurrently(warehouse.spark, publish_chart, evaluate)
    return chart_df


def forecast_market_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    on_error: str = "skip",
) -> DataFrame:
    """Train on all closes and publish actuals and per-stock forecasts as one table.

    Raw bars populate ``actual``; the ``horizon`` days after each stock's last bar populate
    ``forecast`` and its bounds. Stocks with fewer than three closes or duplicate dates get no
    forecast, or fail the job if ``on_error`` is ``abort``. The model, its holdout metrics and the
    forecasts are also written to their own tables.
    """
    warehouse = Warehouse(spark, output_dir)
    training_df = views.publish_view(warehouse, tables.TRAINING, data_dir)
    return train_and_forecast(warehouse, training_df, horizon, level, on_error)


def forecast_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the baseline model for each stock, recording any skipped series.

    ``status`` is ``OK``, ``TOO_SHORT`` or ``REPEATED_DATES``. An invalid series does not affect
    the others.
    """
    return train_baseline(Warehouse(spark, output_dir), data_dir).drop(
        "persistence", "trial"
    )


def forecast_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast with prediction intervals from the stored baseline, fitting it first if missing.

    Steps are calendar days, including weekends. Bounds are not clipped at zero.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(tables.BASELINE_MODEL):
        train_baseline(warehouse, data_dir)
    return publish_forecast(
        warehouse, warehouse.read(tables.BASELINE_MODEL), horizon, level
    )


def forecast_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Evaluate the baseline per stock, using its latest bars as the holdout set."""
    model_df = drift.fit(drift.training_rows(read_bars(spark, data_dir)), horizon)
    return drift.evaluate(model_df, level)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Run a rolling-origin backtest of the baseline, reporting error and coverage per step.

    ``naive_mae`` is the error of carrying the last close forward, the benchmark that a useful
    model must beat.
    """
    return drift.backtest(read_closes(spark, data_dir), horizon, level)


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the method with the lowest historical error for each stock and predict its next close.

    The candidates are the last close, the drift and the two moving averages.
    """
    return drift.select_method(read_closes(spark, data_dir))


def stock_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return one screening row per stock: last close, moving averages and baseline forecast."""
    return drift.screen_stocks(read_closes(spark, data_dir), horizon, level)


def union_actual_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the union of all closes and each stock's latest external forecasts for charting.

    External forecasts are passed through unchanged, even with null or inverted bounds.
    """
    latest_df = forecasts.get_latest_issues(
        read_input(spark, data_dir, "issued_forecasts")
    )
    chart_df = forecasts.union_with_actuals(latest_df, read_bars(spark, data_dir))
    return Warehouse(spark, output_dir).replace(tables.ACTUALS_AND_FORECASTS, chart_df)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past external forecasts against actual closes, by issue time and lead time.

    ``mape`` and ``bias`` are percentages, computed over the forecasts ``matched`` to a close.
    """
    forecasts_df = read_input(spark, data_dir, "issued_forecasts")
    return forecasts.compute_accuracy(forecasts_df, read_closes(spark, data_dir))


def forecast_interval_calibration(
    spark: SparkSession, data_dir: str, *, percent: int = 95
) -> DataFrame:
    """Compute the scale factor that brings issued prediction intervals to their nominal coverage.

    Returns one row per lead time in days. A ``width_factor`` above 1 means the intervals are too
    narrow.
    """
    forecasts_df = read_input(spark, data_dir, "issued_forecasts")
    return forecasts.compute_interval_calibration(
        forecasts_df, read_closes(spark, data_dir), percent
    )


def forecast_known_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast issue to the latest close known as of its issue time.

    Later corrections are ignored to avoid look-ahead bias when benchmarking a forecast. The close
    is null if the history had none at that time.
    """
    return forecasts.get_closes_as_of_issue(
        read_input(spark, data_dir, "issued_forecasts"),
        read_input(spark, data_dir, "market_data_snapshot"),
    )


def forecast_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecast rankings by bucketing each issue's stocks into expected-return quintiles.

    Returns one row per issue and ``quintile``, where 5 has the highest expected return. If the
    forecasts are predictive, ``mean_realised`` increases with the quintile. Returns are expressed
    as percentages, and outliers are excluded.
    """
    forecasts_df = read_input(spark, data_dir, "issued_forecasts")
    return forecasts.compute_returns_by_quintile(
        forecasts_df, read_closes(spark, data_dir)
    )
