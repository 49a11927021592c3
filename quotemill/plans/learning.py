"""Jobs that fit models to the bars, beyond the drift baseline."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    anomalies,
    autoregression,
    direction,
    factors,
    limits,
    pooled,
    segments,
    smoothing,
    volatility,
)
from quotemill.plans import defaults, tables
from quotemill.plans.inputs import read_bars, read_closes, read_profiles
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-bar and 30-bar exponential moving averages over each stock's full history."""
    return smoothing.add_exponential_averages(read_closes(spark, data_dir))


def exponential_smoothing_fit(
    spark: SparkSession, data_dir: str, *, grid_steps: int = 10
) -> DataFrame:
    """Grid-search the smoothing parameters of Holt's linear trend model for each stock."""
    return smoothing.fit_holt_linear(read_closes(spark, data_dir), grid_steps)


def autoregressive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model to each stock's returns and forecast its next close."""
    return autoregression.fit_ar2(read_closes(spark, data_dir))


def forecast_pooled_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = defaults.POOLED_TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save one forecast model for all stocks, then evaluate it on held-out bars.

    Returns each stock's first seven bars on or after ``cutoff`` with their out-of-sample
    forecasts.
    """
    closes = read_closes(spark, data_dir)
    origins = materialize(pooled.build_forecast_origins(closes, cutoff))
    model = Warehouse(spark, output_dir).replace(
        tables.POOLED_MODEL, pooled.fit(origins)
    )
    return pooled.join_actuals(pooled.predict(model, origins), closes, cutoff)


def direction_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a classifier for whether the next close is higher, then score held-out bars.

    Returns ``probability_up`` and the label ``went_up`` for each bar on or after ``cutoff``.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = materialize(direction.examples(read_closes(spark, data_dir)))
    model = warehouse.replace(tables.DIRECTION_MODEL, direction.fit(examples, cutoff))
    return direction.score(model, examples, cutoff)


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a model of each stock's next-bar volatility, then score held-out returns.

    Each return on or after ``cutoff`` gets ``sigma``, the standard deviation predicted from
    earlier bars.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = materialize(volatility.examples(read_closes(spark, data_dir)))
    model = warehouse.replace(tables.VOLATILITY_MODEL, volatility.fit(examples, cutoff))
    return volatility.score(model, examples, cutoff)


def cluster_stocks(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Cluster stocks by return, volatility and share of up days, for per-segment processing."""
    return segments.assign_segments(
        segments.compute_stock_features(read_closes(spark, data_dir)), count
    )


def return_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.TABLE_DAY,
    count: int = 3,
) -> DataFrame:
    """Extract the main common factors of recent returns and each stock's factor loadings."""
    return factors.compute_factor_loadings(read_profiles(spark, data_dir, today), count)


def adaptive_return_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-stock daily return limits as an alternative to a single fixed threshold.

    A normal move for a volatile stock is an anomaly for a stable one. Outliers beyond three
    standard deviations are removed until none remain, so that they don't inflate the limits.
    """
    return limits.compute_return_limits(read_closes(spark, data_dir))


def bar_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = anomalies.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Fit and save per-stock baselines for price moves, range and volume, then score every raw bar.

    This detects anomalies that pass the fixed checks, such as a 20% bad print, an unadjusted split,
    a stale price or a zero-volume day. ``anomaly_score`` ranges from 0 to 100 in units of the
    stock's own dispersion, ``cause`` names the measure with the largest deviation, and
    ``is_anomaly`` flags scores above ``threshold``.
    """
    measures = materialize(anomalies.compute_bar_measures(read_bars(spark, data_dir)))
    baselines = Warehouse(spark, output_dir).replace(
        tables.BAR_NORMS, anomalies.fit_baselines(measures)
    )
    return anomalies.score_bars(measures, baselines, threshold)
