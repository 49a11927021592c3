import math

import numpy as np
import pytest

from quotemill.models import drift
from quotemill.plans import forecasting, tables
from quotemill.plans.inputs import read_bars
from tests.support import (
    assert_rows_equal,
    make_closes_df,
    collect_column,
    day,
    series,
    to_pandas,
    write_inputs,
)


def test_computes_parameters_forecasts_and_prediction_intervals(spark):
    model_df = drift.fit(make_closes_df(spark, A=[10, 12, 11, 15, 14]))
    assert_rows_equal(
        model_df.drop("trial"), [("A", 5, day(5), 14, 1, math.sqrt(6), 0, "OK")]
    )
    forecasts_df = drift.predict(model_df)
    assert collect_column(forecasts_df, "forecast", by="ts") == list(range(15, 22))
    lower, upper = (
        collect_column(forecasts_df, name, by="ts")
        for name in ("lower_bound", "upper_bound")
    )
    assert (lower[0], upper[0]) == pytest.approx((9.6324, 20.3676), abs=1e-4)
    assert (lower[6], upper[6]) == pytest.approx((-0.0639, 42.0639), abs=1e-4)


def test_tempered_fit_shrinks_noisy_drift_and_preserves_constant_drift(spark):
    closes_df = make_closes_df(
        spark, noisy=[10, 12, 11, 15, 14], sure=[1, 2, 3], waves=[0, 1, 2, 1, 0]
    )
    assert_rows_equal(
        drift.fit(closes_df, tempered=True).select("stock", "drift", "persistence"),
        [("noisy", 4 / (4 + 9 * 6), 0), ("sure", 1, 0), ("waves", 0, 1 / 3)],
    )


def test_horizon_and_level_are_configurable_and_validated(spark):
    model_df = drift.fit(make_closes_df(spark, A=[10, 12, 11, 15, 14], B=[1, 2, 3]))
    margin = 0.6744897501960817 * math.sqrt(6 * 1.25)
    assert_rows_equal(
        drift.predict(model_df, horizon=1, level=0.5),
        [("A", day(6), 15, 15 - margin, 15 + margin), ("B", day(4), 4, 4, 4)],
    )
    with pytest.raises(ValueError, match="horizon"):
        drift.predict(model_df, horizon=0)
    with pytest.raises(ValueError, match="level"):
        drift.predict(model_df, level=95)


def test_invalid_series_are_skipped_or_abort_the_job(spark):
    closes_df = make_closes_df(
        spark, good=[1, 2, 3], short=[5, 6], blank=[None], twice=[1, 2, 3]
    )
    closes_df = closes_df.union(make_closes_df(spark, twice=[1]))
    assert_rows_equal(
        drift.fit(closes_df).select("stock", "n", "drift", "status"),
        [
            ("good", 3, 1, "OK"),
            ("short", 2, None, "TOO_SHORT"),
            ("blank", 0, None, "TOO_SHORT"),
            ("twice", 4, None, "REPEATED_DATES"),
        ],
    )
    with pytest.raises(Exception, match="short is TOO_SHORT"):
        drift.predict(
            drift.fit(make_closes_df(spark, short=[5, 6]), on_error="abort")
        ).collect()


def test_holdout_metrics(spark):
    model_df = drift.fit(
        make_closes_df(spark, A=[*range(1, 17), 24], too_short=range(9))
    )
    assert_rows_equal(
        drift.evaluate(model_df),
        [("A", 10, 1, math.sqrt(7), 100 / 24, 200 / 41, 6 / 7)],
    )


def test_chart_table_preserves_skipped_stocks_and_quotes_in_symbols(
    spark, warehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path, market_data=series('A"B', range(12)) + series("short", [5, 6])
    )
    chart_df = forecasting.forecast_market_data(spark, data_dir, warehouse.root)
    assert_rows_equal(chart_df.groupBy("stock").count(), [('A"B', 19), ("short", 2)])
    assert_rows_equal(
        warehouse.read(tables.MODEL_METRICS).select("stock", "mae"), [('A"B', 0)]
    )
    assert spark.table(tables.TRAINING).columns == ["date", "close", "stock"]
    model_df = warehouse.read(tables.MODEL)
    assert forecasting.publish_forecast(warehouse, model_df, horizon=2).count() == 2


def test_both_fits_meet_holdout_thresholds_and_tempered_performs_better(
    spark, large_data
):
    def compute_error_and_coverage(tempered: bool) -> tuple[float, float]:
        model_df = drift.fit(read_bars(spark, large_data), tempered=tempered)
        model_df = model_df.where("n >= 30 AND status = 'OK'")
        holdout = to_pandas(model_df.select("trial.*"))
        actual = np.stack(holdout.actuals)
        last_close = holdout[["last_close"]].to_numpy()
        forecast = last_close + np.arange(1, 8) * holdout[["drift"]].to_numpy()
        model_error, naive_error = (
            np.median(abs(predicted - actual)[actual != 0] / abs(actual[actual != 0]))
            for predicted in (forecast, last_close)
        )
        return (
            model_error / naive_error,
            to_pandas(drift.evaluate(model_df)).coverage.mean(),
        )

    untempered_error, untempered_coverage = compute_error_and_coverage(tempered=False)
    tempered_error, tempered_coverage = compute_error_and_coverage(tempered=True)
    assert tempered_error < untempered_error <= 1.2
    assert 0.85 <= untempered_coverage < tempered_coverage <= 0.995
