"""Test models and sketches using brute-force results, injected anomalies or holdout accuracy."""

import itertools

import numpy as np
import pandas as pd
import pytest

from quotemill.models import (
    anomalies,
    direction,
    limits,
    pooled,
    segments,
    smoothing,
    volatility,
)
from quotemill.operators.faults import adjust_for_splits
from quotemill.operators.skew import MAX_GROUP_ROWS_SETTING
from quotemill.plans import defaults, deliveries, learning, studies
from tests.support import (
    assert_rows_equal,
    make_closes_df,
    collect_column,
    compute_expected_daily_returns,
    day,
    make_df,
    collect_rows,
    series,
    settings,
    to_pandas,
)


def generate_random_walk(length: int, seed: int = 0) -> np.ndarray:
    return 100 * np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum())


@pytest.fixture(scope="module")
def daily(large_data) -> pd.DataFrame:
    return compute_expected_daily_returns(large_data)


@pytest.fixture(params=[1, 7, 10_000])
def any_batch_size(request, spark):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


SERIES = {
    "long": generate_random_walk(60),
    "": generate_random_walk(14, 1),
    "flat": [0.1] * 21,
    "ten": generate_random_walk(10, 2),
    "one": [3],
}


@pytest.mark.usefixtures("any_batch_size")
def test_exponential_averages_keep_state_across_batches(spark):
    expected = [
        (stock, day(bar_day), average)
        for stock, closes in SERIES.items()
        for bar_day, average in enumerate(
            itertools.accumulate(closes, lambda ema, close: 0.25 * close + 0.75 * ema),
            start=1,
        )
    ]
    ema_df = smoothing.add_exponential_averages(make_closes_df(spark, **SERIES))
    assert_rows_equal(ema_df.select("stock", "date", "ema_7"), expected)


@pytest.mark.usefixtures("any_batch_size")
def test_holt_parameters_minimize_sse_over_grid(spark):
    def evaluate_holt(closes, alpha, beta):
        level, trend, sse = closes[0], 0, 0
        for close in closes[1:]:
            error = close - (level + trend)
            level = level + trend + alpha * error
            trend = trend + alpha * beta * error
            sse += error**2
        return sse, level, trend, level + 7 * trend

    fits = smoothing.fit_holt_linear(make_closes_df(spark, **SERIES)).collect()
    assert {fit.stock: fit.bars for fit in fits} == {
        "long": 60,
        "": 14,
        "flat": 21,
        "ten": 10,
    }
    grid = list(itertools.product(np.linspace(0, 1, 11), repeat=2))
    for stock, _, alpha, beta, *result in fits:
        assert result == pytest.approx(evaluate_holt(SERIES[stock], alpha, beta))
        assert result[0] == pytest.approx(
            min(evaluate_holt(SERIES[stock], *params)[0] for params in grid)
        )


def test_return_limits_are_unchanged_when_series_exceeds_max_group_rows(spark):
    log_returns = np.random.default_rng(6).standard_t(2, 150) / 200
    closes_df = make_closes_df(
        spark,
        wild=np.exp(log_returns.cumsum()),
        stuck=[5] * 60 + [6],
        short=generate_random_walk(25),
    )
    in_memory_rows = collect_rows(limits.compute_return_limits(closes_df))
    assert ("stuck", 60, 1, 1, 0, 0) in in_memory_rows and max(
        row[2] for row in in_memory_rows
    ) > 1
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 30}):
        assert_rows_equal(limits.compute_return_limits(closes_df), in_memory_rows)


def test_autoregression_matches_least_squares(spark, medium_data):
    expected = []
    for stock, bars in compute_expected_daily_returns(medium_data).groupby("stock"):
        returns = bars.daily_return.to_numpy()
        samples = np.column_stack([returns[2:], returns[1:-1], returns[:-2]])
        samples = samples[(abs(samples) <= 30).all(axis=1)]
        if len(samples) < 30 or not np.ptp(samples[:, 1:], axis=0).all():
            continue
        predictors = np.column_stack([np.ones(len(samples)), samples[:, 1:]])
        coefficients = np.linalg.lstsq(predictors, samples[:, 0])[0]
        rmse = np.sqrt(np.mean((predictors @ coefficients - samples[:, 0]) ** 2))
        next_close = bars.close.iloc[-1] * (
            1 + coefficients @ [1, returns[-1], returns[-2]] / 100
        )
        expected.append((stock, len(samples), *coefficients, rmse, next_close))
    assert_rows_equal(learning.autoregressive_fit(spark, medium_data), expected)


def test_pooled_model_meets_interval_coverage_and_naive_error_tolerance(
    spark, large_data, daily
):
    is_train = daily.date < defaults.POOLED_TRAINING_CUTOFF
    last_close = daily[is_train].groupby("stock").close.last()
    holdout_pdf = (
        daily[~is_train & daily.stock.isin(last_close.index)].groupby("stock").head(7)
    )
    result_pdf = to_pandas(learning.forecast_pooled_model(spark, large_data))
    assert_rows_equal(
        result_pdf[["stock", "date", "actual"]].values,
        holdout_pdf[["stock", "date", "close"]].values,
    )
    assert result_pdf.forecast.between(
        result_pdf.lower_bound, result_pdf.upper_bound
    ).all()
    assert (
        0.85
        <= result_pdf.actual.between(
            result_pdf.lower_bound, result_pdf.upper_bound
        ).mean()
        <= 0.995
    )
    model_error, baseline_error = (
        (abs(prediction - result_pdf.actual) / result_pdf.actual).median()
        for prediction in (result_pdf.forecast, result_pdf.stock.map(last_close))
    )
    assert model_error <= 1.2 * baseline_error


def test_direction_classifier_beats_class_prior_baseline(spark, large_data, daily):
    next_bar = daily.groupby("stock")[["date", "close"]].shift(-1)
    is_example = (daily.groupby("stock").cumcount() >= 30) & next_bar.date.notna()
    went_up = next_bar.close > daily.close
    class_prior = went_up[
        is_example & (next_bar.date < defaults.TRAINING_CUTOFF)
    ].mean()
    holdout_pdf = daily.assign(went_up=went_up)[
        is_example & (daily.date >= defaults.TRAINING_CUTOFF)
    ]
    result_pdf = to_pandas(learning.direction_classifier(spark, large_data))
    assert_rows_equal(
        *(pdf[["stock", "date", "went_up"]].values for pdf in (result_pdf, holdout_pdf))
    )
    model_loss, baseline_loss = (
        -np.log(np.where(result_pdf.went_up, probability, 1 - probability)).mean()
        for probability in (result_pdf.probability_up, class_prior)
    )
    assert model_loss < baseline_loss


def test_volatility_forecast_beats_trailing_mean_square_baseline(
    spark, large_data, daily
):
    inliers_pdf = daily[daily.daily_return.abs() <= 30]
    squared_returns = (inliers_pdf.daily_return**2).groupby(inliers_pdf.stock)
    variance = squared_returns.transform(
        lambda values: values.rolling(30).mean().shift()
    )
    holdout_pdf = inliers_pdf.assign(naive=np.sqrt(variance.clip(lower=0.25))).dropna()
    holdout_pdf = holdout_pdf[holdout_pdf.date >= defaults.TRAINING_CUTOFF]
    result_pdf = to_pandas(learning.volatility_forecast(spark, large_data))
    joined_pdf = result_pdf.merge(holdout_pdf, on=["stock", "date", "daily_return"])
    assert (
        len(joined_pdf) == len(result_pdf) == len(holdout_pdf)
        and joined_pdf.sigma.min() >= 0.5
    )
    model_loss, baseline_loss = (
        (2 * np.log(sigma) + (joined_pdf.daily_return / sigma) ** 2).mean()
        for sigma in (joined_pdf.sigma, joined_pdf.naive)
    )
    assert model_loss < baseline_loss


def test_models_have_no_lookahead_bias(spark):
    def generate_predictions(closes_df):
        cutoff = day(100)
        origins_df = pooled.build_forecast_origins(closes_df, day(120))
        yield pooled.predict(pooled.fit(origins_df), origins_df)
        for model, last_unaffected_date in (
            (direction, day(119)),
            (volatility, day(120)),
        ):
            examples_df = model.examples(closes_df)
            scored_df = model.score(model.fit(examples_df, cutoff), examples_df, cutoff)
            yield scored_df.where(f"date <= '{last_unaffected_date}'").drop(
                "went_up", "daily_return"
            )

    original_df = make_closes_df(spark, A=generate_random_walk(140))
    altered_df = make_closes_df(
        spark, A=[*generate_random_walk(140)[:119], *generate_random_walk(21, seed=9)]
    )
    for original, altered in zip(
        generate_predictions(original_df), generate_predictions(altered_df), strict=True
    ):
        assert_rows_equal(original, altered)


@pytest.mark.parametrize(
    "job", [learning.forecast_pooled_model, learning.bar_anomaly_scores]
)
def test_fitted_percentiles_do_not_depend_on_partitioning(spark, medium_data, job):
    expected = collect_rows(job(spark, medium_data))
    with settings(
        spark, {"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False}
    ):
        assert_rows_equal(job(spark, medium_data), expected)


def test_clusters_are_compact_and_converged(spark, large_data, daily):
    result_pdf = to_pandas(learning.cluster_stocks(spark, large_data))
    returns = daily[daily.daily_return.abs() <= 30].groupby("stock").daily_return
    features_pdf = returns.agg(["mean", "std", lambda values: (values > 0).mean()])[
        returns.size() >= 30
    ]
    assert_rows_equal(
        result_pdf.drop(columns="segment").values, features_pdf.itertuples()
    )

    points = result_pdf[list(segments.FEATURES)].apply(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )
    centroids = points.groupby(result_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.volatility.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        <= 0.6 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("points", [1, 2, 5])
def test_duplicate_points_do_not_cause_empty_clusters(spark, points):
    values = [0.0] * 500 + [10.0**n for n in range(1, points)]
    features = [
        {"mean_return": value, "volatility": 1, "up_share": 0.1} for value in values
    ]
    schema = ", ".join(f"{name} DOUBLE" for name in segments.FEATURES)
    clustered_df = segments.assign_segments(make_df(spark, schema, features))
    assert clustered_df.select("segment").distinct().count() == points


def test_flags_exactly_the_injected_anomalies(spark):
    volumes = np.random.default_rng(4).integers(900, 1100, 200)
    bars = series("A", generate_random_walk(200))
    for bar, volume in zip(bars, volumes, strict=True):
        close, spread = bar["close"], volume / 100_000
        bar.update(
            open=close, high=close * (1 + spread), low=close / 1.01, volume=volume
        )
    bars[20].update(
        {name: bars[20][name] * 1.25 for name in ("open", "high", "low", "close")}
    )
    bars[50]["volume"] *= 1000
    bars[80]["high"] *= 2
    bars[110]["low"] = bars[110]["high"] + 1
    measures_df = anomalies.compute_bar_measures(
        make_df(spark, "market_data", [*bars, bars[0], {}])
    )
    scored_df = anomalies.score_bars(measures_df, anomalies.fit_baselines(measures_df))
    assert scored_df.where("anomaly_score >= 0").count() == 202
    assert_rows_equal(
        scored_df.where("is_anomaly").select("date", "cause"),
        [
            (day(21), "close_jump"),
            (day(51), "volume_level"),
            (day(81), "day_range"),
            (day(111), "impossible_values"),
        ],
    )


def test_split_adjustment_reverses_injected_splits(spark):
    unadjusted_closes = generate_random_walk(90)
    for split_index, ratio in ((20, 2), (45, 1 / 5), (70, 1.5)):
        unadjusted_closes[:split_index] *= ratio
    adjusted_df = adjust_for_splits(make_closes_df(spark, A=unadjusted_closes))
    assert collect_column(adjusted_df.where("split_ratio != 1"), "split_ratio") == [
        2,
        0.2,
        1.5,
    ]
    assert collect_column(adjusted_df, "adjusted_close") == pytest.approx(
        generate_random_walk(90)
    )


def test_split_adjustment_ignores_bad_ticks_and_crashes(spark):
    closes_df = make_closes_df(
        spark,
        spike=[100, 100, 100, 10, 100, 100, 100],
        at_start=[1000, 100, 100, 100],
        at_end=[100, 100, 100, 50],
        crash=[100, 100, 100, 58, 58, 58],
    )
    assert adjust_for_splits(closes_df).where("adjusted_close != close").isEmpty()


def test_return_quantiles_are_within_their_rank_error(spark, large_data, daily):
    returns = daily.dropna().set_index("date").daily_return
    groups = {
        "ALL": returns,
        **dict(list(returns.groupby(returns.index.strftime("%Y-%m")))),
    }
    rows = studies.return_quantiles_approx(spark, large_data).collect()
    assert {row[0]: row[1] for row in rows} == {
        label: len(x) for label, x in groups.items()
    }
    for label, count, *estimates in rows:
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            ranks = np.flatnonzero(np.sort(groups[label]) == estimate) + 1
            assert abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_distinct_counts_are_within_five_percent(spark, large_data):
    deliveries_pdf = pd.read_parquet(f"{large_data}/bar_deliveries.parquet").dropna(
        subset=["stock", "date"]
    )
    first_run = deliveries_pdf.groupby(["stock", "date"]).run_id.min()
    estimates = deliveries.distinct_bars_approx(spark, large_data).collect()
    assert {row.run_id: row.row_count for row in estimates} == dict(
        deliveries_pdf.run_id.value_counts()
    )
    for run_id, _, *approx_counts in estimates:
        bars = deliveries_pdf.loc[
            deliveries_pdf.run_id == run_id, ["stock", "date"]
        ].drop_duplicates()
        exact_counts = [bars.stock.nunique(), len(bars), (first_run <= run_id).sum()]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
