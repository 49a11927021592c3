"""Test fault detection recall and false positive rates on the sample price series."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.operators.faults import adjust_for_splits
from quotemill.plans.learning import bar_anomaly_scores
from tests.support import compute_expected_daily_returns, to_pandas

FAULT_INDEX = 40


@pytest.fixture(scope="module")
def daily(large_data) -> pd.DataFrame:
    return compute_expected_daily_returns(large_data)


@pytest.fixture(scope="module")
def calm(daily) -> pd.DataFrame:
    """Return the initial closes of stocks with no return outliers in that window."""
    initial_bars = daily.groupby("stock").head(2 * FAULT_INDEX).groupby("stock")
    return initial_bars.filter(
        lambda group: group.daily_return.abs().le(30).sum() == 2 * FAULT_INDEX - 1
    )


def infer_ratios_after_drops(spark, bars: pd.DataFrame, factors) -> np.ndarray:
    """Inject a price drop by each stock's factor; return inferred split ratios by stock and bar."""
    closes = bars.close.to_numpy().reshape(-1, 2 * FAULT_INDEX).copy()
    closes[:, :FAULT_INDEX] *= factors
    input_table = pa.Table.from_pandas(
        bars[["stock", "date"]].assign(close=closes.ravel())
    )
    adjusted = to_pandas(
        adjust_for_splits(spark.createDataFrame(input_table.select([0, 1, 2])))
    )
    return (
        adjusted.sort_values(["stock", "date"])
        .split_ratio.to_numpy()
        .reshape(closes.shape)
    )


@pytest.mark.parametrize(
    ("ratio", "floor"),
    [(0.1, 0.98), (2, 0.98), (3 / 2, 0.93), (4 / 3, 0.75), (5 / 4, 0.7)],
)
def test_detects_injected_splits_with_few_false_positives(spark, calm, ratio, floor):
    inferred_ratios = infer_ratios_after_drops(spark, calm, ratio)
    assert (inferred_ratios[:, FAULT_INDEX] == ratio).mean() >= floor
    assert (np.delete(inferred_ratios, FAULT_INDEX, axis=1) != 1).mean() <= 1e-4


def test_flags_stale_prices_with_few_false_positives(spark, large_data, daily):
    streak_id = (daily.daily_return != 0).cumsum()
    streak_length = streak_id.groupby(streak_id).transform("size")
    scores = to_pandas(bar_anomaly_scores(spark, large_data))
    scored_bars = scores.merge(
        daily.assign(length=streak_length), on=["stock", "date", "close"]
    )
    assert (
        scored_bars.query("length >= 5 and daily_return == 0").is_anomaly.mean() >= 0.95
    )
    non_stale_bars = scored_bars.query("length < 5")
    assert (
        non_stale_bars.is_anomaly & (non_stale_bars.cause == "frozen_close")
    ).mean() <= 0.001
    assert non_stale_bars.is_anomaly.mean() <= 0.02
