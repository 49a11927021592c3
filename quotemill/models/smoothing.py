"""Exponential smoothing of daily closes.

Each value depends on the previous one, a recurrence that window functions can't express. Spark
partitions and sorts the series, then streams them through NumPy one Arrow batch at a time. Only the
state of a batch's last series is carried over, so a full series never has to fit in memory.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

_FIT_SCHEMA = (
    "stock STRING, bars BIGINT, alpha DOUBLE, beta DOUBLE, sse DOUBLE, "
    "final_level DOUBLE, final_trend DOUBLE"
)


class _HoltState(NamedTuple):
    """Running bar count per stock, plus level, trend and SSE per stock and (alpha, beta) pair."""

    stocks: pa.Array
    bars: np.ndarray
    state: np.ndarray


def add_exponential_averages(
    closes: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add ``ema_<span>``, seeded with each stock's first close and using alpha = 2 / (span + 1)."""
    averages = {f"ema_{span}": ("close", 2 / (span + 1)) for span in spans}
    return apply_exponential_smoothing(_partition_and_sort(closes), averages)


def apply_exponential_smoothing(
    sorted_df: DataFrame, averages: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add exponential moving averages to rows partitioned by stock and sorted by stock and date.

    ``averages`` maps each output column to its source column and smoothing factor. An average is
    seeded with the first non-null source value and is null before that.
    """
    schema = ", ".join(
        [sorted_df.schema.toDDL(), *(f"{name} DOUBLE" for name in averages)]
    )
    return sorted_df.mapInArrow(partial(_compute_ema_batches, dict(averages)), schema)


def fit_holt_linear(
    closes: DataFrame, grid_steps: int = 10, min_bars: int = 10
) -> DataFrame:
    """Fit Holt's linear method per stock, using a grid search to minimise the squared error.

    ``alpha`` smooths the level and ``beta`` the trend. ``forecast_7`` is the 7-step-ahead forecast.
    """
    sorted_closes = _partition_and_sort(closes).select("stock", "close")
    return (
        sorted_closes.mapInArrow(partial(_fit_grid, grid_steps), _FIT_SCHEMA)
        .where(f"bars >= {min_bars}")
        .selectExpr("*", "final_level + 7 * final_trend AS forecast_7")
    )


def _partition_and_sort(closes: DataFrame) -> DataFrame:
    return closes.repartition("stock").sortWithinPartitions("stock", "date")


def _get_series_lengths(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct stocks in a sorted batch and their row counts."""
    runs = pc.run_end_encode(batch["stock"])
    return runs.values, np.diff(runs.run_ends.to_numpy(), prepend=0)


def _compute_ema_batches(
    averages: Mapping[str, tuple[str, float]], batches: Batches
) -> Batches:
    last_stock, last_ema = None, {}
    for batch in batches:
        stocks, lengths = _get_series_lengths(batch)
        series_ids = np.repeat(np.arange(len(stocks)), lengths)
        for name, (column, alpha) in averages.items():
            values = batch[column].to_numpy(zero_copy_only=False, writable=True)
            if stocks[0].as_py() == last_stock and not np.isnan(last_ema[name]):
                values[0] = last_ema[name] + alpha * (values[0] - last_ema[name])
            ema = (
                pd.Series(values)
                .groupby(series_ids)
                .ewm(alpha=alpha, adjust=False)
                .mean()
            )
            batch = batch.append_column(
                name, pa.array(ema.to_numpy(), from_pandas=True)
            )
            last_ema[name] = ema.iat[-1]
        last_stock = stocks[-1].as_py()
        yield batch


def _fit_grid(grid_steps: int, batches: Batches) -> Batches:
    """Evaluate all (alpha, beta) pairs at once and yield the best fit for each completed series."""
    alpha, beta = (
        np.indices((grid_steps + 1, grid_steps + 1)).reshape(2, -1) / grid_steps
    )
    pending = None
    for batch in batches:
        stocks, lengths = _get_series_lengths(batch)
        closes = batch["close"].to_numpy()
        offsets = np.cumsum(lengths) - lengths
        bar_counts = lengths.astype(np.int64)
        state = np.zeros((3, len(stocks), len(alpha)))
        state[0] = closes[offsets, None]
        if pending and pending.stocks[0] == stocks[0]:
            bar_counts[:1] += pending.bars
            state[:, :1] = pending.state
        elif pending:
            yield _select_best_fits(pending, alpha, beta)
        _update_state(state, closes, offsets, lengths, alpha, alpha * beta)
        yield _select_best_fits(
            _HoltState(stocks[:-1], bar_counts[:-1], state[:, :-1]), alpha, beta
        )
        pending = _HoltState(stocks[-1:], bar_counts[-1:], state[:, -1:])
    if pending:
        yield _select_best_fits(pending, alpha, beta)


def _update_state(
    state: np.ndarray,
    closes: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    level_gain: np.ndarray,
    trend_gain: np.ndarray,
) -> None:
    """Update all series in a batch in place, longest first so the active ones form a slice."""
    order = np.argsort(-lengths)
    sorted_state = state[:, order]
    offsets = offsets[order]
    for step in range(lengths.max()):
        num_active = np.count_nonzero(lengths > step)
        level, trend, sse = sorted_state[:, :num_active]
        level += trend
        error = closes[offsets[:num_active] + step, None] - level
        level += level_gain * error
        trend += trend_gain * error
        sse += error * error
    state[:, order] = sorted_state


def _select_best_fits(
    fits: _HoltState, alpha: np.ndarray, beta: np.ndarray
) -> pa.RecordBatch:
    best_idx = fits.state[2].argmin(axis=1)
    level, trend, sse = fits.state[:, np.arange(len(fits.stocks)), best_idx]
    return pa.record_batch(
        {
            "stock": fits.stocks,
            "bars": fits.bars,
            "alpha": alpha[best_idx],
            "beta": beta[best_idx],
            "sse": sse,
            "final_level": level,
            "final_trend": trend,
        }
    )
