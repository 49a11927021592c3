"""Represent each stock's recent returns as a unit vector, so dot products are correlations."""

from collections.abc import Iterator
from datetime import date
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import LARGE_MOVE_THRESHOLD_PCT
from quotemill.functions.sql import date_literal, aliased_columns
from quotemill.operators.series import with_returns

PROFILE_DAYS = 60

_MIN_EIGENVALUE = 1e-9


def build_return_profiles(
    closes: DataFrame,
    trading_days: DataFrame,
    as_of: date,
    lookback_days: int = PROFILE_DAYS,
) -> DataFrame:
    """Centre and L2-normalise each stock's returns over the last ``lookback_days`` trading days.

    Stocks with a missing day, a large move or zero variance in that period get no ``profile``.
    """
    past_days = trading_days.filter(f"trade_date <= {date_literal(as_of)}")
    days = past_days.orderBy(F.desc("trade_date")).take(lookback_days + 1)
    timestamps = [
        f"CAST({date_literal(day.trade_date)} AS TIMESTAMP_NTZ)" for day in days
    ]
    return (
        with_returns(closes.filter(f"date IN ({', '.join(timestamps) or 'NULL'})"))
        .filter("daily_return IS NOT NULL")
        .groupBy("stock")
        .agg(
            *aliased_columns(
                moves="sort_array(collect_list(struct(date, daily_return))).daily_return",
                mean="avg(daily_return)",
                norm="sqrt(var_pop(daily_return) * count(*))",
                lowest="min(daily_return)",
                highest="max(daily_return)",
            )
        )
        .filter(f"size(moves) = {lookback_days} AND lowest < highest")
        .filter(f"greatest(-lowest, highest) <= {LARGE_MOVE_THRESHOLD_PCT}")
        .selectExpr(
            "stock", "transform(moves, move -> (move - mean) / norm) AS profile"
        )
    )


def to_profile_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of profiles to a matrix with one row per profile."""
    return pc.list_flatten(profiles).to_numpy().reshape(len(profiles), -1)


def compute_principal_components(profiles: DataFrame) -> list[tuple[float, np.ndarray]]:
    """Return (eigenvalue, eigenvector) pairs of the mean outer product, largest eigenvalue first.

    Each vector's sign is chosen so its largest-magnitude entry (the first on a tie) is positive.
    """
    cells = (
        profiles.select("profile")
        .mapInArrow(_sum_outer_products, "cell BIGINT, total DOUBLE, stocks BIGINT")
        .groupBy("cell")
        .agg(*aliased_columns(mean="sum(total) / sum(stocks)"))
        .collect()
    )
    num_days = isqrt(len(cells))
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape([mean for _, mean in sorted(cells)], (num_days, num_days))
    )
    return [
        (value, vector * np.sign(vector[np.abs(vector).round(12).argmax()]))
        for value, vector in zip(eigenvalues[::-1], eigenvectors.T[::-1], strict=True)
        if value >= _MIN_EIGENVALUE
    ]


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, num_stocks = 0, 0
    for batch in batches:
        vectors = to_profile_matrix(batch["profile"])
        total = total + (vectors.T @ vectors).ravel()
        num_stocks = num_stocks + len(vectors)
    if num_stocks:
        cell_ids = np.arange(len(total))
        yield pa.record_batch(
            {
                "cell": cell_ids,
                "total": total,
                "stocks": np.full_like(cell_ids, num_stocks),
            }
        )
