"""Per-stock outlier limits for daily returns, computed by sigma clipping."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.functions.prices import BY_DATE
from quotemill.functions.sql import aliased_columns
from quotemill.operators.series import with_returns
from quotemill.operators.skew import get_max_group_rows
from quotemill.sources.scratch import materialize

_SCHEMA = pa.schema(
    {
        "stock": pa.string(),
        "return_count": pa.int64(),
        "rounds": pa.int32(),
        "outliers": pa.int64(),
        "lower_limit": pa.float64(),
        "upper_limit": pa.float64(),
    }
)


def compute_return_limits(
    closes: DataFrame, sigmas: float = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each stock's return limits by iteratively removing outliers until convergence.

    Limits are ``sigmas`` standard deviations from the mean of the remaining returns. Returns are
    collected into chunks of bounded size. Stocks that fit in one chunk are clipped in memory, while
    longer series use one distributed aggregation per iteration.
    """
    chunk_size = get_max_group_rows(closes.sparkSession)
    chunks = materialize(
        with_returns(closes)
        .where("daily_return IS NOT NULL")
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY stock) AS return_count",
            f"(row_number() OVER ({BY_DATE}) - 1) DIV {chunk_size} AS chunk",
        )
        .where(f"return_count >= {min_returns}")
        .groupBy("stock", "return_count", "chunk")
        .agg(*aliased_columns(moves="collect_list(daily_return)"))
    )
    short_series = chunks.where(f"return_count <= {chunk_size}")
    long_series = chunks.where(f"return_count > {chunk_size}")
    limits = short_series.mapInArrow(
        partial(_sigma_clip_batches, sigmas), from_arrow_schema(_SCHEMA)
    )
    return (
        limits
        if long_series.isEmpty()
        else limits.unionByName(_sigma_clip_distributed(long_series, sigmas))
    )


def _sigma_clip_distributed(chunks: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip across chunks by iteratively narrowing the inlier range ``[lowest, highest]``."""
    key_cols = ("stock", "return_count")
    state = chunks.selectExpr(
        *key_cols, "0 AS rounds", "double('-inf') AS lowest", "double('inf') AS highest"
    ).distinct()
    mean = "if(min(move) = max(move), min(move), avg(move))"
    margin = f"if(min(move) = max(move), 0, {sigmas} * stddev_samp(move))"
    while True:
        state = materialize(
            chunks.join(state, list(key_cols))
            .selectExpr("*", "explode(moves) AS move")
            .where("move BETWEEN lowest AND highest")
            .groupBy(*key_cols, "rounds")
            .agg(
                *aliased_columns(
                    outliers="return_count - count(*)",
                    lower_limit=f"{mean} - {margin}",
                    upper_limit=f"{mean} + {margin}",
                    lowest="min(move)",
                    highest="max(move)",
                )
            )
            .selectExpr("*", "lowest < lower_limit OR highest > upper_limit AS removes")
            .withColumns(
                {
                    "rounds": F.expr("rounds + int(removes)"),
                    "lowest": F.greatest("lowest", "lower_limit"),
                    "highest": F.least("highest", "upper_limit"),
                }
            )
        )
        if state.where("removes").isEmpty():
            return state.select(*_SCHEMA.names)


def _sigma_clip_batches(
    sigmas: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"stock": stock, **_sigma_clip(returns.values.to_numpy(), sigmas)}
            for stock, returns in zip(
                batch["stock"].to_pylist(), batch["moves"], strict=True
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _sigma_clip(returns: np.ndarray, sigmas: float) -> dict:
    remaining, iterations = np.sort(returns), 0
    while True:
        # Shift by an observed value so that the mean of identical returns has no rounding error.
        shift = remaining[len(remaining) // 2]
        mean = shift + (remaining - shift).mean()
        margin = sigmas * (remaining - shift).std(ddof=1)
        inliers = remaining[(remaining >= mean - margin) & (remaining <= mean + margin)]
        if len(inliers) == len(remaining):
            return {
                "return_count": len(returns),
                "rounds": iterations,
                "outliers": len(returns) - len(remaining),
                "lower_limit": mean - margin,
                "upper_limit": mean + margin,
            }
        remaining, iterations = inliers, iterations + 1
