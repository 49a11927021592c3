"""Exact order statistics for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns
from quotemill.sources.scratch import materialize

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percentile: int,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the two values that bound the given percentile of each group's non-null values.

    For n values, ``lower`` has rank ceil(n * percentile / 100) and ``upper`` has rank
    floor(n * percentile / 100) + 1. The ranks differ only if the percentile falls between two values.

    A quantile sketch first finds a narrow range guaranteed to contain both. Values outside it are
    clamped to its bounds, which preserves ranks inside it and allows partial aggregation before the
    shuffle, so only that range is sorted. ``df`` is read more than once, and keys must not be null.
    """
    if not 0 < percentile < 100:
        raise ValueError(
            f"The percentile must lie strictly between 0 and 100, not {percentile}."
        )
    values = df.selectExpr(*keys, f"{value_expr} AS value").filter("value IS NOT NULL")
    margin = 4 / accuracy
    quantiles = f"array({max(percentile / 100 - margin, 0)}, {min(percentile / 100 + margin, 1)})"
    # Small groups need no bounds. Materialize the rest so Spark can use a broadcast or skew join.
    bounds = materialize(
        values.groupBy(*keys)
        .agg(
            *aliased_columns(
                size="count(*)",
                band=f"percentile_approx(value, {quantiles}, {accuracy})",
            )
        )
        .filter(f"size > {accuracy}")
        .drop("size")
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        values.join(bounds, list(keys), "left")
        .selectExpr(*keys, "least(greatest(value, band[0]), band[1]) AS value")
        .groupBy(*keys, "value")
        .count()
        .selectExpr(
            "*",
            f"100 * sum(count) OVER ({partition_clause} ORDER BY value) AS reached",
            f"{percentile} * sum(count) OVER ({partition_clause}) AS wanted",
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                lower="min(value) FILTER (WHERE reached >= wanted)",
                upper="min(value) FILTER (WHERE reached > wanted)",
            )
        )
    )
