"""Ordered windows over groups that may be too large for one task.

Spark evaluates a window partition in a single task. These operators give the same results as a
standard window, and use one for small groups, but split large groups across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil, isqrt
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import (
    aliased_exprs,
    ascending,
    descending,
    aliased_columns,
)
from quotemill.operators.skew import KeySkew, get_max_group_rows, get_shuffle_partitions
from quotemill.sources.scratch import materialize

MeasureBuilder = Callable[[str], Mapping[str, str]]

# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 4
_CARRY_MERGE_EXPRS = {"sum": "_own + coalesce(_carry, 0)", "min": "least(_own, _carry)"}


def with_sliding_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_measures: MeasureBuilder,
    *,
    crowding: KeySkew | None,
    preceding: int = 0,
    following: int = 0,
    ranked: bool = False,
) -> DataFrame:
    """Add window measures that span at most ``preceding`` rows back and ``following`` ahead.

    Each group of ``keys`` is sorted by ``order_by`` and then by the remaining columns, ascending
    with nulls last. ``build_measures`` maps a window specification to SQL expressions by column
    name. ``crowding`` comes from ``skew.detect_skew`` on the keys and selects the groups to split.
    If ``ranked`` is set, ``recency_rank`` numbers each group's rows in reverse order.
    """
    order_by = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    if crowding is None:
        result = _apply_window_per_group(df, keys, order_by, build_measures)
    else:
        # The square root keeps both the block size and the number of blocks small.
        block_size = max(
            get_max_group_rows(df.sparkSession), isqrt(crowding.table_rows)
        )
        unskewed = df.filter(~crowding.is_crowded)
        skewed = df.filter(crowding.is_crowded)
        result = _apply_window_per_group(
            unskewed, keys, order_by, build_measures
        ).unionByName(
            _apply_window_in_blocks(
                skewed, keys, order_by, build_measures, block_size, preceding, following
            )
        )
    return result if ranked else result.drop("recency_rank")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, tuple[Literal["sum", "min"], str]],
    *,
    reverse: bool = False,
) -> DataFrame:
    """Add running sums or minima over ``order_by``, which must be unique per group of ``keys``.

    ``totals`` maps each new column to its aggregate function and non-null SQL argument, which may
    reference earlier totals. Large groups are range-partitioned. Each range is computed
    independently and then combined with the carry from the preceding ranges. ``df`` is read up to
    three times, so materialize it first if it is expensive to compute.
    """
    keys_sql = ", ".join(keys)
    frame = f"ORDER BY {(descending if reverse else ascending)(order_by)} ROWS UNBOUNDED PRECEDING"
    num_tasks = ceil(df.count() / get_max_group_rows(df.sparkSession))
    if num_tasks <= 1:
        for name, (agg_func, expr) in totals.items():
            total = f"{agg_func}({expr}) OVER (PARTITION BY {keys_sql} {frame})"
            df = df.selectExpr("*", f"{total} AS {name}")
        return df

    range_keys = ["_group", "_range"]
    carry_window = "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    num_ranges = _RANGES_PER_TASK * min(
        num_tasks, get_shuffle_partitions(df.sparkSession)
    )
    sort_columns = map(F.desc_nulls_first if reverse else F.asc_nulls_last, order_by)
    partitioned = df.repartitionByRange(num_ranges, *keys, *sort_columns)
    # Spark resamples the range bounds on every evaluation, so materialize to keep them stable.
    df = materialize(partitioned.selectExpr("*", "spark_partition_id() AS _range"))
    df = df.selectExpr("*", f"struct({keys_sql}) AS _group")
    for name, (agg_func, expr) in totals.items():
        carries = (
            df.groupBy(range_keys)
            .agg(*aliased_columns(_total=f"{agg_func}({expr})"))
            .selectExpr(
                *range_keys, f"{agg_func}(_total) OVER ({carry_window}) AS _carry"
            )
            .filter("_carry IS NOT NULL")
        )
        local_total = f"{agg_func}({expr}) OVER (PARTITION BY _group, _range {frame})"
        df = (
            df.selectExpr("*", f"{local_total} AS _own")
            .join(carries, range_keys, "left")
            .selectExpr(*df.columns, f"{_CARRY_MERGE_EXPRS[agg_func]} AS {name}")
        )
    return df.drop(*range_keys)


def _apply_window_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_measures: MeasureBuilder,
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {ascending(order_by)}"
    group_size = f"count(*) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    rank = f"{group_size} - row_number() OVER ({window}) + 1"
    return df.selectExpr(
        "*", f"{rank} AS recency_rank", *aliased_exprs(build_measures(window))
    )


def _apply_window_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_measures: MeasureBuilder,
    block_size: int,
    preceding: int,
    following: int,
) -> DataFrame:
    """Apply the window in blocks of ``block_size`` ranked rows, padded from adjacent blocks.

    Duplicate rows are collapsed to one row with a count and expanded only after being shuffled to
    their block.
    """
    counted = materialize(
        df.groupBy(*keys, *order_by).agg(*aliased_columns(_copies="count(*)"))
    )
    rank_ranges = running_totals(
        counted, keys, order_by, {"_last": ("sum", "_copies")}, reverse=True
    )
    block_ids = f"sequence(greatest(_first - {preceding}, 0) DIV {block_size}, (_last + {following}) DIV {block_size})"
    ranks = (
        f"sequence(greatest(_first, _block * {block_size} - {following}), "
        f"least(_last, (_block + 1) * {block_size} - 1 + {preceding}))"
    )
    window = f"PARTITION BY {', '.join(keys)}, _block ORDER BY recency_rank DESC"
    return (
        rank_ranges.selectExpr("*", "_last - _copies + 1 AS _first")
        .selectExpr("*", f"explode({block_ids}) AS _block")
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "_block")
        .selectExpr(*df.columns, "_block", f"explode({ranks}) AS recency_rank")
        .selectExpr("*", *aliased_exprs(build_measures(window)))
        .filter(f"recency_rank DIV {block_size} = _block")
        .drop("_block")
    )
