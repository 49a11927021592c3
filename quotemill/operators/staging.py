"""Add the previous close and daily return to raw bars, using SQL that can define a view.

Raw bars are not cleaned: duplicates and nulls are preserved. Each stock's rows are ordered by date,
close and then the remaining columns, nulls last. Null symbols are treated as a single stock.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.prices import DAILY_RETURN
from quotemill.functions.sql import ascending, descending
from quotemill.operators.skew import (
    DEFAULT_MAX_GROUP_ROWS,
    detect_skew,
    mark_skewed_keys,
)
from quotemill.sources.inputs import CLOSE_COLUMNS


def stage_bars(bars: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select ``columns`` (all by default) and add ``previous_close`` and ``daily_return`` in percent."""
    columns = columns or bars.columns
    if detect_skew(bars, ["stock"]) is None:
        return bars.selectExpr(*columns, _previous_close_sql(columns)).selectExpr(
            "*", DAILY_RETURN
        )
    return bars.sparkSession.sql(
        build_staging_sql("{bars}", columns), bars=mark_skewed_keys(bars, ["stock"])
    )


def stage_closes(bars: DataFrame) -> DataFrame:
    """Apply ``stage_bars`` to the stock, date and close columns only.

    The other columns are only tiebreakers, but that prevents Spark from pruning them in the full view.
    """
    return stage_bars(bars, CLOSE_COLUMNS)


def build_staging_sql(bars: str, columns: Sequence[str]) -> str:
    """Build the staging query for ``columns`` of a table flagged by ``skew.mark_skewed_keys``.

    Non-skewed stocks use a single window. Skewed stocks are also partitioned by date: identical rows
    are collapsed into one with a count, and each day's first row gets the previous day's last close.
    Nothing is materialized, and Spark prunes this branch of the plan if no stock is skewed.

    Daily aggregates use the ``counted`` CTE, including its counts, so Spark computes it only once.
    """
    column_list = ", ".join(columns)
    chunk_size = DEFAULT_MAX_GROUP_ROWS
    return f"""
        WITH counted AS (
            SELECT {column_list}, count(*) AS copies FROM {bars} WHERE is_crowded GROUP BY ALL
        ),
        day_ends AS (
            SELECT stock, date, max(struct(close IS NULL, close)).close AS close,
                sum(copies) AS copies
            FROM counted GROUP BY stock, date
        ),
        handed_over AS (
            SELECT *, false AS is_handed FROM counted
            UNION ALL
            SELECT {", ".join(map(_carry_row_column, columns))}, copies, true FROM day_ends
        ),
        lagged AS (
            SELECT *, lag(close) OVER (
                PARTITION BY stock, date ORDER BY is_handed DESC, {ascending(_tiebreak_columns(columns))}
            ) AS before_first
            FROM handed_over
        ),
        pieces AS (
            SELECT /*+ REPARTITION(stock, date, start) */ *,
                explode(sequence(1, copies, {chunk_size})) AS start
            FROM lagged WHERE NOT is_handed
        )
        SELECT *, {DAILY_RETURN} FROM (
            SELECT {column_list}, {_previous_close_sql(columns)} FROM {bars} WHERE NOT is_crowded
            UNION ALL
            SELECT {column_list}, if(copy = 1, before_first, close)
            FROM pieces
            LATERAL VIEW explode(sequence(start, least(copies, start + {chunk_size} - 1))) AS copy
        )"""


def _tiebreak_columns(columns: Sequence[str]) -> list[str]:
    return ["close", *(column for column in columns if column not in CLOSE_COLUMNS)]


def _previous_close_sql(columns: Sequence[str]) -> str:
    """Build the ``previous_close`` expression, sorting newest first to match the downstream analysis."""
    order_by = descending(["date", *_tiebreak_columns(columns)])
    return (
        f"lead(close) OVER (PARTITION BY stock ORDER BY {order_by}) AS previous_close"
    )


def _carry_row_column(column: str) -> str:
    """Return the SQL for ``column`` in the synthetic row that carries the previous day's close forward."""
    if column == "close":
        return f"lag(close) OVER (PARTITION BY stock ORDER BY {ascending(['date'])})"
    return column if column in CLOSE_COLUMNS else "NULL"
