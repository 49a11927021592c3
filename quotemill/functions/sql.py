"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each item, for use in ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return each expression as a Column aliased to its keyword, for use in ``agg``."""
    return [F.expr(expression) for expression in aliased_exprs(expressions)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def timestamp_literal(timestamp: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal. Naive inputs are UTC regardless of the session time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def date_literal(day: date) -> str:
    """Return a DATE literal."""
    return f"DATE '{day.isoformat()}'"


def double_literal(number: float) -> str:
    """Return a full-precision DOUBLE; a plain numeric literal would be parsed as DECIMAL."""
    return f"double('{float(number)!r}')"


def all_not_null(columns: Iterable[str]) -> str:
    """True if none of the columns is null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def ascending(columns: Iterable[str]) -> str:
    """Return an ascending sort order with nulls last."""
    return ", ".join(f"{column} ASC NULLS LAST" for column in columns)


def descending(columns: Iterable[str]) -> str:
    """Return a descending sort order with nulls first, the exact reverse of ``ascending``."""
    return ", ".join(f"{column} DESC NULLS FIRST" for column in columns)


def clip_expr(value: str, limit: float) -> str:
    """Clip ``value`` to [-limit, limit], preserving nulls."""
    bound = double_literal(limit)
    return f"(signum({value}) * least(abs({value}), {bound}))"


def bin_expr(value: str, limit: float, bins: int = 10_000) -> str:
    """Clip ``value`` to ``limit`` and quantize it to ``bins`` steps on either side of zero.

    An exact ``percentile`` of the result uses bounded memory like a sketch, but is independent of
    row order.
    """
    bin_width = double_literal(limit / bins)
    return f"(rint({clip_expr(value, limit)} / {bin_width}) * {bin_width})"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds between two TIMESTAMP_NTZ values, unaffected by DST."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"
