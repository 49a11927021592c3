"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import LARGE_MOVE_THRESHOLD_PCT, is_large_move
from quotemill.functions.sql import (
    all_not_null,
    date_literal,
    aliased_columns,
    union_by_name,
)
from quotemill.sources.inputs import BAR_COLUMNS

# Checks declared on the raw table. Stock and date are each declared unique, which fails even on
# valid data with multiple days and stocks; the table's actual key is (stock, date).
REQUIRED_COLUMNS = BAR_COLUMNS
UNIQUE_KEYS = (("stock",), ("date",), ("stock", "date"))
ROW_RULES = {
    "date_not_future": "date <= today",
    "close_not_negative": "close >= 0",
    "close_positive": "close > 0",
}


def find_null_values(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per null value in ``columns``, with the column's name in ``column_name``."""
    return _list_failures(
        df, {column: f"{column} IS NULL" for column in columns}, "column_name"
    )


def find_rule_violations(
    df: DataFrame, today: date, rules: Mapping[str, str] = ROW_RULES
) -> DataFrame:
    """Return one row per input row and violated rule. A rule that evaluates to null passes.

    ``rules`` maps names to SQL predicates, which may reference ``today`` (the given date at midnight).
    """
    return _list_failures(
        _with_today(df, today), _negate_rules(rules), "check_name"
    ).drop("today")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[Sequence[str]] = UNIQUE_KEYS
) -> DataFrame:
    """Return one row per duplicated value of each key, ignoring values that contain a null."""
    duplicates = union_by_name(
        _repeats(df, key).withColumn("check_name", F.lit(_unique_check_name(key)))
        for key in keys
    )
    columns = dict.fromkeys(column for key in keys for column in key)
    return duplicates.select("check_name", *columns, "occurrences")


def find_return_outliers(
    staged: DataFrame, threshold_pct: float = LARGE_MOVE_THRESHOLD_PCT
) -> DataFrame:
    """Return the staged bars whose absolute daily return exceeds ``threshold_pct`` percent."""
    return staged.filter(is_large_move("daily_return", threshold_pct)).select(
        "stock", "date", "daily_return"
    )


def build_report(
    bars: DataFrame,
    staged: DataFrame,
    today: date,
    *,
    required: Sequence[str] = REQUIRED_COLUMNS,
    keys: Sequence[Sequence[str]] = UNIQUE_KEYS,
    rules: Mapping[str, str] = ROW_RULES,
    move_threshold_pct: float = LARGE_MOVE_THRESHOLD_PCT,
) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    Row-level checks share one scan, and uniqueness checks share another.
    """
    null_checks = {f"not_null_{column}": f"{column} IS NULL" for column in required}
    failure_counts = [
        _count_failures(_with_today(bars, today), null_checks | _negate_rules(rules)),
        *([_count_duplicates(bars, keys)] if keys else []),
        _count_failures(
            find_return_outliers(staged, move_threshold_pct),
            {"daily_return_range": "true"},
        ),
    ]
    return union_by_name(failure_counts).selectExpr("*", "failures = 0 AS passed")


def _with_today(df: DataFrame, today: date) -> DataFrame:
    return df.selectExpr("*", f"CAST({date_literal(today)} AS TIMESTAMP_NTZ) AS today")


def _negate_rules(rules: Mapping[str, str]) -> dict[str, str]:
    return {name: f"NOT ({rule})" for name, rule in rules.items()}


def _unique_check_name(key: Sequence[str]) -> str:
    return "_".join(["unique", *key])


def _repeats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    key_counts = (
        df.filter(all_not_null(key))
        .groupBy(*key)
        .agg(*aliased_columns(occurrences="count(*)"))
    )
    return key_counts.filter("occurrences > 1")


def _count_duplicates(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Count duplicated values by pre-aggregating on all key columns, then summing per key."""
    columns = list(dict.fromkeys(column for key in keys for column in key))

    def build_key_struct(key_index: int, key: Sequence[str]) -> str:
        is_candidate = all_not_null(key) + (
            " AND count > 1" if set(key) == set(columns) else ""
        )
        key_fields = (
            f"if({column in key}, {column}, NULL) AS {column}" for column in columns
        )
        return f"struct(if({is_candidate}, {key_index}, NULL) AS _key, {', '.join(key_fields)})"

    explode_keys_expr = (
        f"inline(array({', '.join(starmap(build_key_struct, enumerate(keys)))}))"
    )
    duplicates = (
        df.groupBy(columns)
        .count()
        .selectExpr("count", explode_keys_expr)
        .filter("_key IS NOT NULL")
        .groupBy("_key", *columns)
        .agg(*aliased_columns(occurrences="sum(count)"))
        .filter("occurrences > 1")
    )
    checks = {
        _unique_check_name(key): f"_key = {key_index}"
        for key_index, key in enumerate(keys)
    }
    return _count_failures(duplicates, checks)


def _list_failures(
    df: DataFrame, conditions: Mapping[str, str], label_column: str
) -> DataFrame:
    failed_checks = F.array(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )
    failed_rows = df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    return failed_rows.select(
        F.explode(F.array_compact(failed_checks)).alias(label_column), "*"
    )


def _count_failures(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    count_exprs = ", ".join(
        f"count_if({condition})" for condition in conditions.values()
    )
    counts_by_check = F.map_from_arrays(
        F.lit(list(conditions)), F.expr(f"array({count_exprs})")
    )
    failure_counts = df.agg(counts_by_check.alias("counts"))
    return failure_counts.selectExpr("explode(counts) AS (check_name, failures)")
