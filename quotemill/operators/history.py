"""Query, audit and repair the SCD Type 2 price history.

A stored history may contain any number of duplicates. They are aggregated before each window,
which leaves about one row per id and run.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.prices import MOVING_AVG_COLUMNS, percent_change
from quotemill.functions.sql import aliased_columns, timestamp_literal
from quotemill.operators.skew import keep_first, mark_first
from quotemill.operators.snapshots import TRACKED_COLUMNS
from quotemill.sources.scratch import materialize

_IS_MERGEABLE = "id IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each id's version valid at ``as_of``, preferring the latest ``valid_from``."""
    as_of_sql = timestamp_literal(as_of)
    valid_versions = history.filter(
        f"id IS NOT NULL AND valid_from <= {as_of_sql} AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    )
    sort_columns = ("valid_from", "close", *MOVING_AVG_COLUMNS, "stock", "date")
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return keep_first(
        valid_versions.select(*TRACKED_COLUMNS, "valid_from"), ["id"], order_by
    )


def merge_versions(history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions with equal values; ``versions`` counts them."""
    window = f"PARTITION BY {', '.join(TRACKED_COLUMNS)} ORDER BY valid_from"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    end_aggs = {"is_open": "bool_or(is_open)", "valid_to": "max(valid_to)"}
    return (
        history.filter(_IS_MERGEABLE)
        .selectExpr("*", "valid_to IS NULL AS is_open")
        .groupBy(*TRACKED_COLUMNS, "valid_from")
        .agg(
            *aliased_columns(
                **end_aggs, updated_at="max(updated_at)", versions="count(*)"
            )
        )
        .selectExpr(
            "*",
            f"valid_from > max(valid_to) OVER ({preceding_window}) "
            f"AND NOT bool_or(is_open) OVER ({preceding_window}) AS after_gap",
        )
        .selectExpr(
            "*",
            f"count_if(after_gap) OVER ({window} ROWS UNBOUNDED PRECEDING) AS period",
        )
        .groupBy(*TRACKED_COLUMNS, "period")
        .agg(
            *aliased_columns(
                **end_aggs,
                updated_at="max(updated_at)",
                valid_from="min(valid_from)",
                versions="sum(versions)",
            )
        )
        .selectExpr(
            *TRACKED_COLUMNS,
            "updated_at",
            "valid_from",
            "if(is_open, NULL, valid_to) AS valid_to",
            "versions",
        )
    )


def find_unmergeable_versions(history: DataFrame) -> DataFrame:
    """Return the rows that ``merge_versions`` excludes, adding a ``reason`` column."""
    return history.filter(f"NOT ({_IS_MERGEABLE})").selectExpr(
        "*", "if(id IS NULL, 'NULL_ID', 'EMPTY_PERIOD') AS reason"
    )


def repair_versions(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return contiguous versions per id, and the dropped rows with their ``reason``.

    Rows are deduplicated on id and ``valid_from``, keeping the latest update. Each ``valid_to`` is
    overwritten with the next version's start, and the last version is left open.
    """
    sort_columns = (
        "updated_at",
        "close",
        *MOVING_AVG_COLUMNS,
        "stock",
        "date",
        "valid_to",
    )
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    marked = materialize(
        mark_first(history.filter("id IS NOT NULL"), ["id", "valid_from"], order_by)
    )
    repaired = marked.filter("is_first").selectExpr(
        *TRACKED_COLUMNS,
        "updated_at",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to",
    )
    dropped = (
        marked.filter("NOT is_first")
        .drop("is_first")
        .unionByName(history.filter("id IS NULL"))
    )
    return repaired, dropped.selectExpr(
        "*", "if(id IS NULL, 'NULL_ID', 'SAME_START') AS reason"
    )


def split_by_cutoff(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the history into versions that had expired by ``cutoff`` and all others."""
    cutoff_sql = timestamp_literal(cutoff)
    expired = history.filter(f"valid_to <= {cutoff_sql}")
    return expired, history.filter(f"valid_to IS NULL OR valid_to > {cutoff_sql}")


def find_invalid_ids(history: DataFrame) -> DataFrame:
    """Return ids without exactly one open version, or with empty periods, overlaps or gaps.

    Each row is compared with the next in period order. Among rows with the same period, all but
    the last are compared with a duplicate.
    """
    by_period = "PARTITION BY id ORDER BY valid_from, valid_to NULLS LAST"

    def count_matches(predicate: str) -> str:
        duplicate_matches = (
            f"sum(if({predicate.format(start='valid_from')}, copies - 1, 0))"
        )
        next_matches = (
            f"count(next_from) FILTER (WHERE {predicate.format(start='next_from')})"
        )
        return f"{duplicate_matches} + {next_matches}"

    return (
        history.filter("id IS NOT NULL")
        .groupBy("id", "valid_from", "valid_to")
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr("*", f"lead(valid_from) OVER ({by_period}) AS next_from")
        .groupBy("id")
        .agg(
            *aliased_columns(
                versions="sum(copies)",
                open_versions="sum(if(valid_to IS NULL, copies, 0))",
                empty_periods="sum(if(valid_to <= valid_from, copies, 0))",
                overlap_count=count_matches("valid_to IS NULL OR valid_to > {start}"),
                gap_count=count_matches("valid_to < {start}"),
            )
        )
        .filter("open_versions != 1 OR empty_periods + overlap_count + gap_count > 0")
    )


def find_restatements(history: DataFrame) -> DataFrame:
    """Return versions whose close differs from that of the previous version."""
    by_start = "PARTITION BY id ORDER BY valid_from"
    return (
        history.filter("id IS NOT NULL")
        .groupBy("id", "valid_from")
        .agg(*aliased_columns(close="max(close)"))
        .selectExpr(
            "id",
            "valid_from AS changed_at",
            f"lag(valid_from) OVER ({by_start}) AS previous_at",
            f"lag(close) OVER ({by_start}) AS old_close",
            "close AS new_close",
        )
        .filter("previous_at IS NOT NULL AND NOT old_close <=> new_close")
        .selectExpr("*", f"{percent_change('old_close', 'new_close')} AS change_pct")
    )
