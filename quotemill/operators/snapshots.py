"""Maintain the price history as a type 2 slowly changing dimension (SCD2).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while
it is open. Closed versions are immutable, so merges only need the open versions as input.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.keys import BAR_ID, same_bar_id
from quotemill.functions.prices import (
    MOVING_AVG_COLUMNS,
    LONG_LOOKBACK,
    moving_averages,
    previous_close,
)
from quotemill.functions.sql import aliased_exprs, aliased_columns, timestamp_literal
from quotemill.operators.analysis import BAR_ORDER, RECENT_BARS
from quotemill.operators.deliveries import current_bars
from quotemill.operators.ordered import with_sliding_window
from quotemill.operators.skew import detect_skew, salted_join
from quotemill.sources.inputs import BAR_KEY, CLOSE_COLUMNS
from quotemill.sources.scratch import materialize

TRACKED_COLUMNS = ("id", *CLOSE_COLUMNS, *MOVING_AVG_COLUMNS)
SOURCE_COLUMNS = (*TRACKED_COLUMNS, "updated_at")
_FIXED_COLUMNS = (*SOURCE_COLUMNS, "valid_from")
HISTORY_COLUMNS = (*_FIXED_COLUMNS, "valid_to")


def with_id(bars: DataFrame) -> DataFrame:
    """Add each bar's history ``id`` as the first column."""
    return bars.selectExpr(f"{BAR_ID} AS id", "*")


def with_updated_at(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add ``updated_at``, set to ``run_at`` for every row."""
    return df.selectExpr("*", f"{timestamp_literal(run_at)} AS updated_at")


def build_snapshot_rows(
    bars: DataFrame, run_at: datetime, count: int = RECENT_BARS
) -> DataFrame:
    """Build one snapshot row per bar, setting ``fault`` if its id is null or duplicated.

    Each stock's latest ``count`` bars get the same moving averages as the analysis table. Duplicate
    ids are adjacent in the series, so the same window pass detects them without a join.
    """

    def build_window_exprs(window: str) -> dict[str, str]:
        adjacent_dates = (f"{func}(date) OVER ({window})" for func in ("lag", "lead"))
        has_duplicate_id = " OR ".join(
            same_bar_id("date", other) for other in adjacent_dates
        )
        return {**moving_averages(window), "shares_id": has_duplicate_id}

    bars_with_metrics = with_sliding_window(
        bars.select(*CLOSE_COLUMNS),
        ["stock"],
        BAR_ORDER,
        build_window_exprs,
        crowding=detect_skew(bars, ["stock"]),
        preceding=LONG_LOOKBACK,
        following=1,
        ranked=True,
    )
    return with_updated_at(with_id(bars_with_metrics), run_at).selectExpr(
        "id",
        *CLOSE_COLUMNS,
        *(
            f"if(recency_rank <= {count}, {column}, NULL) AS {column}"
            for column in MOVING_AVG_COLUMNS
        ),
        "updated_at",
        "CASE WHEN id IS NULL THEN 'NULL_ID' WHEN shares_id THEN 'REPEATED_ID' END AS fault",
    )


def as_open_versions(source: DataFrame) -> DataFrame:
    """Convert source rows to open versions that are valid from their ``updated_at``."""
    return source.selectExpr(
        "*", "updated_at AS valid_from", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to"
    )


def merge_by_timestamp(
    history: DataFrame, source: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Merge ``source`` into the history by timestamp. Source ids must be unique and non-null.

    A source row closes its id's open versions with an older ``updated_at``, even if unchanged, and
    is inserted unless an open version is at least as recent. Ids missing from the source stay open.
    Pass ``since`` as a lower bound on the source's ``updated_at`` to skip scanning most of the history.
    """
    source_timestamps = source.selectExpr("id", "updated_at AS source_at")
    is_outdated = "valid_to IS NULL AND updated_at < source_at"
    updated_history = salted_join(
        history, source_timestamps, ["id"], "left"
    ).selectExpr(*_FIXED_COLUMNS, f"if({is_outdated}, source_at, valid_to) AS valid_to")
    # Only versions at least as recent as the oldest source row can block an insert; usually none exist.
    is_recent = f"updated_at >= {timestamp_literal(since)}" if since else "true"
    recent_versions = history.filter(f"valid_to IS NULL AND {is_recent}")
    inserts = source
    # Without this check, Spark would shuffle the entire source before finding the other side empty.
    if not recent_versions.isEmpty():
        stored_timestamps = recent_versions.groupBy("id").agg(
            *aliased_columns(stored_at="max(updated_at)")
        )
        is_newer = "stored_at IS NULL OR stored_at < updated_at"
        inserts = source.join(stored_timestamps, "id", "left").filter(is_newer)
    return updated_history.unionByName(
        as_open_versions(inserts.select(*SOURCE_COLUMNS))
    )


def merge_changed_closes(
    history: DataFrame, source: DataFrame, untracked: DataFrame, run_at: datetime
) -> DataFrame:
    """Merge new or changed closing prices into the history and expire ids missing from ``source``.

    Ids in ``untracked`` are skipped, as are those already updated by this or a later run.
    """
    run_timestamp = timestamp_literal(run_at)
    open_versions = history.filter("valid_to IS NULL AND id IS NOT NULL")
    skipped_ids = (
        open_versions.filter(f"updated_at >= {run_timestamp}")
        .select("id")
        .union(untracked.select("id").filter("id IS NOT NULL"))
        .distinct()
        .selectExpr("id", "true AS left_alone")
    )
    # Wrap close in a struct so null closes compare equal but remain distinct from a deleted id.
    source_states = source.selectExpr("id", "struct(close) AS state").join(
        skipped_ids, "id", "full"
    )
    should_expire = """
        valid_to IS NULL AND id IS NOT NULL AND left_alone IS NULL
        AND NOT struct(close) <=> state"""
    updated_history = salted_join(history, source_states, ["id"], "left").selectExpr(
        *_FIXED_COLUMNS, f"if({should_expire}, {run_timestamp}, valid_to) AS valid_to"
    )
    current_closes = open_versions.selectExpr(
        "id AS known_id", "close AS known_close"
    ).distinct()
    is_unchanged = F.expr("id = known_id AND close <=> known_close")
    inserts = source.join(current_closes, is_unchanged, "left_anti").join(
        skipped_ids, "id", "left_anti"
    )
    return updated_history.unionByName(
        as_open_versions(inserts.select(*SOURCE_COLUMNS))
    )


def replay_runs(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Backfill the history in one batch, as if a snapshot had been taken after every run."""
    series_window = "PARTITION BY run_id, stock ORDER BY date"
    is_recent = f"lead(date, {RECENT_BARS}) OVER ({series_window}) IS NULL"
    averages = {
        name: f"if({is_recent}, {expr}, NULL)"
        for name, expr in moving_averages(series_window).items()
    }
    version_window = "PARTITION BY id ORDER BY run_at, run_id"
    return (
        current_bars(with_id(deliveries), ["id", "run_id"])
        .selectExpr("run_id", "id", *CLOSE_COLUMNS, *aliased_exprs(averages))
        .join(runs.select("run_id", "run_at"), "run_id")
        .selectExpr("*", f"lag(run_at) OVER ({version_window}) AS previous_run_at")
        .filter("NOT run_at <=> previous_run_at")
        .selectExpr(
            *TRACKED_COLUMNS,
            "run_at AS updated_at",
            "run_at AS valid_from",
            f"lead(run_at) OVER ({version_window}) AS valid_to",
        )
    )


def build_close_price_versions(observations: DataFrame) -> DataFrame:
    """Build versions of each bar's close from observations unique by stock, date and ``fetched_at``.

    A bar has an observation from every feed that includes it, which may be too many for one task.
    """
    skew = detect_skew(observations, BAR_KEY)
    candidate_versions = observations.selectExpr(
        *CLOSE_COLUMNS, "fetched_at AS valid_from"
    )
    lagged = with_sliding_window(
        candidate_versions,
        BAR_KEY,
        ["valid_from"],
        previous_close,
        crowding=skew,
        preceding=1,
    )
    changes = lagged.filter("NOT close <=> previous_close").drop("previous_close")
    return with_sliding_window(
        changes if skew is None else materialize(changes),
        BAR_KEY,
        ["valid_from"],
        lambda window: {"valid_to": f"lead(valid_from) OVER ({window})"},
        crowding=skew,
        following=1,
    )
