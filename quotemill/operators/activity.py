"""Feed monitoring: hourly data quality metrics and outage detection."""

from pyspark.sql import DataFrame

from quotemill.functions.sql import all_not_null, aliased_columns, seconds_between
from quotemill.sources.inputs import BAR_COLUMNS

OUTAGE_THRESHOLD_HOURS = 72

# Maps each hourly metric to the predicate for the deliveries it counts.
HOURLY_COUNTS = {
    "deliveries": "true",
    "incomplete": f"NOT {all_not_null(BAR_COLUMNS)}",
    "not_positive": "close <= 0",
    "future_dated": "date > fetched_at",
    "late": "received_at > fetched_at + INTERVAL 1 HOUR",
}

# Unlike ``date_trunc``, these don't depend on the session time zone.
_FETCH_DAY = "CAST(fetched_at AS DATE)"
_FETCH_HOUR = (
    f"CAST({_FETCH_DAY} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(fetched_at))"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FEED_WINDOW = "PARTITION BY feed_id ORDER BY first_at"


def compute_hourly_quality(deliveries: DataFrame) -> DataFrame:
    """Compute ``HOURLY_COUNTS`` per fetch hour. Resent rows must already be deduplicated."""
    counts = {
        name: f"count_if({condition})" for name, condition in HOURLY_COUNTS.items()
    }
    return deliveries.groupBy(*aliased_columns(hour_start=_FETCH_HOUR)).agg(
        *aliased_columns(**counts)
    )


def add_hourly(counts: DataFrame) -> DataFrame:
    """Sum a union of ``compute_hourly_quality`` results into one row per hour."""
    sums = {name: f"sum({name})" for name in HOURLY_COUNTS}
    return counts.groupBy("hour_start").agg(*aliased_columns(**sums))


def to_activity_intervals(deliveries: DataFrame) -> DataFrame:
    """Convert each delivery to a zero-length activity interval for its feed."""
    return deliveries.selectExpr(
        "feed_id", "fetched_at AS first_at", "fetched_at AS last_at"
    )


def sessionize_activity(
    intervals: DataFrame, hours: int = OUTAGE_THRESHOLD_HOURS
) -> DataFrame:
    """Merge each feed's activity intervals into sessions where they are at most ``hours`` apart.

    A feed has one row per resolved outage plus one, regardless of the length of its history. The
    result can be merged with further activity, including late or duplicate intervals.
    """
    if hours <= 0:
        raise ValueError(f"A silence must last some time, not {hours} hours.")
    max_gap_seconds = hours * 3600
    # Intervals starting in the same time bucket always merge, so pre-aggregate them without a sort.
    time_bucket = f"floor({seconds_between(_EPOCH, 'first_at')} / {max_gap_seconds})"
    max_prior_end = f"max(last_at) OVER ({_FEED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    outage_count = (
        f"count_if({seconds_between('reach', 'first_at')} > {max_gap_seconds})"
    )
    partial_sessions = _merge_intervals(intervals, time_bucket).selectExpr(
        "*", f"{max_prior_end} AS reach"
    )
    return _merge_intervals(partial_sessions, f"{outage_count} OVER ({_FEED_WINDOW})")


def find_outages(sessions: DataFrame, hours: int = OUTAGE_THRESHOLD_HOURS) -> DataFrame:
    """Find each feed's outages longer than ``hours``.

    ``sessions`` must come from ``sessionize_activity`` with the same ``hours``. An ongoing outage
    has a null ``resumed_at`` and is measured up to the latest activity across all feeds.
    """
    gap_seconds = seconds_between("silent_from", "coalesce(resumed_at, clock)")
    return (
        sessions.selectExpr(
            "feed_id",
            "last_at AS silent_from",
            f"lead(first_at) OVER ({_FEED_WINDOW}) AS resumed_at",
        )
        .withColumn("clock", sessions.selectExpr("max(last_at)").scalar())
        .filter(f"{gap_seconds} > {hours * 3600}")
        .selectExpr("*", f"CAST({gap_seconds} AS DOUBLE) / 3600 AS silent_hours")
        .drop("clock")
    )


def _merge_intervals(intervals: DataFrame, group_expr: str) -> DataFrame:
    grouped = intervals.selectExpr("*", f"{group_expr} AS spell").groupBy(
        "feed_id", "spell"
    )
    return grouped.agg(
        *aliased_columns(first_at="min(first_at)", last_at="max(last_at)")
    ).drop("spell")
