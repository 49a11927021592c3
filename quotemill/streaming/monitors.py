"""Streams that monitor deliveries for data quality, feed outages and forecast interval breaches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import activity, forecasts
from quotemill.sources.inputs import CLOSE_COLUMNS, read_input
from quotemill.sources.scratch import truncate_lineage, materialize
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.inbox import drain, read_inbox_stream, replay_table
from quotemill.streaming.merging import (
    bar_partition_expr,
    merge_rows,
    month_partition_expr,
)

HOURLY_QUALITY = "live_hourly_quality"
FEED_ACTIVITY = "live_feed_activity"
SILENCES = "live_silences"
BREACHES = "live_forecast_breaches"


def follow_quality(warehouse: Warehouse, inbox: str) -> None:
    """Deduplicate deliveries by ID and add them to the hourly quality counts.

    Spark's state store tracks the IDs. Incrementing is not idempotent, so the counts are committed
    together with the ID of the last batch that they include.
    """

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even on a retry, or Spark would not commit its state.
        counts_df = truncate_lineage(activity.compute_hourly_quality(batch_df))
        if warehouse.state(HOURLY_QUALITY).notes.get("batch") != batch_id:
            partition_expr = month_partition_expr("hour_start")
            notes = {"batch": batch_id}
            merge_rows(
                warehouse,
                HOURLY_QUALITY,
                counts_df,
                partition_expr,
                activity.add_hourly,
                notes,
            )

    deduplicated_df = read_inbox_stream(
        warehouse, inbox, "bar_deliveries"
    ).dropDuplicates(["delivery_id"])
    drain(warehouse, HOURLY_QUALITY, deduplicated_df, update_counts, stateful=True)


def follow_silences(
    warehouse: Warehouse, inbox: str, hours: int = activity.OUTAGE_THRESHOLD_HOURS
) -> None:
    """Maintain each feed's activity sessions and the outages between them.

    Any delivery can advance event time for all feeds, so every batch recomputes all outages,
    reading one row per feed and outage. Shorter gaps are not stored, so ``hours`` cannot change
    after the stream's first run.
    """
    if (
        stored_hours := warehouse.state(FEED_ACTIVITY).notes.get("hours", hours)
    ) != hours:
        raise ValueError(
            f"This stream follows silences of {stored_hours} hours, not {hours}."
        )

    def refresh_outages(activity_df: DataFrame, batch_id: int) -> None:
        if warehouse.exists(FEED_ACTIVITY):
            activity_df = (
                warehouse.read(FEED_ACTIVITY)
                .select(activity_df.columns)
                .union(activity_df)
            )
        sessions_df = activity.sessionize_activity(activity_df, hours)
        stored_sessions_df = warehouse.replace(
            FEED_ACTIVITY, sessions_df, notes={"hours": hours}
        )
        warehouse.replace(SILENCES, activity.find_outages(stored_sessions_df, hours))

    deliveries_df = read_inbox_stream(warehouse, inbox, "bar_deliveries")
    drain(
        warehouse,
        SILENCES,
        activity.to_activity_intervals(deliveries_df),
        refresh_outages,
    )


def follow_breaches(warehouse: Warehouse, inbox: str, intervals: DataFrame) -> None:
    """Append each delivery that closes outside ``forecasts.get_latest_valid_intervals`` only once.

    A duplicate delivery maps to the same partition as the original, so no other partition is read.
    """
    partition_expr = bar_partition_expr(warehouse, BREACHES)

    def append_breaches(batch_df: DataFrame, batch_id: int) -> None:
        breaches_df = materialize(forecasts.find_interval_breaches(batch_df, intervals))
        merge_rows(
            warehouse, BREACHES, breaches_df, partition_expr, lambda df: df.distinct()
        )

    deliveries_df = read_inbox_stream(warehouse, inbox, "bar_deliveries")
    drain(
        warehouse,
        BREACHES,
        deliveries_df.select("delivery_id", *CLOSE_COLUMNS),
        append_breaches,
    )


def stream_quality_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incomplete, invalid and late deliveries in hourly windows of fetch time."""
    warehouse = Warehouse(spark, output_dir)
    replay_table(warehouse, data_dir, "bar_deliveries", follow_quality)
    return warehouse.read(HOURLY_QUALITY)


def stream_silent_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int = activity.OUTAGE_THRESHOLD_HOURS,
) -> DataFrame:
    """Detect feed outages, including ongoing ones.

    An outage is a gap of more than ``hours`` between two fetches. An ongoing outage has a null
    ``resumed_at``.
    """
    warehouse = Warehouse(spark, output_dir)
    replay_table(
        warehouse, data_dir, "bar_deliveries", partial(follow_silences, hours=hours)
    )
    return warehouse.read(SILENCES)


def stream_forecast_breaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag incoming closes outside the latest prediction interval for their stock and date.

    Each delivery is flagged once, and a later correction doesn't withdraw the flag.
    """
    warehouse = Warehouse(spark, output_dir)
    forecasts_df = read_input(spark, data_dir, "issued_forecasts")
    intervals = materialize(forecasts.get_latest_valid_intervals(forecasts_df))
    replay_table(
        warehouse,
        data_dir,
        "bar_deliveries",
        partial(follow_breaches, intervals=intervals),
    )
    return warehouse.read(BREACHES)
