"""Jobs that snapshot, query and maintain the SCD Type 2 price history.

Open versions are stored in their own partition. Each snapshot rewrites that partition and appends
the versions it closed as a new one, so its cost doesn't grow with the number of past runs.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import history, snapshots
from quotemill.plans import defaults, tables
from quotemill.plans.inputs import read_bars
from quotemill.session import run_concurrently
from quotemill.sources.inputs import CLOSE_COLUMNS, read_input
from quotemill.sources.warehouse import Warehouse

_OPEN_PART = "open"


def seed_history(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the history table, seeding it from the input if it does not exist."""
    if warehouse.exists(tables.HISTORY):
        return warehouse.read(tables.HISTORY)
    seed_df = read_input(warehouse.spark, data_dir, "market_data_snapshot")
    return warehouse.replace(tables.HISTORY, seed_df, _next_partition_expr(warehouse))


def take_snapshot(
    warehouse: Warehouse,
    bars: DataFrame,
    run_at: datetime,
    seed_dir: str | None = None,
    raw_version: int | None = None,
) -> DataFrame:
    """Version every bar as of ``run_at``.

    A missing history table is seeded from ``seed_dir`` if given, or created from scratch. Bars with
    a null or duplicate id are quarantined. Retries with the same ``run_at`` are idempotent.

    If ``bars`` is the warehouse's raw table, pass its version as ``raw_version``. A retry then
    reuses the source rows that an earlier attempt published for that version and run time.
    """
    if seed_dir is None and not warehouse.exists(tables.HISTORY):
        versions = snapshots.as_open_versions(
            snapshots.build_snapshot_rows(bars, run_at)
        )
        return _store_valid_snapshot_rows(warehouse, versions, tables.HISTORY)

    store_source = partial(_store_source, warehouse, bars, run_at, raw_version)
    seed = partial(seed_history, warehouse, seed_dir)
    source_df, _ = run_concurrently(warehouse.spark, store_source, seed)
    merged_df = snapshots.merge_by_timestamp(
        _read_open_versions(warehouse), source_df, run_at
    )
    return _replace_open_versions(warehouse, merged_df)


def archive_versions(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move versions closed at or before ``cutoff`` from the history table to the archive.

    Each move has a sequence number, committed to the history's metadata atomically with its rows.
    If the job fails between the two writes, the retry reuses the number and overwrites the same
    archive partition.
    """
    state = warehouse.state(tables.HISTORY)
    sequence_no = state.notes.get("archive_moves", 0) + 1
    closed_partitions = state.parts.keys() - {_OPEN_PART}
    closed_df = warehouse.read(tables.HISTORY, closed_partitions).select(
        *snapshots.HISTORY_COLUMNS
    )
    expired_df, retained_df = history.split_by_cutoff(closed_df, cutoff)
    warehouse.append(tables.HISTORY_ARCHIVE, expired_df, f"move-{sequence_no}")
    warehouse.replace_parts(
        tables.HISTORY,
        retained_df,
        _next_partition_expr(warehouse),
        closed_partitions,
        {"archive_moves": sequence_no},
    )


def compact_versions(warehouse: Warehouse) -> DataFrame:
    """Merge consecutive versions with equal values, saving dropped rows to ``discarded_versions``.

    A sequence number makes retries idempotent, as in ``archive_versions``.
    """
    sequence_no = warehouse.state(tables.HISTORY).notes.get("compactions", 0) + 1
    history_df = warehouse.read(tables.HISTORY).select(*snapshots.HISTORY_COLUMNS)
    warehouse.append(
        tables.DISCARDED_VERSIONS,
        history.find_unmergeable_versions(history_df),
        f"compaction-{sequence_no}",
    )
    compacted_df = history.merge_versions(history_df)
    metadata = {"compactions": sequence_no}
    return warehouse.replace(
        tables.HISTORY,
        compacted_df,
        _next_partition_expr(warehouse),
        metadata,
        ["versions"],
    )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Repair the history table, saving dropped rows to ``discarded_versions``.

    A sequence number makes retries idempotent, as in ``archive_versions``.
    """
    sequence_no = warehouse.state(tables.HISTORY).notes.get("repairs", 0) + 1
    repaired_df, discarded_df = history.repair_versions(warehouse.read(tables.HISTORY))
    warehouse.append(tables.DISCARDED_VERSIONS, discarded_df, f"repair-{sequence_no}")
    return warehouse.replace(
        tables.HISTORY,
        repaired_df,
        _next_partition_expr(warehouse),
        {"repairs": sequence_no},
    )


def snapshot_initial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Initialize the price history with an open version of each raw bar and its moving averages.

    Only the latest 90 bars per stock have averages. Bars with a null or duplicate id are written to
    ``untracked_bars``.
    """
    return take_snapshot(
        Warehouse(spark, output_dir), read_bars(spark, data_dir), run_at
    )


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Merge raw bars into the history by timestamp, closing outdated versions and adding new ones.

    Every tracked bar gets a new version even if unchanged, and ids deleted from the raw table stay
    open. Returns the full history. Retries with the same ``run_at`` are idempotent.
    """
    return take_snapshot(
        Warehouse(spark, output_dir), read_bars(spark, data_dir), run_at, data_dir
    )


def snapshot_changed_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Version only changed closes, and expire the versions of bars deleted from the source.

    The history grows with the number of corrections rather than runs. Returns the full history.
    """
    warehouse = Warehouse(spark, output_dir)
    seed_history(warehouse, data_dir)
    snapshot_df = snapshots.build_snapshot_rows(read_bars(spark, data_dir), run_at)
    source_df = _store_valid_snapshot_rows(
        warehouse, snapshot_df, tables.SNAPSHOT_SOURCE
    )
    untracked_df = warehouse.read(tables.UNTRACKED_BARS)
    merged_df = snapshots.merge_changed_closes(
        _read_open_versions(warehouse), source_df, untracked_df, run_at
    )
    history_df = _replace_open_versions(warehouse, merged_df)
    return history_df.select("id", *CLOSE_COLUMNS, "valid_from", "valid_to")


def snapshot_replay_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the full history by replaying deliveries, as if a snapshot had followed every run.

    This recovers a lost or corrupted history. Each bar ends up with exactly one open version.
    """
    warehouse = Warehouse(spark, output_dir)
    versions = snapshots.replay_runs(
        read_input(spark, data_dir, "bar_deliveries"),
        read_input(spark, data_dir, "refresh_runs"),
    )
    return warehouse.replace(tables.HISTORY, versions, _next_partition_expr(warehouse))


def history_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = defaults.LOOK_BACK_AT
) -> DataFrame:
    """Return a point-in-time view of the bars as of ``moment``.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    return history.get_versions_as_of(
        read_input(spark, data_dir, "market_data_snapshot"), moment
    )


def history_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the history by merging consecutive versions with equal values.

    Point-in-time values are preserved. Rows with a null id or an empty validity period are written
    to ``discarded_versions``.
    """
    warehouse = Warehouse(spark, output_dir)
    seed_history(warehouse, data_dir)
    return compact_versions(warehouse).drop("updated_at")


def history_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = defaults.ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive versions past retention and return the union of both tables, tagged by tier.

    Versions valid at or after ``cutoff`` stay ``LIVE``; the rest are ``ARCHIVE``.
    """
    warehouse = Warehouse(spark, output_dir)
    seed_history(warehouse, data_dir)
    archive_versions(warehouse, cutoff)
    live_df = warehouse.read(tables.HISTORY).selectExpr("*", "'LIVE' AS tier")
    archived_df = warehouse.read(tables.HISTORY_ARCHIVE).selectExpr(
        "*", "'ARCHIVE' AS tier"
    )
    return live_df.unionByName(archived_df)


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history for missing or multiple open versions, overlaps, gaps and empty periods.

    Returns one row per invalid id, so the result is empty for a valid history.
    """
    return history.find_invalid_ids(read_input(spark, data_dir, "market_data_snapshot"))


def history_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the history so that each bar has contiguous versions and exactly one open version.

    Gaps are filled and overlaps trimmed without dropping ids or creating versions. Rows with a null
    id, and lower-ranked duplicates on ``(id, valid_from)``, are written to ``discarded_versions``.
    Returns the full history. The repair is idempotent.
    """
    warehouse = Warehouse(spark, output_dir)
    seed_history(warehouse, data_dir)
    return repair_history(warehouse)


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every restated close in the history, with the size of the change."""
    return history.find_restatements(
        read_input(spark, data_dir, "market_data_snapshot")
    )


def _store_source(
    warehouse: Warehouse, bars: DataFrame, run_at: datetime, raw_version: int | None
) -> DataFrame:
    """Return the snapshot source table, rebuilding it unless its raw version and run time match."""
    origin = (
        {"raw_version": raw_version, "run_at": run_at.isoformat()}
        if raw_version
        else None
    )
    table_states = map(warehouse.state, (tables.UNTRACKED_BARS, tables.SNAPSHOT_SOURCE))
    if origin and all(state.notes.get("origin") == origin for state in table_states):
        return warehouse.read(tables.SNAPSHOT_SOURCE)
    snapshot_df = snapshots.build_snapshot_rows(bars, run_at)
    return _store_valid_snapshot_rows(
        warehouse, snapshot_df, tables.SNAPSHOT_SOURCE, origin
    )


def _store_valid_snapshot_rows(
    warehouse: Warehouse, snapshot_df: DataFrame, table: str, origin: dict | None = None
) -> DataFrame:
    """Write valid snapshot rows to the open partition of ``table`` and quarantine the rest.

    ``origin`` is recorded even when it is ``None``, so new rows never inherit stale lineage.
    """
    warehouse.distribute(
        snapshot_df,
        f"if(fault IS NULL, '{table}', '{tables.UNTRACKED_BARS}')",
        {
            tables.UNTRACKED_BARS: ("id", *CLOSE_COLUMNS, "updated_at", "fault"),
            table: [column for column in snapshot_df.columns if column != "fault"],
        },
        label=_OPEN_PART,
        notes={"origin": origin},
    )
    return warehouse.read(table)


def _next_partition_expr(warehouse: Warehouse) -> str:
    """Return the SQL expression that assigns each version a partition in the next history write."""
    closed_partition = f"closed-{warehouse.state(tables.HISTORY).version + 1}"
    return f"if(valid_to IS NULL, '{_OPEN_PART}', '{closed_partition}')"


def _read_open_versions(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(tables.HISTORY, [_OPEN_PART])


def _replace_open_versions(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    warehouse.replace_parts(
        tables.HISTORY, versions, _next_partition_expr(warehouse), [_OPEN_PART]
    )
    return warehouse.read(tables.HISTORY)
