import random

import pytest

from quotemill.operators import forecasts, history, snapshots
from quotemill.plans import history as jobs
from quotemill.plans import tables
from quotemill.plans.refresh import SimulatedFailure, fail_before_publish
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse
from tests.odd_tables import RUN_TIMES, generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    make_closes_df,
    day,
    make_df,
    get_physical_plan,
    collect_rows,
    write_inputs,
)

FIRST, SECOND, THIRD = day(10), day(20), day(30)


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def test_snapshot_versions_source_bars_and_leaves_missing_bars_open(spark, warehouse):
    jobs.take_snapshot(warehouse, make_closes_df(spark, A=[10], B=[20], C=[30]), FIRST)
    for _ in range(2):
        versions_df = jobs.take_snapshot(
            warehouse, make_closes_df(spark, A=[10], B=[21], D=[40]), SECOND
        )
        assert_rows_equal(
            versions_df.select("stock", "close", "valid_from", "valid_to"),
            [
                ("A", 10, FIRST, SECOND),
                ("A", 10, SECOND, None),
                ("B", 20, FIRST, SECOND),
                ("B", 21, SECOND, None),
                ("C", 30, FIRST, None),
                ("D", 40, SECOND, None),
            ],
        )
    assert_rows_equal(
        history.get_versions_as_of(versions_df, day(19)).select("close"),
        [(10,), (20,), (30,)],
    )
    assert_rows_equal(
        history.get_versions_as_of(versions_df, SECOND).select("close"),
        [(10,), (21,), (30,), (40,)],
    )
    expected_restatement = ("B_2024-01-01 00:00:00", SECOND, FIRST, 20, 21, 5)
    assert_rows_equal(history.find_restatements(versions_df), [expected_restatement])
    assert history.find_invalid_ids(versions_df).isEmpty()

    closed_files = {path for path in versions_df.inputFiles() if "closed" in path}
    next_versions_df = jobs.take_snapshot(
        warehouse, make_closes_df(spark, A=[11]), THIRD
    )
    assert closed_files and closed_files < set(next_versions_df.inputFiles())


@pytest.mark.parametrize(
    ("run_at", "raw_version"), [(THIRD, 1), (SECOND, 2), (SECOND, None)]
)
def test_snapshot_source_is_not_reused_across_runs_or_raw_versions(
    spark, warehouse, run_at, raw_version
):
    jobs.take_snapshot(warehouse, make_closes_df(spark), FIRST)
    for close, timestamp, version in [
        (10, SECOND, 1),
        (11, run_at, raw_version),
        (10, SECOND, 1),
    ]:
        jobs.take_snapshot(
            warehouse, make_closes_df(spark, A=[close]), timestamp, raw_version=version
        )
        source_df = warehouse.read(tables.SNAPSHOT_SOURCE)
        assert_rows_equal(source_df.select("close", "updated_at"), [(close, timestamp)])


def test_snapshot_source_is_rebuilt_when_untracked_bars_are_overwritten(
    spark, warehouse
):
    null_stock_df = make_df(spark, "market_data", [{"date": day(1), "close": 5}])
    jobs.take_snapshot(warehouse, make_closes_df(spark), FIRST)
    jobs.take_snapshot(warehouse, null_stock_df, SECOND, raw_version=1)
    failing_warehouse = Warehouse(
        spark, warehouse.root, fail_before_publish(tables.SNAPSHOT_SOURCE)
    )
    with pytest.raises(SimulatedFailure):
        jobs.take_snapshot(failing_warehouse, make_closes_df(spark, A=[10]), THIRD)
    jobs.take_snapshot(warehouse, null_stock_df, SECOND, raw_version=1)
    assert_rows_equal(
        warehouse.read(tables.UNTRACKED_BARS).select("close", "fault"), [(5, "NULL_ID")]
    )


def test_quarantines_bars_with_null_or_duplicate_ids(spark, warehouse):
    bars = [
        {"stock": "A", "date": day(1).replace(microsecond=n), "close": n}
        for n in (1, 2)
    ]
    bars += [{"stock": "A", "date": day(1).replace(second=1), "close": 3}, {"close": 4}]
    versions_df = jobs.take_snapshot(
        warehouse, make_df(spark, "market_data", bars), FIRST
    )
    assert_rows_equal(versions_df.select("id"), [("A_2024-01-01 00:00:01",)])
    assert_rows_equal(
        warehouse.read(tables.UNTRACKED_BARS).select("close", "fault"),
        [(1, "REPEATED_ID"), (2, "REPEATED_ID"), (4, "NULL_ID")],
    )


def test_merge_by_timestamp_versions_only_newer_rows(spark):
    def make_source_df(**updated_at_by_id):
        rows = [
            {"id": key, "updated_at": updated_at}
            for key, updated_at in updated_at_by_id.items()
        ]
        return make_df(spark, "market_data_snapshot", rows).select(
            *snapshots.SOURCE_COLUMNS
        )

    target_df = snapshots.as_open_versions(
        make_source_df(older=SECOND, same=SECOND, newer=SECOND)
    )
    merged_df = snapshots.merge_by_timestamp(
        target_df, make_source_df(older=FIRST, same=SECOND, newer=THIRD)
    )
    assert_rows_equal(
        merged_df.select("id", "valid_from", "valid_to"),
        [("older", SECOND, None), ("same", SECOND, None)]
        + [("newer", SECOND, THIRD), ("newer", THIRD, None)],
    )


def test_merge_skips_join_for_inserts_when_all_target_versions_are_older(spark):
    def make_source_df(updated_at):
        df = make_df(
            spark, "market_data_snapshot", [{"id": "A", "updated_at": updated_at}]
        )
        return df.select(*snapshots.SOURCE_COLUMNS)

    target_df = materialize(snapshots.as_open_versions(make_source_df(FIRST)))
    merged_df = snapshots.merge_by_timestamp(target_df, make_source_df(SECOND), SECOND)
    assert get_physical_plan(merged_df).count("Join ") == 1
    assert_rows_equal(
        merged_df.select("valid_from", "valid_to"), [(FIRST, SECOND), (SECOND, None)]
    )


@pytest.mark.parametrize(
    "job", [jobs.snapshot_merge, jobs.snapshot_changed_only, jobs.history_retention]
)
def test_history_jobs_are_idempotent(spark, odd_data, warehouse, job):
    assert_rows_equal(
        job(spark, odd_data, warehouse.root), job(spark, odd_data, warehouse.root)
    )


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, odd_data, warehouse
):
    original_df = jobs.seed_history(warehouse, odd_data)
    failing_warehouse = Warehouse(
        spark, warehouse.root, fail_before_publish(tables.HISTORY)
    )
    with pytest.raises(SimulatedFailure):
        jobs.archive_versions(failing_warehouse, RUN_TIMES[2])
    assert_rows_equal(warehouse.read(tables.HISTORY), original_df)
    for cutoff in RUN_TIMES[1:3]:
        all_tiers_df = jobs.history_retention(
            spark, odd_data, warehouse.root, cutoff=cutoff
        )
        assert_rows_equal(all_tiers_df.drop("tier"), original_df)


def test_compaction_preserves_point_in_time_state(odd_data, warehouse):
    def get_rows_as_of(versions, timestamp):
        return {
            tuple(values)
            for *values, start, end in versions
            if values[0] is not None
            and start <= timestamp
            and (end is None or timestamp < end)
        }

    columns = (*snapshots.TRACKED_COLUMNS, "valid_from", "valid_to")
    before = collect_rows(jobs.seed_history(warehouse, odd_data), *columns)
    compacted_df = jobs.compact_versions(warehouse)
    after = collect_rows(compacted_df, *columns)
    assert all(
        get_rows_as_of(before, run_at) == get_rows_as_of(after, run_at)
        for run_at in RUN_TIMES
    )
    assert collect_rows(jobs.compact_versions(warehouse), *columns) == after
    merged_version_count = compacted_df.selectExpr("sum(versions)").first()[0]
    assert merged_version_count + warehouse.read(
        tables.DISCARDED_VERSIONS
    ).count() == len(before)
    assert warehouse.read(tables.HISTORY).columns == list(snapshots.HISTORY_COLUMNS)


@pytest.mark.usefixtures("tiny_groups")
def test_repaired_history_is_valid_and_row_counts_reconcile(odd_data, warehouse):
    corrupt_df = jobs.seed_history(warehouse, odd_data)
    repaired_df = jobs.repair_history(warehouse)
    assert (
        history.find_invalid_ids(repaired_df).isEmpty()
        and not history.find_invalid_ids(corrupt_df).isEmpty()
    )
    assert_rows_equal(jobs.repair_history(warehouse), repaired_df)
    assert (
        repaired_df.count() + warehouse.read(tables.DISCARDED_VERSIONS).count()
        == corrupt_df.count()
    )


def test_as_of_join_avoids_cartesian_product_for_skewed_stock(spark):
    rng, versions = random.Random(0), []
    for close in range(3000):
        start = rng.randrange(3000)
        duration_days = rng.choice([None, 0, 1, 7, 64, 900])
        end = None if duration_days is None else day(start + duration_days)
        period = {"valid_from": day(start), "valid_to": end}
        versions.append(
            {"date": day(start + rng.randrange(-50, 5)), "close": close} | period
        )
    issue_times = [day(number) for number in range(-3, 3000)]

    def get_latest_close_as_of(timestamp) -> tuple:
        candidates = (
            (version["date"], version["valid_from"], version["close"])
            for version in versions
            if version["date"] <= timestamp >= version["valid_from"]
            and (version["valid_to"] is None or timestamp < version["valid_to"])
        )
        return max(candidates, default=(None,) * 3)

    result_df = forecasts.get_closes_as_of_issue(
        make_df(
            spark,
            "issued_forecasts",
            [{"series": "A", "issued_at": issued_at} for issued_at in issue_times],
        ),
        make_df(
            spark,
            "market_data_snapshot",
            [{"stock": "A"} | version for version in versions],
        ),
    )
    assert all(
        "block#" in line
        for line in get_physical_plan(result_df).splitlines()
        if "Join" in line
    )
    assert_rows_equal(
        result_df.select("issued_at", "known_date", "known_since", "known_close"),
        [(issued_at, *get_latest_close_as_of(issued_at)) for issued_at in issue_times],
    )
