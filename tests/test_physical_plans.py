"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from quotemill.jobs import get_all_jobs
from quotemill.operators.analysis import analyse_trends
from quotemill.operators.staging import stage_closes
from quotemill.plans.ingest import stage_batches_by_run
from quotemill.plans.inputs import read_bars, read_latest_documents
from quotemill.sources.inputs import read_input
from tests.support import get_physical_plan, settings

JOBS = get_all_jobs()

EXPECTED_SHUFFLES = {
    "flatten_daily_series": 0,
    "check_not_null": 0,
    "check_expression": 0,
    "stg_market_data": 1,
    "moving_averages_full": 1,
    "snapshot_source": 1,
    "history_as_of": 1,
    "history_integrity": 2,
    "forecast_evaluate": 2,
    "forecast_backtest": 2,
    "forecast_model_selection": 2,
    "trend_streaks": 2,
    "trend_signal_backtest": 2,
    "stock_performance": 2,
    "autoregressive_fit": 2,
}


@pytest.fixture(autouse=True)
def many_splits(spark):
    """Force more input splits than cores and avoid truncating metadata in plan strings."""
    conf = {
        "spark.sql.files.maxPartitionBytes": 256,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(spark, conf):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    spark, medium_data, name
):
    plan = get_physical_plan(JOBS[name](spark, medium_data))
    assert count_shuffles(plan) == EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_trend_analysis_prunes_columns_and_shuffles_once(spark, small_data):
    plan = get_physical_plan(analyse_trends(stage_closes(read_bars(spark, small_data))))
    assert count_shuffles(plan) == 1
    assert "ReadSchema: struct<stock:string,close:double,date:timestamp_ntz>" in plan


@pytest.mark.parametrize("name", ["latest_n_per_stock", "top_movers", "history_as_of"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_data, name):
    plan = get_physical_plan(JOBS[name](spark, small_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_filters_are_pushed_down_to_scan(spark, small_data):
    assert "EqualTo(run_id," in get_physical_plan(
        read_latest_documents(spark, small_data)
    )
    assert "LessThanOrEqual(valid_from," in get_physical_plan(
        JOBS["history_as_of"](spark, small_data)
    )
    assert "GreaterThan(close,0.0)" in get_physical_plan(
        JOBS["trend_streaks"](spark, small_data)
    )


def test_filtering_parsed_documents_does_not_reparse_json(spark, small_data):
    parsed_df = JOBS["parse_quote_json"](spark, small_data)
    filtered_df = parsed_df.where("unreadable IS NULL AND entry_count > 5")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(parsed_df).count("from_json")
        > 0
    )


def test_quality_report_scans_bars_three_times(spark, small_data):
    assert (
        get_physical_plan(JOBS["quality_report"](spark, small_data)).count("FileScan")
        == 3
    )


@pytest.mark.usefixtures("tiny_groups")
def test_reading_staged_run_prunes_other_partitions(spark, small_data):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
        batches_df = stage_batches_by_run(
            read_input(spark, small_data, "quote_documents")
        )
    plan = get_physical_plan(batches_df.where("run_id = 24"))
    assert count_shuffles(plan) == 0 and plan.count("FileScan") == 1
    assert re.search(r"PartitionFilters: \[[^]]*run_id#\d+L = 24", plan)
