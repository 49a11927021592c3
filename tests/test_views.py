"""Tests that views reflect the current raw table, persist across sessions and are not materialized."""

import pytest

from quotemill.operators.staging import stage_bars
from quotemill.plans import analysis, analysis_sql, ingest, tables, views
from quotemill.sources.scratch import truncate_lineage
from quotemill.sources.views import define_view, expose_all, read_view
from quotemill.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    get_max_partition_share,
    get_physical_plan,
    run_sql,
    series,
    settings,
    write_inputs,
)


@pytest.mark.parametrize("stored_beside_the_data", [False, True])
def test_staging_view_reflects_replaced_raw_table(
    spark, tmp_path, stored_beside_the_data
):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    count_before = analysis.stg_market_data(
        spark, data_dir, data_dir if stored_beside_the_data else None
    ).count()
    raw_df = ingest.ingest_quotes(spark, data_dir, output_dir=data_dir)
    assert raw_df.count() != count_before
    assert_rows_equal(spark.table(tables.STAGING).select(raw_df.columns), raw_df)


def test_new_session_restores_views_from_warehouse_root(spark, warehouse):
    warehouse.replace(tables.RAW, make_df(spark, "market_data", series("old", [1])))
    views.define(warehouse, tables.TRAINING)
    define_view(warehouse, "dearest", "SELECT max(close) FROM raw_bars")
    warehouse.replace(tables.RAW, make_df(spark, "market_data", series("new", [2, 3])))

    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert not reopened.spark.catalog.tableExists("dearest")
    expose_all(reopened)
    assert_rows_equal(
        reopened.spark.table(tables.TRAINING), [(day(1), 2, "new"), (day(2), 3, "new")]
    )
    reopened.replace(tables.RAW, reopened.read(tables.RAW).filter("close < 3"))
    assert_rows_equal(
        reopened.spark.sql(f"SELECT (FROM dearest), count(*) FROM {tables.RAW}"),
        [(2, 1)],
    )
    with pytest.raises(LookupError, match="no view"):
        read_view(reopened, "unknown")


@pytest.mark.usefixtures("tiny_groups")
def test_staging_skewed_stocks_reads_only_raw_files(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    staged_df = analysis.stg_market_data(spark, data_dir)
    assert not spark.table("marked_bars").filter("is_crowded").isEmpty()
    assert staged_df.inputFiles() == [(tmp_path / "market_data.parquet").as_uri()]
    assert_rows_equal(staged_df, run_sql(data_dir, analysis_sql.STG_MARKET_DATA)[1])


@pytest.mark.usefixtures("tiny_groups")
def test_skewed_stocks_require_one_extra_scan(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    # Disable AQE because adaptive plans only show exchange reuse after execution.
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            get_physical_plan(analysis.stg_market_data(spark, data_dir)).count(
                "FileScan"
            )
            == 2
        )


@pytest.mark.usefixtures("tiny_groups")
def test_single_stock_is_staged_in_parallel_despite_duplicate_rows(spark):
    bars_df = spark.range(600_000).selectExpr(
        "'A' AS stock",
        "timestamp_seconds(if(id < 99, id, 0)) AS date",
        "double(id < 99) AS close",
    )
    staged_df = stage_bars(truncate_lineage(bars_df))
    expected_counts = [(None, 1), (0, 600_000 - 99), (1, 98)]
    assert_rows_equal(staged_df.groupBy("previous_close").count(), expected_counts)
    assert get_max_partition_share(staged_df) < 0.4


@pytest.mark.usefixtures("tiny_groups")
def test_skewed_stock_adds_no_shuffle_for_other_stocks(spark, tmp_path, monkeypatch):
    bars = (
        series("crowded", range(1, 200))
        + series(None, range(1, 99))
        + series("A", [3, 4, 2])
    )
    data_dir = write_inputs(tmp_path, market_data=bars)
    monkeypatch.setattr(Warehouse, "replace", lambda warehouse, name, df: df)
    analysis_df = analysis.market_analysis(spark, data_dir)
    non_skewed_plan, *skewed_plans, _ = get_physical_plan(analysis_df).split("FileScan")
    assert non_skewed_plan.count("Exchange ") == 1 and len(skewed_plans) == 2
    assert_rows_equal(analysis_df, run_sql(data_dir, analysis_sql.MARKET_ANALYSIS)[1])
    assert "is_crowded" not in spark.table(tables.STAGED_CLOSES).columns
