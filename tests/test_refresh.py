import json
import math
import shutil
from datetime import timedelta

import pytest

from quotemill.operators.quotes import ENTRY_FIELDS, SERIES_MEMBER
from quotemill.plans import (
    analysis_sql,
    defaults,
    forecasting_sql,
    history_sql,
    quality_sql,
    tables,
)
from quotemill.plans.forecasting import forecast_predict
from quotemill.plans.ingest_sql import INGEST_QUOTES
from quotemill.plans.quality import QualityCheckError
from quotemill.plans.refresh import (
    STAGE_TABLES,
    SimulatedFailure,
    refresh_all,
    refresh_daily,
    refresh_resume,
    run_stages,
    fail_before_publish,
)
from quotemill.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    collect_column,
    day,
    collect_rows,
    run_sql,
    write_inputs,
)


def document(run_id: int, stock: str, closes: list[float], volume: int = 1) -> dict:
    """Build a quote document row containing a synthetic feed response."""
    entries = {
        f"{day(day_number).date()}": dict.fromkeys(ENTRY_FIELDS.values(), close)
        | {"5. volume": volume}
        for day_number, close in enumerate(closes, start=1)
    }
    ids = {
        "document_id": 1000 * run_id + ord(stock),
        "run_id": run_id,
        "feed_id": ord(stock),
    }
    return ids | {"stock": stock, "body": json.dumps({SERIES_MEMBER: entries})}


def versions(warehouse: Warehouse) -> dict[str, int]:
    return {
        stage: warehouse.state(table).version for stage, table in STAGE_TABLES.items()
    }


def test_resumed_run_matches_uninterrupted_run(spark, small_data, warehouse):
    sql_by_stage = {
        "models": analysis_sql.MARKET_ANALYSIS,
        "checks": quality_sql.QUALITY_REPORT,
        "snapshot": history_sql.SNAPSHOT_MERGE,
        "load": INGEST_QUOTES,
        "forecast": f"WITH market_data AS ({INGEST_QUOTES}) {forecasting_sql.FORECAST_MARKET_DATA}",
    }
    report_df = refresh_resume(spark, small_data, warehouse.root)
    for stage, reference_sql in sql_by_stage.items():
        assert_rows_equal(
            warehouse.read(STAGE_TABLES[stage]), run_sql(small_data, reference_sql)[1]
        )

    expected_versions = {
        "models": 1,
        "checks": 1,
        "snapshot": 2,
        "load": 2,
        "forecast": 1,
    }
    assert versions(warehouse) == expected_versions
    assert_rows_equal(refresh_resume(spark, small_data, warehouse.root), report_df)
    assert versions(warehouse) == expected_versions


def test_resumed_run_builds_snapshot_source_once(spark, warehouse, tmp_path):
    data_dir = write_inputs(tmp_path / "data", **generate_edge_case_tables())
    refresh_resume(spark, data_dir, warehouse.root)
    assert warehouse.state(tables.SNAPSHOT_SOURCE).version == 1
    assert warehouse.state(tables.UNTRACKED_BARS).version == 1
    assert_rows_equal(
        warehouse.read(tables.HISTORY), run_sql(data_dir, history_sql.SNAPSHOT_MERGE)[1]
    )


def test_initial_refresh_requires_only_documents(spark, small_data, tmp_path):
    shutil.copy(f"{small_data}/quote_documents.parquet", tmp_path)
    summary_df = refresh_all(spark, str(tmp_path), str(tmp_path))
    row_counts = dict(collect_rows(summary_df, "output_name", "row_count"))
    assert 0 < row_counts["history"] == row_counts["open_history"] <= row_counts["raw"]


def test_failed_subsequent_run_preserves_tables_and_run_timestamp(
    spark, small_data, warehouse
):
    refresh_all(spark, small_data, warehouse.root)
    history_before = collect_rows(warehouse.read(tables.HISTORY))
    next_run_at = defaults.REFRESH_AT + timedelta(days=1)
    failing_warehouse = Warehouse(
        spark, warehouse.root, fail_before_publish(tables.HISTORY)
    )
    with pytest.raises(SimulatedFailure):
        run_stages(failing_warehouse, small_data, next_run_at)
    assert collect_rows(warehouse.read(tables.HISTORY)) == history_before
    assert versions(warehouse)["forecast"] == 1

    completed = run_stages(Warehouse(spark, warehouse.root), small_data)
    assert completed == {
        "load": 1,
        "models": 1,
        "checks": 1,
        "snapshot": 2,
        "forecast": 2,
    }
    inserted_counts = dict(
        collect_rows(warehouse.read(tables.HISTORY).groupBy("valid_from").count())
    )
    assert inserted_counts[next_run_at] == inserted_counts[defaults.REFRESH_AT]


def test_resume_without_previous_run_raises(small_data, warehouse):
    with pytest.raises(LookupError, match="no run"):
        run_stages(warehouse, small_data)


def test_refresh_model_does_not_replace_baseline_model(spark, tmp_path):
    data_dir = write_inputs(tmp_path, quote_documents=[document(1, "A", [1, 2, 5])])
    refresh_all(spark, data_dir, data_dir)
    assert Warehouse(spark, data_dir).read(tables.MODEL).first().drift < 2
    margin = 1.959963984540054 * math.sqrt(2) * math.sqrt(1.5)
    expected = [("A", day(4), 7, 7 - margin, 7 + margin)]
    assert_rows_equal(forecast_predict(spark, data_dir, data_dir, horizon=1), expected)


def test_history_accumulates_with_frozen_clock(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(defaults, "now", lambda: day(3.5))
    first_run_documents = [document(1, "A", [10, 11, 12]), document(1, "B", [5, 6])]
    data_dir = write_inputs(
        tmp_path,
        quote_documents=[*first_run_documents, document(4, "A", [10, 11, 12, 13], 0)],
        market_data_snapshot=[{"id": "not taken over"}],
    )
    # The first load has two duplicated stocks and two duplicated dates. The second has one
    # duplicated stock, one future-dated bar and four zero-volume bars.
    expected = [(1, 5, 5, 14, 4, 5, 5, 0, 7), (4, 4, 4, 15, 6, 9, 4, 3, 14)]
    assert_rows_equal(refresh_daily(spark, data_dir), expected)


def test_wall_clock_run_resumes_or_loads_newer_documents(spark, warehouse, tmp_path):
    documents = [document(1, "A", [10, 11])]
    data_dir = write_inputs(tmp_path / "data", quote_documents=documents)
    with pytest.raises(Exception, match="TOO_SHORT"):
        refresh_all(spark, data_dir, warehouse.root, run_at=None, on_error="abort")
    refresh_all(spark, data_dir, warehouse.root, run_at=None)
    assert (
        versions(warehouse)["load"] == 1 and warehouse.read(tables.HISTORY).count() == 2
    )

    write_inputs(
        tmp_path / "data", quote_documents=[*documents, document(2, "A", [12])]
    )
    check_options = {"checks": {"cheap": "close < 12"}, "blocking_checks": ["cheap"]}
    with pytest.raises(QualityCheckError, match="cheap"):
        refresh_all(spark, data_dir, warehouse.root, run_at=None, **check_options)
    assert collect_column(warehouse.read(tables.RAW), "close") == [12]


def test_reusing_run_timestamp_with_newer_documents_raises(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", quote_documents=[document(n, "A", [n]) for n in (1, 2)]
    )
    refresh_all(spark, data_dir, warehouse.root, run_id=1)
    with pytest.raises(ValueError, match="later time"):
        refresh_all(spark, data_dir, warehouse.root)
