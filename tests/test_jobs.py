"""End-to-end tests for every job, against reference SQL where available and on empty tables."""

import math
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quotemill.jobs import get_all_jobs
from quotemill.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    get_job_sql,
    write_inputs,
)

JOBS = get_all_jobs()
SQL_BY_JOB = {name: sql for name, job in JOBS.items() if (sql := get_job_sql(job))}

# Lower the skew threshold for the edge-case tables so that keys with 100 rows get split.
SETTINGS = {"odd": {MAX_GROUP_ROWS_SETTING: "50"}}

# These reports return one row per check, table or stage, regardless of the number of bars.
FIXED_ROW_COUNTS = {
    "quality_report": 14,
    "refresh_all": 8,
    "refresh_resume": 5,
    "declared_checks": 8,
}


@pytest.fixture(scope="module")
def folders(spark, medium_data, tmp_path_factory) -> dict[str, str]:
    return {
        "given": medium_data,
        "odd": write_inputs(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> dict[tuple[str, str], Future]:
    """Yield a (columns, rows) future per selected case. Cases run concurrently, as each leaves cores idle."""

    def run_job(dataset: str, job_name: str) -> tuple[list[str], list[tuple]]:
        session = spark.newSession()
        for key, value in SETTINGS.get(dataset, {}).items():
            session.conf.set(key, value)
        result_df = JOBS[job_name](session, folders[dataset])
        return result_df.columns, collect_rows(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(case["tables"], case["name"]) for case in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(results, folders, tables, name):
    columns, rows = results[tables, name].result()
    expected_columns, expected_rows = run_sql(folders[tables], SQL_BY_JOB[name])
    assert expected_rows, "an empty result would prove nothing"
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_job_without_sql_returns_only_finite_numbers(results, tables, name):
    _, rows = results[tables, name].result()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(results, tables, name):
    _, rows = results[tables, name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
