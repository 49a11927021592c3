"""Tests for fetching, landing and loading quote documents, using synthetic feeds and documents."""

import json
from pathlib import Path

import pytest

from quotemill.operators import budget
from quotemill.operators.ordered import running_totals
from quotemill.operators.quotes import ENTRY_FIELDS, SERIES_MEMBER, read_entries
from quotemill.plans import ingest, tables
from quotemill.plans.quality import check_return_range
from quotemill.sources.feeds import download, fetch_documents
from quotemill.sources.landing import land_documents, read_landed_documents
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    get_max_partition_share,
    collect_rows,
    series,
    write_inputs,
)


def document(document_id: int, run_id: int, *closes, **overrides) -> dict:
    entries = {
        f"2024-01-{day:02d}": dict.fromkeys(ENTRY_FIELDS.values(), 1)
        | {"4. close": close}
        for day, close in enumerate(closes, start=1)
    }
    body = json.dumps({SERIES_MEMBER: entries})
    row = {
        "document_id": document_id,
        "run_id": run_id,
        "feed_id": document_id,
        "stock": "A",
        "body": body,
    }
    return row | overrides


def test_load_overwrites_raw_table_and_records_rejects(spark, warehouse):
    ingest.load_documents(
        warehouse, make_df(spark, "quote_documents", [document(1, 1, 5)])
    )
    new_documents = [
        document(2, 2, 6, "n/a", 7),
        document(3, 2, body="<html>"),
        document(4, 2),
    ]
    raw_df = ingest.load_documents(
        warehouse, make_df(spark, "quote_documents", new_documents)
    )
    assert_rows_equal(raw_df.select("close"), [(6,), (7,)])
    assert_rows_equal(
        warehouse.read(tables.REJECTED_QUOTES).select(
            "document_id", "entry_no", "fault"
        ),
        [(2, 2, "INVALID_CLOSE"), (3, None, "MALFORMED")],
    )


def test_load_stores_entry_lineage_only_where_needed(spark, warehouse):
    documents = [document(1, 1, 1), document(2, 1, 2, 3, 4, 5, "n/a", 6)]
    raw_df = ingest.load_documents(
        warehouse, make_df(spark, "quote_documents", documents), share=3
    )
    assert_rows_equal(
        spark.read.parquet(*raw_df.inputFiles()).select(
            "close", "document_id", "feed_id"
        ),
        [(1, 1, 1), (2, 2, 2), (3, None, None), (4, None, None), (5, 2, None)],
    )
    expected_reject = (2, 1, 2, "A", 5, "2024-01-05", "INVALID_CLOSE")
    assert_rows_equal(warehouse.read(tables.REJECTED_QUOTES), [expected_reject])


def test_load_computes_budget_from_one_row_per_document(spark, warehouse, monkeypatch):
    input_files = []

    def running_totals_spy(df, *args):
        input_files.extend(df.inputFiles())
        return running_totals(df, *args)

    monkeypatch.setattr(budget, "running_totals", running_totals_spy)
    documents = [document(1, 1), document(2, 1, 1, 2), document(3, 1, *range(20))]
    raw_df = ingest.load_documents(
        warehouse, make_df(spark, "quote_documents", documents), share=3
    )
    assert raw_df.count() == 9 and spark.read.parquet(*input_files).count() == len(
        documents
    )


@pytest.mark.parametrize("share", [0, 1, 3])
def test_load_applies_exact_budget_to_edge_case_documents(spark, warehouse, share):
    edge_cases = [
        document(1, 1),
        document(2, 1, body=None),
        *[document(3, 1, 1)] * 2,
        document(4, 1, "n/a", 2, 3, "n/a", stock=None),
        document(5, 1, *range(4, 20)),
    ]
    documents_df = make_df(spark, "quote_documents", edge_cases)
    raw_df = ingest.load_documents(warehouse, documents_df, share)
    limited_df = budget.limit_to_shared_budget(
        materialize(read_entries(documents_df)), share
    )
    assert_rows_equal(
        raw_df,
        limited_df.filter("fault IS NULL AND entry_no IS NOT NULL").select(
            raw_df.columns
        ),
    )
    rejected_df = limited_df.filter("fault IS NOT NULL").select(*ingest.REJECT_COLUMNS)
    assert_rows_equal(warehouse.read(tables.REJECTED_QUOTES), rejected_df)


@pytest.mark.parametrize(("chosen", "used"), [(None, "128"), ("7", "7")])
def test_load_limits_read_batch_size_and_restores_session_config(
    spark, tmp_path, chosen, used
):
    session, batch_sizes = spark.newSession(), set()
    if chosen:
        session.conf.set(ingest.READ_BATCH_SETTING, chosen)
    warehouse = Warehouse(
        session,
        str(tmp_path),
        lambda *_: batch_sizes.add(session.conf.get(ingest.READ_BATCH_SETTING)),
    )
    ingest.load_documents(
        warehouse, make_df(session, "quote_documents", [document(1, 1, 5)])
    )
    assert (
        batch_sizes == {used}
        and session.conf.get(ingest.READ_BATCH_SETTING, None) == chosen
    )


def test_atomic_load_keeps_last_valid_run(spark, warehouse):
    documents = [
        document(1, 1, body=None),
        document(2, 2, 5, 6, "beyond the budget"),
        document(3, 3, 7),
        document(4, 3, "n/a"),
    ]
    log_df = ingest.load_runs_atomically(
        warehouse, make_df(spark, "quote_documents", documents), share=2
    )
    assert_rows_equal(
        log_df.drop("error"),
        [
            (1, 1, 0, 0, "ROLLED_BACK", None, None),
            (2, 0, 2, 0, "COMMITTED", 2, 2),
            (3, 0, 2, 1, "ROLLED_BACK", 2, 2),
        ],
    )
    assert "document 4" in log_df.filter("run_id = 3").first().error
    assert_rows_equal(warehouse.read(tables.RAW).select("close"), [(5,), (6,)])


def test_body_with_multiple_json_values_rolls_back_run(spark, warehouse):
    valid_body = document(0, 0, 5)["body"]
    bodies = [valid_body + ',null],"x":[1', f'1],"enveloped":[{valid_body}']
    documents = [
        document(run_id, run_id, body=body) for run_id, body in enumerate(bodies)
    ]
    log_df = ingest.load_runs_atomically(
        warehouse, make_df(spark, "quote_documents", documents)
    )
    assert_rows_equal(
        log_df.select("unreadable_documents", "status"), [(1, "ROLLED_BACK")] * 2
    )
    assert not warehouse.exists(tables.RAW)


def test_downstream_jobs_read_published_table_instead_of_input_file(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        market_data=series("old", [1]),
        quote_documents=[document(1, 1, 100, 200)],
    )
    assert_rows_equal(check_return_range(spark, data_dir), [])
    ingest.ingest_quotes(spark, data_dir, output_dir=data_dir)
    assert_rows_equal(check_return_range(spark, data_dir), [("A", day(2), 100)])


def test_invalid_documents_are_quarantined_with_their_body(spark, warehouse, tmp_path):
    documents = [
        document(1, 1, 5),
        document(2, 1),
        document(3, 1, "x"),
        document(4, 1, body="{"),
    ]
    data_dir = write_inputs(tmp_path, quote_documents=documents)
    ingest.validate_quote_documents(spark, data_dir, warehouse.root)
    assert_rows_equal(
        warehouse.read(tables.QUARANTINED_DOCUMENTS).select("status", "body"),
        [("BAD_ENTRIES", documents[2]["body"]), ("MALFORMED", "{")],
    )


def test_landed_files_round_trip_any_symbol_and_body(spark, tmp_path):
    symbols = [
        "A",
        "a",
        "A/B",
        'A"B',
        "A B+C",
        "%41",
        "",
        "..",
        "_x",
        "*[?]",
        "more=1",
        "株" * 150,
    ]
    rows = [
        {"document_id": index - 1, "stock": symbol, "body": f'{{"cut off\r\n{symbol}\n'}
        for index, symbol in enumerate(symbols * 2)
    ]
    empty_body_rows = [
        {"document_id": 98, "stock": "A", "body": ""},
        {"document_id": 99, "stock": "A"},
    ]
    root = tmp_path / "landing zone"
    for _ in range(2):
        assert land_documents(
            make_df(spark, "quote_documents", rows + empty_body_rows), str(root)
        ) == len(rows)
    assert_rows_equal(
        read_landed_documents(spark, str(root)), [row.values() for row in rows]
    )
    assert len({path.parent for path in Path(root).rglob("*.json")}) == len(symbols)
    assert read_landed_documents(spark, str(root)).inputFiles() == []
    assert get_max_partition_share(read_landed_documents(spark, str(root))) < 0.3


def test_each_feed_is_fetched_once_and_failures_are_isolated(spark):
    def fake_get(url: str) -> str:
        if url == "down":
            raise TimeoutError
        return f"answer from {url}"

    feeds = [
        {"feed_id": n, "stock": "A", "url": "down" if n == 3 else str(n)}
        for n in range(150)
    ]
    fetched_df = fetch_documents(
        make_df(spark, "quote_feeds", feeds), 7, tasks=2, get=fake_get
    )
    assert fetched_df.dtypes == make_df(spark, "quote_documents", []).dtypes
    assert_rows_equal(
        fetched_df.select("run_id", "feed_id", "body"),
        [(7, n, None if n == 3 else f"answer from {n}") for n in range(150)],
    )
    assert len(set(collect_rows(fetched_df, "document_id"))) == len(feeds)
    assert collect_rows(fetched_df, "fetched_at") == collect_rows(
        fetched_df, "fetched_at"
    )


def test_download_rejects_local_file_url():
    with pytest.raises(ValueError, match="http"):
        download(Path(__file__).as_uri())
