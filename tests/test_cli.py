from datetime import date, datetime

import pytest

from quotemill import cli
from quotemill.jobs import get_all_jobs
from quotemill.plans import defaults, tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_listed_and_has_help(capsys):
    parser = cli.build_parser()
    for job_name in get_all_jobs():
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_options_are_parsed_by_type():
    parse = cli.build_parser().parse_args
    check_args = parse(
        ["check_expression", "in", "--today", "2030-01-02", "--rules", '{"a": "true"}']
    )
    assert (check_args.today, check_args.rules) == (date(2030, 1, 2), {"a": "true"})
    refresh_args = parse(["refresh_all", "in", "--run-at", "2030-01-02T03:00"])
    assert refresh_args.run_at == datetime(2030, 1, 2, 3)


def test_run_at_and_today_default_to_current_time():
    start = defaults.now()
    parse = cli.build_parser().parse_args
    assert parse(["snapshot_merge", "in"]).run_at >= start
    assert parse(["quality_report", "in"]).today >= start.date()
    assert parse(["refresh_all", "in"]).run_at is None


def test_job_publishes_table_and_saves_result(spark, small_data, warehouse, tmp_path):
    result_path = str(tmp_path / "result")
    options = ["--output-dir", warehouse.root, "--count", "1", "--save", result_path]
    cli.main(["market_analysis", small_data, *options])
    stocks_df = warehouse.read(tables.ANALYSIS).select("stock")
    assert (
        spark.read.parquet(result_path).count()
        == stocks_df.count()
        == stocks_df.distinct().count()
        > 0
    )


def test_result_is_printed_by_default(small_data, capsys):
    cli.main(["quality_report", small_data])
    assert "unique_stock_date" in capsys.readouterr().out
