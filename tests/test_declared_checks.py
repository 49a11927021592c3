import pytest

from quotemill.operators.declared import Check
from quotemill.plans import tables
from quotemill.plans.quality import declared_checks
from tests.support import assert_rows_equal, collect_rows, series, write_inputs


def test_all_rule_types_run_on_any_table_and_errors_are_isolated(
    spark, warehouse, tmp_path
):
    bars = series("A", [1, None, 0]) + series("a", [5]) * 3 + series(None, [7]) * 2
    data_dir = write_inputs(tmp_path / "data", market_data=bars)
    spark.sql("VALUES ('A'), ('A'), (NULL) AS t(symbol)").write.parquet(
        f"{data_dir}/listed.parquet"
    )
    expected = {
        Check("filled", "market_data", "not_null", "close"): (8, 1, "FAIL"),
        Check("low", "market_data", "condition", "close < 2", where="stock = 'A'"): (
            3,
            0,
            "PASS",
        ),
        Check("pair", "market_data", "unique", ("stock", "date")): (8, 1, "FAIL"),
        Check("once", "listed", "unique", "symbol"): (3, 1, "FAIL"),
        Check("linked", "market_data", "occurs_in", "stock", "listed.symbol"): (
            8,
            3,
            "FAIL",
        ),
        Check("no_rows", "quote_feeds", "occurs_in", "stock", "listed.symbol"): (
            0,
            0,
            "PASS",
        ),
    }
    expected_errors = {
        Check("by_zero", "market_data", "condition", "1 / close > 0"): "DIVIDE_BY_ZERO",
        Check("no_column", "market_data", "not_null", "vwap"): "vwap",
        Check("no_rule", "market_data", "sorted", "date"): "sorted",
        Check("no_sql", "market_data", "condition", "close >"): "SYNTAX",
        Check(
            "no_table", "market_data", "occurs_in", "stock", "absent.stock"
        ): "absent",
    }
    report_df = declared_checks(
        spark, data_dir, warehouse.root, checks=[*expected, *map(vars, expected_errors)]
    )
    expected |= dict.fromkeys(expected_errors, (None, None, "ERROR"))
    assert_rows_equal(
        report_df,
        [(check.name, check.table, *result) for check, result in expected.items()],
    )
    messages = dict(
        collect_rows(warehouse.read(tables.DECLARED_CHECKS), "check_name", "error")
    )
    assert all(
        substring in messages[check.name]
        for check, substring in expected_errors.items()
    )


def test_rejects_duplicate_check_names(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        declared_checks(
            spark, str(tmp_path), checks=[Check("same", "t", "unique", "c")] * 2
        )
