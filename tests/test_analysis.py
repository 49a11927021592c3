"""Test returns, moving averages and quality checks on small inputs with known results."""

from datetime import date

import pytest

from quotemill.operators import analysis, quality
from quotemill.operators.calendar import add_time_window_averages
from quotemill.operators.cleaning import validate_bars
from quotemill.operators.deliveries import upsert
from quotemill.operators.staging import stage_bars
from quotemill.plans import tables
from quotemill.plans.quality import QualityCheckError, publish_report
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    make_closes_df,
    collect_column,
    day,
    make_df,
    collect_rows,
    series,
)


def test_computes_daily_returns_and_flags_outliers(spark):
    staged_df = stage_bars(make_closes_df(spark, A=[100, 130, 91, 0, 50, None, 60]))
    assert collect_column(staged_df, "previous_close") == [
        None,
        100,
        130,
        91,
        0,
        50,
        None,
    ]
    assert collect_column(staged_df, "daily_return") == [
        None,
        30,
        -30,
        -100,
        None,
        None,
        None,
    ]
    assert_rows_equal(quality.find_return_outliers(staged_df), [("A", day(4), -100)])


def test_moving_average_windows_span_8_and_31_rows(spark):
    averages_df = analysis.compute_moving_averages(
        make_closes_df(spark, A=range(1, 131))
    )
    assert_rows_equal(
        averages_df.filter("close IN (1, 8, 9, 32, 130)").drop("stock", "date"),
        [(1, 130, 1, 1), (8, 123, 4.5, 4.5), (9, 122, 5.5, 5), (32, 99, 28.5, 17)]
        + [(130, 1, 126.5, 115)],
    )


def test_averages_are_computed_before_limiting_to_latest_90_bars(spark):
    closes_df = make_closes_df(spark, A=range(1, 131))
    trends_df = analysis.analyse_trends(stage_bars(closes_df))
    assert collect_column(trends_df, "close") == list(range(41, 131))
    assert_rows_equal(
        trends_df.filter("close = 41"),
        [("A", day(41), 41, 2.5, 37.5, 26, "ABOVE_7D_MA", "ABOVE_30D_MA")],
    )
    joined_df = analysis.attach_averages(closes_df, trends_df)
    assert collect_column(joined_df, "moving_avg_30d") == [None] * 40 + list(
        range(26, 116)
    )


def test_duplicate_dates_join_only_averages_present_in_analysis(spark):
    bars_df = make_df(
        spark, "market_data", series("A", [10, 20]) + series("A", [None, 60])[1:]
    )
    closes_df = bars_df.select("stock", "date", "close")
    joined_df = analysis.attach_averages(
        closes_df, analysis.analyse_unstaged(closes_df)
    )
    expected = [(10, 10), (20, 15), (20, 30), (60, 15), (60, 30)]
    assert_rows_equal(joined_df.select("close", "moving_avg_7d"), expected)


def test_constant_series_is_never_above_moving_average(spark):
    trends_df = analysis.analyse_unstaged(
        make_closes_df(spark, A=[0.1] * 40, B=[None, None])
    )
    labels = set(collect_rows(trends_df, "price_position_7d", "price_position_30d"))
    assert labels == {("BELOW_7D_MA", "BELOW_30D_MA")}


def test_staged_and_unstaged_analysis_match_regardless_of_row_order(spark):
    rows = generate_edge_case_tables()["market_data"]
    reordered_df = make_df(spark, "market_data", rows[::-1]).repartition(5)
    staged_df = stage_bars(make_df(spark, "market_data", rows))
    assert_rows_equal(
        analysis.analyse_unstaged(reordered_df, 17),
        analysis.analyse_trends(staged_df, 17),
    )


def test_time_window_average_keeps_precision_after_outlier_leaves_window(spark):
    averages_df = add_time_window_averages(
        make_closes_df(spark, A=[1e14, *[0.0123] * 9]), spans=(7,)
    )
    assert collect_column(averages_df, "bars_7_days") == [1, 2, 3, 4, 5, 6, 7, 7, 7, 7]
    assert collect_column(averages_df, "avg_7_days")[7:] == pytest.approx(
        [0.0123] * 3, rel=1e-12
    )


def test_checks_accept_custom_columns_rules_and_date(spark):
    bars_df = make_closes_df(spark, A=[5, None, 5])
    assert_rows_equal(
        quality.find_null_values(bars_df, ["close"]), [("close", "A", day(2), None)]
    )
    assert_rows_equal(
        quality.find_duplicate_keys(bars_df, [["close"]]), [("unique_close", 5, 2)]
    )
    violations_df = quality.find_rule_violations(
        bars_df, date(2024, 1, 2), {"isn't old": "date >= today"}
    )
    assert_rows_equal(violations_df, [("isn't old", "A", day(1), 5)])


def test_only_blocking_checks_fail_the_job(spark, warehouse):
    bars_df = make_df(spark, "market_data", series("A", [1, -1]))
    publish_report(warehouse, bars_df, date(2025, 1, 1), blocking=["unique_stock_date"])
    with pytest.raises(QualityCheckError, match="close_positive"):
        publish_report(
            warehouse, bars_df, date(2025, 1, 1), blocking=["close_positive"]
        )
    with pytest.raises(ValueError, match="misspelt"):
        publish_report(warehouse, bars_df, date(2025, 1, 1), blocking=["misspelt"])
    assert warehouse.read(tables.QUALITY_REPORT).count() == 14


def test_cleaning_is_idempotent(spark):
    today = date(2025, 3, 31)
    validated_df = validate_bars(
        make_df(spark, "market_data", generate_edge_case_tables()["market_data"]), today
    )
    clean_df = validated_df.filter("verdict = 'KEPT'")
    assert_rows_equal(validate_bars(clean_df.drop("verdict"), today), clean_df)


def test_upsert_is_idempotent(spark):
    inputs = generate_edge_case_tables()
    deliveries_df = make_df(spark, "bar_deliveries", inputs["bar_deliveries"])
    upserted_df = upsert(
        make_df(spark, "market_data", inputs["market_data"]), deliveries_df
    ).drop("outcome")
    assert_rows_equal(upsert(upserted_df, deliveries_df).drop("outcome"), upserted_df)
