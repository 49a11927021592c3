"""Test jobs on small synthetic inputs against hand-computed results, including edge cases and ties."""

import json
import math
from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from quotemill.jobs import get_all_jobs
from quotemill.operators.quotes import ENTRY_FIELDS, SERIES_MEMBER
from quotemill.plans.defaults import BENCHMARK, SNAPSHOT_AT
from tests.support import assert_rows_equal, collect_column, day, series, write_inputs

Z_SCORE_95 = 1.959963984540054
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)
# Day 1 is a Monday.
WEEKDAYS = [{"trade_date": day(n).date()} for n in range(1, 32) if day(n).weekday() < 5]


@pytest.fixture
def run(request, spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a job on the given tables. The test must be named test_<job>."""
    job = get_all_jobs()[request.node.name.removeprefix("test_")]
    return lambda **tables: job(spark, write_inputs(tmp_path, **tables))


def on(day_number: int) -> date:
    return day(day_number).date()


def make_bar(
    stock: str | None, bar_day: float, close: float | None, **overrides
) -> dict:
    return {"stock": stock, "date": day(bar_day), "close": close, **overrides}


def make_bars(closes_by_stock: dict[str, list]) -> list[dict]:
    return [
        row
        for stock, closes in closes_by_stock.items()
        for row in series(stock, closes)
    ]


def make_full_bar(stock: str, bar_day: float, close: float = 5, **overrides) -> dict:
    return make_bar(stock, bar_day, close, open=4, high=9, low=1, volume=10) | overrides


def make_delivery(
    delivery_id: int, stock: str | None, bar_day: int, close: float | None, **overrides
) -> dict:
    """Build a delivery row. Unless overridden, fetched_at increases with delivery_id."""
    metadata = {"delivery_id": delivery_id, "run_id": 1, "feed_id": 1}
    metadata["fetched_at"] = day(50) + delivery_id * SECOND
    row = make_bar(stock, bar_day, close) | metadata | overrides
    return {"received_at": row["fetched_at"]} | row


def document(
    document_id: int, fetch_day: int, closes_by_day: dict | None, feed_id: int = 1
) -> dict:
    entries = {
        f"{on(bar_day)}": dict.fromkeys(ENTRY_FIELDS.values(), 1) | {"4. close": close}
        for bar_day, close in (closes_by_day or {}).items()
    }
    body = "{" if closes_by_day is None else json.dumps({SERIES_MEMBER: entries})
    ids = {"document_id": document_id, "run_id": 1, "feed_id": feed_id}
    return ids | {"stock": "A", "fetched_at": day(fetch_day), "body": body}


def version(
    stock: str | None, start_day: int, end_day: int | None, close=1, **overrides
) -> dict:
    period = {
        "updated_at": day(start_day),
        "valid_from": day(start_day),
        "valid_to": end_day and day(end_day),
    }
    return (
        {"id": stock and f"{stock}_{day(1)}"}
        | make_bar(stock, 1, close)
        | period
        | overrides
    )


def make_forecast(
    stock: str | None,
    issue_day: float,
    target_day: int,
    forecast,
    lower=None,
    upper=None,
) -> dict:
    values = {"forecast": forecast, "lower_bound": lower, "upper_bound": upper}
    return {
        "series": stock and f'"{stock}"',
        "issued_at": day(issue_day),
        "ts": day(target_day),
    } | values


def test_backfill_from_documents(run):
    documents = [
        document(9, 10, {1: 10, 2: 20, 3: 30}),
        document(2, 11, {2: "n/a", 3: 31}),
        document(3, 11, {3: -32}),
        document(4, 12, None),
    ]
    result_df = run(quote_documents=documents).select(
        "date", "close", "document_id", "reports"
    )
    assert_rows_equal(
        result_df, [(day(1), 10, 9, 1), (day(2), 20, 9, 1), (day(3), -32, 3, 3)]
    )


def test_feed_freshness(run):
    documents = [
        document(1, 30, {26: 1, 29: "n/a"}),
        document(2, 30, None),
        document(3, 31, {}),
    ]
    documents += [document(4, 30, None, feed_id=2), document(5, 30, {1: 1}, feed_id=7)]
    result_df = run(
        quote_feeds=[{"feed_id": feed_id, "stock": "A"} for feed_id in (1, 2, 3)],
        quote_documents=documents,
        trading_days=WEEKDAYS
        + [{"trade_date": date(2025, 4, day_number)} for day_number in (25, 28)],
    )
    feeds_without_bars = [
        (2, "A", 1, None, 1, None, None),
        (3, "A", 0, None, 0, None, None),
    ]
    assert_rows_equal(
        result_df, [(1, "A", 3, day(30), 1, on(26), 4), *feeds_without_bars]
    )


def test_market_analysis_incremental(run):
    result_df = run(
        market_data=[
            *series("A", [10, 99]),
            make_bar("A", 2, 98),
            make_bar("B", 1, 5),
            make_bar(None, 1, 7),
        ],
        bar_deliveries=[
            make_delivery(1, "A", 2, 50),
            make_delivery(2, "A", 2, 20),
            make_delivery(3, None, 1, 1),
        ],
    )
    assert_rows_equal(
        result_df.select(
            "stock", "daily_return", "moving_avg_7d", "price_position_7d", "recomputed"
        ),
        [
            ("A", None, 10, "BELOW_7D_MA", True),
            ("A", 100, 15, "ABOVE_7D_MA", True),
            ("B", None, 5, "BELOW_7D_MA", False),
            (None, None, 7, "BELOW_7D_MA", False),
        ],
    )


def test_upsert_bars(run):
    tied = [
        make_delivery(n, "A", 1, close, fetched_at=day(9))
        for n, close in ((1, 11), (2, None))
    ]
    other_deliveries = [
        make_delivery(3, "A", 2, 12),
        make_delivery(4, None, 1, 9),
        make_delivery(5, "B", 1, 6),
    ]
    result_df = run(
        market_data=[make_bar("A", 1, 10), make_bar("a", 1, 3), make_bar(None, 1, 4)]
        * 2
        + [make_bar("B", 1, 6)],
        bar_deliveries=tied + other_deliveries,
    )
    upserted = [("A", None, "REPLACED"), ("A", 12, "INSERTED"), ("B", 6, "REPLACED")]
    unchanged = [("a", 3, "KEPT"), (None, 4, "KEPT")] * 2
    assert_rows_equal(
        result_df.select("stock", "close", "outcome"), upserted + unchanged
    )


def test_load_diff(run):
    closes_by_run = {
        1: {1: 1, 2: 2, 3: None, 4: None},
        4: {2: 2, 3: None, 4: 4, 5: 5},
        6: {1: 1},
    }
    deliveries = [
        make_delivery(10 * run_id + bar_day, "A", bar_day, close, run_id=run_id)
        for run_id, closes in closes_by_run.items()
        for bar_day, close in closes.items()
    ]
    result_df = run(
        bar_deliveries=[
            *deliveries,
            deliveries[0],
            make_delivery(99, None, 1, 1, run_id=5),
        ]
    )
    assert_rows_equal(
        result_df,
        [(1, 1, None, 4, 0, 0, 0), (1, 4, 1, 1, 1, 1, 2), (1, 6, 4, 1, 4, 0, 0)],
    )


def test_reconcile_closes(run):
    majority = [
        make_delivery(n, "A", 1, close, feed_id=n % 2)
        for n, close in enumerate([0, 0, 7])
    ]
    tied = [make_delivery(4, "B", 1, 9)] * 3 + [make_delivery(5, "B", 1, -1)]
    consistent = [
        make_delivery(6, "C", 1, 2),
        make_delivery(7, "C", 1, 2),
        make_delivery(8, "C", 1, None),
    ]
    result_df = run(bar_deliveries=majority + tied + consistent).drop("date")
    assert_rows_equal(
        result_df, [("A", 3, 2, 2, 0, 7, 0, 2), ("B", 2, 1, 2, -1, 9, -1, 1)]
    )


def test_clean_bars(run):
    today = datetime(2025, 3, 31)
    cases = [
        (make_full_bar(" aé ", 1, volume=11), "Aé", "KEPT"),
        (make_full_bar("Aé", 1, 9), "Aé", "DUPLICATE"),
        (make_full_bar("  ", 1), "", "MISSING_VALUE"),
        (make_full_bar("B", 1, -1, open=None), "B", "MISSING_VALUE"),
        (make_full_bar("C", 1, 0, date=today + SECOND), "C", "FUTURE_DATE"),
        (make_full_bar("D", 1, 0), "D", "BAD_CLOSE"),
        (make_full_bar("E", 1, 9.5), "E", "BAD_RANGE"),
        (make_full_bar("F", 1, volume=-1), "F", "BAD_RANGE"),
        (make_full_bar("G", 1, 1, date=today, volume=0), "G", "KEPT"),
        (make_full_bar("G", 1, 1, date=today, volume=0), "G", "DUPLICATE"),
    ]
    result_df = run(market_data=[row for row, *_ in cases]).select(
        "volume", "stock", "verdict"
    )
    assert_rows_equal(
        result_df, [(row["volume"], *expected) for row, *expected in cases]
    )


def test_snapshot_replay_runs(run):
    updates = [
        (1, 1, 10),
        (1, 2, 99),
        (1, 2, 20),
        (2, 2, 20),
        (3, 2, 77),
        (3, 3, 33),
        (8, 1, 5),
    ]
    result_df = run(
        bar_deliveries=[
            make_delivery(n, "A", *rest, run_id=r)
            for n, (r, *rest) in enumerate(updates)
        ],
        refresh_runs=[
            {"run_id": r, "run_at": day(run_day)}
            for r, run_day in ((1, 10), (2, 20), (3, 20))
        ],
    )
    assert_rows_equal(
        result_df.select("id", "close", "moving_avg_7d", "valid_from", "valid_to"),
        [
            ("A_2024-01-01 00:00:00", 10, 10, day(10), None),
            ("A_2024-01-02 00:00:00", 20, 15, day(10), day(20)),
            ("A_2024-01-02 00:00:00", 20, 20, day(20), None),
            ("A_2024-01-03 00:00:00", 33, 55, day(20), None),
        ],
    )


def test_snapshot_changed_only(run):
    existing = [
        version(stock, 5, None) for stock in ("same", "changed", "gone", "twice")
    ]
    existing += [
        version("null", 5, None, None),
        version("early", 5, None, updated_at=SNAPSHOT_AT),
    ]
    source = {"same": 1, "changed": 2, "twice": 3, "null": None, "early": 4, "new": 5}
    bars = [make_bar(stock, 1, close) for stock, close in source.items()] + [
        make_bar("twice", 1, 3)
    ]
    result_df = run(market_data=bars, market_data_snapshot=existing).drop("id", "date")
    unchanged = [(stock, 1, day(5), None) for stock in ("same", "twice", "early")]
    expired = [(stock, 1, day(5), SNAPSHOT_AT) for stock in ("changed", "gone")]
    inserted = [("changed", 2, SNAPSHOT_AT, None), ("new", 5, SNAPSHOT_AT, None)]
    assert_rows_equal(
        result_df, [*unchanged, ("null", None, day(5), None), *expired, *inserted]
    )


def test_history_integrity(run):
    periods_by_id = {
        "sound": [(1, 2), (2, None)],
        "closed": [(1, 2)],
        "copies": [(1, None), (1, None)],
        "gap": [(1, 2), (3, None)],
        "overlap": [(1, 3), (2, None)],
        "empty": [(2, 2), (2, None)],
        None: [(1, 1)],
    }
    rows = [
        version("A", *period, id=key)
        for key, periods in periods_by_id.items()
        for period in periods
    ]
    assert_rows_equal(
        run(market_data_snapshot=rows),
        [
            ("closed", 1, 0, 0, 0, 0),
            ("copies", 2, 2, 0, 1, 0),
            ("gap", 2, 1, 0, 0, 1),
            ("overlap", 2, 1, 0, 1, 0),
            ("empty", 2, 1, 1, 0, 0),
        ],
    )


def test_history_repair(run):
    conflicting = [version("A", 3, 3, 9), version("A", 3, None, 2, updated_at=day(4))]
    latest = [version("A", 6, 7, None), version("A", 6, 8, -1), version("A", 6, 8, -1)]
    result_df = run(
        market_data_snapshot=[
            version("A", 1, 2),
            *conflicting,
            *latest,
            version(None, 1, None),
        ]
    )
    expected = [(1, day(1), day(3)), (2, day(3), day(6)), (-1, day(6), None)]
    assert_rows_equal(result_df.select("close", "valid_from", "valid_to"), expected)


def test_missing_trading_days(run):
    closes = {2: 1, 3.5: -1, 4: None, 6: 1, 10: 1, 12: 1, 15: 1}
    bars = [make_bar("A", bar_day, close) for bar_day, close in closes.items()]
    result_df = run(
        market_data=[*bars, make_bar(None, 1, 1), make_bar(None, 9, 1)],
        trading_days=WEEKDAYS,
    )
    assert_rows_equal(result_df, [("A", on(4), on(9), 4), ("A", on(11), on(11), 1)])


def test_fill_trading_days(run):
    closes = [(4, 9), (4.5, 2), (4.5, 3), (5, 0), (6, 8), (9, 7)]
    result_df = run(
        market_data=[make_bar("A", *close) for close in closes], trading_days=WEEKDAYS
    )
    forward_filled = [(on(bar_day), 3, on(4), bar_day > 4) for bar_day in (4, 5, 8)]
    assert_rows_equal(
        result_df.drop("stock"), [*forward_filled, (on(9), 7, on(9), False)]
    )


def test_stale_price_runs(run):
    result_df = run(
        market_data=series("A", [1, 1, 1, 1, 2, 2, None, 2, 0, 2, 2, 3, 3, 3, 3, 3])
    )
    assert_rows_equal(
        result_df,
        [("A", day(5), day(11), 5, 2, False), ("A", day(12), day(16), 5, 3, True)],
    )


def test_classify_return_outliers(run):
    result_df = run(
        market_data=series("A", [100, 130, 260, 130, 130, 65, 65, 130])
    ).drop("stock")
    outliers = [(3, 100, "SPIKE"), (4, -50, "REBOUND")]
    outliers += [(6, -50, "LEVEL_SHIFT"), (8, 100, "UNCONFIRMED")]
    assert_rows_equal(result_df, [(day(bar_day), *rest) for bar_day, *rest in outliers])


def test_moving_average_crossovers(run):
    result_df = run(
        market_data=series("A", [100] * 31 + [131, 69]) + series("B", [1] * 30 + [2])
    )
    cross_up = ("A", day(32), "UP", 131, 103.875, 101)
    cross_down = ("A", day(33), "DOWN", 69, 100, 100)
    assert_rows_equal(result_df, [cross_up, cross_down])


def test_trend_streaks(run):
    assert_rows_equal(
        run(market_data=series("A", [2, 2, 5, 7, 4])).drop("stock"),
        [
            (day(1), day(2), "BELOW_30D_MA", 2, 2, 2),
            (day(3), day(4), "ABOVE_30D_MA", 2, 5, 7),
            (day(5), day(5), "BELOW_30D_MA", 1, 4, 4),
        ],
    )


def test_market_breadth(run):
    closes = {
        "A": [10, 12, 6],
        "B": [10, 11],
        "C": [10, 10],
        "D": [10, 5],
        "E": [None, 1],
    }
    assert_rows_equal(
        run(market_data=make_bars(closes)),
        [
            (day(1), 4, 0, 0, 0, 0, None, 0),
            (day(2), 5, 2, 1, 1, 2, 5, 1),
            (day(3), 1, 0, 1, 0, 0, -50, 0),
        ],
    )


def test_top_movers(run):
    closes = dict.fromkeys("aBCDEFGHIJ", 110)
    closes |= {"limit": 130, "beyond": 131, "flat": 100, "down": 70}
    result_df = run(
        market_data=make_bars({stock: [100, close] for stock, close in closes.items()})
    )
    tied = [
        ("GAINER", rank, stock, 10) for rank, stock in enumerate("BCDEFGHIJ", start=2)
    ]
    expected = [("GAINER", 1, "limit", 30), *tied, ("LOSER", 1, "down", -30)]
    assert_rows_equal(result_df.drop("date", "close"), expected)


def test_resample_bars(run):
    bars = [make_full_bar("A", 28, 2), make_full_bar("A", 29, 3, open=8, high=20)]
    bars.append(make_full_bar("A", 32, 6, low=0.5))
    ignored = [
        make_full_bar("A", 32, 5, volume=99),
        make_full_bar("A", 30, volume=-1),
        make_bar("A", 31, 7),
    ]
    assert_rows_equal(
        run(market_data=bars + ignored).drop("stock"),
        [
            ("WEEK", on(22), 4, 9, 1, 2, 10, 1),
            ("WEEK", on(29), 8, 20, 0.5, 6, 20, 2),
            ("MONTH", on(1), 4, 20, 1, 3, 20, 2),
            ("MONTH", on(32), 4, 9, 0.5, 6, 10, 1),
        ],
    )


def test_rolling_volatility(run):
    result_df = run(market_data=series("A", [100] * 31 + [130, 65]))
    # One return of 30 and 29 zeros have variance 30; once -50 enters the window, it is 10160 / 87.
    expected = [None] * 30 + [0, math.sqrt(30), math.sqrt(10160 / 87)]
    assert collect_column(result_df, "volatility") == pytest.approx(expected)
    assert collect_column(result_df, "return_score") == pytest.approx(
        [None] * 32 + [-50 / math.sqrt(30)]
    )


def test_technical_indicators(run):
    closes = {"A": [*range(11, 26), 12], "flat": [5] * 15}
    bars = make_bars(closes)
    bars = [
        row | {"high": row["close"] + 1, "low": row["close"], "volume": 10}
        for row in bars
    ]
    ignored = [
        bars[3] | {"volume": 9},
        bars[4] | {"close": 99},
        bars[5] | {"low": 0, "volume": 99},
    ]
    result_df = run(market_data=bars + ignored).filter("day(date) >= 14").drop("date")
    uptrend = [
        ("A", 24, None, None, 130),
        ("A", 25, 100, 2, 140),
        ("A", 12, 50, 39 / 14, 130),
    ]
    assert_rows_equal(
        result_df, [*uptrend, ("flat", 5, None, None, 0), ("flat", 5, 50, 1, 0)]
    )


def test_stock_performance(run):
    result_df = run(
        market_data=series("A", [8, 10, 10, 5, 20, 10]) + series("B", [1, 2])
    )
    with_drawdown = ("A", 6, day(1), day(6), 25, 50, day(2), day(4))
    assert_rows_equal(
        result_df, [with_drawdown, ("B", 2, day(1), day(2), 100, 0, None, None)]
    )


def test_equal_weight_index(run):
    bars = series("A", [100, 130, 260]) + series("B", [100, 90, None, 81, None, 82])
    result_df = run(market_data=bars, trading_days=WEEKDAYS)
    assert_rows_equal(result_df, [(on(2), 2, 10, 110), (on(4), 1, -10, 99)])


def test_stock_beta(run):
    def compound_returns(*returns: float) -> list[float]:
        return [
            100 * math.prod(1 + return_pct / 100 for return_pct in (returns * 10)[:n])
            for n in range(21)
        ]

    correlated_closes = compound_returns(21, -9)
    closes = {BENCHMARK: compound_returns(10, -5), "A": correlated_closes}
    closes |= {"flat": [3] * 21, "short": correlated_closes[:-1]}
    result_df = run(market_data=make_bars(closes))
    assert_rows_equal(result_df, [("A", 20, 2, 1, 1), ("flat", 20, 0, 0, None)])


def test_trend_signal_backtest(run):
    bars = (
        series("A", [10, 20, 30, 6, 40, 20])
        + series("flat", [0.1] * 9)
        + series("one", [1])
    )
    metrics = {"A": (3, 2, 0.15, 2), "flat": (0, 0, 1, 1)}
    signals = ("ABOVE_7D_MA", "ABOVE_30D_MA")
    expected = [
        (stock, signal, *metrics[stock]) for stock in metrics for signal in signals
    ]
    assert_rows_equal(run(market_data=bars), expected)


def test_forecast_backtest(run):
    result_df = run(
        market_data=series("A", [1, 2, 3, 4, 9]) + series("short", [1, 2, 3])
    )
    assert_rows_equal(result_df, [("A", 1, 2, 2, 3, 1), ("A", 2, 1, 4, 6, 0)])


def test_forecast_model_selection(run):
    closes = {
        "flat": [0.1] * 33,
        "line": range(1, 33),
        "swing": [9] * 22 + [1, 3] * 4 + [1, 2],
        "recovery": [32] * 15 + [1] * 16 + [16],
        "short": range(1, 32),
    }
    assert_rows_equal(
        run(market_data=make_bars(closes)),
        [
            ("flat", 2, "LAST", 0, 0.1),
            ("line", 1, "DRIFT", 0, 33),
            ("swing", 1, "MEAN_8", 0, 15 / 8),
            ("recovery", 1, "MEAN_31", 0, 480 / 31),
        ],
    )


def test_stock_outlook(run):
    margin = Z_SCORE_95 * math.sqrt(2) * math.sqrt(7 * 4.5)
    assert_rows_equal(
        run(market_data=series("A", [1, 2, 5]) + series("B", [2, 4, 0])),
        [
            ("A", day(3), 5, 8 / 3, 8 / 3, 19, 19 - margin, 19 + margin),
            ("B", day(2), 4, 3, 3, None, None, None),
        ],
    )


def test_union_actual_forecast(run):
    forecasts = [
        make_forecast("AB", 1, 2, 1),
        *[make_forecast('A"B', 2, 3, None, 9, 8)] * 2,
        make_forecast(None, 1, 2, 4),
    ]
    result_df = run(market_data=[make_bar("AB", 3, 7), {}], issued_forecasts=forecasts)
    expected_actuals = [("AB", day(3), 7, None, None, None), (None,) * 6]
    expected_forecasts = [("AB", day(3), None, None, 9, 8)] * 2 + [
        (None, day(2), None, 4, None, None)
    ]
    assert_rows_equal(result_df, expected_actuals + expected_forecasts)


def test_forecast_accuracy(run):
    forecasts = [make_forecast("A", 1.9, 2, 110, 90, 100)] * 2 + [
        make_forecast("A", 1.9, 2, 60, 101, 99)
    ]
    forecasts += [
        make_forecast("A", 1.9, 2, 90, 1),
        make_forecast("B", 1.9, 2, 1),
        make_forecast("A", 1.9, 2, None),
    ]
    result_df = run(
        market_data=[make_bar("A", 2, 100), make_bar("A", 2, 50)],
        issued_forecasts=[*forecasts, make_forecast("A", 5, 3, 1, 0, 2)],
    )
    unmatched = (day(5), -2, 1, 0, None, None, None)
    assert_rows_equal(result_df, [(day(1.9), 1, 4, 3, 20, -40 / 3, 0.5), unmatched])


def test_forecast_interval_calibration(run):
    def make_biased_forecasts(count: int, issue_day: int) -> list[dict]:
        return [
            make_forecast("A", issue_day, 5, 100 + error, 0, 10)
            for error in range(1, count + 1)
        ]

    ignored = [make_forecast("A", 4, 5, 1, 3, 3), make_forecast("B", 4, 5, 1, 0, 2)]
    forecasts = (
        make_biased_forecasts(20, issue_day=4) * 2
        + make_biased_forecasts(21, issue_day=3)
        + ignored
    )
    result_df = run(market_data=[make_bar("A", 5, 100)], issued_forecasts=forecasts)
    assert_rows_equal(result_df, [(1, 20, 5 / 20, 19 / 5), (2, 21, 5 / 21, 20 / 5)])


def test_forecast_known_close(run):
    history = [
        version("A", 2, 4, 10),
        version("A", 4, None, 11),
        version("A", 4, None, 9),
    ]
    history += [
        version("A", 2, 8, 30, date=day(7)),
        version("A", 2, None, None, date=day(2)),
    ]
    forecasts = [
        make_forecast("A", issue_day, 20, 1) for issue_day in (1, 2, 4, 4, 7, 8)
    ] + [make_forecast(None, 3, 9, 1)]
    result_df = run(issued_forecasts=forecasts, market_data_snapshot=history).drop(
        "stock"
    )
    as_of_closes = [(2, 1, 10, 2), (4, 1, 11, 4), (7, 7, 30, 2), (8, 1, 11, 4)]
    expected = [
        (day(issue_day), day(bar_day), close, day(start_day))
        for issue_day, bar_day, close, start_day in as_of_closes
    ]
    assert_rows_equal(result_df, [(day(1), None, None, None), *expected])


def test_forecast_ranking_backtest(run):
    cases = {
        "F": (70, 90),
        "B": (100, 100),
        "a": (100, 104),
        "C": (110, 130),
        "D": (120, 80),
    }
    cases |= {
        "E": (130, 101),
        "bold": (131, 101),
        "wild": (101, 131),
        "halted": (101, None),
    }
    bars = make_bars(
        {stock: [5, 100, actual, None, 7] for stock, (_, actual) in cases.items()}
    )
    forecasts = [
        make_forecast(stock, 2, 4, forecast) for stock, (forecast, _) in cases.items()
    ]
    ignored = [
        make_forecast("F", 2, 3, 99),
        make_forecast("F", 2, 4, 69),
        make_forecast("F", 2, 5, None),
    ]
    result_df = run(market_data=bars, issued_forecasts=forecasts + ignored).drop(
        "issued_at"
    )
    single_stock_buckets = [
        (2, 1, 0, 4, 1),
        (3, 1, 10, 30, 1),
        (4, 1, 20, -20, 0),
        (5, 1, 30, 1, 1),
    ]
    assert_rows_equal(result_df, [(1, 2, -15, -5, 0), *single_stock_buckets])


def test_stream_quality_windows(run):
    def make_delayed_delivery(
        delivery_id: int, fetched_at: datetime, delay: timedelta, **overrides
    ) -> dict:
        timestamps = {"fetched_at": fetched_at, "received_at": fetched_at + delay}
        return (
            make_delivery(delivery_id, "A", 1, 1)
            | make_full_bar("A", 50)
            | timestamps
            | overrides
        )

    first_window = [
        make_delayed_delivery(1, day(50), HOUR),
        make_delayed_delivery(2, day(50) + HOUR - SECOND, HOUR + SECOND, close=0),
    ]
    second_window = [
        make_delayed_delivery(3, day(50) + HOUR, SECOND, close=None, date=day(51))
    ]
    result_df = run(bar_deliveries=(first_window + second_window) * 2)
    assert_rows_equal(
        result_df, [(day(50), 2, 0, 1, 0, 1), (day(50) + HOUR, 1, 1, 0, 1, 0)]
    )


def test_stream_silent_feeds(run):
    fetch_hours = [(1, 0), (1, 72), (1, 144.5), (2, 72.5), (3, 72)]
    deliveries = [
        make_delivery(
            delivery_id, None, 1, None, feed_id=feed_id, fetched_at=day(1) + hour * HOUR
        )
        for delivery_id, (feed_id, hour) in enumerate(fetch_hours)
    ]
    expected = [(1, day(4), day(1) + 144.5 * HOUR, 72.5), (3, day(4), None, 72.5)]
    assert_rows_equal(run(bar_deliveries=deliveries), expected)


def test_stream_forecast_breaches(run):
    forecasts = [
        make_forecast("A", 1, 5, 1, 0, 99),
        make_forecast("A", 2, 5, 15, 10, 20),
        make_forecast("A", 3, 5, 15, 30, 1),
    ]
    deliveries = [
        make_delivery(n, "A", 5, close) for n, close in enumerate([9, 10, 21, 20, None])
    ]
    result_df = run(
        issued_forecasts=forecasts,
        bar_deliveries=deliveries * 2 + [make_delivery(9, "A", 6, 99)],
    )
    expected = [(0, 9, day(2), 10, 20, "BELOW"), (2, 21, day(2), 10, 20, "ABOVE")]
    assert_rows_equal(result_df.drop("stock", "date"), expected)


def test_stream_forecast_refresh(run):
    updates = [
        ("A", 1, -1),
        ("A", 2, 50),
        ("A", 3, 1),
        ("A", 4, 8),
        ("A", 2, 0),
        ("A", 4, None),
    ]
    updates += [("B", 1, 1), ("B", 2, 2), ("B", 3, 3), ("B", 3, None)]
    result_df = run(
        bar_deliveries=[
            make_delivery(delivery_id, *update)
            for delivery_id, update in enumerate(updates)
        ]
    )
    assert_rows_equal(
        result_df, [("A", day(3 + step), *[1 + step] * 3) for step in range(1, 8)]
    )
