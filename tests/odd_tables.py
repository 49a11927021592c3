"""Synthetic input tables with far more invalid data and skew than any real feed."""

import json
import random
from datetime import date, datetime, timedelta

SKEWED_STOCK = "ZZIDX.XQA"
STOCKS = [SKEWED_STOCK] * 6 + ["AAA", "aaa ", "", 'Q"R', "B/C_D", "Straße株", None]
TRADING_DAYS = [
    day
    for day in (date(2024, 10, 1) + timedelta(n) for n in range(215))
    if day.weekday() < 5
]
RUN_TIMES = [
    datetime(2025, 2, 3, 18),
    datetime(2025, 3, 1),
    datetime(2025, 3, 10, 18, 51, 47),
    datetime(2025, 3, 31, 22),
    datetime(2025, 4, 2),
]
# The first falls in a DST gap in the test time zone; the other two fall within the same second.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 9, 0, 0, 250),
    datetime(2025, 3, 31, 9, 0, 0, 999_999),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "market_data": _add_duplicates(rng, [_random_bar(rng) for _ in range(900)])
        + _generate_clean_series(rng),
        "quote_documents": [_random_document(rng, i) for i in range(120)],
        "bar_deliveries": _add_duplicates(
            rng, [_random_delivery(rng, i) for i in range(900)]
        ),
        "market_data_snapshot": _add_duplicates(
            rng, [_random_version(rng) for _ in range(500)]
        ),
        "issued_forecasts": _add_duplicates(
            rng, [_random_forecast(rng) for _ in range(600)]
        ),
        "quote_feeds": [
            {"feed_id": n, "stock": f"F{n}", "url": "unused"} for n in range(2, 45)
        ],
        "refresh_runs": [
            {"run_id": n, "run_at": RUN_TIMES[n // 2]} for n in range(2, 6)
        ],
        "trading_days": [
            {"trade_date": day, "short_session": False} for day in TRADING_DAYS
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate random rows, and repeat one complete row to fill about a third of the table."""
    complete_row = next(
        row for row in rows if None not in {**row, "valid_to": 0}.values()
    )
    rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + [complete_row] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _random_timestamp(rng: random.Random, days: int = 40) -> datetime:
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return datetime(2025, 4, 2) - timedelta(rng.randrange(days))


def _random_close(rng: random.Random) -> float:
    return rng.choice(
        [100.0, 100.0, 100.0, 130.0, 91.0, 0.0, -5.0, round(rng.uniform(50, 150), 2)]
    )


def _random_bar(rng: random.Random) -> dict:
    bar = {
        "stock": rng.choice(STOCKS),
        "open": _random_close(rng),
        "high": rng.choice([150.0, 150.0, 95.0]),
        "low": 50.0,
        "close": _random_close(rng),
        "volume": rng.choice([-1, 0, 7, 3_000_000_000]),
        "date": _random_timestamp(rng),
    }
    return _inject_nulls(rng, bar)


def _generate_clean_series(rng: random.Random) -> list[dict]:
    """Generate duplicate-free series at each boundary length where a job's behaviour changes."""
    bars = []
    lengths = {f"S{n}": n for n in (1, 2, 3, 9, 10, 31, 32, 125)} | {
        "FLAT": 125,
        SKEWED_STOCK: 125,
    }
    for stock, length in lengths.items():
        close = 16.0
        for day in TRADING_DAYS[130 - length : 130]:
            close = (
                close if stock == "FLAT" else round(close * rng.uniform(0.95, 1.05), 4)
            )
            prices = dict.fromkeys(("open", "high", "low", "close"), close)
            midnight = datetime.combine(day, datetime.min.time())
            bars.append({"stock": stock, **prices, "volume": 10, "date": midnight})
    return bars


def _random_document(rng: random.Random, document_id: int) -> dict:
    run_id = 1 + document_id % 4
    fields = ("1. open", "2. high", "3. low", "4. close", "5. volume")
    entries = [
        (
            str(day),
            {field: rng.choice([str, int])(rng.randrange(-5, 200)) for field in fields},
        )
        for day in rng.sample(TRADING_DAYS, rng.choice([0, 3, 60, 90, 100, 150]))
    ]
    is_dirty = run_id != 2
    if is_dirty and rng.random() < 0.5:
        invalid_entries = [
            ("2025-02-30", dict.fromkeys(fields, "1")),
            (str(TRADING_DAYS[0]), None),
        ]
        entries.insert(rng.randint(0, len(entries)), rng.choice(invalid_entries))
    entries_json = ", ".join(f'"{key}": {json.dumps(value)}' for key, value in entries)
    body = f'{{"About": {{"n": 1}},\n"Time Series (Daily)": {{{entries_json}}}}}'
    if is_dirty and rng.random() < 0.3:
        body = rng.choice(
            [None, "", " ", body[:-5], '{"Time Series (Daily)": []}', '{"No": true}']
        )
    return {
        "document_id": document_id,
        "run_id": run_id,
        "feed_id": rng.choice([2, rng.randrange(40)]),
        "stock": rng.choice(STOCKS[:-1]),
        "fetched_at": datetime(2025, 4, 20 + rng.randrange(4)),
        "body": body,
    }


def _random_delivery(rng: random.Random, delivery_id: int) -> dict:
    fetched_at = EDGE_CASE_TIMESTAMPS[0] + timedelta(hours=36 * rng.randrange(30))
    return {
        "delivery_id": delivery_id,
        "run_id": rng.randint(1, 5),
        "feed_id": rng.choice([1, rng.randrange(30)]),
        **_random_bar(rng),
        "fetched_at": fetched_at,
        "received_at": fetched_at + timedelta(minutes=rng.choice([1, 60, 61])),
    }


def _random_version(rng: random.Random) -> dict:
    stock = rng.choice([*STOCKS[:-1], "FLAT", "S10"])
    timestamp = _random_timestamp(rng, days=12)
    values = {
        "id": f"{stock}_{timestamp:%Y-%m-%d %H:%M:%S}",
        "stock": stock,
        "date": timestamp,
        "close": rng.choice([100.0, 100.0, 16.0]),
        "moving_avg_7d": 1.0,
        "moving_avg_30d": 2.0,
    }
    start = rng.choice(RUN_TIMES)
    end = rng.choice([*RUN_TIMES, None, None, None])
    return {
        **_inject_nulls(rng, values),
        "updated_at": start,
        "valid_from": start,
        "valid_to": end,
    }


def _random_forecast(rng: random.Random) -> dict:
    values = {
        "series": rng.choice(['"{}"', "{}"]).format(rng.choice(STOCKS[:-1])),
        "ts": _random_timestamp(rng, days=12),
        "forecast": _random_close(rng),
        "lower_bound": rng.choice([91.0, 100.0, 140.0]),
        "upper_bound": rng.choice([100.0, 130.0]),
    }
    return {**_inject_nulls(rng, values), "issued_at": rng.choice(RUN_TIMES)}
