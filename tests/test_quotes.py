"""Tests for quote parsing and the row budget. All documents, including corrupt ones, are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from quotemill.operators import budget, quotes
from quotemill.operators.quotes import ENTRY_FIELDS, SERIES_MEMBER
from quotemill.sources.inputs import BAR_VALUES
from tests.support import assert_rows_equal, make_df, collect_rows

BAR_JSON = '{"1. open": "1.5", "2. high": 2, "3. low": "-1", "4. close": 1.25, "5. volume": 3000000000}'


def make_body_with_series(members: str) -> str:
    return f'{{"{SERIES_MEMBER}": {{{members}}}}}'


def make_body_with_field(name: str, literal: str) -> str:
    return make_body_with_series(
        f'"2024-01-02": {BAR_JSON[:-1]}, "{name}": {literal}}}'
    )


VALID_BODY = make_body_with_series(
    f'"2024-01-03": {BAR_JSON}, "2024-01-02": {BAR_JSON}'
)
NUMBER_LITERALS = [
    *(
        "12345678.90",
        "0.00001",
        "1e3",
        "1.5E-2",
        "-0",
        "100.0",
        "01",
        "1.",
        "NaN",
        "true",
        "null",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "[1]",
        '{"a": 1}',
    ),
    *(
        '"1e3"',
        '"+1"',
        '" 1"',
        '"1\\n"',
        '"1,5"',
        '".5"',
        '"007"',
        '""',
        '"NaN"',
        '"1d"',
        '"~1"',
    ),
    *('"\\u0031"', '"١"'),
]
DATE_KEYS = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-2",
    "2024-01-02 ",
    "2024-01-02T00",
    "0000-01-01",
    "",
]
BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "\x0b",
        "﻿" + VALID_BODY,
        "<html></html>",
        "null",
        "7",
        '"text"',
        "[]",
    ),
    *(
        VALID_BODY,
        f"\n{VALID_BODY}\n",
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + "]}",
        VALID_BODY * 2,
        f"{VALID_BODY},{VALID_BODY}",
    ),
    *(
        VALID_BODY + ',null],"x":[1',
        f'1],"enveloped":[{VALID_BODY}',
        VALID_BODY + ',null],"sealed":true}',
    ),
    *(
        VALID_BODY + ",{}]}",
        VALID_BODY + ",[1",
        f'{VALID_BODY},{make_body_with_series("")}],"x":[1',
    ),
    *(
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.5", "1\t5"),
    ),
    *(
        VALID_BODY.replace("Daily", "daily"),
        VALID_BODY[:-1] + ",}",
        VALID_BODY[:-1] + ', "a": ":1, \\"b\\":2"}',
    ),
    *(
        f'{{"{SERIES_MEMBER}": {value}}}'
        for value in ("{}", "[]", "null", '""', '"{}"', "1")
    ),
    *(
        f'{VALID_BODY[:-1]}, "{SERIES_MEMBER}": {value}}}'
        for value in ("{}", "[]", "null")
    ),
    f'{{"{SERIES_MEMBER}": [], {VALID_BODY[1:]}',
    make_body_with_series(
        f'"2024-01-03": null, "2024-01-02": {BAR_JSON}, "2024-01-03": {BAR_JSON}'
    ),
    make_body_with_series(
        f'"2024-01-03": {BAR_JSON}, "2024-01-02": {BAR_JSON}, "2024-01-03": 5'
    ),
    *(
        make_body_with_series(f'"2024-01-03": {entry}, "2024-01-02": {BAR_JSON}')
        for entry in ("null", "{}", "5", '""', f"[{BAR_JSON}]", json.dumps(BAR_JSON))
    ),
    *(make_body_with_series(f'"{key}": {BAR_JSON}') for key in DATE_KEYS),
    *(
        make_body_with_field(name, literal)
        for name in ("4. close", "5. volume", "4. Close")
        for literal in NUMBER_LITERALS
    ),
]


class RawJsonNumber(str):
    """An unquoted JSON number, preserved as its source text."""


def decode(body: str):
    return json.loads(
        body, parse_float=RawJsonNumber, parse_int=RawJsonNumber, parse_constant=int
    )


def parse_column_value(raw_value, column: str):
    pattern = r"-?[0-9]+" if column == "volume" else r"-?[0-9]+(\.[0-9]+)?"
    if not isinstance(raw_value, str) or not re.fullmatch(pattern, raw_value):
        return None
    if column == "volume":
        return int(raw_value) if -(2**63) <= int(raw_value) < 2**63 else None
    return float(raw_value)


def parse_date_key(key: str) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(key)
            if date.fromisoformat(key).isoformat() == key
            else None
        )
    except ValueError:
        return None


def read_by_hand(body: str | None) -> tuple[str, list[tuple]]:
    if not (body or "").strip(" \t\r\n"):
        return "EMPTY_BODY", []
    try:
        document = decode(body)
    except ValueError:
        return "MALFORMED", []
    if not isinstance(document, dict) or not isinstance(
        document.get(SERIES_MEMBER), dict
    ):
        return "NO_SERIES", []
    entries = []
    for entry_no, (key, entry) in enumerate(document[SERIES_MEMBER].items(), start=1):
        fields = entry if isinstance(entry, dict) else {}
        values = [
            parse_column_value(fields.get(name), column)
            for column, name in ENTRY_FIELDS.items()
        ]
        entries.append((entry_no, key, *values, parse_date_key(key)))
    if not entries:
        return "EMPTY_SERIES", []
    return "BAD_ENTRIES" if any(None in entry for entry in entries) else "OK", entries


def documents(spark, bodies):
    rows = [
        {"document_id": doc_id, "run_id": 1, "body": body}
        for doc_id, body in enumerate(bodies)
    ]
    return make_df(spark, "quote_documents", rows)


@st.composite
def corrupted(draw) -> str:
    body = draw(st.sampled_from([body for body in BODIES if body]))
    start = draw(st.integers(0, len(body)))
    inserted_text = draw(st.text('{}[]",:\\ 1e.-', max_size=2))
    return body[:start] + inserted_text + body[start + draw(st.integers(0, 2)) :]


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(corrupted(), min_size=300, max_size=300))
@example(BODIES)
def test_parsing_matches_strict_reference_parser(spark, bodies):
    expected = list(enumerate(map(read_by_hand, bodies)))
    validation_df = quotes.validate_documents(documents(spark, bodies))
    entries_df = quotes.read_entries(documents(spark, bodies)).filter(
        "entry_no IS NOT NULL"
    )
    assert_rows_equal(
        validation_df.select("document_id", "status"),
        [(doc_id, parsed[0]) for doc_id, parsed in expected],
    )
    assert_rows_equal(
        entries_df.select("document_id", "entry_no", "entry_key", *BAR_VALUES, "date"),
        [(doc_id, *entry) for doc_id, parsed in expected for entry in parsed[1]],
    )


def test_count_json_members_distinguishes_all_value_types(spark):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    occurrence_counts = Counter()
    document_counts = Counter()
    for body in BODIES:
        status, _ = read_by_hand(body)
        if status in ("EMPTY_BODY", "MALFORMED"):
            continue
        entries = decode(body)[SERIES_MEMBER].values() if status != "NO_SERIES" else []
        members = [
            (scope, name, type_names.get(type(value), "null"))
            for scope, node in [
                ("DOCUMENT", decode(body)),
                *(("ENTRY", e) for e in entries),
            ]
            if isinstance(node, dict)
            for name, value in node.items()
        ]
        occurrence_counts.update(members)
        document_counts.update(set(members))
    member_counts_df = quotes.count_json_members(documents(spark, BODIES)).drop(
        "run_id", "known"
    )
    assert_rows_equal(
        member_counts_df,
        [
            (*key, count, document_counts[key])
            for key, count in occurrence_counts.items()
        ],
    )


def test_single_unquoted_number_keeps_its_digits_regardless_of_whitespace(spark):
    bodies = [
        make_body_with_series(
            f'"2024-01-02": {{"at": "18:30", "4. close"{separator}{literal}}}'
        )
        for separator in (":", ": ", " :", "\n:\t")
        for literal in ("12345678.90", "-0.00001", "1e3")
    ]
    closes_df = quotes.read_entries(documents(spark, bodies)).select(
        "document_id", "close"
    )
    assert_rows_equal(closes_df, enumerate([12345678.9, -0.00001, None] * 4))


def test_fault_column_identifies_parse_error(spark):
    bodies = [
        "{",
        make_body_with_field("3. low", '"n/a"'),
        make_body_with_series(f'"soon": {BAR_JSON}'),
        make_body_with_series(""),
    ]
    assert_rows_equal(
        quotes.read_entries(documents(spark, bodies)).select("document_id", "fault"),
        enumerate(["MALFORMED", "INVALID_LOW", "INVALID_DATE", None]),
    )


def test_large_document_with_duplicate_key_is_fully_parsed(spark):
    days = [date(1800, 1, 1) + timedelta(offset) for offset in range(80_000)]
    members = [f'"{day}": {BAR_JSON}' for day in days] + [f'"{days[5]}": null']
    entries_df = quotes.read_entries(
        documents(spark, [make_body_with_series(", ".join(members))])
    )
    summary_df = entries_df.selectExpr(
        "count(*)", "max(entry_no) FILTER (WHERE fault IS NOT NULL)"
    )
    assert_rows_equal(summary_df, [(80_000, 6)])


def count_entries_within_budget(
    spark, sizes_by_run: list[list[int | None]], rows_per_document: int
) -> list[list[int]]:
    """Count each document's entries within the row budget. A size of None means it is unparseable."""
    entries = [
        {"run_id": run_id, "feed_id": index // 3, "document_id": 1000 * run_id + index}
        | {"entry_count": size, "entry_no": entry_no}
        for run_id, sizes in enumerate(sizes_by_run)
        for index, size in enumerate(sizes)
        for entry_no in (range(1, size + 1) if size else [None])
    ]
    schema = (
        "run_id LONG, feed_id LONG, document_id LONG, entry_count INT, entry_no INT"
    )
    limited_df = budget.limit_to_shared_budget(
        make_df(spark, schema, entries), rows_per_document
    )
    counts = Counter(
        collect_rows(limited_df.filter("entry_no IS NOT NULL"), "document_id")
    )
    return [
        [counts[(1000 * run_id + index,)] for index in range(len(sizes))]
        for run_id, sizes in enumerate(sizes_by_run)
    ]


def test_unused_budget_carries_over_to_later_documents_only(spark):
    sizes = [[100, 100], [50, 200], [100, 20], [0, 200], [None, 200]]
    entry_counts = count_entries_within_budget(spark, sizes, 90)
    assert entry_counts == [[90, 90], [50, 130], [90, 20], [0, 180], [0, 90]]


@pytest.mark.usefixtures("tiny_groups")
def test_range_partitioned_budget_matches_sequential_allocation(spark):
    rng = random.Random(1)
    sizes = [rng.choice([0, 1, 3, 3, 4, 12]) for _ in range(400)]
    expected = []
    for position, size in enumerate(sizes, start=1):
        expected.append(min(size, 3 * position - sum(expected)))
    assert count_entries_within_budget(spark, [sizes, sizes], 3) == [expected, expected]
