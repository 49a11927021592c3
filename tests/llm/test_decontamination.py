import random
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import jobs
from quotemill.llm.decontamination import Decontaminator, find_best_match
from quotemill.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows


def brute_force_best_match(pattern, text) -> tuple[int, int]:
    """Return the best match's edit distance and end offset, using plain dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, word in enumerate(text, start=1):
        previous, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            substitution_cost = previous[row] + (word != pattern_word)
            column.append(min(substitution_cost, previous[row + 1] + 1, column[-1] + 1))
        best = min(best, (column[-1], end))
    return best


def make_benchmark_df(spark, texts):
    rows = [
        {"item_id": row["doc_id"], "text": row["text"]}
        for row in make_document_rows(texts)
    ]
    return make_df(spark, SCHEMAS["benchmark"], rows * 2)


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_best_match(pattern, text) == brute_force_best_match(pattern, text)


@pytest.mark.parametrize("group_bytes", [400, 1 << 20])
def test_decontamination_matches_brute_force(spark, group_bytes):
    rng = random.Random(0)
    items = [
        *(generate_words(size, size) for size in (6, 15, 20, 33, 90)),
        ["echo"] * 12,
    ]
    texts = [
        generate_words(n, n % 3 * 9)
        + apply_random_edits(item, rng.randrange(len(item) // 3 + 1), rng)
        + generate_words(-n, n % 5)
        for n, item in enumerate(items * 15, start=100)
    ]
    texts += [items[1] + items[2], items[3][:16], items[3][16:], *EDGE_CASE_TEXTS]
    rows = [
        *make_document_rows(texts),
        *make_document_rows(texts)[:3],
        {"doc_id": None, "text": " ".join(items[1])},
    ]
    expected = [
        (row["doc_id"], item_id, len(item), *best)
        for row in rows
        for item_id, item in enumerate(items)
        if 5
        * (best := brute_force_best_match(item, re.findall(r"\w+", row["text"] or "")))[
            0
        ]
        <= len(item)
    ]
    assert 30 < len(expected) < 90
    docs_df = documents(spark, rows, "item_id", "distance")
    benchmark_df = make_benchmark_df(spark, [*items, None, "", "one"])
    decontaminator = Decontaminator(group_bytes=group_bytes)
    assert_rows_equal(decontaminator.matches(docs_df, benchmark_df), expected)
    expected_clean = [
        (r["doc_id"], "mine")
        for r in rows
        if r["doc_id"] not in {hit[0] for hit in expected}
    ]
    assert_rows_equal(
        decontaminator.keep_clean(docs_df, benchmark_df).select("doc_id", "distance"),
        expected_clean,
    )


def test_finds_reformatted_item_at_end_of_long_text(spark):
    text = " ".join(generate_words(0, 300_000)) + "\n“WHICH of—these   six, words?”"
    benchmark_df = make_benchmark_df(spark, ["Which of these six words fits?"])
    matches_df = Decontaminator().matches(
        documents(spark, make_document_rows([text])), benchmark_df
    )
    assert collect_rows(matches_df) == [(0, 0, 6, 1, 300_005)]


def test_handles_empty_inputs(spark):
    decontaminator = Decontaminator()
    texts = [generate_words(0, 10)]
    assert (
        decontaminator.matches(
            documents(spark, []), make_benchmark_df(spark, texts)
        ).collect()
        == []
    )
    assert (
        decontaminator.keep_clean(
            documents(spark, make_document_rows(texts)), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_job_finds_all_exact_matches_without_shuffle(spark, medium_data):
    docs_pdf = pd.read_parquet(f"{medium_data}/documents.parquet")
    benchmark_pdf = pd.read_parquet(f"{medium_data}/benchmark.parquet")
    pairs = docs_pdf.merge(benchmark_pdf, how="cross").itertuples()
    expected = {
        (pair.doc_id, pair.item_id) for pair in pairs if pair.text_y in pair.text_x
    }
    matches_df = jobs.find_benchmark_items(spark, medium_data)
    assert "Exchange" not in get_physical_plan(matches_df)
    assert (
        expected
        and set(collect_rows(matches_df.where("distance = 0"), "doc_id", "item_id"))
        == expected
    )
