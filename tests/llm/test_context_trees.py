import math
import random
from collections import defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from quotemill.llm import jobs, jobs_sql
from quotemill.llm.context_trees import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    run_corpus_sql,
    documents,
    generate_words,
    tokenize,
)
from tests.support import assert_rows_equal, collect_column, to_pandas


def get_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\n" * depth + " ".join(tokenize(text, lower=True)).encode() + b"\n"
    return [
        (bits[:bit_index], data[offset - depth : offset][::-1], int(bits[bit_index]))
        for offset, bits in (
            (offset, f"{data[offset]:08b}") for offset in range(depth, len(data))
        )
        for bit_index in range(8)
    ]


@cache
def estimated(zeros: int, ones: int) -> Fraction:
    """Return the Krichevsky-Trofimov probability of a sequence with these bit counts."""
    odd_products = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
    return Fraction(odd_products, 2 ** (zeros + ones) * math.factorial(zeros + ones))


@cache
def weighted(events: tuple[tuple[bytes, int], ...]) -> Fraction:
    """Compute the context tree weighting probability of (context, bit) pairs from its definition."""
    ones = sum(bit for _, bit in events)
    children = defaultdict(list)
    kt_probability = estimated(len(events) - ones, ones)
    if not events or not events[0][0]:
        return kt_probability
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return (
        kt_probability
        + math.prod(weighted(tuple(child)) for child in children.values())
    ) / 2


@pytest.mark.parametrize("depth", [2, 5])
def test_scores_match_exact_weighted_probability_ratios(spark, depth):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "ab " * 40,
        "AB\t\tab",
        *(generate_words(seed, 6) for seed in range(6)),
    ]
    rows = [
        *make_document_rows(texts),
        *make_document_rows(texts)[7:9],
        {"doc_id": None, "text": "no id"},
    ]
    trees = defaultdict(tuple)
    for row in rows:
        if row["doc_id"] is None or row["doc_id"] % 3 != 1:
            for prefix, context, bit in get_bit_contexts(row["text"], depth):
                trees[prefix] += ((context, bit),)

    def compute_expected_score(text: str | None) -> float:
        return sum(
            math.log10(
                weighted((*trees[prefix], (context, bit))) / weighted(trees[prefix])
            )
            for prefix, context, bit in get_bit_contexts(text, depth)
        )

    documents_df = documents(spark, rows, "block", "score", "held_out")
    scores_df = score_documents(documents_df, F.col("doc_id") % 3 == 1, depth)
    assert_rows_equal(
        scores_df.select("doc_id", "score"),
        [(r["doc_id"], compute_expected_score(r["text"])) for r in rows],
    )


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    held_out_text = " ".join(generate_words(0, 200))
    # Synthetic text, deliberately corrupted for the test.
    shuffled_text = "".join(random.Random(0).sample(held_out_text, len(held_out_text)))
    rows = make_document_rows(
        [held_out_text, shuffled_text, generate_words(1, 300_000)]
    )
    scores_df = score_documents(documents(spark, rows), F.col("doc_id") < 2)
    held_out_bpb, shuffled_bpb, train_bpb = collect_column(
        scores_df, "bits_per_byte", "doc_id"
    )
    assert held_out_bpb == pytest.approx(train_bpb, rel=0.05)
    assert shuffled_bpb > 3 * held_out_bpb


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        documents(spark, make_document_rows([None, "a  b"])), F.lit(True)
    )
    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
    )
    assert_rows_equal(
        scores_df.select(*columns), [(0, 1, 0, 0, 0.0, 8.0), (1, 3, 0, 0, 0.0, 8.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, [])).collect() == []


def test_job_token_counts_match_reference_sql(spark, small_data):
    scores = to_pandas(jobs.score_language(spark, small_data))
    expected = run_corpus_sql(small_data, jobs_sql.TOKEN_BASE_SCORES)
    assert_rows_equal(scores.iloc[:, :6].itertuples(index=False), expected)
    assert 1 < scores[scores.held_out].bits_per_byte.median() < 3
