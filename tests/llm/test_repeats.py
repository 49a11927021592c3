import random
from collections import Counter
from itertools import groupby

import pytest

from quotemill.llm import jobs, jobs_sql
from quotemill.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    run_corpus_sql,
    documents,
    apply_random_edits,
    generate_words,
    tokenize,
)
from tests.support import assert_rows_equal, collect_rows


def brute_force_repeats(rows: list[dict], min_words: int) -> list[tuple]:
    """Count all n-grams to get each row's ID, retained words, word counts and repeated spans."""
    tokenized = [tokenize(row["text"]) for row in rows]
    doc_ngrams = [
        [tuple(w[i : i + min_words]) for i in range(len(w) - min_words + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for row, words, ngrams in zip(rows, tokenized, doc_ngrams, strict=True):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(min_words)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results.append(
            (
                row["doc_id"],
                retained_words,
                len(words),
                len(removed),
                [(s[0], len(s)) for s in spans],
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[dict], min_words: int, max_contexts: int
):
    cleaned_rows = remove_repeats(
        documents(spark, rows).repartition(3), min_words, max_contexts
    ).collect()
    actual = [
        (
            r.doc_id,
            tokenize(r.text),
            r.n_words,
            r.n_removed,
            list(map(tuple, r.repeats)),
        )
        for r in cleaned_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, min_words), key=repr
    )


@pytest.mark.parametrize("max_contexts", [2, 1000])
def test_injected_repeats_and_edge_cases_match_brute_force(spark, max_contexts):
    rng = random.Random(0)
    passage = generate_words(1, 120)
    long_text = generate_words(2, 30_000)
    excerpts = (passage[rng.randrange(50) : rng.randrange(60, 120)] for _ in range(40))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_words(10 + n, 20) + excerpt + generate_words(60 + n, 20)
            for n, excerpt in enumerate(excerpts)
        ),
        *(
            apply_random_edits(generate_words(3, 150), rng.randrange(8), rng)
            for _ in range(30)
        ),
        generate_words(4, 50) + generate_words(5, 9) + generate_words(4, 50),
        *(["same"] * count for count in (34, 400)),
        ["twice"] * 36,
        ["once"] * 35,
        long_text + long_text[700:740],
        "\n\t".join(long_text[900:935]),
        [word.upper() for word in long_text[2000:2050]],
        long_text[3000:3034],
    ]
    rows = make_document_rows(texts)
    rows += [{"doc_id": 500, "text": " ".join(generate_words(6, 40))}] * 2
    rows += [
        {"doc_id": None, "text": " ".join(generate_words(n, 30) + passage)}
        for n in (7, 8)
    ]
    rows += [{"doc_id": 500, "text": " ".join(generate_words(9, 60))}]
    assert_matches_brute_force(spark, rows, 35, max_contexts)


@pytest.mark.parametrize(("length", "max_contexts"), [(1, 8), (13, 40)])
def test_handles_ties_from_two_word_vocabulary(spark, length, max_contexts):
    rng = random.Random(length)
    texts = [rng.choices("ab", k=rng.randrange(90)) + [f"end{n}"] for n in range(80)]
    assert_matches_brute_force(spark, make_document_rows(texts), length, max_contexts)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = make_document_rows(["a  b\nP Q R\tc\n", "P Q\nR", None])
    docs_df = documents(spark, rows, "row_id", "document", "cut", "n_words", "a.b")
    cleaned_df = remove_repeats(docs_df, min_words=3)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_words", "row_id", "document", "`a.b`"),
        [
            (*row, *["mine"] * 3)
            for row in [(0, "a  b\nc\n", 6), (1, "", 3), (2, None, 0)]
        ],
    )
    assert collect_rows(find_repeats(docs_df, min_words=3)) == [(0, 2, 3), (1, 0, 3)]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_data):
    expected = run_corpus_sql(small_data, jobs_sql.REMOVE_REPEATED_PASSAGES)
    assert_rows_equal(jobs.remove_repeated_passages(spark, small_data), expected)
