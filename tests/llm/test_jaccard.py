import random
from fractions import Fraction
from itertools import combinations

import pytest

from quotemill.llm import jobs, jobs_sql
from quotemill.llm.jaccard import JaccardJoin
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


def get_shingles(text: str | None, length: int) -> frozenset:
    words = tokenize(text, lower=True)
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: str
) -> list[tuple]:
    pairs = combinations((item for item in shingle_sets.items() if item[1]), 2)
    scored_pairs = (
        (id_a, id_b, Fraction(len(a & b), len(a | b))) for (id_a, a), (id_b, b) in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(threshold)
    ]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Build near-duplicate clusters with and without their source document.

    Also includes a chain of successive edits, exact duplicates and edge-case texts.
    """
    rng = random.Random(0)
    edit_chain = [generate_words(1, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(
            apply_random_edits(generate_words(2, 150), rng.randrange(7), rng)
            for _ in range(90)
        ),
        *(
            apply_random_edits(generate_words(3, 300), rng.randrange(2, 6), rng)
            for _ in range(50)
        ),
        *(generate_words(4, 80) + generate_words(100 + n, n % 12) for n in range(30)),
        *(generate_words(200 + n, 40) for n in range(20)),
        *("Two Words", "two\nwords", "ÉCOLE", "école"),
        *(
            apply_random_edits(generate_words(5, 20_000), num_edits, rng)
            for num_edits in (0, 50)
        ),
    ]
    rng.shuffle(texts)
    return make_document_rows(texts)


# At the smallest block size, aggregating shingle frequencies takes two shuffle hops.
@pytest.mark.parametrize(
    ("length", "threshold", "block_bytes"),
    [(3, "0.9", 60_000), (5, "0.8", 60_000), (5, "0.8", 24_000)],
)
def test_groups_match_brute_force(
    spark, tiny_groups, rows, length, threshold, block_bytes
):
    shingle_sets = {row["doc_id"]: get_shingles(row["text"], length) for row in rows}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for id_a, id_b, _ in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted((component_ids[id_a], component_ids[id_b]))
        component_ids = {
            doc_id: low if root == high else root
            for doc_id, root in component_ids.items()
        }
    join = JaccardJoin(length, float(threshold), tile_rows=8, block_bytes=block_bytes)
    groups_df = join.groups(documents(spark, rows, "size", "block", "component_id"))
    assert_rows_equal(
        groups_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    shingle_sets = {row["doc_id"]: get_shingles(row["text"], 5) for row in rows}
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    edges_df, members_df = JaccardJoin(orders=4, tile_rows=16).links(
        documents(spark, rows)
    )
    assert_rows_equal(
        edges_df,
        brute_force_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in sorted(canonical_ids.values())},
            "0.8",
        ),
    )
    assert_rows_equal(
        members_df,
        [
            (n, len(shingles), canonical_ids[shingles] if shingles else n)
            for n, shingles in shingle_sets.items()
        ],
    )


def test_deduplicate_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    texts = ["a b c d", "a b c d e", "p q r", "p q r s", None, ""]
    rows = [
        *make_document_rows(texts),
        *make_document_rows(texts)[2:3],
        {"doc_id": None, "text": "x y z"},
    ]
    docs_df = documents(spark, rows, "row", "is_first")
    deduplicated_df = JaccardJoin(shingle_words=1, threshold=0.8, orders=1).deduplicate(
        docs_df
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "is_first") == [
        (n, "mine") for n in (0, 2, 3, 4, 5)
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_corpus_sql(medium_data, jobs_sql.GROUP_NEAR_DUPLICATES)
    assert_rows_equal(jobs.group_near_duplicates(spark, medium_data), expected)
