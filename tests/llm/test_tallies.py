import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quotemill.llm.tallies import BLOCK_BYTES, Blocks, plan_fanout
from quotemill.llm.words import count_values
from tests.llm.corpus import make_document_rows, documents
from tests.support import assert_rows_equal, collect_rows

# This block size caps the fanout at three, so even a few kilobytes need several shuffle hops.
TINY_BLOCK_BYTES = 6 << 10


@pytest.fixture(scope="module")
def numbers() -> list[list[int]]:
    """Generate skewed keys per document: a third are a single hot key and the rest are rare."""
    rng = random.Random(0)
    return [
        [7] * 30 + [rng.randrange(9000) << 50 for _ in range(60)] for _ in range(60)
    ]


def build_blocks_and_counts(spark, doc_keys: list[list[int]], block_bytes: int):
    def count_keys(batch):
        yield count_values(
            pc.split_pattern(batch["text"], " ").flatten().cast("uint64").to_numpy()
        )

    docs_df = documents(
        spark, make_document_rows([str(key) for key in keys] for keys in doc_keys)
    )
    blocks = Blocks.deal(docs_df, block_bytes)
    return blocks, blocks.tally(count_keys)


def sum_by_document(blocks: Blocks, lookup_df):
    """Look up the value of each key and return the sum per document."""

    def sum_batch(batch, lookup):
        key_lists = pc.split_pattern(batch["text"], " ")
        sums = [
            lookup(keys.values.cast("uint64").to_numpy()).sum() for keys in key_lists
        ]
        return pa.record_batch({"doc_id": batch["doc_id"], "total": sums})

    return blocks.apply(lookup_df, sum_batch, "doc_id BIGINT, total DOUBLE")


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, TINY_BLOCK_BYTES])
def test_counts_and_lookups_are_exact_for_single_and_multiple_hops(
    spark, numbers, block_bytes
):
    blocks, partial_counts = build_blocks_and_counts(spark, numbers, block_bytes)
    assert (
        len(partial_counts) == 1
        if block_bytes == BLOCK_BYTES
        else len(partial_counts) >= 3
    )
    for hop_df in partial_counts:
        for endpoints in zip(*collect_rows(hop_df, "block", "shard"), strict=True):
            assert max(Counter(endpoints).values()) <= blocks.fanout

    counts = Counter(key for keys in numbers for key in keys)
    totals_df = blocks.totals(partial_counts)
    actual = [
        (key % 2**64, count) for key, count in collect_rows(totals_df, "key", "count")
    ]
    assert sorted(actual) == sorted(counts.items())

    repeated_sums = [
        float(sum(counts[key] for key in keys if counts[key] > 1)) for keys in numbers
    ]
    assert_rows_equal(
        sum_by_document(blocks, blocks.answer_totals(partial_counts, 2)),
        list(enumerate(repeated_sums)),
    )

    scaled_df = totals_df.selectExpr("shard", "key", "-count / 2 AS value")
    scaled_sums = [sum(-counts[key] / 2 for key in keys) for keys in numbers]
    assert_rows_equal(
        sum_by_document(blocks, blocks.answer_from(partial_counts, scaled_df)),
        list(enumerate(scaled_sums)),
    )


def test_handles_empty_input(spark):
    blocks, partial_counts = build_blocks_and_counts(spark, [], TINY_BLOCK_BYTES)
    assert (
        sum_by_document(blocks, blocks.answer_totals(partial_counts, 1)).collect() == []
    )


@pytest.mark.parametrize(
    ("blocks", "route"),
    [
        (1, (1, 1)),
        (4096, (4096, 1)),
        (4097, (65, 2)),
        (4096**2, (4096, 2)),
        (2**24 + 1, (257, 3)),
    ],
)
def test_adds_hop_only_when_max_fanout_would_be_exceeded(blocks, route):
    assert plan_fanout(blocks, 4096) == route
