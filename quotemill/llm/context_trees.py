"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Text is normalized to ASCII-lowercased words separated by single spaces, with a trailing newline.
Each byte is encoded as eight binary decisions, each with its own context tree of preceding bytes.
Every node mixes its Krichevsky-Trofimov (KT) estimate with those of its children, weighted by
their likelihood on the training data. The model is not updated during scoring.

A *gram* is a byte n-gram packed into an integer, with the predicted byte lowest. Weights are
computed bottom-up and predictions are mixed top-down, two levels at a time. Grams that must be
co-located in one task differ in only three bytes, so their number is bounded by the alphabet size,
regardless of corpus size and depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tables import store
from quotemill.llm.tallies import Blocks, Lookup, KeyCounts
from quotemill.llm.words import (
    Words,
    count_values,
    sliding_uint64,
    low_byte_mask,
    sum_segments,
)

# Grams repeat far more often than shingles, so a larger block size is more efficient.
BLOCK_BYTES = 24 << 20
MAX_DEPTH = 6

# Words and grams are counted in one pass. The top bit flags word keys and is never set for grams.
_WORD_BIT = np.uint64(1 << 63)
_GRAMS_PER_BUCKET = 50_000
_NEWLINES = np.uint64(int.from_bytes(b"\n" * 8))
_INNER_GRAM_SCHEMA = "key BIGINT, count BIGINT, below ARRAY<DOUBLE>"
_MIXTURE_SCHEMA = "key BIGINT, chance ARRAY<DOUBLE>, left ARRAY<DOUBLE>"
_SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE, n_bytes BIGINT, bits_per_byte DOUBLE"
)


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    depth: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    Returns one row per input row with ``doc_id``, ``held_out`` and
    - ``score``: the model's log10 probability of the text, and its ``bits_per_byte`` over
      ``n_bytes``;
    - ``base_score``: the log10 probability under a unigram baseline with add-one smoothing. Tokens
      are the words plus an EOS token. The text has ``n_tokens``, of which ``n_known`` occur among
      the ``train_tokens`` of the training set.

    Null or empty text has only the EOS token. Duplicate rows are all counted, and rows with a null
    ``held_out`` are used for training. With no training data every byte costs 8 bits. ``depth`` is
    the number of context bytes.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}, not {depth}.")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts_df = documents.select(
        F.col("doc_id").cast("long"), "text", is_held_out.alias("held_out")
    )
    blocks = Blocks.deal(texts_df, block_bytes)
    block_counts = blocks.tally(partial(_count_keys, depth=depth))
    totals_df = store(blocks.totals(block_counts))
    tokens_df = totals_df.filter("key < 0 AND count > 0")
    train_tokens, vocab_size = tokens_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    values_df = _compute_mixtures(totals_df.filter("key >= 0"), depth).unionByName(
        tokens_df.selectExpr("shard", "key", "double(count) AS value")
    )
    score_fn = partial(
        _score_batch, depth=depth, seen=train_tokens, distinct=vocab_size
    )
    return blocks.apply(
        blocks.answer_from(block_counts, values_df), score_fn, _SCORE_SCHEMA
    )


def _extract_keys(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token keys, then the gram keys, each with their document offsets."""
    words = Words.split(pc.ascii_lower(batch["text"]))
    tokens = np.insert(words.hashes(), words.bounds[1:], 0) | _WORD_BIT
    yield tokens, words.bounds + np.arange(len(words.bounds))
    data, offsets = words.joined()
    grams = sliding_uint64(data[::-1])[::-1].copy()
    for position in range(depth):
        # Left-pad the context with newlines so the previous document doesn't leak into it.
        indices = offsets[:-1][np.diff(offsets) > position] + position
        mask = low_byte_mask(position + 1)
        grams[indices] = grams[indices] & mask | _NEWLINES & ~mask
    yield grams & low_byte_mask(depth + 1), offsets


def _count_keys(batch: pa.RecordBatch, depth: int) -> Iterator[KeyCounts]:
    """Count training keys, and emit held-out keys with a zero count so they can be looked up."""
    is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
    for keys, bounds in _extract_keys(batch, depth):
        held_out_mask = np.repeat(is_held_out, np.diff(bounds))
        yield count_values(keys[~held_out_mask])
        held_out_keys, counts = count_values(keys[held_out_mask])
        yield held_out_keys, np.zeros_like(counts)


def _score_batch(
    batch: pa.RecordBatch, lookup: Lookup, depth: int, seen: int, distinct: int
) -> pa.RecordBatch:
    (tokens, bounds), (grams, offsets) = _extract_keys(batch, depth)
    counts = lookup(tokens)
    score = sum_segments(lookup(grams), offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.diff(bounds),
            "n_known": sum_segments(counts > 0, bounds),
            "train_tokens": np.full(len(batch), seen),
            "base_score": sum_segments(
                np.log10((counts + 1) / (seen + distinct + 1)), bounds
            ),
            "score": score,
            "n_bytes": np.diff(offsets),
            "bits_per_byte": -score / math.log10(2) / np.diff(offsets),
        }
    )


def _compute_mixtures(grams_df: DataFrame, depth: int) -> DataFrame:
    """Mix the predictions of all levels from the root to ``depth`` for the grams at that depth.

    Leaves get ``value``, the log10 probability of the byte. Inner grams, identified by a ``below``
    column, get the accumulated probability (``chance``) and the remaining weight for deeper levels
    (``left``) for each bit.
    """
    num_buckets = math.ceil(grams_df.count() / _GRAMS_PER_BUCKET) or 1
    shared_context = F.col("key").bitwiseAND(_context_mask(max(depth - 2, 0)))
    bucket = F.pmod(F.xxhash64(shared_context), F.lit(num_buckets))
    grouped = grams_df.withColumn("bucket", bucket).groupBy("bucket")
    if depth < 2:
        parent_df = grams_df.sparkSession.createDataFrame([], _MIXTURE_SCHEMA).limit(0)
    else:
        lower_order_df = grouped.applyInArrow(
            lambda table: _aggregate_to_shorter_grams(table, depth), _INNER_GRAM_SCHEMA
        )
        parent_df = _compute_mixtures(store(lower_order_df), depth - 2)
    cogrouped = grouped.cogroup(
        parent_df.withColumn("bucket", bucket).groupBy("bucket")
    )
    schema = (
        _MIXTURE_SCHEMA
        if "below" in grams_df.columns
        else "shard INT, key BIGINT, value DOUBLE"
    )
    return cogrouped.applyInArrow(
        lambda table, parents: _mix_predictions(table, parents, depth), schema
    )


@dataclass(frozen=True)
class _TreeLevel:
    """Node statistics at one tree depth, indexed by gram and bit.

    ``estimate`` is the node's KT probability of the bit, and ``trust`` is its mixture weight.
    ``log_weighted`` holds the node's log weighted probability for one of its grams and 0 for the
    rest, so that summing over grams counts each node once.
    """

    estimate: np.ndarray
    trust: np.ndarray
    log_weighted: np.ndarray


def _build_levels(table: pa.Table, depth: int) -> list[_TreeLevel]:
    """Build the tree level at ``depth`` and its parent level, if any."""
    grams, counts = (table[name].to_numpy()[:, None] for name in ("key", "count"))
    bits = grams >> np.arange(7, -1, -1) & 1
    # A node key is its context, followed by a 1 and the preceding bits of the predicted byte.
    bit_prefixes = (grams & 0xFF | 0x100) >> np.arange(8, 0, -1)
    levels = []
    log_children = (
        _to_per_bit_matrix(table["below"]) if "below" in table.column_names else None
    )
    for length in range(depth, max(depth - 2, -1), -1):
        node_keys = grams & _context_mask(length) | bit_prefixes
        _, first_indices, nodes = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        zeros, ones = (
            np.bincount(nodes.ravel(), (counts * (bits == b)).ravel()) for b in (0, 1)
        )
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        log_weighted = log_kt
        weights = np.ones_like(log_kt)
        if log_children is not None:
            log_total = np.logaddexp(
                log_kt, np.bincount(nodes.ravel(), log_children.ravel())
            )
            log_weighted = log_total - math.log(2)
            weights = np.exp(log_kt - log_total)
        log_children = np.zeros(bits.shape)
        log_children.flat[first_indices] = log_weighted
        estimate = (np.where(bits, ones[nodes], zeros[nodes]) + 0.5) / (
            zeros + ones + 1
        )[nodes]
        levels.append(_TreeLevel(estimate, weights[nodes], log_children))
    return levels


def _aggregate_to_shorter_grams(table: pa.Table, depth: int) -> pa.Table:
    """Drop the two oldest context bytes, then sum counts and child log probabilities by key."""
    keys, parent_indices = np.unique(
        _truncate_context(table, depth), return_inverse=True
    )
    counts = np.zeros(len(keys), np.int64)
    log_children = np.zeros((len(keys), 8))
    np.add.at(counts, parent_indices, table["count"].to_numpy())
    np.add.at(
        log_children, parent_indices, _build_levels(table, depth)[-1].log_weighted
    )
    return pa.table(
        {"key": keys, "count": counts, "below": _to_list_array(log_children)}
    )


def _mix_predictions(table: pa.Table, parents: pa.Table, depth: int) -> pa.Table:
    prob, remaining_weight = 0.0, 1.0
    if len(parents):
        parents = parents.take(
            pc.index_in(_truncate_context(table, depth), parents["key"])
        )
        prob = _to_per_bit_matrix(parents["chance"])
        remaining_weight = _to_per_bit_matrix(parents["left"])
    for level in reversed(_build_levels(table, depth)):
        prob = prob + remaining_weight * level.trust * level.estimate
        remaining_weight = remaining_weight * (1 - level.trust)
    if "below" in table.column_names:
        return pa.table(
            {
                "key": table["key"],
                "chance": _to_list_array(prob),
                "left": _to_list_array(remaining_weight),
            }
        )
    log_prob = pa.array(np.log10(prob).sum(axis=1))
    return table.select(["shard", "key"]).append_column("value", log_prob)


def _context_mask(length: int) -> int:
    return (256**length - 1) << 8


def _truncate_context(table: pa.Table, depth: int) -> np.ndarray:
    return table["key"].to_numpy() & (_context_mask(depth - 2) | 0xFF)


def _to_per_bit_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, 8)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), 8).cast(
        pa.list_(pa.float64())
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive multiples of 0.5: lookup if small, else Stirling's series."""
    table = np.array([math.lgamma(doubled / 2) for doubled in range(1, 129)])
    series = (values - 0.5) * np.log(values) - values + math.log(2 * math.pi) / 2
    series += 1 / (12 * values) - 1 / (360 * values**3)
    doubled = (2 * values).astype(np.int64)
    return np.where(doubled <= len(table), table.take(doubled - 1, mode="clip"), series)
