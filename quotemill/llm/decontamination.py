"""Detect benchmark contamination in documents with word-level approximate matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, so every match contains at least
one exact segment. Documents are scanned for these segments, and the window around each hit is
verified with the bit-parallel edit distance of Myers (1999). No match within the edit limit is
missed, and document text is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tables import store
from quotemill.llm.words import Words, hash_ngrams, iter_text_slices

_MATCH_FIELDS = ("item_id", "item_words", "distance", "end_word")


@dataclass(frozen=True)
class Decontaminator:
    """Matches items with at most ``error_rate`` of their words inserted, deleted or substituted.

    Words are runs of letters and digits; case, whitespace and punctuation are ignored. Null items
    and items shorter than ``min_item_words`` are skipped to avoid false positives. Null or empty
    documents never match. Duplicate items count once.

    Items are broadcast in groups of about ``group_bytes`` of text. Larger benchmarks require one
    scan of the documents per group.
    """

    error_rate: float = 0.2
    min_item_words: int = 6
    group_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_item_words < 1:
            raise ValueError(
                f"Needs an error rate in [0, 1) and a positive length: {self}"
            )

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per matching pair of document row and benchmark item.

        Columns are ``doc_id``, ``item_id``, ``item_words``, the minimum edit ``distance`` to any
        span, and ``end_word``, the 1-based position of the last word of the first such span.
        """
        result_df = None
        for matches in self._matchers(benchmark):
            matches_df = documents.select("doc_id", F.inline(matches))
            result_df = (
                matches_df
                if result_df is None
                else store(result_df).unionByName(matches_df)
            )
        return result_df

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        for group_id, matches in enumerate(self._matchers(benchmark)):
            documents = (store(documents) if group_id else documents).where(
                F.size(matches) == 0
            )
        return documents

    def _matchers(self, benchmark: DataFrame) -> Iterator[Column]:
        """Yield an array column of matches for each group of benchmark items."""
        items_df = store(
            benchmark.select(
                F.col("item_id").cast("long"), _valid_utf8_text()
            ).distinct()
        )
        total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        num_groups = math.ceil(total_bytes / self.group_bytes)
        schema = (
            f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _MATCH_FIELDS)}>>"
        )
        for group_id in range(num_groups):
            group_df = items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_groups)) == group_id
            )
            index = _SegmentIndex(
                group_df.toArrow(), self.error_rate, self.min_item_words
            )
            yield F.arrow_udf(index.search, schema)(_valid_utf8_text())


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    ``vp``/``vn`` and ``hp``/``hn`` are bit vectors of the positive/negative vertical and horizontal
    deltas in one column of the edit distance matrix. ``d0`` marks the zero diagonal deltas.
    """
    pattern_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        pattern_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        xv = pattern_masks.get(word, 0) | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        if distance < best[0]:
            best = (distance, end)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return best


class _SegmentIndex:
    """Benchmark items as word hashes, with an inverted index of segments by length and hash."""

    def __init__(self, table: pa.Table, error_rate: float, min_words: int):
        self._items: list[tuple[int, np.ndarray, int]] = []
        segments = defaultdict(lambda: defaultdict(list))
        for batch in filter(len, table.to_batches()):
            words = Words.folded(batch["text"])
            patterns = np.split(words.hashes(), words.bounds[1:-1])
            for item_id, pattern in zip(
                batch["item_id"].to_pylist(), patterns, strict=True
            ):
                if len(pattern) < min_words:
                    continue
                max_edits = math.floor(error_rate * len(pattern) + 1e-9)
                offset = 0
                for segment in np.array_split(pattern, max_edits + 1):
                    digest = hash_ngrams(segment, len(segment)).item()
                    segments[len(segment)][digest].append((len(self._items), offset))
                    offset += len(segment)
                self._items.append((item_id, pattern, max_edits))
        self._pieces = {
            length: (
                pd.Index(np.fromiter(postings, np.uint64)),
                list(postings.values()),
            )
            for length, postings in segments.items()
        }

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match of every item found in each document."""
        matches = [
            row
            for text_slice in iter_text_slices(texts)
            for row in self._matches(texts[text_slice])
        ]
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        )

    def _matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words.folded(texts)
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        matches = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), candidate_starts in self._hits(
            hashes, words.bounds
        ).items():
            item_id, pattern, max_edits = self._items[item_idx]
            results = []
            for start, end in _merge_candidate_windows(
                sorted(candidate_starts), -max_edits, len(pattern) + max_edits
            ):
                start = max(start, bounds[doc_idx])
                end = min(end, bounds[doc_idx + 1])
                distance, match_end = find_best_match(
                    pattern.tolist(), hashes[start:end].tolist()
                )
                results.append((distance, start + match_end - bounds[doc_idx]))
            if min(results)[0] <= max_edits:
                matches[doc_idx].append((item_id, len(pattern), *min(results)))
        return matches

    def _hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start positions from exact segment hits, keyed by (document, item)."""
        candidate_starts = defaultdict(set)
        for length, (digests, postings) in self._pieces.items():
            segment_indices = digests.get_indexer(hash_ngrams(hashes, length))
            positions = np.flatnonzero(segment_indices >= 0)
            doc_indices = np.searchsorted(bounds, positions, side="right") - 1
            for position, doc_idx in zip(
                positions.tolist(), doc_indices.tolist(), strict=True
            ):
                for item_idx, offset in postings[segment_indices[position]]:
                    candidate_starts[doc_idx, item_idx].add(position - offset)
        return candidate_starts


def _merge_candidate_windows(
    positions: list[int], start_offset: int, end_offset: int
) -> list[list[int]]:
    """Build a window around each position, merging overlaps so no word is verified twice."""
    windows = []
    for position in positions:
        if windows and position + start_offset <= windows[-1][1]:
            windows[-1][1] = position + end_offset
        else:
            windows.append([position + start_offset, position + end_offset])
    return windows


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")
