"""Document fingerprinting with one-permutation MinHash, in pure Spark SQL with no shuffle.

Each shingle is hashed once. The top bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification", 2017). Only a few low-order bits of each bin are stored, and
the similarity estimate is corrected for the resulting collisions (Li and König, 2010).
"""

import json
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tables import evaluated_once

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bins are packed into groups of 32 bits, each written as 8 hexadecimal digits.
_GROUP_BITS, _GROUP_DIGITS = 32, 8
# Most empty bins are filled within a few probes, which avoids scanning the full probe sequence.
_QUICK_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """Builds fingerprints of ``bins * bits`` bits, comparable only if their parameters match.

    Shingles are runs of ``shingle_words`` lowercased words; a shorter text is one shingle. Null,
    empty and blank texts all have the same fingerprint.
    """

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self):
        if self.bins < _GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"bins must be a power of two from {_GROUP_BITS}, not {self.bins}."
            )
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(f"bits must be 1, 2, 4, 8 or 16, not {self.bits}.")

    def add_to(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from ``text``."""
        return documents.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a hex string."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        steps = (
            self._sorted_hashes,
            self._minima,
            self._spread,
            self._densified,
            self._packed,
        )
        return reduce(evaluated_once, steps, words)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << offset for offset in range(0, _GROUP_BITS, self.bits))

        def count_mismatched_bins(left_group: Column, right_group: Column) -> Column:
            mismatch_bits = xor_bits = left_group.bitwiseXOR(right_group)
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(F.shiftright(xor_bits, shift))
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        def estimate_jaccard(mismatches: Column) -> Column:
            return F.greatest(
                1 - mismatches / (self.bins * (1 - 0.5**self.bits)), F.lit(0.0)
            )

        counts = F.zip_with(
            _unpack_fingerprint(left), _unpack_fingerprint(right), count_mismatched_bins
        )
        return F.aggregate(
            counts, F.lit(0), lambda acc, count: acc + count, estimate_jaccard
        )

    def _bin(self, value: Column) -> Column:
        return (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _sorted_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.sort_array(
            F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )
        )

    def _skipped_bins(self, hashes: Column, value: Column, index: Column) -> Column:
        """Count the empty bins between a hash and the previous one; -1 if they share a bin."""
        return self._bin(value) - F.coalesce(
            self._bin(F.get(hashes, index - 1)) + 1, F.lit(0)
        )

    def _minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda value, index: self._skipped_bins(hashes, value, index) >= 0
        )

    def _spread(self, minima: Column) -> Column:
        """Place each minimum hash at its bin index, padding the gaps with nulls."""

        def pad_with_nulls(value: Column, index: Column) -> Column:
            padding = F.array_repeat(
                F.lit(None).cast("long"), self._skipped_bins(minima, value, index)
            )
            return F.concat(padding, F.array(value))

        return F.flatten(F.transform(minima, pad_with_nulls))

    def _densified(self, sparse_bins: Column) -> Column:
        def compute_bin_bits(probes: Column, bin_idx: Column) -> Column:
            quick_values = (
                F.get(sparse_bins, probes[attempt]) for attempt in range(_QUICK_PROBES)
            )
            fallback_idx = F.filter(
                probes, lambda probe: F.get(sparse_bins, probe).isNotNull()
            )[0]
            value = F.coalesce(
                F.get(sparse_bins, bin_idx),
                *quick_values,
                F.get(sparse_bins, fallback_idx),
            )
            # Salt with the bin index so bins that copy the same value collide independently.
            return F.xxhash64(value, bin_idx).bitwiseAND(2**self.bits - 1)

        probes_json = json.dumps(
            [self.donors(bin_idx) for bin_idx in range(self.bins)],
            separators=(",", ":"),
        )
        return F.transform(
            F.from_json(F.lit(probes_json), "ARRAY<ARRAY<INT>>"), compute_bin_bits
        )

    def donors(self, bin_idx: int) -> list[int]:
        """Return the probe sequence for filling an empty bin. It is the same for all documents."""
        other_bins = (probe for probe in range(self.bins) if probe != bin_idx)
        return sorted(
            other_bins,
            key=lambda probe: blake2b(f"{bin_idx} {probe}".encode()).digest(),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_group = _GROUP_BITS // self.bits

        def encode_group(start: Column) -> Column:
            group = F.slice(values, start, bins_per_group)
            zero = F.lit(0).cast("long")
            packed = F.aggregate(
                group, zero, lambda acc, value: acc * 2**self.bits + value
            )
            return F.lpad(F.hex(packed), _GROUP_DIGITS, "0")

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_group))
        return F.lower(F.array_join(F.transform(starts, encode_group), ""))


def _unpack_fingerprint(fingerprint: Column) -> Column:
    hex_groups = F.regexp_extract_all(fingerprint, F.lit(f".{{{_GROUP_DIGITS}}}"), 0)
    return F.transform(hex_groups, lambda group: F.conv(group, 16, 10).cast("long"))
