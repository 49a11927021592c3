"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE, NEWLINE = ord(" "), ord("\n")

# Work arrays are tens of times larger than their text, so texts are taken in slices of this size.
_SLICE_BYTES = 1 << 20
_MAX_VECTORISED_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class Words:
    """Texts laid end to end in ``data``, each followed by a newline.

    Text ``t`` begins at byte ``offsets[t]`` and has the words ``bounds[t]`` up to
    ``bounds[t + 1]``. Word ``w`` is the bytes ``starts[w]`` up to ``ends[w]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Words are the runs between ASCII white space, unchanged. A null text has none."""
        data, offsets = _get_byte_buffers(texts)
        return cls._from_mask(
            data, offsets, (data != SPACE) & (data - np.uint8(0x09) > 4)
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Words are the runs of letters and digits, in lower case. Texts must be valid UTF-8."""
        data, offsets = _get_byte_buffers(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        # The leading bytes of Latin-1 signs, general punctuation and CJK punctuation.
        for lead, width in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
            signs = np.flatnonzero(data == lead[0])
            signs = signs[data[signs + len(lead) - 1] == lead[-1]]
            in_word[signs[:, None] + np.arange(width)] = False
        return cls._from_mask(data, offsets, in_word)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
        )

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        eights = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            eights[self.starts] & low_byte_mask(lengths)
        ) + lengths.astype(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
            part = eights[self.starts[longer] + done] & low_byte_mask(
                lengths[longer] - done
            )
            hashes[longer] = splitmix64(hashes[longer] ^ part)
            longer = longer[lengths[longer] > done + 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes and offsets of the texts with one space between words and a closing newline."""
        data, kept = self.data.copy(), self.in_word.copy()
        gaps = np.delete(self.ends, self.bounds[1:][self.counts() > 0] - 1)
        data[gaps] = SPACE
        kept[gaps] = kept[self.offsets[1:] - 1] = True
        data = data[kept]
        return data, np.append(0, np.flatnonzero(data == NEWLINE) + 1)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows with about a megabyte of text each. No text is ever cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    firsts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def split_batch(
    rows: pa.Table | pa.RecordBatch, text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in the ranges of ``text_slices``."""
    for batch in rows.to_batches() if isinstance(rows, pa.Table) else [rows]:
        for part in iter_text_slices(batch[text]):
            yield batch[part]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    count = max(len(hashes) - length + 1, 0)
    runs = hashes[:count].copy()
    for step in range(1, length):
        runs *= _HASH_MULTIPLIER
        runs += hashes[step : step + count]
    return splitmix64(runs)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit values that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every offset as one number, the first byte lowest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def low_byte_mask(count: np.ndarray | int) -> np.ndarray:
    """A mask of the lowest ``count`` bytes, or of all eight."""
    return _LOW_BYTE_MASKS[np.minimum(count, 8)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    firsts = find_run_starts(values)
    return values[firsts], np.diff(firsts, append=len(values))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each bound up to the next; 0 where there are none."""
    sums = np.add.reduceat(np.append(values, 0), bounds)[:-1]
    return np.where(np.diff(bounds) > 0, sums, 0)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one run after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    lines = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(empty), empty, newline
    )
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(lines) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
