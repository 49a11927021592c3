"""A toxicity classifier that compares how well two Zstandard dictionaries compress a text.

Toxic and ordinary texts share most of their vocabulary, so with dictionaries of their most frequent
strings, noise would outweigh the bytes saved on a toxic word. Each dictionary is therefore trained
on discriminative words. The toxic one greedily selects the word families that cover the most toxic
documents and are rare elsewhere. The ordinary one holds ordinary words with the same prefixes,
which cancels out accidental matches. Texts and dictionaries are encoded so that matches can only
begin at the start of a word.

Every window of a text is compressed with both. Its *margin* is the number of bytes that the toxic
dictionary saves over the ordinary one. The margin cutoff for flagging a window, and the mapping
from flagged windows to a probability, are calibrated on held-out documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tables import resolve_document_labels, store
from quotemill.llm.words import (
    NEWLINE,
    SPACE,
    Words,
    count_values,
    segment_positions,
    hash_ngrams,
    splitmix64,
    sum_segments,
    iter_text_slices,
)

WINDOW_BYTES = 96
# Windows overlap so that a word of typical length fits entirely within one of them.
OVERLAP_BYTES = 16

# Candidate margin cutoffs, in bytes, for flagging a window. Calibration selects one.
_CUTOFFS = range(1, 7)
# A stem is a prefix of a word padded with a space on each side.
_STEM_BYTES = range(5, 9)
_MIN_MATCH_LENGTH = 4
# A toxic stem is at least this many times as common in toxic documents as in ordinary ones.
_MIN_LIFT = 5
_MIN_GAIN = 2.0
# Cap on a stem's term frequency within one text.
_MAX_REPEATS = 4
_MAX_STEMS, _WORDS_PER_STEM = 256, 48
_NUM_FOLDS = 4
# Zstandard stores a block raw unless it shrinks by several bytes, which would hide small savings.
_LEAD_IN_BYTES = 32
_PAIR_CODES = splitmix64(np.arange(1 << 16, dtype=np.uint64)).astype(np.uint32)
# Non-matching bytes that pad short windows. They are also appended to every window because
# Zstandard does not search for matches in the last eight bytes.
_PADDING = _PAIR_CODES[-WINDOW_BYTES - 8 :].astype(np.uint8)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two dictionaries: words, each padded with a space on both sides."""

    toxic: bytes
    ordinary: bytes

    def marked_windows(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total window count, followed by its flagged count at each cutoff."""
        toxic = _build_compressor(self.toxic)
        ordinary = _build_compressor(self.ordinary)
        counts = [np.empty((0, len(_CUTOFFS) + 1))]
        for text_slice in iter_text_slices(texts):
            windows, bounds = _split_into_windows(texts[text_slice])
            margins = _compressed_sizes(ordinary, windows) - _compressed_sizes(
                toxic, windows
            )
            flagged_counts = (
                sum_segments(margins >= cutoff, bounds) for cutoff in _CUTOFFS
            )
            counts.append(np.column_stack([np.diff(bounds), *flagged_counts]))
        return np.vstack(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the margin cutoff for flagging a window, and logistic regression weights."""

    dictionaries: CompressionDictionaries
    cutoff: int
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, replacing any column of that name.

        Uses the full text and no other column. Null or empty text scores as one unflagged window.
        """
        score_udf = F.arrow_udf(self._chances, "DOUBLE")
        return documents.withColumn("score", score_udf(F.make_valid_utf8("text")))

    def _chances(self, texts: pa.Array) -> pa.Array:
        features = _compute_features(
            self.dictionaries.marked_windows(texts), self.cutoff
        )
        return pa.array(_sigmoid(features @ self.weights))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_documents: int = 2000,
    sample_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train on documents that have text and a 0 or 1 in ``label_col``, joined on ``doc_id``.

    Whole texts are randomly sampled from each class, up to ``sample_documents`` and
    ``sample_bytes``. Exact and near duplicates count once. With only one class, all scores lean
    towards that class; with no labels, every score is 0.5.
    """
    text_hash = F.xxhash64("text").alias("lot")
    sizes = documents.select("doc_id", text_hash, F.octet_length("text").alias("size"))
    sizes = sizes.filter(F.col("size").between(1, sample_bytes))
    labelled = sizes.join(resolve_document_labels(labels, label_col), "doc_id").groupBy(
        "lot", "size"
    )
    labelled = store(labelled.agg(F.max("label").alias("label")))
    label_by_hash = {}
    for label in (0, 1):
        candidates = (
            labelled.filter(F.col("label") == label)
            .orderBy("lot")
            .take(sample_documents)
        )
        num_sampled = np.searchsorted(
            np.cumsum([row.size for row in candidates]), sample_bytes, "right"
        )
        label_by_hash |= {row.lot: label for row in candidates[:num_sampled]}
    sample_hashes = pa.table({"lot": pa.array(label_by_hash, pa.int64())})
    hashes_df = F.broadcast(documents.sparkSession.createDataFrame(sample_hashes))
    sample = (
        documents.select(text_hash, "text").join(hashes_df, "lot", "semi").distinct()
    )
    sample = (
        sample.withColumn("text", F.make_valid_utf8("text")).toArrow().sort_by("lot")
    )
    is_toxic = np.array(
        [label_by_hash[text_hash] for text_hash in sample["lot"].to_pylist()], bool
    )
    toxic_prior = labelled.agg(F.avg("label")).first()[0] or 0.0
    return _train(sample["text"].combine_chunks(), is_toxic, toxic_prior)


def _train(texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float) -> ToxicityModel:
    """Train on a sample, correcting to ``toxic_prior``, the toxic rate of all labelled texts."""
    deduplicated = _drop_near_duplicates(texts)
    is_toxic, texts = is_toxic[list(deduplicated)], pa.array(
        deduplicated.values(), pa.string()
    )
    trainer = _DictionaryTrainer(texts)
    folds = np.arange(len(texts)) % _NUM_FOLDS
    counts = np.empty((len(texts), len(_CUTOFFS) + 1))
    for fold in range(_NUM_FOLDS):
        train_mask = folds != fold
        fold_dictionaries = trainer.train(train_mask & is_toxic, train_mask & ~is_toxic)
        counts[~train_mask] = fold_dictionaries.marked_windows(
            texts.filter(~train_mask)
        )
    fits = {
        cutoff: _fit_logistic_regression(_compute_features(counts, cutoff), is_toxic)
        for cutoff in _CUTOFFS
    }
    cutoff = min(fits, key=lambda cutoff: fits[cutoff][1])
    weights = fits[cutoff][0]
    if 0 < is_toxic.sum() < len(is_toxic):
        weights[0] += np.log(
            toxic_prior / (1 - toxic_prior) * (~is_toxic).sum() / is_toxic.sum()
        )
    return ToxicityModel(trainer.train(is_toxic, ~is_toxic), cutoff, weights)


def _drop_near_duplicates(texts: pa.Array) -> dict[int, bytes]:
    """Return normalised texts by row index, excluding near duplicates.

    A text is dropped if at least half of its bottom-k shingle hashes have already been seen.
    Otherwise, many copies of one toxic text would make all its rare words look toxic.
    """
    deduplicated, seen = {}, set()
    for row in range(len(texts)):
        words = Words.folded(texts[row : row + 1])
        sketch = count_values(hash_ngrams(words.hashes(), 5))[0][:8].tolist()
        if 2 * len(seen.intersection(sketch)) < max(len(sketch), 1):
            seen.update(sketch)
            deduplicated[row] = words.joined()[0][:-1].tobytes()
    return deduplicated


class _DictionaryTrainer:
    """Indexes the words and stems of normalised texts once, for training on any subset."""

    def __init__(self, texts: pa.Array):
        tokens = pc.split_pattern(texts, " ")
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        self._vocabulary = [b" %s " % word for word in encoded.dictionary.to_pylist()]
        self._rows = pc.list_parent_indices(tokens).to_numpy()
        self._words = encoded.indices.to_numpy()
        stem_to_id, parts = {}, []
        for size in _STEM_BYTES:
            prefixes = (word[:size] for word in self._vocabulary)
            stem_ids = [
                stem_to_id.setdefault(p, len(stem_to_id)) if len(p) == size else -1
                for p in prefixes
            ]
            stem_ids = np.array(stem_ids, np.int64)[self._words]
            parts.append(count_values((self._rows << 32 | stem_ids)[stem_ids >= 0]))
        pair_keys, frequencies = map(np.concatenate, zip(*parts, strict=True))
        self._stems = list(stem_to_id)
        # One entry per (text index, stem id) pair.
        self._users = np.int32(pair_keys >> 32)
        self._used = np.int32(pair_keys & 0xFFFFFFFF)
        self._repeats = np.int8(np.minimum(frequencies, _MAX_REPEATS))

    def train(
        self, toxic_mask: np.ndarray, ordinary_mask: np.ndarray
    ) -> CompressionDictionaries:
        """Build dictionaries from the texts selected by the two masks."""
        stems = self._distinctive_stems(toxic_mask, ordinary_mask)
        words = [
            word for word in self._commonest_words(toxic_mask) if word.startswith(stems)
        ]
        families = (
            [w for w in words if w.startswith(stem)][:_WORDS_PER_STEM] for stem in stems
        )
        toxic_words = dict.fromkeys(word for family in families for word in family)
        prefixes = {
            word[:size]
            for word in toxic_words
            for size in range(_MIN_MATCH_LENGTH, len(word))
        }
        hard_negatives = {}
        for word in self._commonest_words(ordinary_mask):
            if word[:_MIN_MATCH_LENGTH] in prefixes and not word.startswith(stems):
                prefix_length = max(
                    size for size in range(len(word) + 1) if word[:size] in prefixes
                )
                hard_negatives.setdefault(word[:prefix_length], word)
        return CompressionDictionaries(
            b"".join(toxic_words), b"".join(hard_negatives.values())
        )

    def _commonest_words(self, text_mask: np.ndarray) -> list[bytes]:
        word_ids, counts = count_values(self._words[text_mask[self._rows]])
        return [
            self._vocabulary[word_id]
            for word_id in word_ids[np.argsort(-counts, stable=True)].tolist()
        ]

    def _distinctive_stems(
        self, toxic_mask: np.ndarray, ordinary_mask: np.ndarray
    ) -> tuple[bytes, ...]:
        """Select stems by greedy set cover of the toxic texts, down-weighting covered texts."""
        toxic_counts, ordinary_counts = (
            np.bincount(self._used, self._repeats * text_mask[self._users], 1)
            for text_mask in (toxic_mask, ordinary_mask)
        )
        lifts = (
            toxic_counts
            * ordinary_mask.sum()
            / ((ordinary_counts + 0.5) * max(toxic_mask.sum(), 1))
        )
        # Correct for multiple comparisons: some stems correlate with toxic texts by chance.
        llr = _log_likelihood_ratio(toxic_counts, ordinary_counts)
        is_significant = (lifts >= _MIN_LIFT) & (llr >= np.log(len(lifts)))
        is_candidate = toxic_mask[self._users] & is_significant[self._used]
        rows, stem_ids = self._users[is_candidate], self._used[is_candidate]
        weights = np.sqrt(self._repeats[is_candidate], dtype=float) * (
            1 - _MIN_LIFT / 2 / lifts[stem_ids]
        )
        stem_ids, columns = np.unique(stem_ids, return_inverse=True)
        stems = np.array([self._stems[stem_id] for stem_id in stem_ids], bytes)
        cover_counts = np.zeros(len(toxic_mask))
        selected = []
        while len(selected) < _MAX_STEMS:
            gains = np.bincount(columns, weights * 0.7 ** cover_counts[rows], 1)
            if gains.max() <= _MIN_GAIN:
                break
            selected.append(bytes(stems[gains.argmax()]))
            cover_counts[rows[columns == gains.argmax()]] += 1
            # Extensions of this stem are now redundant; its prefixes would only add weaker words.
            is_extension = np.strings.startswith(stems, selected[-1])
            is_prefix = np.strings.startswith(selected[-1], stems)
            weights[(is_extension | is_prefix)[columns]] = 0
        return tuple(selected)


def _log_likelihood_ratio(*class_counts: np.ndarray) -> np.ndarray:
    """Return each stem's log-likelihood ratio of per-class rates against a single pooled rate."""
    counts = np.stack(class_counts) + 1e-9
    expected = counts.sum(axis=0) * counts.sum(axis=1, keepdims=True) / counts.sum()
    return (counts * np.log(counts / expected)).sum(axis=0)


def _hash_word_prefixes(data: np.ndarray) -> np.ndarray:
    """Map each byte to a hash of the word prefix ending there. ``data`` must start with a space."""
    sums = np.cumsum(
        _PAIR_CODES[data[:-1].astype(np.uint16) << 8 | data[1:]], dtype=np.uint32
    )
    sums = np.insert(sums, 0, 0)
    spaces = np.flatnonzero(data == SPACE)
    sums -= np.repeat(sums[spaces] - np.uint32(1), np.diff(spaces, append=len(data)))
    return ((sums ^ sums >> 15) * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with enough search depth to find the longest match in a word family."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=6,
        min_match=_MIN_MATCH_LENGTH,
        hash_log=16,
    )
    # Pad so that match offsets cost the same to encode regardless of dictionary or word.
    padded = _hash_word_prefixes(
        np.frombuffer(b" " + content, np.uint8)
    ).tobytes() + b"\1" * (1 << 16)
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _split_into_windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the windows of the normalised texts (at least one each) and each text's bounds."""
    data, offsets = Words.folded(texts).joined()
    stride = WINDOW_BYTES - OVERLAP_BYTES
    counts = np.maximum(-((OVERLAP_BYTES - np.diff(offsets) - 1) // stride), 1)
    starts = np.repeat(offsets[:-1], counts) + segment_positions(counts) * stride
    spaced = np.where(data == NEWLINE, SPACE, data)
    spaced = np.pad(spaced, (1, len(_PADDING)), constant_values=SPACE)
    windows = np.lib.stride_tricks.sliding_window_view(
        _hash_word_prefixes(spaced), len(_PADDING)
    )[starts]
    lengths = np.minimum(np.repeat(offsets[1:], counts) + 1 - starts, WINDOW_BYTES)
    windows = np.where(np.arange(len(_PADDING)) < lengths[:, None], windows, _PADDING)
    windows = np.pad(windows, ((0, 0), (_LEAD_IN_BYTES, 0)))
    return windows.view(f"V{windows.shape[1]}").ravel().tolist(), np.append(
        0, np.cumsum(counts)
    )


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, windows: list[bytes]
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _compute_features(counts: np.ndarray, cutoff: int) -> np.ndarray:
    """Build features from the count and the fraction of flagged windows.

    Both are needed because long texts have some flagged windows by chance.
    """
    num_windows = counts[:, 0]
    num_flagged = counts[:, _CUTOFFS.index(cutoff) + 1]
    return np.column_stack(
        [
            np.ones(len(counts)),
            np.log1p(num_flagged),
            4 * np.sqrt(num_flagged / num_windows),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit by Newton's method with a small L2 penalty, and return the weights and log loss."""
    weights = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - is_toxic) + penalty @ weights
        weights -= np.linalg.solve(
            features.T * (probs - probs**2) @ features + penalty, gradient
        )
    return (
        weights,
        np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)).sum(),
    )
