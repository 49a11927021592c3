"""Quality classifier: kernel ridge regression on text statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. Each partition sums its normal equations, so all labelled rows are used and only fixed-size
matrices are transferred. Isotonic regression then maps scores to probabilities. It is fitted on
out-of-fold scores, because a model is overconfident on its training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tables import resolve_document_labels, store
from quotemill.llm.words import (
    Words,
    count_values,
    hash_ngrams,
    sum_segments,
    iter_text_slices,
)

# Byte classes whose proportions are used as features. All other bytes count as symbols.
_BYTE_CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "spaces": b" \t\v\f\r",
    "newlines": b"\n",
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "symbols",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "commonest_triple",
    "word_length",
    "length",
)

THRESHOLD = 0.7
RIDGE_PENALTY = 0.03

_NUM_FOLDS = 5
# Raw scores are clipped to [-1, 2] and binned at this width, which bounds the calibration table.
_SCORE_BIN_WIDTH = 1 / 512
# Floor on the standard deviation, so near-constant features don't amplify small differences.
_MIN_SCALE = 0.05
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map. ``bandwidths`` is the kernel's standard deviation per statistic."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features, followed by a column of ones for the intercept."""
        angles = statistics @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration from ``raw_scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability of label 1.

        The score depends only on the text. Null texts and texts without words score 0.
        """
        return documents.withColumn("score", self._scorer()("text"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged. Requires no shuffle."""
        return documents.filter(self._scorer()("text") >= threshold)

    def _scorer(self):
        def score(texts: pa.Array) -> pa.Array:
            statistics = extract_text_features(texts)
            batches = np.split(statistics, range(_BATCH_ROWS, len(texts), _BATCH_ROWS))
            raw_scores = np.concatenate(
                [self.features(batch) @ self.weights for batch in batches]
            )
            probabilities = np.interp(raw_scores, self.raw_scores, self.chances).round(
                9
            )
            return pa.array(np.where(statistics[:, -1] > 0, probabilities, 0.0))

        return F.arrow_udf(score, "DOUBLE")


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 256,
    bandwidth: float = 1.5,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train on every document that has words and a 0 or 1 in ``label_col``, joined on ``doc_id``.

    The kernel width is ``bandwidth`` times the spread of the training data. Duplicate rows each
    count. With only one class, every text is scored as that class; with no labels, as 0.5.
    """
    extract_udf = F.arrow_udf(_extract_feature_lists, "ARRAY<DOUBLE>")
    # Assign folds by text hash so that duplicates can't leak across folds.
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    train_df = documents.select("doc_id", fold, extract_udf("text").alias("statistics"))
    train_df = store(
        train_df.join(resolve_document_labels(labels, label_col), "doc_id").drop(
            "doc_id"
        )
    )
    train_df = train_df.filter(F.element_at("statistics", -1) > 0)

    columns = (F.col("statistics")[i] for i in range(len(FEATURE_NAMES)))
    stddevs = train_df.agg(
        *(F.greatest(F.stddev_pop(c), F.lit(_MIN_SCALE)) for c in columns)
    )
    bandwidths = np.round(stddevs.first(), 9) * bandwidth * np.sqrt(len(FEATURE_NAMES))
    feature_map = FourierFeatures.draw(bandwidths, n_features, seed)
    fold_equations = _build_normal_equations(train_df, feature_map)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [
            _solve_ridge(total_equations - held_out, penalty)
            for held_out in fold_equations
        ]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_equations, penalty),
        *_calibrate(train_df, feature_map, out_of_fold_weights)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURE_NAMES`` for each full text: square roots of ratios, then two logarithms."""
    return np.vstack(
        [
            _compute_features(Words.split(texts[chunk]))
            for chunk in iter_text_slices(texts)
        ]
    )


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to ``sums / counts`` (pool adjacent violators)."""
    pools = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array(
        [total / count for total, count, n_bins in pools for _ in range(int(n_bins))]
    )


def _compute_features(words: Words) -> np.ndarray:
    n_texts = len(words.counts())
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.int32)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    text_sizes = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    bin_ids = (
        np.repeat(np.arange(n_texts, dtype=np.int32) * n_classes, text_sizes)
        + byte_to_class[words.data]
    )
    byte_ratios = (
        np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(n_texts, -1)
        / text_sizes[:, None]
    )

    hashes = words.hashes()
    text_ids = words.owners()
    n_words = np.maximum(words.counts(), 1)
    word_stats = [
        sum_segments(mask, words.bounds)
        for mask in (word_lengths <= 3, word_lengths > 20)
    ]
    for n in (1, 3):
        ngrams = hash_ngrams(hashes, n)
        start_text_ids = text_ids[: max(len(text_ids) - n + 1, 0)]
        keys = start_text_ids.astype(np.uint64) << 40 | ngrams >> 24
        unique_keys, counts = count_values(keys[start_text_ids == text_ids[n - 1 :]])
        key_text_ids = (unique_keys >> 40).astype(np.int64)
        max_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(max_repeats, key_text_ids, counts - 1)
        word_stats += [np.bincount(key_text_ids, counts - 1, n_texts), max_repeats]
    ratios = np.column_stack([byte_ratios, *(count / n_words for count in word_stats)])
    mean_word_length = sum_segments(word_lengths, words.bounds) / n_words
    return np.column_stack(
        [np.sqrt(ratios), np.log1p(mean_word_length), np.log1p(words.counts())]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    lists = pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURE_NAMES)
    )
    return lists.cast(pa.list_(pa.float64()))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _build_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` for each fold."""
    n_weights = 2 * feature_map.frequencies.shape[1] + 1
    shape = (_NUM_FOLDS, n_weights, n_weights + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(_to_feature_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = train_df.mapInArrow(sum_partition, "sums BINARY").rdd
    vectors = partial_sums.map(lambda row: np.frombuffer(row.sums))
    total = vectors.treeAggregate(0, np.add, np.add, depth=3)
    return np.broadcast_to(total, np.prod(shape)).reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    train_df: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def bin_scores(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = (
            feature_map(_to_feature_matrix(statistics))
            * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.rint(raw_scores.clip(-1, 2) / _SCORE_BIN_WIDTH).astype(np.int64)
        )

    bins = train_df.select(
        F.arrow_udf(bin_scores, "BIGINT")("statistics", "fold").alias("step"), "label"
    )
    bin_stats = sorted(bins.groupBy("step").agg(F.sum("label"), F.count("*")).collect())
    bins, sums, counts = np.array(bin_stats or [(0, 1, 2)], float).T
    return bins * _SCORE_BIN_WIDTH, fit_isotonic(sums, counts)
