"""Detect and remove repeated passages using seed-and-extend matching.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of ``min_words`` words
an *anchor*: its n-gram with the lowest hash. Identical windows have the same anchor at the same
offset, and adjacent windows usually share one, so only about one row is emitted per twelve words.
Documents are joined on anchors, and each occurrence of a shared anchor is a *seed*.

*Extend.* Each seed carries its *context*, the windows that selected it. All seeds of an anchor are
extended together, word by word in both directions, and stay in the same equivalence class while
their words match. This is equivalent to pairwise comparison, but linear in the number of seeds.
Matches of at least ``min_words`` words are merged into maximal repeats.

A skewed anchor, with too many distinct contexts for one group, is split: its contexts are reseeded
with longer anchors, and finally with whole windows. Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.sql import union_by_name
from quotemill.llm.tables import evaluated_once, store, unwrap_rows, wrap_row
from quotemill.llm.words import (
    Words,
    segment_positions,
    hash_ngrams,
    find_run_starts,
    splitmix64,
    split_batch,
    iter_text_slices,
)
from quotemill.operators.skew import salted_join

MIN_WORDS = 35
MAX_CONTEXTS = 128

# Rows are keyed by id and text hash, so ids may be null or duplicated.
_ROW_KEY = ["row_id", "text_hash"]
_SPAN_COLUMNS = [*_ROW_KEY, "start", "n_words"]
_SPAN_SCHEMA = "row_id BIGINT, text_hash INT, start INT, n_words INT"
_ANCHOR_SCHEMA = f"{_SPAN_SCHEMA}, anchor BIGINT, lead INT, first_byte INT, n_bytes INT"
_SEED_SCHEMA = f"{_SPAN_SCHEMA}, anchor BIGINT, lead INT, context BINARY, copies BIGINT"
_EXTEND_BATCH_SIZE = 256


def find_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Return maximal repeats as ``doc_id``, zero-based ``start`` word index and ``n_words``.

    A word is part of a repeat if it lies in a window of ``min_words`` words that also occurs at
    another position in any document, including its own. All occurrences are reported, including
    the first. Text is split on ASCII whitespace without normalisation. Null and short texts have no
    repeats, and duplicate rows count as copies. ``max_contexts`` limits the in-memory size of a
    group and does not affect the result.
    """
    keyed_df = _add_row_keys(documents)
    repeats = _find_maximal_repeats(keyed_df, min_words, max_contexts)
    doc_ids = keyed_df.select(*_ROW_KEY, "document.doc_id").distinct()
    return doc_ids.join(repeats, _ROW_KEY).select("doc_id", "start", "n_words")


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Return every row with the repeats found by ``find_repeats`` removed from its ``text``.

    The remaining text keeps its whitespace, and null text stays null. Adds ``n_words`` (the input
    word count), ``n_removed`` and the ``repeats`` array, replacing any columns of the same name.
    """
    keyed_df = _add_row_keys(documents)
    spans = F.sort_array(F.collect_list(F.struct("start", "n_words"))).alias("repeats")
    repeats = store(
        _find_maximal_repeats(keyed_df, min_words, max_contexts)
        .groupBy(_ROW_KEY)
        .agg(spans)
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text STRING, n_words BIGINT, n_removed BIGINT"
    )
    joined = keyed_df.join(repeats, _ROW_KEY, "left").withColumn(
        "repeats", F.nvl("repeats", F.array())
    )
    result = joined.withColumn(
        "cut", remove_spans_udf("document.text", "repeats")
    ).select("*", "cut.*")
    return unwrap_rows(result, ["text", "n_words", "n_removed", "repeats"])


def _add_row_keys(documents: DataFrame) -> DataFrame:
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return documents.select(
        wrap_row(), row_id.alias("row_id"), F.hash("text").alias("text_hash")
    )


def _find_maximal_repeats(
    keyed_df: DataFrame, min_words: int, max_contexts: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}.")
    anchor_lengths = sorted(
        {(min_words + 2) // 3, min_words - min_words // 6, min_words}
    )
    passes = [
        {"min_words": min_words, "anchor_words": length} for length in anchor_lengths
    ]
    seeds = _find_seeds(
        keyed_df.select(*_ROW_KEY, "document.text"), partial(_winnow, **passes[0])
    )
    spans = []
    for params, next_params in zip_longest(passes, passes[1:]):
        duplicate_spans, contexts = _deduplicate_contexts(seeds)
        context_counts = store(contexts.groupBy("anchor").count().filter("count > 1"))
        contexts = salted_join(contexts, context_counts, ["anchor"], "inner")
        if next_params is None:
            spans += [
                duplicate_spans,
                contexts.filter("copies = 1").select(_SPAN_COLUMNS),
            ]
            break
        is_skewed = F.col("count") > max_contexts
        seed = F.struct(*_ROW_KEY, "start", "lead", "context", "copies")
        groups = contexts.filter(~is_skewed).groupBy("anchor")
        groups = groups.agg(F.collect_list(seed).alias("seeds"))
        spans += [
            duplicate_spans,
            groups.mapInArrow(partial(_extend_seeds, **params), _SPAN_SCHEMA),
        ]
        if context_counts.filter(is_skewed).isEmpty():
            break
        seeds = store(
            contexts.filter(is_skewed).mapInArrow(
                partial(_reseed, **next_params), _SEED_SCHEMA
            )
        )
    return _merge_spans(union_by_name(spans))


def _find_seeds(texts: DataFrame, winnow: partial) -> DataFrame:
    """Return each occurrence of a shared anchor with its context."""
    anchors = store(texts.mapInArrow(winnow, _ANCHOR_SCHEMA))
    shared_anchors = store(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    seed = F.struct(*(name for name in anchors.columns if name not in _ROW_KEY))
    seeds_by_row = salted_join(anchors, shared_anchors, ["anchor"], "semi").groupBy(
        _ROW_KEY
    )
    seeds_by_row = store(seeds_by_row.agg(F.collect_set(seed).alias("seeds")))

    def with_contexts(text: Column) -> Column:
        def add_context(seed: Column) -> Column:
            return seed.withField(
                "context", text.substr(seed["first_byte"] + 1, seed["n_bytes"])
            )

        return F.transform("seeds", add_context)

    contexts = evaluated_once(F.col("text").cast("binary"), with_contexts)
    seeds = (
        texts.join(seeds_by_row, _ROW_KEY)
        .select(*_ROW_KEY, F.inline(contexts))
        .drop("first_byte", "n_bytes")
    )
    return store(seeds.selectExpr("*", "1L AS copies"))


def _deduplicate_contexts(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of seeds with duplicate contexts, and distinct contexts with ``copies``.

    A row with multiple copies is only used to match other rows; its own position is not meaningful.
    """
    position_aggs = (F.min(name).alias(name) for name in [*_ROW_KEY, "start"])
    contexts = seeds.groupBy("anchor", "lead", "n_words", "context")
    contexts = store(contexts.agg(F.sum("copies").alias("copies"), *position_aggs))
    join_keys = ["anchor", F.xxhash64("context").alias("digest")]
    spans = seeds.filter("copies = 1").select(*_SPAN_COLUMNS, *join_keys)
    duplicate_keys = contexts.filter("copies > 1").select(join_keys)
    duplicate_spans = salted_join(spans, duplicate_keys, duplicate_keys.columns, "semi")
    return duplicate_spans.select(_SPAN_COLUMNS), contexts


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy(_ROW_KEY).orderBy("start", "n_words")
    end = F.col("start") + F.col("n_words")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    start_marker = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    group_start = F.max("opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        spans.withColumn("opening", start_marker)
        .withColumn("first", group_start)
        .groupBy(*_ROW_KEY, "first")
    )
    merged = merged.agg((F.max(end) - F.col("first")).alias("n_words"))
    return merged.withColumnRenamed("first", "start")


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        chunk for input_batch in batches for chunk in split_batch(input_batch)
    ):
        yield _select_anchors(batch, batch["text"], min_words, anchor_words)[1]


def _reseed(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Split contexts into smaller ones by reseeding with longer anchors."""
    for batch in (
        chunk
        for input_batch in batches
        for chunk in split_batch(input_batch, "context")
    ):
        row_indices, anchors = _select_anchors(
            batch, batch["context"], min_words, anchor_words
        )
        parents = batch.take(row_indices)
        slices = (parents["context"], anchors["first_byte"], anchors["n_bytes"])
        slices = zip(*(column.to_pylist() for column in slices), strict=True)
        yield _build_span_batch(
            batch,
            row_indices,
            pc.add(parents["start"], anchors["start"]).to_numpy(),
            anchors["n_words"].to_numpy(),
            anchor=anchors["anchor"],
            lead=anchors["lead"],
            context=pa.array(
                [text[offset : offset + size] for text, offset, size in slices]
            ),
            copies=parents["copies"],
        )


def _select_anchors(
    batch: pa.RecordBatch, texts: pa.Array, min_words: int, anchor_words: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the source row index and span of each run of windows that share an anchor.

    ``lead`` is the number of words in the span before the anchor.
    """
    words = Words.split(texts)
    ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
    window_counts = np.maximum(words.counts() - min_words + 1, 0)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_starts = words.bounds[row_indices] + segment_positions(window_counts)
    window_anchors = _leftmost_minima(ngram_hashes, min_words - anchor_words + 1)[
        window_starts
    ]
    run_starts = find_run_starts(window_anchors)
    lengths = np.diff(run_starts, append=len(window_anchors)) + min_words - 1
    row_indices = row_indices[run_starts]
    starts = window_starts[run_starts]
    anchors = window_anchors[run_starts]
    return row_indices, _build_span_batch(
        batch,
        row_indices,
        starts - words.bounds[row_indices],
        lengths,
        anchor=ngram_hashes[anchors].view(np.int64),
        lead=np.int32(anchors - starts),
        first_byte=np.int32(words.starts[starts] - words.offsets[row_indices]),
        n_bytes=np.int32(words.ends[starts + lengths - 1] - words.starts[starts]),
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span of each seed's matches of at least ``min_words`` within its anchor group."""
    extension_words = min_words - anchor_words
    for batch in batches:
        for offset in range(0, len(batch), _EXTEND_BATCH_SIZE):
            groups = batch["seeds"][offset : offset + _EXTEND_BATCH_SIZE]
            seeds = pa.RecordBatch.from_struct_array(groups.flatten())
            words = Words.split(seeds["context"])
            words_before = seeds["lead"].to_numpy()
            hashes = words.hashes()
            anchors = words.bounds[:-1] + words_before
            classes = splitmix64(
                pc.list_parent_indices(groups).to_numpy().astype(np.uint64)
            )
            left = _refine_classes(classes, hashes, anchors - 1, -1, extension_words)
            right = _refine_classes(
                ~classes, hashes, anchors + anchor_words, 1, extension_words
            )

            # Column j: the class after extending j words left and extension_words - j words right.
            steps = np.arange(extension_words + 1)
            words_after = words.counts() - words_before - anchor_words
            in_bounds = (steps <= words_before[:, None]) & (
                extension_words - steps <= words_after[:, None]
            )
            window_classes = (left + right[:, ::-1])[in_bounds]
            _, class_indices, class_sizes = np.unique(
                window_classes, return_inverse=True, return_counts=True
            )
            matched = np.zeros_like(in_bounds)
            matched[in_bounds] = class_sizes[class_indices] > 1

            matched_rows = np.flatnonzero(
                matched.any(axis=1) & (seeds["copies"].to_numpy() == 1)
            )
            left_extent = extension_words - matched[matched_rows, ::-1].argmax(axis=1)
            right_extent = extension_words - matched[matched_rows].argmax(axis=1)
            starts = (seeds["start"].to_numpy() + words_before)[
                matched_rows
            ] - left_extent
            yield _build_span_batch(
                seeds, matched_rows, starts, left_extent + anchor_words + right_extent
            )


def _refine_classes(
    classes: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    direction: int,
    steps: int,
) -> np.ndarray:
    """Return each seed's class after 0 to ``steps`` words; seeds with matching words share one."""
    refined = [classes]
    for step in range(steps):
        refined.append(
            splitmix64(
                refined[-1] ^ hashes.take(starts + direction * step, mode="clip")
            )
        )
    return np.stack(refined, axis=1)


def _build_span_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    keys = {name: batch[name].take(row_indices) for name in _ROW_KEY}
    return pa.record_batch(
        keys | {"start": np.int32(starts), "n_words": np.int32(lengths)} | extra_columns
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each repeated span and its trailing whitespace from the texts."""
    cleaned_texts = []
    word_counts = []
    removed_counts = []
    for text_slice in iter_text_slices(texts):
        words = Words.split(texts[text_slice])
        word_counts += words.counts().tolist()
        for row, spans in enumerate(repeats[text_slice].to_pylist()):
            cursor = words.offsets[row]
            end = words.offsets[row + 1] - 1
            starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], end
            )
            segments = []
            for span in spans:
                segments.append(words.data[cursor : starts[span["start"]]])
                cursor = starts[span["start"] + span["n_words"]]
            cleaned_texts.append(b"".join([*segments, words.data[cursor:end]]))
            removed_counts.append(sum(span["n_words"] for span in spans))
    cleaned_texts = pa.array(
        cleaned_texts, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    columns = [
        cleaned_texts.view(pa.string()),
        pa.array(word_counts, pa.int64()),
        pa.array(removed_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
