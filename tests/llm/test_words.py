import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.words import Words, hash_ngrams, iter_text_slices
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize

TEXTS = st.lists(
    st.none() | st.text("ab\x00é漢 \t\n\x0b\x1f ", max_size=90), min_size=1
)


def decode_words(words: Words) -> list[list[str]]:
    tokens = [
        bytes(words.data[a:b]).decode()
        for a, b in zip(words.starts, words.ends, strict=True)
    ]
    return [
        tokens[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_split_and_join_match_regex_tokenizer(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [tokenize(text) for text in texts]
    data, offsets = words.joined()
    lines = [bytes(line).decode() for line in np.split(data, offsets[1:-1])]
    assert lines == [" ".join(tokenize(text)) + "\n" for text in texts]


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * n + char + "a" * m for n in range(80) for char in "a\0b" for m in (0, 9)
    }
    hashes = Words.split(pa.array([" ".join(variants)] * 2)).hashes()
    assert len(set(hashes)) == len(variants)
    assert list(hashes[: len(variants)]) == list(hashes[len(variants) :])


def test_ngram_hashes_depend_on_word_order():
    ngram_hashes = hash_ngrams(Words.split(pa.array(["a b a b"])).hashes(), 2)
    assert ngram_hashes[0] == ngram_hashes[2] != ngram_hashes[1]


def test_normalization_lowercases_and_strips_punctuation():
    words = Words.folded(pa.array(["«Élan», DON’T—stop… 4x4 €5。"]))
    assert decode_words(words) == [["élan", "don", "t", "stop", "4x4", "€5"]]


def test_slices_cover_all_rows_once():
    texts = pa.array(EDGE_CASE_TEXTS * 40)
    slices = list(iter_text_slices(texts))
    assert len(slices) > 1
    assert [
        row for row_slice in slices for row in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
