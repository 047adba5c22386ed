"""Tests for the vectorised text primitives against pure Python references."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewarden.llm.tasks import ROW_BYTES, iter_chunks
from stagewarden.llm.words import TextBatch, count_hashes_per_text, compute_ngram_hashes
from tests.llm.corpus import words_of

FRAGMENTS = [
    "a",
    "b",
    "abcdefgh",
    "é",
    "😀",
    "\x00",
    "\x1c",
    "\u00a0",
    " ",
    " ",
    "\n",
    "\x0b",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def decode_spans(spans):
    return [
        spans.batch.raw[start:end].decode()
        for start, end in zip(spans.starts, spans.ends)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_hashed_and_counted_per_text(texts):
    words = TextBatch(pa.array(["sliced off", *texts], pa.string())[1:]).words()
    expected = [words_of(text) for text in texts]
    all_words = [word for text in expected for word in text]
    assert decode_spans(words) == all_words
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )
    _, counts, offsets = count_hashes_per_text(words.hashes, words.bounds, 48)
    for text, start, end in zip(expected, offsets, offsets[1:]):
        assert sorted(counts[start:end]) == sorted(Counter(text).values())


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries(texts, n):
    hashes, is_complete = compute_ngram_hashes(
        TextBatch(pa.array(texts, pa.string())).words(), n
    )
    ngrams = [
        tuple(text[i : i + n])
        for text in map(words_of, texts)
        for i in range(len(text))
    ]
    assert is_complete.tolist() == [len(ngram) == n for ngram in ngrams]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_terms_exclude_ascii_and_multibyte_punctuation():
    terms = TextBatch(pa.array(["“Größe”—x_1, ¿sí?😀ok", None, "…"])).terms()
    assert decode_spans(terms) == ["Größe", "x", "1", "sí", "ok"]


def test_iter_chunks_splits_large_batches_and_coalesces_small_ones():
    texts = ["x" * length for length in (0, 5000, 10, 10, 10, 10, 10, 10, 700, 0)]
    batches = [
        pa.record_batch({"text": part}) for part in (texts[:7], texts[7:8], texts[8:])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, 1000)]
    assert sum(chunks, []) == texts and len(chunks) > 2
    assert all(
        sum(len(text) + ROW_BYTES for text in chunk[:-1]) < 1000 for chunk in chunks
    )
