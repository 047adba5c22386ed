"""Tests for sequence packing by lexical retrieval and its tokenizer."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stagewarden.llm import queries, recipe
from stagewarden.llm.arrays import lengths_to_offsets
from stagewarden.llm.words import most_frequent_hash_per_text

FRAGMENTS = [
    *"ab1.,'é中😀  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return recipe.tokenizer_file()


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_bm25(texts):
    """Return a BM25 scoring function that takes the indices of a query and a document in `texts`."""
    term_freqs = [
        Counter(text.replace(",", " ").replace(".", " ").split()) for text in texts
    ]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(word, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        return (
            idf
            * 2.2
            * tf[word]
            / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    return lambda query, doc: sum(
        score_term(word, term_freqs[doc])
        for word in term_freqs[query] & term_freqs[doc]
    )


def assert_packed(chunks, expected, sequence_length):
    """Assert that chunks reconstruct the expected (doc_id, token IDs) pairs and fill their sequences."""
    tokens_by_doc = defaultdict(list)
    used_lengths = defaultdict(int)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        token_ids = tokens_by_doc[
            chunk["instance"], chunk["doc_id"], chunk["doc_tokens"]
        ]
        assert (chunk["start"], chunk["offset"]) == (
            len(token_ids),
            used_lengths[chunk["sequence_id"]],
        )
        token_ids += np.frombuffer(chunk["ids"], "<u4", chunk["length"]).tolist()
        used_lengths[chunk["sequence_id"]] += chunk["length"]
    actual = [
        (doc_id, tuple(ids), n_tokens)
        for (_, doc_id, n_tokens), ids in tokens_by_doc.items()
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(ids), len(ids)) for doc_id, ids in expected
    )
    assert all(length <= sequence_length for length in used_lengths.values())
    assert (
        sequence_length * len(used_lengths) - sum(used_lengths.values())
        < sequence_length
    )


@given(st.lists(st.lists(st.integers(0, 7))))
def test_most_frequent_hash_per_text_breaks_ties_by_smallest_value(texts):
    hashes = np.array(sum(texts, []), np.uint64) << 61
    actual = most_frequent_hash_per_text(
        hashes, lengths_to_offsets(np.array(list(map(len, texts)), int)), bits=3
    )
    assert actual.tolist() == [
        max(sorted(text), key=text.count, default=0) for text in texts
    ]
