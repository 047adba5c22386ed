"""Tests for the HAT-trie, phrase counts and collocations against pure-Python references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewarden.llm import phrase_counts, queries
from stagewarden.llm.collocations import (
    rank_collocations,
    mine_collocations,
    score_phrases,
)
from stagewarden.llm.hat_trie import HatTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support.landing import create_df
from tests.support.results import assert_same_rows, collect_rows, collect_sorted_tuples

WORD_IDS = st.sampled_from([0, 1, 1, 1, 1, 2, 3, 7, 256, 1 << 63, (1 << 64) - 1])


def make_texts_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "lang string, text string", rows).repartition(3)
    )


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(counts, min_count):
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, words), freq in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), other_freq in candidates.items()
            if 100 * other_freq >= 80 * freq
        ):
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            yield lang, phrase, freq, *weakest_split, counts[
                lang, ()
            ], 2_000_000 * freq // sum(weakest_split)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    rows = [
        (rng.choice(["en", "en", "", None]), generate_text(rng, 300, 12))
        for _ in range(40)
    ]
    rows += [("en", "NEW york\tCity; new York Times!ha ha ha ha ha\x0bÄb äb c")] * 7
    return rows + [("und", "ha ha")] + [("de", text) for text in EDGE_CASE_TEXTS * 2]


@given(
    st.lists(st.lists(st.tuples(WORD_IDS, WORD_IDS, WORD_IDS)), max_size=4),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=200)
def test_trie_spills_exact_sorted_counts_for_any_burst_limit(batches, limit):
    trie = HatTrie(3, limit)
    for _ in range(2):
        for batch in batches:
            trie.add(np.array(batch, np.uint64).reshape(-1, 3), np.full(len(batch), 2))
        keys, counts = trie.spill()
        expected = sorted(Counter(2 * sum(batches, [])).items())
        assert list(
            zip(map(tuple, keys.tolist()), counts.tolist())
        ) == expected and not len(trie)


def test_frequent_word_bursts_into_node_and_containers_stay_within_limit():
    keys = np.random.default_rng(6).integers(1, 5000, (3000, 2), np.uint64)
    keys[::3, 0] = 77
    trie = HatTrie(2, limit=100)
    trie.add(keys, np.ones(len(keys), np.int64))
    (node,) = (child for child in trie.children if isinstance(child, HatTrie))
    containers = [child for child in trie.children + node.children if child is not node]
    assert len(node) > 800 and max(map(len, containers)) <= 100


def test_phrases_with_hot_bigram_prefix_are_balanced_across_partitions():
    text = ". ".join(f"of the word{i}" for i in range(4000))
    docs = pa.record_batch({"text": [text], "lang_hash": [1]})
    layout = phrase_counts._EncodingLayout(
        phrase_counts._tokenize_words(docs)[1][:2], 2, 4, partitions=10
    )
    (runs,) = phrase_counts._spill_sorted_runs(layout, 10_000, [docs])
    keys_per_partition = [len(counts) // 8 for counts in runs["counts"].to_pylist()]
    assert sum(keys_per_partition) == 8001 and max(keys_per_partition) < 1000


def test_counts_are_exact_with_spills_rare_words_and_edge_cases(spark, corpus):
    # Add enough distinct words to exhaust the short word IDs.
    rows = corpus + [("xx", " ".join(f"w{i}" for i in range(70_000)))] * 2
    actual = phrase_counts.count_phrases(
        make_texts_df(spark, rows), 4, 2, task_keys=20_000
    ).toArrow()
    langs, words, counts = (column.to_pylist() for column in actual.columns)
    expected = {
        key: count for key, count in reference_counts(rows, 4).items() if count >= 2
    }
    assert len(actual) == len(expected)
    assert dict(zip(zip(langs, map(tuple, words)), counts)) == expected


def test_scoring_subphrase_filtering_and_tie_breaking_match_reference(spark, corpus):
    scored = mine_collocations(make_texts_df(spark, corpus), min_count=7)
    expected = list(reference_collocations(reference_counts(corpus, 4), 7))
    assert collect_sorted_tuples(scored) == sorted(expected)
    ranks, expected_top = Counter(), []
    for lang, *rest in sorted(
        expected, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        expected_top += [(lang, ranks[lang], *rest)] * (ranks[lang] <= 25)
    assert collect_sorted_tuples(rank_collocations(scored, 25)) == sorted(expected_top)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    max_long = (1 << 63) - 1
    counts = {
        (): max_long,
        ("a",): max_long,
        ("b",): max_long - 2,
        ("a", "b"): max_long - 2,
    }
    rows = [("en", list(words), count) for words, count in counts.items()]
    scored = score_phrases(
        create_df(spark, "lang string, words array<string>, count long", rows)
    )
    assert collect_sorted_tuples(scored) == [
        ("en", "a b", max_long - 2, max_long, max_long - 2, max_long, 999_999)
    ]


@pytest.mark.parametrize(
    "rows", [[], [("en", None), ("en", "one, word")]], ids=["none", "words"]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(make_texts_df(spark, rows), min_count=1).count() == 0


def test_top_collocations_query_matches_duckdb(spark, sample_dir):
    expected = run_duckdb_query("top_collocations", sample_dir, "documents")
    assert_same_rows(
        collect_rows(queries.top_collocations(spark, sample_dir)), expected
    )
    assert expected
