"""Tests for the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stagewarden.llm import jaccard_join, queries
from stagewarden.llm.jaccard_join import drop_near_duplicates, jaccard_components
from stagewarden.llm.prefix_tree import OrderedSet, similar_sets
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support.results import assert_same_rows, collect_rows, collect_sorted_tuples


def brute_force_jaccard_join(rows, n=5, percent=75):
    def build_shingles(text):
        words = words_of(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        starts = range(max(len(words) - n + 1, 1)) if words else ()
        return {tuple(words[start : start + n]) for start in starts}

    shingle_sets = [build_shingles(row[1]) for row in rows]
    link_counts = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": min(
                {rows[member][0] for member in component} - {None}, default=None
            ),
            "n_links": count,
        }
        for row, shingles, component, count in zip(
            rows, shingle_sets, components, link_counts
        )
    ]


def apply_random_edits(rng, words, n_edits, vocabulary):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
    return words


@given(st.lists(st.tuples(st.integers(1, 255), st.integers(0, 2))), st.integers(1, 100))
def test_similar_sets_matches_brute_force(set_specs, percent):
    sets = [
        OrderedSet(n, bits, bits.bit_count() + n_unique)
        for n, (bits, n_unique) in enumerate(set_specs)
    ]
    overlaps = {(a, b): (a.bits & b.bits).bit_count() for a, b in combinations(sets, 2)}
    assert sorted(similar_sets(sets, sets, percent)) == [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (a.size + b.size - overlap)
    ]


@pytest.mark.parametrize(
    ("n", "percent", "tuning"),
    [
        (5, 75, {}),
        (1, 60, {"hot_holders": 60, "part_weight": 6000, "waves": 3}),
        (2, 50, {"part_weight": 3000, "waves": 1}),
    ],
)
def test_components_match_brute_force_on_chained_edits(spark, n, percent, tuning):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(12 * n + 14)]
    texts = [rng.choices(vocabulary, k=rng.randrange(2, 16 * n)) for _ in range(25)]
    while len(texts) < 400:
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randrange(5), vocabulary)
        )
    rows = list(zip(rng.sample(range(-500, 500), 400), map(" ".join, texts)))
    components_df = jaccard_components(
        make_documents_df(spark, rows), n, percent, **tuning
    )
    assert_same_rows(
        collect_rows(components_df), brute_force_jaccard_join(rows, n, percent)
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(9)
    assignment_counts = []
    original_search = jaccard_join._search_tiles
    base_words = generate_text(rng, 200).split()
    texts = [apply_random_edits(rng, base_words, 1, [f"typo{i}"]) for i in range(500)]
    rows = list(
        enumerate(
            [*map(" ".join, texts), *(generate_text(rng, 60) for _ in range(100))]
        )
    )

    def search_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_search(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_search_tiles", search_spy)
    components_df = jaccard_components(
        make_documents_df(spark, rows), hot_holders=100, part_weight=10_000
    )
    assert_same_rows(collect_rows(components_df), brute_force_jaccard_join(rows))
    assert assignment_counts[0] < 50


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    boundary_rows = [
        (30, "a b c d e f g h"),
        (31, "A B c d e f g"),
        (32, "a b c d e f g Ä i"),
        (33, "One"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        (34, EDGE_CASE_DOCUMENTS[8][1] + " and more"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(
        collect_rows(jaccard_components(docs_df)), brute_force_jaccard_join(rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")]
    assert ids == [None, -5, *range(9), 20, 20, 30, 32]


def test_keeps_one_row_per_component_with_duplicate_texts_and_rows(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 12) for _ in range(200)]
    rows = [(doc_id, rng.choice(texts)) for doc_id in range(500)]
    rows += rows[:40]
    component_ids = sorted(
        {(row["component_id"],) for row in brute_force_jaccard_join(rows)}
    )
    assert (
        collect_sorted_tuples(
            drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
        )
        == component_ids
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_components_match_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    components_df = queries.near_duplicate_components(spark, str(data_dir))
    assert_same_rows(collect_rows(components_df), brute_force_jaccard_join(rows))
