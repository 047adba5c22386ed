"""Tests for exact deduplication and its Bloom filter pre-pass."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stagewarden.llm import queries
from stagewarden.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_candidate_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    run_duckdb_query,
    words_of,
)
from tests.support.results import assert_same_rows, collect_rows, collect_sorted_tuples


def test_exact_copies_query_matches_duckdb(spark, sample_dir):
    expected = run_duckdb_query("exact_copies", sample_dir, "documents")
    assert_same_rows(collect_rows(queries.exact_copies(spark, sample_dir)), expected)


def test_random_and_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    groups = defaultdict(list)
    expected = Counter()
    rows = [
        (rng.randrange(300), "".join(rng.choices("aé😀 \t\n\xa0", k=4)))
        for _ in range(400)
    ]
    rows += [row[:2] for row in EDGE_CASE_DOCUMENTS]
    for doc_id, text in rows:
        digest = sha256("".join(words_of(text)).encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    for digest, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        expected.update(
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        )
    assert (
        Counter(
            collect_sorted_tuples(mark_exact_duplicates(make_documents_df(spark, rows)))
        )
        == expected
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    docs = make_documents_df(
        spark, [(1, "ab"), (3, "a\x0bb"), (2, " ab"), (None, "a b"), (4, "a\u00a0b")]
    )
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    marked = mark_exact_duplicates(docs)
    deduplicated = drop_exact_duplicates(docs)
    assert marked.count() == len(EDGE_CASE_DOCUMENTS)
    assert collect_sorted_tuples(marked.where("keep_id = 2"), "doc_id") == [
        (None,),
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(marked.where("doc_id = 20"), "kept") == [
        (False,),
        (True,),
        (True,),
    ]
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id") == collect_sorted_tuples(
        marked.where("kept"), "doc_id"
    )
    assert set(collect_sorted_tuples(deduplicated)) <= set(collect_sorted_tuples(docs))


def test_dropping_duplicates_does_not_rehash_text(spark, capsys):
    deduplicated = drop_exact_duplicates(
        make_documents_df(spark, [(1, "ab"), (2, "a b"), (3, "c")])
    )
    deduplicated.explain()
    assert "sha2(" not in capsys.readouterr().out
    assert collect_sorted_tuples(deduplicated, "doc_id") == [(2,), (3,)]


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


@pytest.mark.parametrize(("filter_bytes", "most_mistaken"), [(1 << 20, 100), (1, 500)])
def test_bloom_filter_has_no_false_negatives_and_unique_rows_skip_shuffle(
    spark, capsys, filter_bytes, most_mistaken
):
    value = F.expr(
        "CASE WHEN id < 20000 THEN 0 WHEN id < 22000 THEN id DIV 2 ELSE id END"
    )
    df = spark.range(60_000).select(
        "id", F.sha2(value.cast("string"), 256).alias("text_sha256")
    )
    candidates, unique_docs = split_candidate_duplicates(df, filter_bytes)
    assert unique_docs.agg(F.min("id")).first()[0] >= 22_000
    assert (
        22_000
        <= candidates.count()
        == 60_000 - unique_docs.count()
        <= 22_000 + most_mistaken
    )
    unique_docs.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
