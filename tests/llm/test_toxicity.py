"""Tests for toxicity scoring by maximum-scoring segments. The insults are made-up words."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagewarden.llm import queries
from stagewarden.llm.segments import ExtremeValueLaw, maximal_segments
from stagewarden.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tests.support.results import collect_rows, collect_sorted_tuples

INSULTS = ("blargh", "snürkwit", "grobble")


def reference_max_scoring_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[a:b])) <= 0:
        return []
    return [
        *reference_max_scoring_segments(scores, start, a),
        (a, b, total),
        *reference_max_scoring_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == reference_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_p_values_match_empirical_tail_probabilities():
    rng = np.random.default_rng(0)
    texts = np.where(
        rng.random((4000, 400)) < 0.004, rng.exponential(2, (4000, 400)), -1
    )
    segment_scores = [
        [segment.score for segment in maximal_segments(text)] for text in texts
    ]
    distribution = ExtremeValueLaw.fit(np.concatenate(segment_scores), texts.size)
    for score in (2.0, 8.0):
        observed = np.mean(
            [max(scores, default=0) >= score for scores in segment_scores]
        )
        assert np.exp(distribution.log_p_values(score, 400)) == pytest.approx(
            observed, rel=0.2
        )


def test_lexicon_stores_log_odds_for_all_words_above_thresholds(spark):
    rng = random.Random(3)
    toxic_words = [f"r{i}" for i in range(60_000)]
    clean_words = [f"m{i}" for i in range(60_000)]
    rows = [
        (n, " ".join(rng.sample(toxic_words if n < 6 else clean_words, 60_000)))
        for n in range(24)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 6)) for n, _ in rows])
    model = train_toxicity_model(make_documents_df(spark, rows), labels_df)
    # Each toxic word and its stem occur in all six toxic texts, which contain a quarter of all keys.
    assert len(model.lexicon.keys) == 2 * len(toxic_words)
    ((passage,),) = model.assess(pa.array([" ".join(toxic_words)]))[
        "passages"
    ].to_pylist()
    assert passage["score"] == pytest.approx(
        len(toxic_words) * math.log((6 / 0.25 + 2) / 2), rel=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)

    def make_text(is_toxic):
        insults = rng.choices(INSULTS, k=3) if is_toxic else ["", "", ""]
        return " ".join(f"{generate_text(rng, 30)} {insult}" for insult in insults)

    rows = [(doc_id, make_text(doc_id % 8 == 0)) for doc_id in range(100, 700)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]
    edge_case_labels = [(None, 1), (0, 1), (3, None), (20, 0), (20, 0), (4, 0), (4, 1)]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels)
    )


def test_locates_all_toxic_passages_including_at_end_of_long_text(spark, model):
    rng = random.Random(6)
    text = (
        f"😀 İ {generate_text(rng, 50)} “Grobble, blargh”! {generate_text(rng, 30_000)}"
    )
    text += " SNÜRKWIT lo blargh grobble"
    toxic, clean = sorted(
        collect_rows(
            score_toxicity(
                make_documents_df(spark, [(1, text), (2, generate_text(rng, 30_000))]),
                model,
            )
        ),
        key=lambda row: row["doc_id"],
    )
    passage_texts = [
        text[passage["start"] : passage["end"]] for passage in toxic["passages"]
    ]
    assert passage_texts == ["Grobble, blargh", "SNÜRKWIT lo blargh grobble"]
    assert toxic["score"] > 0.9 and clean["score"] < 0.1 and not clean["passages"]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_edge_cases_and_empty_input_are_non_toxic_with_and_without_labels(
    spark, model, rows
):
    docs_df = make_documents_df(spark, rows)
    for fitted_model in (
        model,
        train_toxicity_model(docs_df, make_labels_df(spark, [])),
    ):
        scored_df = score_toxicity(docs_df, fitted_model)
        assert collect_sorted_tuples(scored_df, "doc_id") == collect_sorted_tuples(
            docs_df, "doc_id"
        )
        assert all(
            0 <= score < 0.5 for (score,) in collect_sorted_tuples(scored_df, "score")
        )


def test_predicts_held_out_labels_without_leakage(spark, sample_root, tmp_path):
    data_dir = sample_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    scored_df = queries.toxicity_scores(spark, str(tmp_path)).join(labels_df, "doc_id")
    # Exclude low-quality texts: corruption often destroys the words their label was based on.
    outcomes = collect_sorted_tuples(
        scored_df.where("held_out AND quality = 1"), "toxic", "predicted"
    )
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.95 * (true_pos + false_neg) and false_pos <= 0.05 * true_pos
