"""Tests for rule statistics and the isolation forest. Low-quality texts are deliberately corrupted."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewarden.llm import queries
from stagewarden.llm.isolation_forest import IsolationForest
from stagewarden.llm.quality_rules import (
    AnomalyRule,
    apply_quality_rules,
    calibrate_anomaly_rule,
    rule_statistics,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    words_of,
)
from tests.support.results import collect_sorted_tuples

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.none() | st.text("aaé#😀   \n\n\r", max_size=60)))
@settings(deadline=None, max_examples=300)
def test_text_statistics_match_reference_counts(texts):
    statistics = text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(statistics[name] for name in BASE_METRICS))) == list(
        map(counted, texts)
    )


def reference_path_length(forest, tree, point, node=1):
    """Recursively compute the expected path length of a point in one tree."""
    if node >= forest.steps.shape[1]:
        return 0
    value = point[forest.features[tree, node]]
    low = forest.lows[tree, node]
    high = forest.highs[tree, node]
    distance = max(low - value, value - high, 0)
    isolation_prob = distance / (high - low + distance) if distance else 0
    child_length = reference_path_length(
        forest, tree, point, 2 * node + int(value > forest.splits[tree, node])
    )
    return forest.steps[tree, node] + (1 - isolation_prob) * child_length


def reference_isolation_depth(forest, tree, point, samples):
    """Compute a training point's isolation depth by replaying the splits on the training sample."""
    node, depth = 1, 0
    while len(samples) > 1 and 2 * node < forest.steps.shape[1]:
        feature, split = forest.features[tree, node], forest.splits[tree, node]
        goes_right = point[feature] > split
        samples = [
            sample for sample in samples if (sample[feature] > split) == goes_right
        ]
        node = 2 * node + int(goes_right)
        depth = depth + 1
    return depth + sum(2 / count for count in range(2, len(samples) + 1))


def test_anomaly_scores_match_reference_tree_traversal():
    rng = np.random.default_rng(5)
    points = np.column_stack(
        [rng.normal(size=50), rng.integers(3, size=50), np.ones(50)]
    )
    unseen_points = rng.normal(1, 2, size=(30, 3))
    forest = IsolationForest.grow(points, trees=12)

    def score(lengths):
        return 2 ** -(np.mean(lengths) / sum(2 / count for count in range(2, 51)))

    train_depths = [
        [reference_isolation_depth(forest, tree, point, points) for tree in range(12)]
        for point in points
    ]
    unseen_depths = [
        [reference_path_length(forest, tree, point) for tree in range(12)]
        for point in unseen_points
    ]
    assert forest.anomaly(points) == pytest.approx(list(map(score, train_depths)))
    assert forest.anomaly(unseen_points) == pytest.approx(
        list(map(score, unseen_depths))
    )


def test_calibrated_threshold_minimizes_errors_and_new_rule_overwrites_verdicts(spark):
    rng = random.Random(6)
    symbol_counts = [rng.randrange(40) if i % 3 == 0 else 0 for i in range(240)]
    texts = [
        generate_text(rng, 120).replace(" ", "# ", n_symbols)
        for n_symbols in symbol_counts
    ]
    labels = [(n_symbols < 10) != (rng.random() < 0.05) for n_symbols in symbol_counts]
    stats_df = rule_statistics(make_documents_df(spark, enumerate(texts)))
    rule = calibrate_anomaly_rule(
        stats_df, make_labels_df(spark, enumerate(map(int, labels)))
    )
    verdicts_df = apply_quality_rules(stats_df, rule)
    results = collect_sorted_tuples(verdicts_df, "doc_id", "anomaly", "kept")
    errors = [
        sum((anomaly < step / 1000) != labels[doc_id] for doc_id, anomaly, _ in results)
        for step in range(1002)
    ]
    assert (
        0
        < sum(kept != labels[doc_id] for doc_id, _, kept in results)
        == min(errors)
        < errors[-1]
    )

    lenient_df = apply_quality_rules(verdicts_df, AnomalyRule(rule.forest, np.inf))
    assert lenient_df.columns == verdicts_df.columns
    assert lenient_df.where("kept").count() == len(texts)


def test_anomaly_score_increases_with_distance_beyond_training_range():
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=2000), np.zeros(2000)]
    )
    test_points = np.array([[0, 0], [2.5, 0], [6, 0], [60, 0], [0, 1]], float)
    *scores, constant_feature_score = IsolationForest.grow(points).anomaly(test_points)
    assert scores == sorted(scores) and scores[0] < 0.5 and constant_feature_score > 0.8


def test_base_rules_at_boundary_values(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["echo"] * n_repeated])

    docs_df = make_documents_df(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)]
        ),
    )
    actual = collect_sorted_tuples(rule_statistics(docs_df), "doc_id", "base_failed")
    assert actual == [(0, True), (1, False), (2, False), (3, True)]


def test_forest_rejects_corruption_type_missing_from_labels(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, 150) for _ in range(460)]
    texts[400:440] = [text.replace(" ", "## ") for text in texts[400:440]]
    texts[440:] = [text.upper().replace(" ", "WWWWWWWW ") for text in texts[440:]]
    labels = [
        *((n, 1) for n in range(200)),
        *((n, 0) for n in range(400, 420)),
        (300, None),
    ]
    stats_df = rule_statistics(make_documents_df(spark, enumerate(texts)))
    rule = calibrate_anomaly_rule(stats_df, make_labels_df(spark, labels))
    verdicts_df = apply_quality_rules(stats_df, rule)
    assert collect_sorted_tuples(verdicts_df.where("NOT kept"), "doc_id") == [
        (n,) for n in range(400, 460)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_only_base_rules_reject_without_negative_labels(spark, rows):
    stats_df = rule_statistics(make_documents_df(spark, rows))
    rule = calibrate_anomaly_rule(
        stats_df, make_labels_df(spark, [(8, 1), (8, 1), (None, 0)])
    )
    verdicts = collect_sorted_tuples(
        apply_quality_rules(stats_df, rule), *BASE_METRICS, "kept", "base_failed"
    )
    assert [row[:5] for row in verdicts] == sorted(counted(text) for _, text, _ in rows)
    assert all(kept != failed for *_, kept, failed in verdicts)


def test_statistics_and_verdict_accuracy_on_sample_data(spark, sample_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir)
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(verdicts_df, "doc_id", *BASE_METRICS) == [
        (doc_id, *counted(text)) for doc_id, text in texts
    ]
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    outcomes = collect_sorted_tuples(
        labelled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert sum(quality != kept for quality, kept in outcomes) <= 0.01 * len(outcomes)
