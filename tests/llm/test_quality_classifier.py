"""Tests for the ordinal quality classifier. Low-quality test texts are deliberately corrupted."""

import math
import random

import numpy as np
import pytest

from stagewarden.llm import queries
from stagewarden.llm.ordinal import SparseRows, fit_ordinal
from stagewarden.llm.quality_classifier import (
    drop_low_quality,
    grade_documents,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    words_of,
)
from tests.support.results import collect_sorted_tuples


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20_000, 2))
    weights = [2.0, -1.0]
    thresholds = [-2.0, 0.5, 1.5]
    grades = np.searchsorted(
        thresholds, points @ weights + rng.logistic(size=len(points))
    )
    features = SparseRows(
        np.tile([0, 1], len(points)), points.ravel(), np.arange(0, 40_001, 2)
    )
    model = fit_ordinal(features, 2, grades, 4, penalty=0.01)
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    assert np.all(
        np.diff(fit_ordinal(features, 2, grades // 3 * 3, 4, 0.01).thresholds) > 0
    )


def test_fit_ordinal_converges_to_optimum_with_poorly_scaled_features():
    def compute_loss(parameters):
        weights = parameters[:30]
        cutpoints = [-math.inf, *parameters[30:], math.inf]
        loss = 0.01 * sum(weights**2) / 2
        for score, grade in zip(points @ weights, grades):
            p_at_least, p_above = (
                1 / (1 + math.exp(cutpoint - score))
                for cutpoint in cutpoints[grade:][:2]
            )
            loss -= math.log(p_at_least - p_above)
        return loss

    # Poorly scaled features need hundreds of iterations. The last three rows are all zeros.
    rng = np.random.default_rng(1)
    scales = np.geomspace(1, 300, 30)
    points = np.vstack([rng.normal(size=(300, 30)) * scales, np.zeros((3, 30))])
    noisy_scores = points[:300] @ (0.4 / scales) + rng.logistic(size=300)
    grades = np.append(np.searchsorted([-1, 1], noisy_scores), [0, 1, 2])
    features = SparseRows(
        np.tile(np.arange(30), 300), points[:300].ravel(), np.arange(301) * 30
    )
    model = fit_ordinal(features, 30, grades[:300], 3, penalty=0.01)
    fitted = np.append(model.weights, model.thresholds)
    step_sizes = 0.01 / np.append(scales, [1, 1])
    min_perturbed_loss = min(
        compute_loss(fitted + sign * step)
        for step in np.diag(step_sizes)
        for sign in (1, -1)
    )
    assert min_perturbed_loss > (1 - 1e-5) * compute_loss(fitted)


@pytest.fixture(scope="module")
def graded():
    """Return (doc_id, text, grade) rows. Lower grades have more uppercase words ending in "!!"."""
    rng = random.Random(7)

    def make_text(grade):
        words = generate_text(rng, 120).split()
        return " ".join(
            f"{word.upper()}!!" if 3 * rng.random() > grade else word for word in words
        )

    return [(100 + i, make_text(i % 4), i % 4) for i in range(800)]


@pytest.fixture(scope="module")
def model(spark, graded):
    docs_df = make_documents_df(
        spark, [row[:2] for row in graded] + EDGE_CASE_DOCUMENTS
    )
    edge_case_labels = [(None, 3), (0, 3), (1, 0), (3, None), (4, 9), (20, 0), (20, 3)]
    labels_df = make_labels_df(
        spark, [(doc_id, grade) for doc_id, _, grade in graded[:600]] + edge_case_labels
    )
    return train_quality_classifier(docs_df, labels_df, n_grades=4, max_labelled=500)


def test_predicts_held_out_grades_and_filters_by_tail_probability(spark, graded, model):
    held_out_df = make_documents_df(spark, [row[:2] for row in graded[600:]])
    predicted_grades = [
        row[1] for row in collect_sorted_tuples(grade_documents(held_out_df, model))
    ]
    assert (
        np.mean(np.abs(np.subtract(predicted_grades, [row[2] for row in graded[600:]])))
        < 0.15
    )
    retained_ids = {
        row[0]
        for row in collect_sorted_tuples(
            drop_low_quality(held_out_df, model, min_grade=2)
        )
    }
    assert (
        len(retained_ids ^ {doc_id for doc_id, _, grade in graded[600:] if grade >= 2})
        <= 4
    )
    with pytest.raises(ValueError, match="min_grade"):
        grade_documents(held_out_df, model, min_grade=4)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_model_without_labels_drops_only_blank_texts(spark, rows):
    docs_df = make_documents_df(spark, rows)
    no_label_model = train_quality_classifier(
        docs_df, make_labels_df(spark, []), n_grades=3
    )
    assert grade_documents(docs_df, no_label_model).dropna(
        subset=["tail_probability"]
    ).count() == len(rows)
    filtered_df = drop_low_quality(docs_df, no_label_model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df) == [
        row for row in collect_sorted_tuples(docs_df) if words_of(row[1])
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_root, tmp_path):
    data_dir = sample_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    grades_df = queries.quality_grades(spark, str(tmp_path))
    outcomes = collect_sorted_tuples(
        grades_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.04 * outcomes.count((0, False))
