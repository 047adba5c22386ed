"""A quality classifier that predicts graded ratings by ordinal regression on hashed text features.

Each word contributes two features to a shared hash space: the word itself and its shape. The shape
combines the classes of its first, middle and last bytes, its length bucket, and whether it repeats
the previous word. A feature's value is ``sqrt(count / word count)``, which normalises for length.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.llm.arrays import from_list_array, mix64, to_list_array
from stagewarden.llm.labelled import sample_labelled_documents
from stagewarden.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from stagewarden.llm.tasks import Columns, apply_text_udf
from stagewarden.llm.words import Spans, TextBatch, count_hashes_per_text
from stagewarden.storage.scratch import scratch_scope

FEATURE_BITS = 18

GRADE_SCHEMA = "expected_grade double, tail_probability double, kept boolean"

# Lowercase, uppercase, digit and non-ASCII bytes each form one class; every other byte has its own.
_BYTE_CLASSES = np.minimum(np.arange(256), 0x80)
for _alphabet in (ascii_lowercase, ascii_uppercase, digits):
    _BYTE_CLASSES[list(_alphabet.encode())] = ord(_alphabet[0])

_LENGTH_CLASSES = np.array([length.bit_length() for length in range(33)])


def _shape_hashes(words: Spans) -> np.ndarray:
    is_repeat = np.append(words.hashes == np.roll(words.hashes, 1), False)
    is_repeat[words.bounds] = False
    shapes = (
        2 * _LENGTH_CLASSES.take(words.ends - words.starts, mode="clip")
        + is_repeat[:-1]
    )
    for position in (words.starts, (words.starts + words.ends) >> 1, words.ends - 1):
        shapes = shapes << 8 | _BYTE_CLASSES.take(words.batch.data[position])
    return mix64(shapes.view(np.uint64))


def hashed_features(texts: pa.Array) -> SparseRows:
    words = TextBatch(texts).words()
    hashes = np.column_stack([words.hashes, _shape_hashes(words)]).ravel()
    columns, counts, offsets = count_hashes_per_text(
        hashes, 2 * words.bounds, FEATURE_BITS
    )
    frequencies = counts / np.repeat(np.diff(words.bounds), np.diff(offsets))
    return SparseRows(columns, np.sqrt(frequencies, dtype=np.float32), offsets)


def _feature_lists(texts: pa.Array) -> Columns:
    features = hashed_features(texts)
    return {
        "columns": to_list_array(features.columns.astype(np.int32), features.bounds),
        "values": to_list_array(features.values, features.bounds),
    }


def train_quality_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_labelled: int = 8000,
    penalty: float = 0.05,
) -> OrdinalModel:
    """Fit the classifier on the full text of at most ``max_labelled`` rated documents.

    ``ratings`` holds ``doc_id`` and a ``label`` from 0 (worst) to ``n_grades - 1``. Null, conflicting
    and out-of-range ratings are ignored; if none remain, all grades are equally likely. Texts are
    hashed on the executors, and only the sample's features are collected to the driver for fitting.
    """
    with scratch_scope():
        valid_ratings = ratings.where(F.col("label").between(0, n_grades - 1))
        features_col = apply_text_udf(
            _feature_lists, "columns array<int>, values array<float>"
        )
        sample = (
            sample_labelled_documents(docs, "text", valid_ratings, max_labelled)
            .select("doc_id", "label", features_col.alias("hashed"))
            .select("doc_id", "label", "hashed.*")
            .toArrow()
            .sort_by("doc_id")
        )
    pa.default_memory_pool().release_unused()
    columns, offsets = from_list_array(sample["columns"])
    features = SparseRows(columns, from_list_array(sample["values"])[0], offsets)
    return fit_ordinal(
        features, 1 << FEATURE_BITS, sample["label"].to_numpy(), n_grades, penalty
    )


def predict_grade(
    model: OrdinalModel, min_grade: int = 1, min_probability: float = 0.5
) -> Column:
    """Score the ``text`` column and return a struct matching ``GRADE_SCHEMA``.

    ``tail_probability`` is P(grade >= ``min_grade``), and a text is ``kept`` if that is at least
    ``min_probability``. Texts that are null or have no words get grade 0 and are never kept. Texts
    are never split, so worker memory grows with the longest one.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"min_grade must be from 1 to {len(model.thresholds)}, not {min_grade}."
        )
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        features = hashed_features(texts)
        has_words = np.diff(features.bounds) > 0
        tail_probabilities = broadcast_model.value.tails(features) * has_words[:, None]
        pass_probability = tail_probabilities[:, min_grade - 1].copy()
        return {
            "expected_grade": tail_probabilities.sum(axis=1),
            "tail_probability": pass_probability,
            "kept": has_words & (pass_probability >= min_probability),
        }

    return apply_text_udf(predict_batch, GRADE_SCHEMA)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, **predict_kwargs
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_grade` fields for every row, without a shuffle.

    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    graded = docs.select(
        "doc_id", predict_grade(model, **predict_kwargs).alias("grade")
    )
    return graded.select("doc_id", "grade.*")


def drop_low_quality(
    docs: DataFrame, model: OrdinalModel, **predict_kwargs
) -> DataFrame:
    """Filter to rows that :func:`predict_grade` marks ``kept``, with all columns and no shuffle."""
    return docs.where(predict_grade(model, **predict_kwargs)["kept"])
