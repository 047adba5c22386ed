"""Quality filtering with two fixed thresholds, then an isolation forest over text statistics.

The forest is trained on the statistics of good documents, so it needs no per-statistic thresholds.
Labelled documents are then used to calibrate a single threshold on its anomaly score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.llm.arrays import find_in_sorted, offsets_to_row_indices, row_sums
from stagewarden.llm.isolation_forest import IsolationForest
from stagewarden.llm.labelled import sample_labelled_documents, resolve_labels
from stagewarden.llm.tasks import Columns, apply_text_udf, ship_package
from stagewarden.llm.words import Spans, TextBatch, compute_ngram_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Number of equal-width anomaly score bins used in the threshold search.
_SCORE_STEPS = 1000
_SCORING_BATCH_SIZE = 512


def _line_counts(batch: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = batch.lines()
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_indices = offsets_to_row_indices(lines.bounds)[has_words]
    _, first_indices = np.unique(
        lines.hashes[has_words] + row_indices.view(np.uint64), return_index=True
    )
    counts = np.bincount(row_indices, minlength=len(batch))
    return counts, counts - np.bincount(
        row_indices[first_indices], minlength=len(batch)
    )


def _count_repeated_words(words: Spans) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    hashes, is_complete = compute_ngram_hashes(words, REPEAT_WINDOW)
    ngram_keys = hashes + offsets_to_row_indices(words.bounds).view(np.uint64)
    sorted_keys = np.sort(ngram_keys[is_complete])
    repeated_keys = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = np.flatnonzero(
        is_complete & (find_in_sorted(repeated_keys, ngram_keys) >= 0)
    )
    is_covered = np.zeros(len(ngram_keys), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return row_sums(is_covered, words.bounds)


def text_statistics(texts: pa.Array) -> Columns:
    batch = TextBatch(texts)
    words = batch.words()
    n_lines, n_dup_lines = _line_counts(batch, words)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(
            batch.in_word() & batch.starts_character(), batch.bounds
        ),
        "n_symbols": row_sums(batch.among(SYMBOLS), batch.bounds),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": row_sums(
            (batch.data >= ord("A")) & (batch.data <= ord("Z")), batch.bounds
        ),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the full-text ``STATISTICS`` and ``base_failed`` for each input row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` of them are in repeated n-grams. Null text gets all-zero counts and
    fails. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    counts = apply_text_udf(
        text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    stats_df = docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return stats_df.withColumn("base_failed", base_failed)


def _anomaly_features() -> list[Column]:
    """Return the forest's features: mean word length and symbol, uppercase and repeat ratios."""
    ratios = (
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
    )
    return [
        F.zeroifnull(F.try_divide(numerator, denominator))
        for numerator, denominator in ratios
    ]


def _anomaly_score(forest: IsolationForest) -> Column:
    ship_package()
    forest_bc = SparkSession.active().sparkContext.broadcast(forest)

    def score_anomalies(*feature_arrays: pa.Array) -> pa.Array:
        features = np.column_stack(feature_arrays)
        batches = np.array_split(features, len(features) // _SCORING_BATCH_SIZE + 1)
        return pa.array(
            np.concatenate([forest_bc.value.anomaly(batch) for batch in batches])
        )

    return F.arrow_udf(score_anomalies, "double")(*_anomaly_features())


def best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """Return the rejection threshold that minimizes errors, given each class's score histogram.

    Ties resolve to the middle candidate. Returns infinity if no threshold beats keeping every row.
    """
    error_deltas = np.cumsum((good - bad)[::-1])[::-1]
    if error_deltas.min() >= 0:
        return np.inf
    best_bins = np.flatnonzero(error_deltas == error_deltas.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


@dataclass(frozen=True)
class AnomalyRule:
    """Rejects documents whose anomaly score is at or above the threshold."""

    forest: IsolationForest
    threshold: float


def calibrate_anomaly_rule(
    stats_df: DataFrame, labels_df: DataFrame, max_labelled: int = 20_000, seed: int = 0
) -> AnomalyRule:
    """Fit the forest on up to ``max_labelled`` good rows and tune the threshold on all labels.

    ``labels_df`` has ``doc_id`` and ``label`` (0 for bad documents). Null and conflicting labels
    are ignored. Only rows that pass the base rules are used, since the rest are already rejected.
    Unless both classes are present, the rule rejects nothing. ``stats_df`` is scanned twice.
    """
    passing_df = stats_df.where("NOT base_failed")
    feature_cols = _anomaly_features()
    labelled_df = passing_df.join(resolve_labels(labels_df), "doc_id")
    has_good_label = F.col("label") > 0
    features_df = passing_df.withColumn("point", F.array(feature_cols))
    sample_df = sample_labelled_documents(
        features_df,
        "point",
        resolve_labels(labels_df).where(has_good_label),
        max_labelled,
    )
    features = np.reshape(
        [row.point for row in sorted(sample_df.collect())], (-1, len(feature_cols))
    )
    forest = IsolationForest.grow(features, seed=seed)
    histograms = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    if len(features):
        binned_df = labelled_df.select(
            has_good_label.alias("good"), F.floor(_anomaly_score(forest) * _SCORE_STEPS)
        )
        for is_good, score_bin, count in binned_df.groupBy(1, 2).count().collect():
            histograms[int(is_good), score_bin] = count
    return AnomalyRule(forest, best_threshold(good=histograms[1], bad=histograms[0]))


def apply_quality_rules(stats_df: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Add ``anomaly`` and ``kept`` to the output of :func:`rule_statistics`, without a shuffle.

    Existing columns with these names are overwritten, so rows can be rescored with a new rule.
    """
    passes_rules = ~F.col("base_failed") & (F.col("anomaly") < rule.threshold)
    return stats_df.withColumn("anomaly", _anomaly_score(rule.forest)).withColumn(
        "kept", passes_rules
    )
