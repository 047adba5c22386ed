"""Toxicity scoring based on maximal-scoring segments.

Each token is scored by the log-odds that it comes from a toxic text, smoothed by a Dirichlet prior.
A linear scan finds every maximal-scoring passage. An extreme value distribution, fitted to the
passages of non-toxic texts, converts a passage's score to a p-value adjusted for text length.
Significant passages are summed into an evidence feature, which a logistic curve maps to a
probability. Both fits use out-of-fold scores, from lexicons trained without the scored text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from stagewarden.llm.labelled import sample_labelled_documents
from stagewarden.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from stagewarden.llm.segments import ExtremeValueLaw, maximal_segments
from stagewarden.llm.tasks import CHUNK_BYTES, Columns, map_chunks, apply_text_udf
from stagewarden.llm.words import (
    Spans,
    TextBatch,
    count_hashes_per_text,
    min_hash_per_text,
    compute_ngram_hashes,
)
from stagewarden.storage.scratch import materialize, scratch_scope

FOLDS = 5
KEY_BITS = 48
# Length of the prefix used as a token's stem, so that rare forms of a word share their counts.
STEM_BYTES = 6
# Dirichlet prior pseudocount per word, split between the classes in proportion to their sizes.
PRIOR_TEXTS = 2.0
# Minimum log-odds and likelihood-ratio statistic for a word to be included in the lexicon.
MIN_LOG_ODDS = 1.0
MIN_G_STATISTIC = 12.0
CHANCE_EXAMPLES = 100

TOXICITY_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, p_value: double>>"


def _tokenize(texts: pa.Array) -> Spans:
    return TextBatch(pc.utf8_lower(texts)).terms()


def _word_and_stem_hashes(tokens: Spans) -> np.ndarray:
    stems = Spans(
        tokens.batch, tokens.starts, np.minimum(tokens.ends, tokens.starts + STEM_BYTES)
    )
    return np.column_stack([tokens.hashes, ~stems.hashes]).ravel()


@dataclass(frozen=True)
class Passages:
    """The maximal segments of a batch: first and last token indices, scores and per-text offsets."""

    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray
    bounds: np.ndarray


def _compute_log_odds(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's log-odds and whether it meets the lexicon thresholds."""
    class_priors = (totals + 1.0) / (totals + 1.0).sum()
    log_odds = np.diff(np.log(counts / class_priors + PRIOR_TEXTS), axis=1).ravel()
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    return log_odds, (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)


@dataclass(frozen=True)
class Lexicon:
    """Sorted toxic word and stem keys with their log-odds, plus a final out-of-vocabulary value."""

    keys: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
        """Fit on non-toxic and toxic document ``counts`` per key; ``totals`` sums over all keys."""
        log_odds, is_toxic = _compute_log_odds(counts, totals)
        oov_log_odds = np.diff(np.log1p(-counts[is_toxic].sum(axis=0) / (totals + 1.0)))
        return cls(keys[is_toxic], np.concatenate([log_odds[is_toxic], oov_log_odds]))

    def passages(self, tokens: Spans) -> Passages:
        keys = (_word_and_stem_hashes(tokens) >> (64 - KEY_BITS)).view(np.int64)
        key_log_odds = self.log_odds[find_in_sorted(self.keys, keys)]
        scores = (key_log_odds[0::2] + key_log_odds[1::2]) / 2
        passage_rows = []
        for text_index in np.flatnonzero(row_sums(scores > 0, tokens.bounds)):
            start, end = tokens.bounds[text_index : text_index + 2]
            segments = maximal_segments(scores[start:end])
            passage_rows += [
                (start + seg.start, start + seg.end - 1, seg.score) for seg in segments
            ]
        first_tokens, last_tokens, passage_scores = np.reshape(passage_rows, (-1, 3)).T
        offsets = np.searchsorted(first_tokens, tokens.bounds)
        return Passages(
            first_tokens.astype(np.intp),
            last_tokens.astype(np.intp),
            passage_scores.copy(),
            offsets,
        )


def _evidence_features(
    neg_log_p: np.ndarray, offsets: np.ndarray, significance: float
) -> SparseRows:
    """Return, per text, log1p of the summed -log p of its significant passages, or else its best."""
    evidence = row_sums(
        np.where(neg_log_p >= -np.log(significance), neg_log_p, 0), offsets
    )
    np.maximum.at(evidence, offsets_to_row_indices(offsets), neg_log_p)
    return SparseRows(
        np.zeros(len(evidence), np.intp), np.log1p(evidence), np.arange(len(offsets))
    )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueLaw
    curve: OrdinalModel
    significance: float

    def assess(self, texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        candidates = self.lexicon.passages(tokens)
        text_indices = offsets_to_row_indices(candidates.bounds)
        neg_log_p = -self.law.log_p_values(
            candidates.scores, np.diff(tokens.bounds)[text_indices]
        )
        score = self.curve.tails(
            _evidence_features(neg_log_p, candidates.bounds, self.significance)
        ).ravel()

        # Lowercasing maps characters one-to-one, so character offsets match the original text.
        continuation_bytes = np.flatnonzero(~tokens.batch.starts_character())
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                tokens.batch.bounds[text_indices],
                tokens.starts[candidates.firsts],
                tokens.ends[candidates.lasts],
            )
        )
        fields = [
            start - text_start,
            end - text_start,
            candidates.scores,
            np.exp(-neg_log_p),
        ]
        passages = pa.StructArray.from_arrays(
            fields, ["start", "end", "score", "p_value"]
        )
        is_significant = neg_log_p >= -np.log(self.significance)
        offsets = lengths_to_offsets(row_sums(is_significant, candidates.bounds))
        return {
            "score": score,
            "passages": to_list_array(passages.filter(is_significant), offsets),
        }


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one text per MinHash and class, so near-duplicates cannot dominate, and assign folds."""

    def compute_minhash(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        return {
            "least": min_hash_per_text(
                compute_ngram_hashes(tokens, 5)[0], tokens.bounds
            ).view(np.int64)
        }

    return (
        sample.withColumn(
            "family", apply_text_udf(compute_minhash, "least long")["least"]
        )
        .groupBy("family", (F.col("label") > 0).cast("int").alias("toxic"))
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod("family", F.lit(FOLDS)))
    )


def _count_keys(examples: pa.RecordBatch) -> Columns:
    """Compute the document frequency of each word or stem by fold and class."""
    tokens = _tokenize(examples["text"])
    keys, _, offsets = count_hashes_per_text(
        _word_and_stem_hashes(tokens), 2 * tokens.bounds, KEY_BITS
    )
    cells = 2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy()
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    row_offsets = np.arange(len(unique_keys) + 1) * 2 * FOLDS
    counts = np.bincount(
        row_offsets[key_indices] + np.repeat(cells, np.diff(offsets)),
        minlength=row_offsets[-1],
    )
    return {
        "key": unique_keys,
        "counts": to_list_array(counts.astype(np.int32), row_offsets),
    }


def _training_counts_by_fold(
    key_counts: pa.Table | pa.RecordBatch, totals: np.ndarray
) -> list[tuple]:
    """Return ``(counts, totals)`` for all examples, followed by one pair per held-out fold."""
    counts = from_list_array(key_counts["counts"])[0].reshape(-1, FOLDS, 2)
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=0)
    training_splits = [
        (all_counts - counts[:, fold], all_totals - totals[fold])
        for fold in range(FOLDS)
    ]
    return [(all_counts, all_totals), *training_splits]


def _fit_lexicons(examples: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all examples, and one per fold with that fold held out."""
    sums = F.array([F.sum(F.col("counts")[cell]) for cell in range(2 * FOLDS)])
    sums = F.transform(sums, F.zeroifnull).alias("counts")
    chunk_counts = map_chunks(
        examples, _count_keys, "key long, counts array<int>", 2 * CHUNK_BYTES
    )
    key_counts = materialize(chunk_counts.groupBy("key").agg(sums))
    totals = np.reshape(key_counts.agg(sums).first().counts, (FOLDS, 2))
    non_toxic, toxic = (
        sum(F.col("counts")[2 * fold + label] for fold in range(FOLDS))
        for label in (0, 1)
    )
    toxic_fraction = float(totals[:, 1].sum() / max(totals.sum(), 1))
    residual = (toxic - toxic_fraction * (toxic + non_toxic)) / F.sqrt(
        toxic + non_toxic
    )
    candidates = key_counts.where((toxic > 1) & (residual > 0))

    def filter_lexicon_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                np.any(
                    [
                        _compute_log_odds(*split)[1]
                        for split in _training_counts_by_fold(batch, totals)
                    ],
                    0,
                )
            )

    table = (
        candidates.mapInArrow(filter_lexicon_keys, candidates.schema)
        .toArrow()
        .sort_by("key")
    )
    keys = table["key"].to_numpy()
    full_lexicon, *fold_lexicons = (
        Lexicon.fit(keys, *split) for split in _training_counts_by_fold(table, totals)
    )
    return full_lexicon, fold_lexicons


def _score_out_of_fold_passages(
    examples: DataFrame, lexicons: Sequence[Lexicon]
) -> pa.Table:
    """Return each example's ``toxic`` label, ``tokens`` count and out-of-fold passage ``scores``."""

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        fold_results = []
        for fold, lexicon in enumerate(lexicons):
            rows = chunk.filter(pc.equal(chunk["fold"], fold))
            tokens = _tokenize(rows["text"])
            passages = lexicon.passages(tokens)
            lengths = pa.array(np.diff(tokens.bounds))
            scores = to_list_array(passages.scores, passages.bounds)
            fold_results.append((rows["family"], rows["toxic"], lengths, scores))
        columns = map(pa.concat_arrays, zip(*fold_results))
        return dict(zip(("family", "toxic", "tokens", "scores"), columns))

    schema = "family long, toxic int, tokens long, scores array<double>"
    return map_chunks(examples, score_chunk, schema).toArrow().sort_by("family")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most ``max_labelled`` labelled documents.

    ``labels`` contains ``doc_id`` and a ``label`` that is 1 for toxic and 0 for non-toxic. Null and
    conflicting labels are ignored; without toxic examples no score reaches 0.5. Words are counted
    on the executors, and all that meet the lexicon thresholds are collected to the driver. A
    passage is significant if its p-value is at most ``significance``.
    """
    with scratch_scope():
        sample = sample_labelled_documents(docs, "text", labels, max_labelled)
        examples = materialize(_deduplicate_examples(sample))
        lexicon, fold_lexicons = _fit_lexicons(examples)
        out_of_fold = _score_out_of_fold_passages(examples, fold_lexicons)
    toxic = out_of_fold["toxic"].to_numpy()
    token_counts = out_of_fold["tokens"].to_numpy()
    scores, offsets = from_list_array(out_of_fold["scores"])
    text_indices = offsets_to_row_indices(offsets)
    null_distribution = ExtremeValueLaw.fit(
        scores[toxic[text_indices] == 0], int(token_counts[toxic == 0].sum())
    )
    neg_log_p = -null_distribution.log_p_values(scores, token_counts[text_indices])
    # P-values are uniform under the null hypothesis. Synthetic negatives, evenly spaced down to the
    # significance level, keep the curve low in that range even if few real examples fall there.
    synthetic_neg_log_p = -np.log(np.linspace(significance, 1, CHANCE_EXAMPLES))
    offsets = np.append(offsets, offsets[-1] + 1 + np.arange(CHANCE_EXAMPLES))
    evidence = _evidence_features(
        np.append(neg_log_p, synthetic_neg_log_p), offsets, significance
    )
    curve = fit_ordinal(
        evidence, 1, np.pad(toxic, (0, CHANCE_EXAMPLES)), n_grades=2, penalty=0.1
    )
    return ToxicityModel(lexicon, null_distribution, curve, significance)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and all significant ``passages`` for each row.

    A passage spans the zero-based code points ``[start, end)``. The score depends only on the full
    text. Null and empty texts have no passages and get the same score as any text without passages.
    Ties between overlapping passages go to the shortest. Duplicate rows are preserved, other
    columns are ignored, empty input gives empty output, and no shuffle is needed. Texts are never
    split, so worker memory grows with the longest one.
    """
    scored = docs.select(
        "doc_id", apply_text_udf(model.assess, TOXICITY_SCHEMA).alias("toxicity")
    )
    return scored.select("doc_id", "toxicity.*")
