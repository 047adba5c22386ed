"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    # Cumulative score just before the segment and at its end.
    low: float
    high: float
    # Index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, ordered by position.

    Implements the linear-time scan of Ruzzo and Tompa, "A Linear Time Algorithm for Finding All
    Maximal Scoring Subsequences" (1999).
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for index, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_index = index, len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.low < low:
                if prev.high >= high:
                    break
                start, low = prev.start, prev.low
                del candidates[prev_index:]
            prev_index = prev.lower
        candidates.append(_Candidate(start, index + 1, low, high, prev_index))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in non-toxic text.

    A text of n tokens is expected to have ``rate * n * exp(-decay * s)`` segments scoring at least
    s, so its top score follows a Gumbel distribution. See Karlin and Altschul, "Methods for
    Assessing the Statistical Significance of Molecular Sequence Features" (1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, segment_scores: np.ndarray, num_tokens: int) -> ExtremeValueLaw:
        """Fit on all segments of non-toxic texts, smoothed with one pseudo-observation.

        The pseudo-observation corresponds to a decay of 1, as expected for true log-odds scores.
        """
        count = len(segment_scores) + 1
        return cls(count / (num_tokens + 1), count / (float(segment_scores.sum()) + 1))

    def log_p_values(self, scores: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return the log p-value of each segment score for a non-toxic text of the same length."""
        log_expected = np.log(self.rate * token_counts) - self.decay * scores
        exact_log_p = np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        return np.minimum(exact_log_p, log_expected)
