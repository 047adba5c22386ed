"""Cumulative-link regression: P(grade >= k) = sigmoid(weights . features - thresholds[k - 1]).

See McCullagh, "Regression Models for Ordinal Data" (1980). With two grades this is logistic
regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from stagewarden.llm.arrays import row_sums

# Compute products in batches of this many rows to keep temporary arrays small.
_ROW_BATCH_SIZE = 256

# Stop fitting when a step's expected improvement falls below this fraction of the loss.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def _blocks(self) -> Iterator[tuple[int, np.ndarray, slice]]:
        for start_row in range(0, len(self.bounds), _ROW_BATCH_SIZE):
            offsets = self.bounds[start_row : start_row + _ROW_BATCH_SIZE + 1]
            yield start_row, offsets - offsets[0], slice(offsets[0], offsets[-1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            row_sums(weights.take(self.columns[block]) * self.values[block], offsets)
            for _, offsets, block in self._blocks()
        ]
        return np.concatenate(sums)

    def weighted_column_sums(
        self, row_weights: np.ndarray, n_columns: int
    ) -> np.ndarray:
        sums = np.zeros(n_columns)
        for start_row, offsets, block in self._blocks():
            entry_weights = np.repeat(
                row_weights[start_row : start_row + len(offsets) - 1], np.diff(offsets)
            )
            np.add.at(sums, self.columns[block], entry_weights * self.values[block])
        return sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights shared by all grades, with increasing thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probabilities P(grade >= k) for each row, for k = 1, 2, and so on."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` to ``TOLERANCE`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    loss, gradient = objective(params)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    while True:
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * gradient_delta
        direction *= scale
        for step, gradient_delta, curvature in history:
            direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
        while (expected_decrease := -gradient @ direction) > TOLERANCE * loss:
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return params
        gradient_delta = new_gradient - gradient
        if (curvature := direction @ gradient_delta) > 0:
            history.append((direction, gradient_delta, curvature))
            scale = curvature / (gradient_delta @ gradient_delta)
        params = params + direction
        loss = new_loss
        gradient = new_gradient


def fit_ordinal(
    features: SparseRows,
    n_features: int,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> OrdinalModel:
    """Fit zero-based ``grades`` by maximum likelihood with an L2 ``penalty`` on the weights.

    One all-zero row is added per grade to keep the thresholds finite and distinct when a grade has
    no examples. With no training rows, all grades are equally likely.
    """
    n_rows = len(grades)
    grades = np.concatenate([grades, np.arange(n_grades)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        gaps = np.diff(cutpoints)[grades]
        if gaps.min() <= 0:
            return np.inf, params
        scores = np.pad(features.times(weights), (0, n_grades))
        logit_below = cutpoints[grades] - scores
        logit_above = scores - cutpoints[grades + 1]
        gap_factor = -np.expm1(-gaps)
        loss = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )
        gap_grad = 1 / gap_factor - 1
        lower_grad = sigmoid(logit_below) + gap_grad
        upper_grad = -sigmoid(logit_above) - gap_grad
        weight_grad = features.weighted_column_sums(
            -(lower_grad + upper_grad)[:n_rows], n_features
        )
        threshold_grad = (
            np.bincount(grades, lower_grad)[1:] + np.bincount(grades, upper_grad)[:-1]
        )
        gradient = np.concatenate([weight_grad + penalty * weights, threshold_grad])
        return loss.sum() + penalty * (weights @ weights) / 2, gradient

    grades_below = np.arange(1, n_grades)
    initial_params = np.concatenate(
        [np.zeros(n_features), np.log(grades_below / (n_grades - grades_below))]
    )
    fitted_params = _minimize(objective, initial_params)
    return OrdinalModel(fitted_params[:n_features], fitted_params[n_features:])
