"""An isolation forest (Liu, Ting and Zhou, 2008) trained on inliers only.

Random splits isolate an anomaly in few steps. A standard tree cannot distinguish a point far
outside its sample from the sample's most extreme value. Here each node stores its value range, and
an out-of-range point terminates there with the probability that a split over the extended range
would have isolated it. The path length is the expected value under these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path_length(num_points: int) -> float:
    """Return the mean leaf depth of a random binary tree over ``num_points`` points."""
    return 2 * float(np.sum(1 / np.arange(2, num_points + 1)))


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one array row per tree; node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    splits: np.ndarray
    # Path length added by each node: 1 for a split, the expected remaining depth for a leaf.
    steps: np.ndarray
    normal_length: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        trees: int = 128,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        num_nodes = 2 << max(sample_size - 1, 0).bit_length()
        features = rng.integers(points.shape[1], size=(trees, num_nodes))
        lows, highs, splits, steps = np.zeros((4, trees, num_nodes))
        for tree in range(trees):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, samples = stack.pop()
                if len(samples) < 2 or 2 * node >= num_nodes:
                    steps[tree, node] = expected_path_length(len(samples))
                    continue
                values = samples[:, features[tree, node]]
                low, high = values.min(), values.max()
                split = rng.uniform(low, high)
                lows[tree, node], highs[tree, node], splits[tree, node] = (
                    low,
                    high,
                    split,
                )
                steps[tree, node] = 1
                right_mask = values > split
                stack += [
                    (2 * node, samples[~right_mask]),
                    (2 * node + 1, samples[right_mask]),
                ]
        return cls(
            features,
            lows,
            highs,
            splits,
            steps,
            max(expected_path_length(sample_size), 1),
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score, from near 0 (typical) to 1 (no split needed)."""
        trees, num_nodes = self.steps.shape
        tree_offsets = np.arange(trees) * num_nodes
        node = np.ones((len(points), trees), np.intp)
        reach_prob = np.ones(node.shape)
        lengths = np.zeros(node.shape)
        for _ in range(num_nodes.bit_length() - 1):
            flat_index = tree_offsets + node
            lengths += reach_prob * self.steps.take(flat_index)
            values = np.take_along_axis(points, self.features.take(flat_index), axis=1)
            low = self.lows.take(flat_index)
            high = self.highs.take(flat_index)
            extended = np.maximum(high, values) - np.minimum(low, values)
            reach_prob *= np.divide(
                high - low, extended, out=np.ones(node.shape), where=extended > 0
            )
            node = 2 * node + (values > self.splits.take(flat_index))
        return np.exp2(-lengths.mean(axis=1) / self.normal_length)
