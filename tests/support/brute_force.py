"""Brute-force reference implementations of what the library computes at scale."""

from itertools import product


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def area_under_roc(rows):
    """Compute ROC AUC from (label, score) rows by comparing every positive-negative pair."""
    positives = [score for label, score in rows if label]
    negatives = [score for label, score in rows if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )
    return u_statistic / (len(positives) * len(negatives))


def sum_squared_distances(points):
    """Return the sum of squared distances from the points to their centroid."""
    centroid = [sum(axis) / len(points) for axis in zip(*points)]
    return sum(
        (value - mean) ** 2 for point in points for value, mean in zip(point, centroid)
    )
