"""An isolation forest (Liu, Ting and Zhou, 2008), which detects anomalies as points isolated by few random splits."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees, one per row: node ``i`` has children ``2i`` and ``2i + 1``, and 1 is the root.

    Branches that end early are padded with left children, so that every traversal has the same depth.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 per row of ``points``. Above 0.5 means a shorter path than average."""
        num_trees, num_leaves = self.path_lengths.shape
        tree_idx = np.arange(num_trees)
        point_idx = np.arange(len(points))[:, None]
        node = np.ones((len(points), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                points[point_idx, self.features[tree_idx, node]]
                > self.splits[tree_idx, node]
            )
        return 2 ** (
            -self.path_lengths[tree_idx, node - num_leaves].mean(axis=1)
            / self.usual_length
        )


def fit_isolation_forest(
    points: np.ndarray, trees: int, points_per_tree: int
) -> IsolationForest:
    """Fit each tree on its own random subsample, limiting its depth to that of a balanced tree."""
    rng = np.random.default_rng(0)
    sample_size = min(points_per_tree, len(points))
    max_depth = max(sample_size - 1, 1).bit_length()
    features = np.zeros((trees, 2**max_depth), np.int64)
    splits = np.full((trees, 2**max_depth), np.inf)
    path_lengths = np.zeros((trees, 2**max_depth))
    for tree in range(trees):
        stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
        while stack:
            node, samples = stack.pop()
            depth = node.bit_length() - 1
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                path_lengths[tree, (node << max_depth - depth) - 2**max_depth] = (
                    depth + _average_path_length(len(samples))
                )
                continue
            features[tree, node] = splittable_features[
                rng.integers(len(splittable_features))
            ]
            values = samples[:, features[tree, node]]
            splits[tree, node] = rng.uniform(values.min(), values.max())
            right_mask = values > splits[tree, node]
            stack += [
                (2 * node, samples[~right_mask]),
                (2 * node + 1, samples[right_mask]),
            ]
    return IsolationForest(
        features, splits, path_lengths, max(_average_path_length(sample_size), 1.0)
    )


def _average_path_length(num_points: int) -> float:
    """Return the expected depth at which random splits isolate one of ``num_points`` points."""
    return 2 * sum(1 / size for size in range(2, num_points + 1))
