"""Isolation forest (Liu, Ting and Zhou, 2008): random splits isolate outliers sooner than inliers.

Features must be on the same scale, because each node picks its split feature with probability
proportional to the feature's range (Guha et al., 2016). This avoids wasting splits on near-constant
features and gives a simple rule for out-of-sample points: the probability that a split would have
isolated such a point follows from how far it lies outside the node's bounding box.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Small subsamples contain few points from any one anomaly cluster, which reduces masking.
SAMPLES_PER_TREE = 64
_MAX_DEPTH = 6


@dataclass(frozen=True)
class _Node:
    """A tree node with its bounding box and either a split or, for a leaf, the expected remaining depth."""

    least: np.ndarray
    most: np.ndarray
    depth_below: float
    feature: int = 0
    split: float = 0.0
    children: tuple[_Node, ...] = ()

    @classmethod
    def grow(
        cls, points: np.ndarray, rng: np.random.Generator, depth: int = 0
    ) -> _Node:
        mins = points.min(axis=0)
        maxs = points.max(axis=0)
        ranges = maxs - mins
        if depth == _MAX_DEPTH or not ranges.any():
            return cls(mins, maxs, _average_path_length(len(points)))
        feature = rng.choice(len(ranges), p=ranges / ranges.sum())
        threshold = rng.uniform(mins[feature], maxs[feature])
        right_mask = points[:, feature] > threshold
        children = tuple(
            cls.grow(points[mask], rng, depth + 1) for mask in (~right_mask, right_mask)
        )
        return cls(mins, maxs, 0.0, feature, threshold, children)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point, starting from this node."""
        if not (self.children and len(points)):
            return np.full(len(points), self.depth_below)
        child_lengths = np.empty(len(points))
        right_mask = points[:, self.feature] > self.split
        for mask, child in zip((~right_mask, right_mask), self.children, strict=True):
            child_lengths[mask] = child.path_lengths(points[mask])
        expanded_range_sums = (
            np.maximum(points, self.most) - np.minimum(points, self.least)
        ).sum(axis=1)
        return 1 + child_lengths * (self.most - self.least).sum() / expanded_range_sums


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, with the average path length used to normalize scores."""

    trees: tuple[_Node, ...]
    usual_length: float

    @classmethod
    def grow(cls, points: np.ndarray, trees: int, seed: int) -> IsolationForest:
        """Fit each tree on its own random subsample. With fewer than two points, the forest is empty."""
        rng = np.random.default_rng(seed)
        sample_size = min(len(points), SAMPLES_PER_TREE)
        subsamples = (
            rng.choice(len(points), sample_size, replace=False)
            for _ in range(trees if sample_size > 1 else 0)
        )
        return cls(
            tuple(_Node.grow(points[indices], rng) for indices in subsamples),
            _average_path_length(sample_size),
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Score each point from 0 to 1. Inliers score about 0.5 or less, and shorter paths score higher."""
        if not self.trees:
            return np.full(len(points), 0.5)
        mean_lengths = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_lengths / self.usual_length)


def _average_path_length(n_points: int) -> float:
    """Return the average number of random splits needed to isolate one of `n_points` points."""
    return 2 * sum(1 / count for count in range(2, n_points + 1))
