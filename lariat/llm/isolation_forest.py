"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, stored one per array row. Node `i` has children `2i + 1` and `2i + 2`.

    Attributes:
        features: the feature index that each node splits on.
        cuts: the split thresholds; larger values go right. Thresholds are infinite once a path has ended.
        path_lengths: the expected path length for each node in the last level.
        usual_length: the average path length of a random tree with the same sample size, used to normalize scores.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        n_trees: int,
        tree_rows: int,
        seed: int,
    ) -> "IsolationForest":
        """Fit each tree on a sample of up to `tree_rows` points. The training points should be inliers.

        Thresholds are drawn from the bounds `low` to `high`, narrowed by earlier splits, rather than from the range
        of the points. This lets a feature that barely varies among inliers still isolate a distant outlier.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        depth = max(tree_rows - 1, 1).bit_length()
        features = np.zeros((n_trees, 2**depth - 1), np.intp)
        thresholds = np.full(features.shape, np.inf)
        lengths = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            stack = [
                (
                    0,
                    0,
                    points[rng.choice(len(points), sample_size, replace=False)],
                    low,
                    high,
                )
            ]
            while stack:
                node, level, rows, lower, upper = stack.pop()
                if level == depth or len(rows) <= 1:
                    lengths[tree, ((node + 1) << (depth - level)) - 2**depth] = (
                        level + _average_path_length(len(rows))
                    )
                    continue
                feature = features[tree, node] = rng.integers(len(low))
                threshold = thresholds[tree, node] = rng.uniform(
                    lower[feature], upper[feature]
                )
                is_right = rows[:, feature] > threshold
                feature_mask = np.arange(len(low)) == feature
                stack.append(
                    (
                        2 * node + 1,
                        level + 1,
                        rows[~is_right],
                        lower,
                        np.where(feature_mask, threshold, upper),
                    )
                )
                stack.append(
                    (
                        2 * node + 2,
                        level + 1,
                        rows[is_right],
                        np.where(feature_mask, threshold, lower),
                        upper,
                    )
                )
        return cls(
            features, thresholds, lengths, max(_average_path_length(sample_size), 1.0)
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Points with shorter paths score higher."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(points), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(points, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.cuts[trees, node])
        return 2 ** -(
            self.path_lengths[trees, node - n_internal].mean(axis=1) / self.usual_length
        )


def _average_path_length(n_points: int) -> float:
    """Return the average number of random splits needed to isolate one of `n_points` points."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
