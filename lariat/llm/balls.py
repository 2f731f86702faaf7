"""Angular balls around dense vector clusters, sized so that any two vectors in a ball are near duplicates.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of a centroid
are near duplicates of each other. Verifying this takes one dot product per vector instead of one per pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from lariat.llm.cross_polytope import normalize_rows

NO_BALL = -1

# Safety margin, well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Balls:
    """Unit centroids keyed by vector dimension (densest first), and the minimum cosine similarity for membership."""

    centres: dict[int, np.ndarray]
    least_cosine: float

    @classmethod
    def around_crowds(
        cls, samples: Iterable[np.ndarray], threshold: float, fewest: float
    ) -> "Balls":
        """Build a ball around each dense cluster in `samples`, which holds one matrix per vector dimension.

        A cluster needs at least `fewest` vectors whose cosine similarity to its leader is at least `threshold`.
        """
        centroids_by_dim = {
            sample.shape[1]: list(
                _dense_cluster_centroids(normalize_rows(sample), threshold, fewest)
            )
            for sample in samples
        }
        centres = {
            dim: normalize_rows(np.array(centroids))
            for dim, centroids in centroids_by_dim.items()
            if centroids
        }
        return cls(centres, math.cos(math.acos(threshold) / 2) + _MARGIN)

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first ball containing each vector, or `NO_BALL` if there is none."""
        if vectors.shape[1] not in self.centres:
            return np.full(len(vectors), NO_BALL)
        in_ball = (
            normalize_rows(vectors) @ self.centres[vectors.shape[1]].T
            >= self.least_cosine
        )
        return np.where(in_ball.any(axis=1), in_ball.argmax(axis=1), NO_BALL)


def _dense_cluster_centroids(
    unit_vectors: np.ndarray, threshold: float, fewest: float
) -> Iterator[np.ndarray]:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    is_unassigned = np.ones(len(unit_vectors), bool)
    for leader in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        cluster_mask = adjacency[leader] & is_unassigned
        if is_unassigned[leader] and cluster_mask.sum() >= fewest:
            is_unassigned &= ~cluster_mask
            yield unit_vectors[cluster_mask].mean(axis=0)
