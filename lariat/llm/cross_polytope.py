"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is pseudo-randomly rotated and hashed to the nearest signed axis. A table's bucket id combines several
such hashes. Besides its primary bucket, a vector probes the next-closest buckets. The sign bits of additional
rotations form a short sketch, which filters out most false positives within a bucket.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

SKETCH_BITS = 256

# Standard deviations allowed above the expected Hamming distance; about one similar pair in a million exceeds this.
_SKETCH_MARGIN = 5.3
_MIN_WIDTH = 64
_SIGN_FLIP_ROUNDS = 3
_TRIAL_PAIRS = 2000
_MAX_TRIAL_WIDTH = 4096


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH family of `n_tables` hash tables, each with `n_hashes` hashes and `n_probes` probes per vector."""

    n_tables: int
    n_hashes: int
    n_probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_buckets: float,
        dim: int,
        threshold: float,
        recall: float,
        n_probes: int,
        seed: int = 0,
    ) -> "CrossPolytope":
        """Create a family with enough hashes for `n_buckets` and enough tables to reach `recall` at the threshold.

        The per-table collision probability is estimated from random vector pairs of dimension `dim`.
        """
        n_hashes = max(
            1, math.ceil(math.log(max(n_buckets, 1), 2 * _padded_width(dim)))
        )
        single_table = cls(1, n_hashes, n_probes, seed)
        trial_dim = min(max(dim, 2), _MAX_TRIAL_WIDTH)
        left, noise = map(
            normalize_rows,
            np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, trial_dim)),
        )
        noise = normalize_rows(noise - left * (left * noise).sum(axis=1, keepdims=True))
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        left_probes = single_table.buckets(left)[:, 0]
        right_probes = single_table.buckets(right)[:, 0]
        n_collisions = (
            (
                (left_probes == right_probes[:, :1])
                | (right_probes == left_probes[:, :1])
            )
            .any(axis=1)
            .sum()
        )
        miss_rate = 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table, n_tables=max(1, math.ceil(math.log(1 - recall, miss_rate)))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids by vector, table and probe. Probe 0 is the primary bucket; tables use disjoint ids."""
        padded = _to_padded_columns(vectors)
        signs = self._signs(
            0, (self.n_tables, self.n_hashes, _SIGN_FLIP_ROUNDS, len(padded), 1)
        )
        tables = [
            self._probes(padded, flips) * self.n_tables + table
            for table, flips in enumerate(signs)
        ]
        return np.stack(tables, axis=1)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return `SKETCH_BITS` packed bits per vector. Two vectors differ in each bit with probability angle / pi."""
        padded = _to_padded_columns(vectors)
        signs = self._signs(
            1, (math.ceil(SKETCH_BITS / len(padded)), _SIGN_FLIP_ROUNDS, len(padded), 1)
        )
        return np.packbits(
            np.vstack([_rotate(padded, flips) for flips in signs])[:SKETCH_BITS].T > 0,
            axis=1,
        )

    def _signs(self, stream: int, shape: tuple[int, ...]) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).choice(
            np.float32([-1, 1]), shape
        )

    def _probes(self, columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Return one table's lowest-cost buckets, where cost is the sum of squared gaps to the best axis scores."""
        width, n_vectors = columns.shape
        buckets = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for flips in signs:
            rotated = _rotate(columns, flips)
            scores = np.vstack([rotated, -rotated]).T
            axes = np.argpartition(-scores, self.n_probes - 1, axis=1)[
                :, : self.n_probes
            ]
            gaps = scores.max(axis=1, keepdims=True) - np.take_along_axis(
                scores, axes, axis=1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(n_vectors, -1)
            buckets = (buckets[:, :, None] * (2 * width) + axes[:, None]).reshape(
                n_vectors, -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            buckets = np.take_along_axis(buckets, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return buckets


def max_hamming_distance(threshold: float) -> float:
    """Return a probabilistic upper bound on sketch distance for pairs whose cosine similarity meets the threshold."""
    flip_prob = math.acos(threshold) / math.pi
    return SKETCH_BITS * flip_prob + _SKETCH_MARGIN * math.sqrt(
        SKETCH_BITS * flip_prob * (1 - flip_prob) + 1
    )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    n_rows, result = len(columns), columns
    for level in range(n_rows.bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(columns.shape) / math.sqrt(n_rows)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate(columns: np.ndarray, flips: np.ndarray) -> np.ndarray:
    for flip in flips:
        columns = hadamard_transform(columns * flip)
    return columns


def _to_padded_columns(vectors: np.ndarray) -> np.ndarray:
    padded = np.zeros((_padded_width(vectors.shape[1]), len(vectors)), np.float32)
    padded[: vectors.shape[1]] = normalize_rows(vectors).T
    return padded


def _padded_width(dim: int) -> int:
    return max(_MIN_WIDTH, 1 << (dim - 1).bit_length())
