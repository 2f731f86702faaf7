"""Regularisers. Their methods operate on the features of one partition, identified by `ids` in ascending order."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from lariat.operators.models import DEFAULT_L1_RATIO, DEFAULT_REG_PARAM
from lariat.training.arrays import safe_divide, dense_rank, sum_by_key

# Sentinel feature id that `ElasticNet` leaves unpenalised; real ids start at 0.
INTERCEPT = -(2**62)

ProximalStep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Penalty(Protocol):
    """Regulariser interface used in training. `neg_gradient` is the negative gradient of the mean loss.

    Attributes:
        group_size: the penalty is a sum over groups of this many consecutive feature ids.
        is_sparse: whether the penalty sets weights to exactly 0.
    """

    group_size: int
    is_sparse: bool

    def value(self, ids: np.ndarray, weights: np.ndarray) -> float:
        """Evaluate the penalty at the given weights."""

    def proximal_step(self, ids: np.ndarray, curvature: np.ndarray) -> ProximalStep:
        """Return the proximal update `(weights, neg_gradient) -> new weights` for a diagonal `curvature`."""

    def pressure(self, ids: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
        """Return each gradient magnitude as a multiple of the threshold at which a weight becomes non-zero."""

    def dual_terms(
        self, ids: np.ndarray, neg_gradient: np.ndarray
    ) -> tuple[float, float]:
        """Return the factor by which `neg_gradient` exceeds the conjugate's domain, and the conjugate's value."""

    def unpenalised(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unpenalised features."""


@dataclass(frozen=True)
class ElasticNet:
    """`reg_param * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / 2)`: lasso at `l1_ratio` 1 and ridge at 0."""

    reg_param: float = DEFAULT_REG_PARAM
    l1_ratio: float = DEFAULT_L1_RATIO

    group_size = 1

    def __post_init__(self):
        if not 0 <= self.reg_param < math.inf:
            raise ValueError(
                f"reg_param must be finite and not negative, got {self.reg_param}"
            )
        if not 0 <= self.l1_ratio <= 1:
            raise ValueError(f"l1_ratio must lie between 0 and 1, got {self.l1_ratio}")

    @property
    def l1_strength(self) -> float:
        """The multiplier of `sum|w|`."""
        return self.reg_param * self.l1_ratio

    @property
    def l2_strength(self) -> float:
        """The multiplier of `sum(w^2) / 2`."""
        return self.reg_param * (1 - self.l1_ratio)

    @property
    def is_sparse(self) -> bool:
        return self.l1_strength > 0

    def strengths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1 and L2 strength of each feature."""
        is_penalised = (ids != INTERCEPT).astype(np.float64)
        return self.l1_strength * is_penalised, self.l2_strength * is_penalised

    def value(self, ids: np.ndarray, weights: np.ndarray) -> float:
        l1, l2 = self.strengths(ids)
        return l1 @ np.abs(weights) + l2 @ np.square(weights) / 2

    def proximal_step(self, ids: np.ndarray, curvature: np.ndarray) -> ProximalStep:
        l1, l2 = self.strengths(ids)
        lower = -l1
        scale = safe_divide(curvature > 0, curvature + l2)

        def soft_threshold(weights: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
            target = curvature * weights + neg_gradient
            return (target - np.minimum(np.maximum(target, lower), l1)) * scale

        return soft_threshold

    def pressure(self, ids: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
        return safe_divide(
            np.abs(neg_gradient), self.strengths(ids)[0], otherwise=np.inf
        )

    def dual_terms(
        self, ids: np.ndarray, neg_gradient: np.ndarray
    ) -> tuple[float, float]:
        l1, l2 = self.strengths(ids)
        if self.l1_ratio == 1:
            return safe_divide(np.abs(neg_gradient), l1).max(initial=0.0), 0.0
        return (
            0.0,
            safe_divide(
                np.square(np.maximum(np.abs(neg_gradient) - l1, 0.0)), 2 * l2
            ).sum(),
        )

    def unpenalised(self, ids: np.ndarray) -> np.ndarray:
        return (ids == INTERCEPT) | (self.reg_param == 0)


@dataclass(frozen=True)
class GroupLasso:
    """`reg_param` times the summed Euclidean norms of the groups `floor(feature_id / group_size)`."""

    reg_param: float
    group_size: int

    is_sparse = True

    def __post_init__(self):
        if not 0 < self.reg_param < math.inf:
            raise ValueError(
                f"reg_param must be finite and positive, got {self.reg_param}"
            )
        if self.group_size < 1:
            raise ValueError(f"group_size must be at least 1, got {self.group_size}")

    def value(self, ids: np.ndarray, weights: np.ndarray) -> float:
        return self.reg_param * _group_norms(self._groups(ids), weights).sum()

    def proximal_step(self, ids: np.ndarray, curvature: np.ndarray) -> ProximalStep:
        # Group soft-thresholding has a closed form only if all features in a group share the same curvature.
        groups = self._groups(ids)
        max_curvature = np.zeros(len(ids))
        np.maximum.at(max_curvature, groups, curvature)
        group_curvature = max_curvature[groups] * (curvature > 0)
        scale = safe_divide(1.0, group_curvature)

        def soft_threshold_groups(
            weights: np.ndarray, neg_gradient: np.ndarray
        ) -> np.ndarray:
            target = group_curvature * weights + neg_gradient
            shrink_factors = 1 - self.reg_param / np.maximum(
                _group_norms(groups, target), self.reg_param
            )
            return target * shrink_factors[groups] * scale

        return soft_threshold_groups

    def pressure(self, ids: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
        groups = self._groups(ids)
        return _group_norms(groups, neg_gradient)[groups] / self.reg_param

    def dual_terms(
        self, ids: np.ndarray, neg_gradient: np.ndarray
    ) -> tuple[float, float]:
        return self.pressure(ids, neg_gradient).max(initial=0.0), 0.0

    def unpenalised(self, ids: np.ndarray) -> np.ndarray:
        return np.zeros(len(ids), dtype=bool)

    def _groups(self, ids: np.ndarray) -> np.ndarray:
        return dense_rank(ids // self.group_size)


def _group_norms(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.sqrt(sum_by_key(groups, np.square(values)))
