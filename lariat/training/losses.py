"""Loss functions. Any smooth, convex, non-negative function of an example's score is supported."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np


class Loss(Protocol):
    """The interface that a loss function must implement for training.

    Attributes:
        smoothness: an upper bound on the second derivative with respect to the score.
        is_quadratic: whether the second derivative always equals that bound.
    """

    smoothness: float
    is_quadratic: bool

    def total(self, labels: np.ndarray, scores: np.ndarray) -> float:
        """Return the loss summed over the given examples."""

    def residuals(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the negative derivative of each example's loss with respect to its score."""


@dataclass(frozen=True)
class SquaredLoss:
    """Half the squared error."""

    smoothness = 1.0
    is_quadratic = True

    def total(self, labels: np.ndarray, scores: np.ndarray) -> float:
        return np.square(labels - scores).sum() / 2

    def residuals(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return labels - scores


@dataclass(frozen=True)
class LogisticLoss:
    """Logistic loss, `ln(1 + exp(-label * score))`, for labels in {-1, +1}."""

    smoothness = 0.25
    is_quadratic = False

    def total(self, labels: np.ndarray, scores: np.ndarray) -> float:
        return np.logaddexp(0.0, -labels * scores).sum()

    def residuals(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return labels * np.exp(-np.logaddexp(0.0, labels * scores))


SQUARED = SquaredLoss()
LOGISTIC = LogisticLoss()
