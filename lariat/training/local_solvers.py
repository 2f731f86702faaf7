"""The per-round subproblem of a feature partition, and solvers that update all its weights at once.

A local solver is any function that maps a `Subproblem` to new weights. It need not be exact: the
global objective never increases as long as the solver does not increase `Subproblem.value`.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np

from lariat.training.arrays import safe_divide
from lariat.training.curvature import Curvature
from lariat.training.penalties import ElasticNet, Penalty

_ROUNDING_TOLERANCE = 1e-14
_SINGULARITY_TOLERANCE = 1e-12
_CYCLES = 50
_GRADIENT_STEPS_PER_CYCLE = 100
_NEWTON_STEPS_PER_CYCLE = 10


@dataclass(frozen=True)
class Subproblem:
    """Minimise `-pull.d + d'(curvature)d / 2 + penalty(weights + d)` over the weight update `d`.

    Attributes:
        feature_ids: the part's feature ids, ascending; all vectors follow this order.
        weights: the current weights of those features.
        pull: the negative gradient of the mean loss at those weights.
        curvature: the loss's curvature, scaled up so that the updates of all parts can be summed safely.
        penalty: the regulariser.
        visits: the indices of the features that coordinate methods should update, in order.
    """

    feature_ids: np.ndarray
    weights: np.ndarray
    pull: np.ndarray
    curvature: Curvature
    penalty: Penalty
    visits: np.ndarray

    def pull_at(self, weights: np.ndarray) -> np.ndarray:
        """Return the negative gradient of the smooth terms at the given weights."""
        return self.pull - self.curvature.times(weights - self.weights)

    def moved_to(self, weights: np.ndarray) -> "Subproblem":
        """Return an equivalent subproblem that starts from the given weights."""
        return replace(self, weights=weights, pull=self.pull_at(weights))

    def value(self, weights: np.ndarray) -> float:
        """Evaluate the subproblem's objective at the given weights."""
        smooth_term = (
            -(weights - self.weights) @ (self.pull + self.pull_at(weights)) / 2
        )
        return smooth_term + self.penalty.value(self.feature_ids, weights)


LocalSolver = Callable[[Subproblem], np.ndarray]


def solve_each_model(
    solver: LocalSolver,
    feature_ids: np.ndarray,
    weights: np.ndarray,
    neg_gradients: np.ndarray,
    curvatures: Iterable[Curvature],
    penalties: Iterable[Penalty],
) -> np.ndarray:
    """Solve one subproblem per model over the same features. Arrays are indexed by (feature, model)."""
    update_order = np.arange(len(feature_ids))
    models = zip(
        weights.T.copy(), neg_gradients.T.copy(), curvatures, penalties, strict=True
    )
    return np.array(
        [solver(Subproblem(feature_ids, *model, update_order)) for model in models]
    ).T


def proximal_gradient(
    problem: Subproblem, iterations: int = 50, tolerance: float = 0.05
) -> np.ndarray:
    """Run accelerated proximal gradient descent on all features at once. Supports any penalty.

    Stops once a step is shorter than `tolerance` times the first. Uses adaptive restart: the momentum
    is reset whenever it is not a descent direction (O'Donoghue and Candes, 2015).
    """
    bound = problem.curvature.diagonal_bound()
    prox_step = problem.penalty.proximal_step(problem.feature_ids, bound)
    weights = lookahead = prox_step(problem.weights, problem.pull)
    threshold = bound @ (
        np.square(tolerance * (weights - problem.weights))
        + np.square(_ROUNDING_TOLERANCE * weights)
    )
    momentum_steps = 0
    for _ in range(iterations):
        new_weights = prox_step(lookahead, problem.pull_at(lookahead))
        step = new_weights - lookahead
        delta = new_weights - weights
        scaled_step = bound * step
        momentum_steps = momentum_steps + 1 if scaled_step @ delta > 0 else 0
        weights = new_weights
        lookahead = new_weights + momentum_steps / (momentum_steps + 3) * delta
        if scaled_step @ step <= threshold:
            break
    return weights


def normal_equations(problem: Subproblem) -> np.ndarray:
    """Solve the normal equations for few features and an `ElasticNet` without L1. Features may be collinear."""
    l2 = problem.penalty.strengths(problem.feature_ids)[1]
    delta = _solve_symmetric(
        problem.curvature.as_matrix() + np.diag(l2), problem.pull - l2 * problem.weights
    )
    return np.where(problem.curvature.sq_norms > 0, problem.weights + delta, 0.0)


def solve_precisely(problem: Subproblem, tolerance: float) -> np.ndarray:
    """Solve a small subproblem until the gradient step shrinks to `tolerance` times its initial length.

    For an elastic net, gradient steps find the signs of the weights and Newton steps their magnitudes,
    so that nearly collinear features do not slow convergence.
    """
    if not isinstance(problem.penalty, ElasticNet):
        return proximal_gradient(
            problem, _CYCLES * _GRADIENT_STEPS_PER_CYCLE, tolerance
        )
    if not problem.penalty.is_sparse:
        return normal_equations(problem)
    hessian = problem.curvature.as_matrix()
    bound = problem.curvature.diagonal_bound()
    prox_step = problem.penalty.proximal_step(problem.feature_ids, bound)
    threshold = (
        tolerance**2
        * bound
        @ np.square(prox_step(problem.weights, problem.pull) - problem.weights)
    )
    for _ in range(_CYCLES):
        problem = problem.moved_to(
            proximal_gradient(problem, _GRADIENT_STEPS_PER_CYCLE, tolerance)
        )
        problem = problem.moved_to(_newton_steps(problem, hessian))
        step = prox_step(problem.weights, problem.pull) - problem.weights
        if bound @ np.square(step) <= threshold + bound @ np.square(
            _ROUNDING_TOLERANCE * problem.weights
        ):
            break
    return problem.weights


def _newton_steps(problem: Subproblem, hessian: np.ndarray) -> np.ndarray:
    """Minimise over the non-zero weights with their signs fixed; a weight that reaches 0 leaves the active set."""
    l1, l2 = problem.penalty.strengths(problem.feature_ids)
    weights = problem.weights.copy()
    for _ in range(_NEWTON_STEPS_PER_CYCLE):
        active = np.flatnonzero(weights)
        neg_gradient = problem.pull_at(weights) - l1 * np.sign(weights) - l2 * weights
        delta = _solve_symmetric(
            hessian[np.ix_(active, active)] + np.diag(l2[active]), neg_gradient[active]
        )
        overshoot = np.where(l1[active] > 0, -delta / weights[active], 0.0)
        max_overshoot = overshoot.max(initial=1.0)
        weights[active] = np.where(
            overshoot == max_overshoot, 0.0, weights[active] + delta / max_overshoot
        )
        if max_overshoot == 1:
            break
    return (
        weights
        if problem.value(weights) <= problem.value(problem.weights)
        else problem.weights
    )


def _solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system after scaling it to a unit diagonal (Jacobi scaling)."""
    scale = safe_divide(1.0, np.sqrt(matrix.diagonal()))
    return scale * np.linalg.solve(
        matrix * np.outer(scale, scale) + _SINGULARITY_TOLERANCE * np.eye(len(scale)),
        rhs * scale,
    )
