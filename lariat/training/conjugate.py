"""Conjugate gradients over all parts, for squared error with an optional ridge penalty.

The convergence rate does not depend on how correlated features are partitioned, and only the core's Gram matrix is formed.
Uses the recurrence of Chronopoulos and Gear (1989), which needs one global reduction per iteration. It is preconditioned
by the core's Gram matrix and by the diagonal elsewhere. Multiple samples are solved as one block-diagonal system.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.training.arrays import safe_divide
from lariat.training.certificates import ROUNDING_TOLERANCE, stationarity_tolerance
from lariat.training.exchange import Exchange, State
from lariat.training.parts import Part
from lariat.training.penalties import ElasticNet
from lariat.training.shard import TOTAL_COLUMNS, DataFit
from lariat.training.shuffles import run_shuffle_chain

# Keeps the preconditioner from amplifying rounding errors when core features are collinear.
_CORE_RIDGE = 1e-8
# Partial sums that each part reports per model: the dot product of the residual and the preconditioned residual,
# the penalty's curvature along the latter, the minimum objective at which the residual is within tolerance, and the penalty.
_N_STATE_ARRAYS = 4


class _CurvatureLoss:
    """Squared error against zero labels, so that `pulls` is the negative Hessian-vector product with the probe vectors."""

    smoothness, is_quadratic = 1.0, True

    def total(self, labels: np.ndarray, scores: np.ndarray) -> float:
        return scores @ scores / 2

    def residuals(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return -scores


@dataclass(frozen=True)
class ConjugateGradients:
    """Conjugate gradient solver for a set of models. Parts in `core_tier` are small enough to solve directly."""

    fit: DataFit
    penalties: Sequence[ElasticNet]
    tolerance: float
    core_tier: int

    def run(self, exchange: Exchange, restart_after: int) -> tuple[DataFrame, int]:
        """Iterate until all models appear converged, up to `restart_after` steps. Return the messages and step count."""
        hessian_fit = replace(self.fit, loss=_CurvatureLoss())
        messages = run_shuffle_chain(
            exchange.step(exchange.opening, self._begin, hessian_fit)
        )
        loss, null_loss, *_ = self._sums(exchange.opening)
        objective_decrease = alpha = prev_gamma = np.zeros(self.fit.n_models)
        for n_steps in range(1, restart_after + 1):
            curvature_loss, _, gamma, penalty_curvature, required_objective, penalty = (
                self._sums(messages)
            )
            if n_steps == 1:
                initial_objective = loss + penalty
            unconverged = required_objective > np.maximum(
                initial_objective - objective_decrease, ROUNDING_TOLERANCE * null_loss
            )
            if not unconverged.any():
                break
            beta = safe_divide(gamma, prev_gamma) * unconverged
            alpha = (
                safe_divide(
                    gamma,
                    2 * curvature_loss
                    + penalty_curvature
                    - beta * safe_divide(gamma, alpha),
                )
                * unconverged
            )
            messages = run_shuffle_chain(
                exchange.step(
                    messages, partial(self._advance, alpha, beta), hessian_fit
                )
            )
            objective_decrease = objective_decrease + alpha * gamma / 2
            prev_gamma = gamma
        return messages, n_steps

    def _sums(self, messages: DataFrame) -> np.ndarray:
        """Aggregate the shards' loss and null loss, then the parts' partial sums, into a (metric, model) array."""
        models = range(self.fit.n_models)
        loss_indices = [
            TOTAL_COLUMNS.index(name) + len(TOTAL_COLUMNS) * model
            for name in ("loss", "null_loss")
            for model in models
        ]
        partial_sums = [F.get("notes", i) for i in range(_N_STATE_ARRAYS * len(models))]
        sums = messages.agg(
            *(F.sum(F.get("totals", i)) for i in loss_indices),
            *map(F.sum, partial_sums)
        ).first()
        return np.array([value or 0.0 for value in sums]).reshape(-1, len(models))

    def _begin(self, part: Part, state: State) -> tuple[np.ndarray, ...]:
        zeros = np.zeros_like(state.weights)
        return self._probe(
            part,
            state.weights,
            state.pulls - self._ridge(part) * state.weights,
            zeros,
            zeros,
        )

    def _advance(
        self, alpha: np.ndarray, beta: np.ndarray, part: Part, state: State
    ) -> tuple[np.ndarray, ...]:
        cg_state = (
            state.probes
            if state.probes.any()
            else np.zeros((len(state.weights), 4 * len(alpha)))
        )
        preconditioned, residual, direction, hessian_product = np.hsplit(cg_state, 4)
        direction = preconditioned + beta * direction
        hessian_product = (
            self._ridge(part) * preconditioned - state.pulls + beta * hessian_product
        )
        return self._probe(
            part,
            state.weights + alpha * direction,
            residual - alpha * hessian_product,
            direction,
            hessian_product,
        )

    def _probe(
        self, part: Part, weights: np.ndarray, residual: np.ndarray, *extra_state
    ) -> tuple[np.ndarray, ...]:
        """Return a part's weights, its preconditioned residual stacked with the iteration state, and its partial sums."""
        ridge = self._ridge(part)
        preconditioned = np.empty_like(residual)
        partial_sums = np.empty((_N_STATE_ARRAYS, self.fit.n_models))
        for model, factors in enumerate(self.fit.fold_factors(part.fold_sizes)):
            curvature = part.curvature(factors)
            l2 = ridge[:, model]
            model_residual = residual[:, model]
            scale = safe_divide(1.0, np.sqrt(curvature.sq_norms + l2))
            solution = scale * model_residual
            if part.tier == self.core_tier:
                matrix = (curvature.as_matrix() + np.diag(l2)) * np.outer(scale, scale)
                solution = np.linalg.solve(
                    matrix + _CORE_RIDGE * np.eye(len(scale)), solution
                )
            preconditioned[:, model] = solution = scale * solution
            feature_tolerances = np.where(
                l2 > 0,
                l2 * self.tolerance,
                curvature.sq_norms * stationarity_tolerance(self.tolerance),
            )
            required_objective = safe_divide(
                np.square(model_residual), feature_tolerances
            ).sum()
            partial_sums[:, model] = (
                model_residual @ solution,
                l2 @ np.square(solution),
                required_objective,
                l2 @ np.square(weights[:, model]) / 2,
            )
        return (
            weights,
            np.hstack([preconditioned, residual, *extra_state]),
            partial_sums,
        )

    def _ridge(self, part: Part) -> np.ndarray:
        return np.column_stack(
            [penalty.strengths(part.feature_ids)[1] for penalty in self.penalties]
        )
