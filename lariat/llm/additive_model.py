"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per feature, and one per selected feature pair.
The tables are learned by cyclic gradient boosting, with each shallow tree fitted to the bins of a single table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_LEAF_PENALTY = 1.0
_TREE_DEPTH = 2


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Attributes:
        cycles: Number of boosting rounds. Each round fits one tree per term.
        learning_rate: Shrinkage factor applied to each tree's update.
        bins: Maximum number of bins in a main-effect term.
        pair_bins: Maximum number of bins per feature in an interaction term.
        n_pairs: Number of pairwise interaction terms.
    """

    cycles: int = 60
    learning_rate: float = 0.05
    bins: int = 128
    pair_bins: int = 16
    n_pairs: int = 6


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features. `edges` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
    ) -> "Term":
        """Create a term with a zero-initialized table."""
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index in the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def sums(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` by cell into a histogram with the same shape as the table."""
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Its term tables can be inspected or plotted to explain a prediction."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
        """
        n_positive = int(labels.sum())
        intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        if n_positive in (0, len(labels)):
            return cls(intercept)
        main_edges, pair_edges = (
            [_compute_bin_edges(column, n) for column in samples.T]
            for n in (config.bins, config.pair_bins)
        )
        main_effects = [
            Term.blank((feature,), main_edges) for feature in range(len(main_edges))
        ]
        log_odds = _boost(
            main_effects, samples, labels, np.full(len(labels), intercept), config
        )

        residuals, hessians = _residuals_and_hessians(labels, log_odds)

        def score_interaction(term: Term) -> float:
            cells = term.cells(samples)
            residual_sums = term.sums(cells, residuals)
            return float(
                (
                    _fit_interaction_tree(residual_sums, term.sums(cells, hessians))
                    * residual_sums
                ).sum()
            )

        candidates = [
            Term.blank(pair, pair_edges)
            for pair in combinations(range(len(pair_edges)), 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : config.n_pairs
        ]
        _boost(interactions, samples, labels, log_odds, config)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at midpoints of adjacent distinct values: half at quantiles, half in the widest gaps."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(0, 1, 2 / n_bins), method="lower")
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2 - 1]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Update the term tables in place with cyclic boosting and return the samples' updated log-odds."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(config.cycles):
        for term, cells in term_cells:
            residuals, hessians = (
                term.sums(cells, values)
                for values in _residuals_and_hessians(labels, log_odds)
            )
            step = config.learning_rate * (
                _fit_tree if residuals.ndim == 1 else _fit_interaction_tree
            )(residuals, hessians)
            term.table[...] += step
            log_odds = log_odds + step.ravel()[cells]
    return log_odds


def _fit_tree(
    errors: np.ndarray, weights: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy regression tree to one feature's histogram and return the Newton step for each bin."""
    split = _split_gains(errors, weights).argmax() + 1 if depth else len(errors)
    if split == len(errors):
        return np.full(len(errors), errors.sum() / (weights.sum() + _LEAF_PENALTY))
    return np.concatenate(
        [
            _fit_tree(errors[side], weights[side], depth - 1)
            for side in (slice(split), slice(split, None))
        ]
    )


def _fit_interaction_tree(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the Newton step of the best tree that splits on one feature, then on the other in each child.

    The three splits are optimized jointly, since no single split may reveal an interaction.
    """

    def fit_rows_first(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        left_sums = np.stack([residuals.cumsum(axis=0), hessians.cumsum(axis=0)])
        right_sums = left_sums[:, -1:] - left_sums
        split = (
            _split_gains(*left_sums).max(axis=1) + _split_gains(*right_sums).max(axis=1)
        ).argmax()
        left_step, right_step = (
            _fit_tree(*sums[:, split], depth=1) for sums in (left_sums, right_sums)
        )
        return np.where(
            np.arange(len(residuals))[:, None] <= split, left_step, right_step
        )

    return max(
        fit_rows_first(errors, weights),
        fit_rows_first(errors.T, weights.T).T,
        key=lambda step: (step * errors).sum(),
    )


def _split_gains(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the loss reduction from splitting into two leaves after each bin along the last axis."""
    left_residual = errors.cumsum(axis=-1)
    left_hessian = weights.cumsum(axis=-1)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    return left_residual**2 / (left_hessian + _LEAF_PENALTY) + right_residual**2 / (
        right_hessian + _LEAF_PENALTY
    )
