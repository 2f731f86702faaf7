"""Tests for the task-local NumPy solvers, validated against dense linear algebra."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from lariat.training.curvature import Curvature, gram_matrix
from lariat.training.local_solvers import (
    Subproblem,
    normal_equations,
    proximal_gradient,
    solve_precisely,
)
from lariat.training.penalties import ElasticNet, GroupLasso

examples = settings(max_examples=60, deadline=None, database=None, derandomize=True)
seeds = st.integers(0, 10_000)


def make_random_subproblem(
    seed: int, penalty, size: int = 9
) -> tuple[Subproblem, np.ndarray]:
    """Return a random subproblem that uses all three curvature terms, along with its dense curvature matrix."""
    rng = np.random.default_rng(seed)
    n_rows = size - 3
    frequent_indices = np.array([0, 2, 7])
    scales = rng.choice([0.1, 1.0, 10.0], size) * (np.arange(size) != 4)
    sparse_matrix = (
        rng.normal(size=(n_rows, size))
        * (rng.random((n_rows, size)) < 2.4 / n_rows)
        * scales
    )
    frequent_matrix = (
        rng.normal(size=(12, size))
        * np.isin(np.arange(size), frequent_indices)
        * scales
    )
    diagonal = rng.random(size) * scales**2
    gram = frequent_matrix.T @ frequent_matrix
    columns, rows = np.nonzero(sparse_matrix.T)
    off_diagonal = (gram - np.diag(gram.diagonal()))[
        np.ix_(frequent_indices, frequent_indices)
    ]
    counts = np.bincount(columns, minlength=size)
    values = sparse_matrix[rows, columns]
    curvature = Curvature(
        diagonal + gram.diagonal(),
        counts,
        rows,
        values,
        n_rows,
        frequent_indices,
        off_diagonal,
    )
    weights = rng.normal(size=size) * (rng.random(size) < 0.5)
    neg_gradient = rng.normal(size=size) * scales
    problem = Subproblem(
        np.arange(size),
        weights,
        neg_gradient,
        curvature,
        penalty,
        rng.integers(size, size=10 * size // 3),
    )
    return problem, np.diag(diagonal) + gram + sparse_matrix.T @ sparse_matrix


@pytest.mark.parametrize("density", [0.0, 0.01, 0.6])
def test_gram_matrix_handles_sparse_and_dense_input(density):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 200)) * (rng.random((6000, 200)) < density)
    columns, rows = np.nonzero(matrix.T)
    np.testing.assert_allclose(
        gram_matrix(rows, columns, matrix[rows, columns], 200),
        matrix.T @ matrix,
        atol=1e-9,
    )


@examples
@given(seeds)
def test_curvature_product_matches_dense_matrix_and_diagonal_bound_holds(seed):
    problem, matrix = make_random_subproblem(seed, ElasticNet())
    np.testing.assert_allclose(
        problem.curvature.times(problem.pull), matrix @ problem.pull, atol=1e-9
    )
    assert (
        np.linalg.eigvalsh(np.diag(problem.curvature.diagonal_bound()) - matrix).min()
        > -1e-9
    )


@examples
@given(
    seeds,
    st.sampled_from(
        [ElasticNet(0.3), ElasticNet(0.3, 0.5), ElasticNet(0.0), GroupLasso(0.3, 2)]
    ),
)
def test_proximal_gradient_converges_to_minimum(seed, penalty):
    problem, _ = make_random_subproblem(seed, penalty)
    assert (
        problem.value(proximal_gradient(problem, iterations=3))
        <= problem.value(problem.weights) + 1e-12
    )
    solution = proximal_gradient(problem, iterations=50_000, tolerance=1e-10)
    perturbations = 1e-3 * np.vstack(
        [np.eye(9), -np.eye(9), np.random.default_rng(seed).normal(size=(20, 9))]
    )
    assert (
        min(problem.value(solution + delta) for delta in perturbations)
        >= problem.value(solution) - 1e-8
    )


@examples
@given(seeds, st.sampled_from([0.0, 0.3]))
def test_normal_equations_solution_has_zero_gradient(seed, reg_param):
    problem, _ = make_random_subproblem(seed, ElasticNet(reg_param, 0.0))
    weights = normal_equations(problem)
    np.testing.assert_allclose(problem.pull_at(weights), reg_param * weights, atol=1e-9)
    assert weights[4] == 0


@examples
@given(seeds, st.sampled_from([8, 200]))
def test_precise_solver_handles_collinear_and_dependent_columns(seed, n_rows):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 12)) + rng.choice([0, 30, 2000], 12)
    features[:, 5] = features[:, 4]
    labels = features @ rng.normal(size=12) + rng.normal(size=n_rows)
    curvature = Curvature.from_matrix(features.T @ features / n_rows)
    indices = np.arange(12)
    problem = Subproblem(
        indices,
        np.zeros(12),
        labels @ features / n_rows,
        curvature,
        ElasticNet(0.1),
        indices,
    )
    weights = solve_precisely(problem, tolerance=1e-13)
    neg_gradient = problem.pull_at(weights)
    assert np.abs(neg_gradient).max() <= 0.1 + 1e-4
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.1 * np.sign(weights[weights != 0]), atol=1e-4
    )


@pytest.mark.parametrize(
    "settings", [(-0.1, 1.0), (np.nan, 1.0), (np.inf, 1.0), (0.1, 1.5), (0.1, np.nan)]
)
def test_elastic_net_rejects_invalid_parameters(settings):
    with pytest.raises(ValueError):
        ElasticNet(*settings)
