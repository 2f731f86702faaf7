"""Tests for both training methods on problems with known solutions and on edge cases."""

import pickle
from dataclasses import astuple, replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from lariat.operators.matrix import LabeledMatrix
from lariat.sources.tables import Tables
from lariat.training import optimizer, spectral
from lariat.training.estimators import (
    fit,
    fit_lasso,
    fit_least_squares,
    fit_scaled_lasso,
)
from lariat.training.optimizer import NotConvergedError, Problem, minimize
from lariat.training.packing import ShardedMatrix
from lariat.training.penalties import ElasticNet
from lariat.training.requests import fit_requested_runs, requested_models
from lariat.training.spectral import block_curvatures
from lariat.workspace import pin, create_small_dataframe
from tests import brute_force, tiny
from tests.support import collect_as_dict, collect_sorted_rows


@pytest.fixture(scope="module")
def matrix(spark) -> LabeledMatrix:
    return tiny.build_labeled_matrix(spark, tiny.TRAIN_LINES)


def test_minimize_finds_optimal_weights_across_multiple_passes(matrix, limits):
    with limits(models_per_pass=4):
        solution = minimize(
            matrix,
            [Problem(ElasticNet(*penalty)) for penalty in tiny.OPTIMAL_WEIGHTS],
            tolerance=1e-9,
        )
    for model_id, expected in enumerate(tiny.OPTIMAL_WEIGHTS.values()):
        assert tiny.dense(
            solution.weights.where(F.col("model") == model_id)
        ) == pytest.approx(expected, abs=1e-7)
    assert collect_sorted_rows(solution.summary, "model", "converged") == [
        (model_id, True) for model_id in range(6)
    ]


@pytest.mark.parametrize(("l1_ratio", "tolerance"), [(1.0, 0.001), (0.0, 0.02)])
def test_model_exceeding_core_feature_limit_converges(
    spark, awkward_dir, limits, l1_ratio, tolerance
):
    data = brute_force.load_training_matrix(awkward_dir)
    with limits(core_features=16, cells_per_task=300, broadcast_bytes=5000):
        model = fit(
            Tables(spark, awkward_dir).matrix(),
            ElasticNet(0.01, l1_ratio),
            tolerance=tolerance,
        )
    weights = data.vector(collect_as_dict(model.coefficients))
    optimum = brute_force.optimal_objective(data, 0.01, l1_ratio)
    assert np.count_nonzero(weights) > 16
    assert (
        model.settings["dual_bound"]
        <= optimum
        <= data.objective(weights, 0.01, l1_ratio)
        <= (1 + tolerance) * optimum
    )


@pytest.mark.parametrize("core_features", [512, 12])
def test_random_grouped_problems_converge_with_valid_dual_bounds(
    spark, limits, core_features
):
    rng = np.random.default_rng(5)
    labels = []
    cells = []
    problems = []
    for group in range(25):
        n_rows, n_cols = rng.choice([1, 2, 9, 60]), rng.choice([1, 4, 25])
        features = (
            rng.normal(1, 1, (n_rows, n_cols))
            * (rng.random((n_rows, n_cols)) < 0.3)
            * rng.choice([0.1, 1, 3], n_cols)
        )
        targets = rng.normal(size=n_rows) * (group % 9 > 0)
        labels += [(100 * group + row, targets[row], group) for row in range(n_rows)]
        cells += [
            (100 * group + row, column - 2, features[row, column])
            for row, column in np.argwhere(features)
        ]
        problems.append((features, targets))
    matrix = LabeledMatrix(
        create_small_dataframe(spark, labels, "row_id long, label double, team int"),
        create_small_dataframe(
            spark, cells, "row_id long, feature_id long, value double"
        ),
    )
    penalties = [ElasticNet(0.05), ElasticNet(0.05, 0.5), ElasticNet(0.2, 0.0)]
    with limits(core_features=core_features):
        solution = minimize(
            matrix,
            [Problem(penalty) for penalty in penalties],
            tolerance=0.01,
            group_by="team",
        )
    weights = solution.weights.collect()
    summary = solution.summary.collect()
    assert len(summary) == 75
    for result in summary:
        data, penalty = brute_force.Data.from_dense(*problems[result.team]), astuple(
            penalties[result.model]
        )
        model_weights = (
            row
            for row in weights
            if (row.team, row.model) == (result.team, result.model)
        )
        objective = data.objective(
            data.vector((row.feature_id + 2, row.coefficient) for row in model_weights),
            *penalty,
        )
        optimum = brute_force.optimal_objective(data, *penalty)
        assert result.converged and result.objective == pytest.approx(objective)
        assert (
            result.dual_bound <= optimum + 1e-12 and objective <= 1.01 * optimum + 1e-12
        )


def test_group_shard_count_scales_with_cells_not_rows(spark, limits):
    labels = spark.range(1000).selectExpr(
        "id AS row_id", "1d AS label", "id < 50 AS is_long"
    )
    cells = labels.selectExpr(
        "row_id",
        "explode(sequence(1L, if(is_long, 400, 1))) AS feature_id",
        "1d AS value",
    )
    with limits(cells_per_task=2000), ShardedMatrix.pack(
        LabeledMatrix(labels, cells), group_by="is_long"
    ) as shards:
        shard_counts = collect_as_dict(shards.samples, "group.is_long", "width")
    assert shard_counts[False] <= 2 and 10 <= shard_counts[True] <= shards.width


def test_fewer_examples_than_shards(spark):
    assert tiny.dense(
        fit_lasso(tiny.build_labeled_matrix(spark, ["2 1:1"]), 0.5).coefficients
    ) == pytest.approx([1.5, 0, 0])


def test_tree_aggregates_gram_matrices_across_many_shards(spark, awkward_dir, limits):
    data = brute_force.load_training_matrix(awkward_dir)
    with limits(cells_per_task=15):
        model = fit_lasso(Tables(spark, awkward_dir).matrix(), 0.05, tolerance=1e-6)
    assert model.settings["objective"] == pytest.approx(
        brute_force.optimal_objective(data, 0.05), rel=2e-6
    )


def test_stalled_solver_raises_and_writes_no_model(spark, matrix, tmp_path):
    requests_df = create_small_dataframe(
        spark, [(1, 0.2, None)], "run_id long, reg_param double, l1_ratio double"
    )
    noop_solver = mock.patch.object(
        optimizer, "solve_precisely", lambda problem, tolerance: problem.weights
    )
    with noop_solver, pytest.raises(NotConvergedError, match="stopped improving"):
        fit_requested_runs(matrix, requests_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_unregularized_fit_has_no_dual_bound(matrix):
    assert fit_least_squares(matrix).settings["dual_bound"] is None


def make_correlated_dataset(
    spark, n_rows: int, n_features: int
) -> tuple[LabeledMatrix, np.ndarray, np.ndarray]:
    """Generate labeled dense features with a few strong latent factors, a duplicate column and an all-zero column."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n_rows, 10)) @ rng.normal(
        size=(10, n_features)
    ) + rng.normal(size=(n_rows, n_features))
    features[:, 1], features[:, 2] = features[:, 0], 0
    labels = features @ rng.normal(size=n_features) + rng.normal(size=n_rows)
    rows = zip(range(n_rows), features.tolist(), labels, strict=True)
    df = pin(
        create_small_dataframe(
            spark, rows, "row_id long, vector array<double>, label double"
        )
    )
    return LabeledMatrix.from_dense(df, "row_id", "vector"), features, labels


@pytest.mark.parametrize(("width", "core_features"), [(768, 512), (60, 16)])
def test_least_squares_on_vectors_exceeding_core_feature_limit(
    spark, limits, width, core_features
):
    matrix, features, labels = make_correlated_dataset(spark, 1500, width)
    with limits(core_features=core_features):
        weights = tiny.dense(
            fit_least_squares(matrix, tolerance=1e-6).coefficients, width
        )
    optimal_weights = np.linalg.lstsq(features, labels)[0]
    assert np.sum((labels - features @ weights) ** 2) <= (1 + 1e-6) * np.sum(
        (labels - features @ optimal_weights) ** 2
    )
    assert weights[2] == 0


def test_lasso_on_vectors_exceeding_core_feature_limit(spark):
    matrix, features, labels = make_correlated_dataset(spark, 1500, 768)
    weights = np.array(
        tiny.dense(fit_lasso(matrix, 0.01, tolerance=1e-6).coefficients, 768)
    )
    neg_gradient = features.T @ (labels - features @ weights) / len(labels)
    assert np.count_nonzero(weights) > 512 and np.abs(neg_gradient).max() <= 0.01001
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.01 * np.sign(weights[weights != 0]), rtol=1e-3
    )


def test_scaled_lasso_is_scale_invariant_and_ignores_constant_features(spark):
    rows = [(n % 5, n % 3, 100 + 2 * (n % 5) - n % 3) for n in range(30)]
    baseline, rescaled = (
        fit_scaled_lasso(
            tiny.build_labeled_matrix(
                spark, [f"{y} 1:{a * scale} 2:{b} 3:0.1" for a, b, y in rows]
            ),
            0.05,
            1e-8,
        )
        for scale in (1, 1e-6)
    )
    weights = tiny.dense(baseline.coefficients)
    assert weights == pytest.approx([2 - 0.05 / 2**0.5, -1 + 0.05 / (2 / 3) ** 0.5, 0])
    assert tiny.dense(rescaled.coefficients) == pytest.approx(
        [1e6 * weights[0], *weights[1:]]
    )
    assert rescaled.settings["intercept"] == pytest.approx(
        103 - 2 * weights[0] - weights[1]
    )


def test_rerun_overwrites_only_requested_models(spark, matrix, tmp_path):
    for requests in (
        [(1, 0.2, None), (2, 0.2, None), (3, 0.6, None)],
        [(1, 9.0, None), (2, -1.0, None)],
    ):
        requests_df = create_small_dataframe(
            spark, requests, "run_id long, reg_param double, l1_ratio double"
        )
        fit_requested_runs(matrix, requests_df, str(tmp_path))
    assert collect_sorted_rows(
        requested_models(spark, str(tmp_path)).read(), "run_id", "feature_id"
    ) == [(3, 0), (3, 1)]


def test_curvature_of_a_block_too_large_for_one_task(matrix, limits):
    expected = np.linalg.eigvalsh([[6, 3, 3], [3, 6, 2], [3, 2, 3]])[-1] / 5
    with limits(cells_per_task=4):
        assert collect_sorted_rows(block_curvatures(matrix, 1)) == [
            (0, pytest.approx(expected))
        ]
    np.testing.assert_allclose(
        collect_sorted_rows(block_curvatures(matrix, 4)),
        [(0, 1.2), (1, 1.2), (2, 0.6), (3, 0)],
    )


def test_large_block_curvatures_are_computed_in_shared_passes(spark, limits):
    rng = np.random.default_rng(0)
    features = (
        rng.normal(1, 1, (40, 36))
        * (rng.random((40, 36)) < 0.7)
        * (np.arange(36) % 6 > 0)
    )
    cells = [
        (row, column, features[row, column])
        for row in range(40)
        for column in range(36)
    ]
    labels = spark.range(40).selectExpr("id AS row_id", "1d AS label")
    matrix = LabeledMatrix(
        labels,
        create_small_dataframe(
            spark, cells, "row_id long, feature_id long, value double"
        ),
    )
    with limits(cells_per_task=60), mock.patch.object(
        spectral, "pin_columns", wraps=spectral.pin_columns
    ) as pin_spy:
        actual = collect_sorted_rows(block_curvatures(matrix, 6))
    expected = [
        (block, np.linalg.norm(features[:, block::6], 2) ** 2 / 40)
        for block in range(6)
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-6)
    assert 6 < pin_spy.call_count < 12
