"""Test that block descent matches the sequential reference, regardless of block storage or partitioning."""

import numpy as np
import pytest

from lariat.plans import descent
from lariat.sources.tables import Tables
from lariat.training import tuning
from lariat.training.penalties import ElasticNet
from tests import brute_force, tiny
from tests.brute_force import Data, take_block_rounds
from tests.support import collect_as_dict, collect_sorted_rows


@pytest.fixture(scope="module")
def data(training_dir) -> Data:
    return brute_force.load_training_matrix(training_dir)


def test_single_round_from_current_model(spark, training_dir, data):
    initial_weights = brute_force.load_current_weights(training_dir)
    weight_deltas = take_block_rounds(1, data, 4, 0.01, start=initial_weights)[
        0
    ] - data.vector(initial_weights)
    expected = {}
    for block_id in range(4):
        block_deltas = weight_deltas * (data.feature_ids % 4 == block_id)
        updates = {
            "coefficient": (data.feature_ids, block_deltas),
            "residual": (data.row_ids, -data.scores(block_deltas)),
        }
        for kind, (ids, deltas) in updates.items():
            expected |= {
                (block_id, kind, ids[i].item()): deltas[i]
                for i in np.flatnonzero(np.abs(deltas) > 1e-9)
            }
    actual = descent.block_descent_round(spark, training_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.delta for row in actual} == pytest.approx(
        expected, rel=1e-8, abs=1e-11
    )


def test_trace(spark, training_dir, data, tmp_path):
    train = data.where(data.row_ids % 5 != 0)
    test = data.where(data.row_ids % 5 == 0)
    models = take_block_rounds(30, train, 4, 0.01)
    expected = [
        (n, train.objective(models[n - 1], 0.01), test.rmse(models[n - 1]))
        for n in (10, 20, 30)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(descent.training_trace(spark, training_dir, str(tmp_path))),
        expected,
        rtol=1e-9,
    )
    elapsed_times = [
        elapsed_ms
        for _, elapsed_ms in collect_sorted_rows(
            spark.read.parquet(str(tmp_path)), "round", "elapsed_ms"
        )
    ]
    assert 0 < elapsed_times[0] < elapsed_times[1] < elapsed_times[2]


def test_block_count_sweep(spark, training_dir, data):
    expected = [
        (num_blocks, round_no, data.objective(weights, 0.01))
        for num_blocks in (4, 8, 16)
        for round_no, weights in enumerate(
            take_block_rounds(5, data, num_blocks, 0.01), 1
        )
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(descent.block_count_sweep(spark, training_dir)),
        expected,
        rtol=1e-9,
    )


def test_row_damping_sweep(spark, training_dir, data):
    expected = [
        (num_blocks, round_no, data.objective(weights, 0.01))
        for num_blocks in (4, 64)
        for round_no, weights in enumerate(
            take_block_rounds(5, data, num_blocks, 0.01, by_rows=True), 1
        )
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(descent.row_damping_sweep(spark, training_dir)),
        expected,
        rtol=1e-9,
    )
    assert expected[-1][-1] < data.objective(
        take_block_rounds(15, data, 64, 0.01)[-1], 0.01
    )


def test_local_steps_sweep(spark, training_dir, data):
    expected = []
    for percent in (10, 100, 300):
        models = take_block_rounds(
            5, data, 4, 0.01, steps=max(1, percent * len(data.feature_ids) // 400)
        )
        expected += [
            (percent, round_no, data.objective(weights, 0.01))
            for round_no, weights in enumerate(models, 1)
        ]
    np.testing.assert_allclose(
        collect_sorted_rows(descent.local_steps_sweep(spark, training_dir)),
        expected,
        rtol=1e-9,
    )


def test_l1_ratio_sweep(spark, training_dir, data):
    expected = [
        (l1_ratio, round_no, data.objective(weights, 0.01, l1_ratio))
        for l1_ratio in (0.0, 0.5, 1.0)
        for round_no, weights in enumerate(
            take_block_rounds(5, data, 4, 0.01, l1_ratio), 1
        )
    ]
    np.testing.assert_allclose(
        sorted(collect_sorted_rows(descent.l1_ratio_sweep(spark, training_dir))),
        expected,
        rtol=1e-9,
    )


def test_gradient_steps_as_local_solver(spark, training_dir, data):
    weights = data.vector(
        collect_as_dict(descent.fit_with_custom_local_solver(spark, training_dir))
    )
    baseline = data.objective(0 * weights, 0.01)
    optimum = brute_force.optimal_objective(data, 0.01)
    assert data.objective(weights, 0.01) - optimum <= 0.02 * (baseline - optimum)


def test_tuning_selects_fastest_trial_that_reaches_target(spark, training_dir, data):
    trials = descent.tune_solver_by_wall_time(spark, training_dir).collect()
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert len({trial[:3] for trial in trials}) == len(trials) == 8
    assert best_trial.elapsed_ms == min(
        trial.elapsed_ms for trial in trials if trial.reached
    )
    baseline = data.objective(data.vector([]), 0.01)
    optimum = brute_force.optimal_objective(data, 0.01)
    assert best_trial.objective - optimum <= 0.06 * (baseline - optimum)


def test_tuning_selects_exactly_one_trial_with_many_blocks(spark, awkward_dir):
    matrix = Tables(spark, awkward_dir).matrix()
    target = tuning.target_objective(matrix, ElasticNet(0.01), progress=0.95)
    trials = tuning.tune_by_wall_time(
        matrix, ElasticNet(0.01), target, [50], [3.0]
    ).collect()
    assert [trial.reached for trial in trials if trial.is_best] == [True]


def test_tuning_raises_when_target_is_below_optimum(spark):
    with pytest.raises(ValueError, match="stopped falling"):
        tuning.tune_by_wall_time(
            tiny.build_labeled_matrix(spark, ["2 1:1"]),
            ElasticNet(0.5),
            0.0,
            [1],
            [1.0],
            check_every=1,
        )
