"""Test that approximate query results stay within their error bounds."""

import math
from dataclasses import replace

import numpy as np
import pytest

from lariat.plans import evaluation, inspection, reshaping, text
from lariat.plans.sql import ERRORS_CTE, MATRIX_CTE, MODELS_CTE
from lariat.sources.block_store import read_block
from tests import brute_force
from tests.support import collect_as_dict, collect_sorted_rows, run_sql


def is_approx_quantile(
    value: float, values: np.ndarray, probability: float, rank_error: float
) -> bool:
    return (values < value - 1e-9).mean() <= probability + rank_error and (
        values <= value + 1e-9
    ).mean() >= probability - rank_error


def test_file_profile(spark, data_dir):
    profiles = text.approx_file_profile(spark, data_dir).collect()
    assert sorted(row.dataset for row in profiles) == ["test", "train"]
    for row in profiles:
        data = brute_force.load_libsvm_matrix(data_dir, row.dataset)
        pair_counts = np.bincount(data.rows, minlength=data.n)
        assert (row.n_examples, row.n_pairs) == (data.n, pair_counts.sum())
        assert row.approx_features == pytest.approx(len(data.feature_ids), rel=0.05)
        assert is_approx_quantile(
            row.median_pairs, pair_counts, 0.5, 0.005
        ) and is_approx_quantile(row.p99_pairs, pair_counts, 0.99, 0.005)


def test_frequent_features(spark, data_dir):
    feature_ids, counts = np.unique(
        run_sql(data_dir, "SELECT feature_id FROM matrix_cells")[0], return_counts=True
    )
    actual = collect_as_dict(
        reshaping.approx_frequent_features(spark, data_dir), value="approx_rows"
    )
    assert (
        set(feature_ids[counts >= 0.002 * counts.sum()])
        <= set(actual)
        <= set(feature_ids[counts >= 0.001 * counts.sum()])
    )
    assert actual.items() <= dict(zip(feature_ids, counts, strict=True)).items()


def test_residual_quantiles(spark, data_dir):
    errors = run_sql(
        data_dir,
        f"WITH {MATRIX_CTE}, {MODELS_CTE}, {ERRORS_CTE} SELECT model_id, r FROM errors",
    )
    model_ids = errors[0].to_numpy()
    residuals = errors[1].to_numpy()
    quantiles = collect_sorted_rows(
        evaluation.approx_residual_quantiles(spark, data_dir)
    )
    assert len(quantiles) == 7 * len(set(model_ids))
    for model_id, percentile, value in quantiles:
        assert is_approx_quantile(
            value, residuals[model_ids == model_id], percentile / 100, 0.001
        )


def test_sampled_rmse(spark, data_dir):
    data = brute_force.load_live_matrix(data_dir)
    squared_errors = (
        data.labels
        - data.scores(data.vector(brute_force.load_current_weights(data_dir)))
    ) ** 2
    first_run, second_run = (
        evaluation.sampled_test_rmse(spark, data_dir).first() for _ in range(2)
    )
    assert tuple(first_run) == pytest.approx(tuple(second_run))
    assert first_run.n_examples == data.n
    assert abs(first_run.n_sampled - data.n / 10) <= 1.5 * math.sqrt(data.n)
    assert (
        abs(first_run.rmse_estimate**2 - squared_errors.mean())
        <= 15 * np.linalg.norm(squared_errors) / data.n
    )


def test_balanced_blocks(spark, data_dir, tmp_path):
    data = brute_force.load_training_matrix(data_dir)
    feature_ids, cell_counts, block_ids = np.array(
        collect_sorted_rows(reshaping.balance_blocks(spark, data_dir, str(tmp_path)))
    ).T
    assert np.array_equal(feature_ids, data.feature_ids) and np.array_equal(
        cell_counts, np.bincount(data.columns)
    )
    assert set(block_ids) == set(range(16))
    for block_id in range(16):
        assert (
            cell_counts[block_ids == block_id].sum()
            - cell_counts[block_ids == block_id].min()
            <= cell_counts.sum() / 16
        )
    assert (
        read_block(spark, str(tmp_path), 3).count() == cell_counts[block_ids == 3].sum()
    )


def test_block_spectral_norms(spark, data_dir):
    data = brute_force.load_training_matrix(data_dir)
    curvatures = collect_as_dict(
        inspection.block_spectral_norms(spark, data_dir), "block_id", "curvature"
    )
    assert sorted(curvatures) == [0, 1, 2, 3]
    for block_id, curvature in curvatures.items():
        block_data = replace(
            data, values=data.values * (data.feature_ids % 4 == block_id)[data.columns]
        )
        expected = brute_force.largest_curvature(block_data, steps=1000)
        assert curvature == pytest.approx(expected, rel=1e-3)
