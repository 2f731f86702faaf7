"""Test that per-shard Gram matrices of the core features are aggregated exactly, with bounded memory per task."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lariat.operators.matrix import LabeledMatrix
from lariat.training.arrays import to_list_array
from lariat.training.core import _sum_systems, _compute_shard_system
from lariat.training.losses import SQUARED
from lariat.training.optimizer import Problem, minimize
from lariat.training.penalties import ElasticNet
from lariat.training.shard import DataFit, Shard
from lariat.workspace import create_small_dataframe

N_ROWS, N_FEATURES = 50, 200
GRAM_BYTES = 8 * N_FEATURES**2
COLUMNS = np.random.default_rng(0).normal(size=(N_ROWS, N_FEATURES))


def compute_shard_messages(n_shards: int, train_fold_mask: np.ndarray) -> pa.Table:
    n_models, n_folds = train_fold_mask.shape
    feature_ids = np.arange(N_FEATURES)
    folds = np.arange(N_ROWS) % n_folds
    cells = (
        feature_ids,
        np.full(N_FEATURES, N_ROWS),
        np.tile(np.arange(N_ROWS), N_FEATURES),
        COLUMNS.T.ravel(),
    )
    examples = (n_shards * np.bincount(folds), np.ones(N_ROWS), folds)
    core_weights = pa.table(
        {
            "feature_id": feature_ids,
            "weights": to_list_array(np.zeros((N_FEATURES, n_models))),
        }
    )
    shards = (
        Shard(shard_id, 0, n_shards, *examples, *cells) for shard_id in range(n_shards)
    )
    return pa.concat_tables(
        _compute_shard_system(
            DataFit(SQUARED, train_fold_mask, ~train_fold_mask), shard, core_weights
        )
        for shard in shards
    )


def test_models_with_same_holdout_fold_share_gram_matrix():
    messages = compute_shard_messages(1, np.tile(np.arange(5) > 0, (3, 1)))
    assert messages.nbytes < 1.1 * GRAM_BYTES
    train_features = COLUMNS[np.arange(N_ROWS) % 5 > 0]
    np.testing.assert_allclose(
        _sum_systems(messages).gram, [train_features.T @ train_features], atol=1e-10
    )


@pytest.mark.parametrize("n_folds", [5, 10])
def test_node_input_size_stays_bounded_as_fold_count_grows(n_folds):
    messages = compute_shard_messages(16, ~np.eye(n_folds, dtype=bool))
    max_fan_in = np.bincount(messages["node"]).max()
    assert max_fan_in * messages.nbytes / messages.num_rows < 35 * GRAM_BYTES


def test_aggregation_does_not_copy_all_matrices():
    messages = compute_shard_messages(16, np.array([[True]]))
    np.testing.assert_allclose(
        _sum_systems(messages).gram, [16 * COLUMNS.T @ COLUMNS], atol=1e-9
    )
    tracemalloc.start()
    try:
        _sum_systems(messages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * GRAM_BYTES


def test_multilevel_tree_aggregation_matches_closed_form_ridge(spark, limits):
    rng = np.random.default_rng(1)
    n_rows = 300
    n_folds = 9
    features = rng.normal(size=(n_rows, 12)) * (rng.random((n_rows, 12)) < 0.3)
    targets = rng.normal(size=n_rows)
    labels = [(row, label, row % n_folds) for row, label in enumerate(targets)]
    cells = [
        (row, feature, features[row, feature])
        for row, feature in np.argwhere(features).tolist()
    ]
    matrix = LabeledMatrix(
        create_small_dataframe(spark, labels, "row_id long, label double, fold int"),
        create_small_dataframe(
            spark, cells, "row_id long, feature_id long, value double"
        ),
    )
    # No model trains on fold 0, and folds 7 and 8 are always used together.
    train_folds = [(1, 3, 5, 7, 8), (2, 3, 6, 7, 8), (4, 5, 6, 7, 8)]
    with limits(cells_per_shard=60):
        problems = [Problem(ElasticNet(0.1, 0.0), folds) for folds in train_folds]
        weights = minimize(
            matrix, problems, tolerance=1e-9, n_folds=n_folds
        ).weights.collect()
    for model_index, folds in enumerate(train_folds):
        train_mask = np.isin(np.arange(n_rows) % n_folds, folds)
        train_features = features[train_mask]
        expected = np.linalg.solve(
            train_features.T @ train_features + 0.1 * len(train_features) * np.eye(12),
            train_features.T @ targets[train_mask],
        )
        actual = {
            row.feature_id: row.coefficient
            for row in weights
            if row.model == model_index
        }
        assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-6)
