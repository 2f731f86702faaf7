"""Tests for feature screening, which must produce the same weights as training on all features."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from lariat.operators.matrix import LabeledMatrix
from lariat.training import descent, exchange, packing
from lariat.training.packing import ShardedMatrix
from lariat.training.penalties import ElasticNet
from lariat.training.tuning import tune_by_wall_time
from lariat.workspace import pin, create_small_dataframe
from tests import tiny


@pytest.fixture(scope="module")
def wide(spark) -> LabeledMatrix:
    """Return a sparse matrix with a few frequent features and thousands of rare ones."""
    rng = np.random.default_rng(0)
    feature_ids = (20_000 ** rng.random((1500, 12))).astype(int) - 1
    values = rng.normal(0.5, 1, (1500, 12))
    labels = (values * np.cos(feature_ids) * (feature_ids < 30)).sum(
        axis=1
    ) + rng.normal(0, 0.3, 1500)
    cells = zip(
        np.repeat(np.arange(1500), 12), feature_ids.ravel(), values.ravel(), strict=True
    )
    return LabeledMatrix(
        pin(
            create_small_dataframe(
                spark, enumerate(labels), "row_id long, label double"
            )
        ),
        pin(
            create_small_dataframe(
                spark, cells, "row_id long, feature_id long, value double"
            )
        ),
    )


def test_tuning_trials_reuse_shared_preprocessing(spark, limits):
    matrix = tiny.build_labeled_matrix(spark, ["4 1:1", "2 2:1"])
    with (
        limits(unscreened_cells=0),
        mock.patch.object(
            ShardedMatrix, "features", autospec=True, side_effect=ShardedMatrix.features
        ) as features_spy,
        mock.patch.object(
            packing, "with_slot", wraps=packing.with_slot
        ) as with_slot_spy,
        mock.patch.object(descent, "Screen", wraps=descent.Screen) as screen_spy,
    ):
        trials = tune_by_wall_time(
            matrix, ElasticNet(0.1), 0.6, [2], [3.0, 1.0], check_every=1
        )
    assert (
        features_spy.call_count,
        with_slot_spy.call_count,
        screen_spy.call_count,
    ) == (1, 1, 2)
    # Row damping converges immediately; block damping shrinks the objective gap by a factor of 4 per round.
    trials = trials.collect()
    expected = [
        0.58 + gap / 4**trial.rounds
        for trial, gap in zip(trials, [0, 0, 4.42, 4.42], strict=True)
    ]
    assert [trial.objective for trial in trials] == pytest.approx(expected)
