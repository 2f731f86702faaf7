"""Tests for text statistics, quality rules and their isolation forest, and the additive classifier."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from lariat.llm import queries
from lariat.llm.additive_model import AdditiveModel, BoostingConfig
from lariat.llm.isolation_forest import IsolationForest
from lariat.llm.labelled import collect_sample

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_isolation_forest_detects_outlier_in_constant_column():
    points = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.6, 500), np.zeros(500)]
    )
    forest = IsolationForest.fit(
        points, np.zeros(2), np.ones(2), n_trees=100, tree_rows=128, seed=0
    )
    assert (
        forest.scores(np.array([[0.5, 0.9], [0.95, 0.0]])).min()
        > forest.scores(points).max()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sample(spark.range(0, 5000, 1, n_partitions), 100, seed=1)[
            "id"
        ].to_pylist()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 100


def test_learns_xor_only_with_pairwise_interactions():
    points = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((points[:, 1] > 0) != (points[:, 3] > 0)).astype(int)
    main_effects_model, interaction_model = (
        AdditiveModel.fit(points[:3000], labels[:3000], BoostingConfig(n_pairs=n))
        for n in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(points[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.9
    assert interaction_model.terms[-1].features == (1, 3)
