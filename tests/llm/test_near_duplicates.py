"""Tests for SimHash and embedding deduplication and connected components, against all-pairs comparisons."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lariat.llm import queries
from lariat.llm.balls import NO_BALL, Balls
from lariat.llm.components import connected_components
from lariat.llm.cross_polytope import CrossPolytope, hadamard_transform, normalize_rows
from lariat.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from lariat.llm.meetings import TaskSizes, compare_within_buckets
from lariat.llm.simhash import SimHashConfig, iter_pairs_within_radius, build_band_masks
from lariat.workspace import create_small_dataframe


@pytest.mark.parametrize(
    ("n_prints", "n_keys", "key_bits"), [(0, 3, 21), (10**9, 3, 21), (10**11, 6, 32)]
)
def test_band_masks_scale_with_corpus_and_tolerate_two_bit_flips(
    n_prints, n_keys, key_bits
):
    masks = build_band_masks(n_prints, SimHashConfig())
    assert (len(masks), min(mask.bit_count() for mask in masks)) == (n_keys, key_bits)
    for bit_a, bit_b in combinations(range(64), 2):
        assert not all(mask & (1 << bit_a | 1 << bit_b) for mask in masks)


def test_tile_pruning_preserves_all_pairs_within_radius():
    rng = np.random.default_rng(0)
    left = rng.integers(0, 2**64, 400, np.uint64)
    right = left ^ np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 6, (4, 400), np.uint64)
    )
    tile_results = list(iter_pairs_within_radius(left, right, radius=2, tile_rows=10))
    pairs = sorted(
        pair
        for rows, columns in tile_results
        for pair in zip(rows, columns, strict=True)
    )
    assert pairs == sorted(
        map(tuple, np.argwhere(np.bitwise_count(left[:, None] ^ right) <= 2))
    )
    assert pairs and len(tile_results) < 0.5 * 40**2


def test_connected_components_handles_chain_star_and_duplicate_edges(spark, limits):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1300)]
    edges = create_small_dataframe(
        spark,
        [*chain, *star, (-5, -6), (-6, -5), (-5, -6), (-9, -9)],
        "node long, other long",
    )
    with limits(cells_per_task=800):
        assignments = connected_components(edges).collect()
    members = {
        component: {node for node, label in assignments if label == component}
        for _, component in assignments
    }
    assert sorted(members.values(), key=min) == [
        {-6, -5},
        set(range(301)),
        set(range(1000, 1300)),
    ]
    assert len(assignments) == 603


def test_ball_excludes_vector_pairs_below_similarity_threshold():
    balls = Balls.around_crowds([np.array([[1.0, 0.0]] * 4)], threshold=0.93, fewest=4)
    angles = np.arccos(0.93) / 2 * np.array([-1 - 1e-12, -0.999, 0, 0.999, 1 + 1e-12])
    assert balls.numbers(
        np.column_stack([np.cos(angles), np.sin(angles)])
    ).tolist() == [NO_BALL, 0, 0, 0, NO_BALL]
    assert balls.numbers(np.ones((1, 3))).tolist() == [NO_BALL]


@pytest.mark.parametrize("n_others", [0, 10])
def test_clique_rows_are_not_replicated_and_compared_only_with_non_members(
    spark, n_others
):
    def count_rows_and_pairs(task):
        n_pairs = 0 if task.is_mirrored else len(task.left) * len(task.right)
        return pa.table({"n_rows": [len(task.rows)], "n_pairs": [n_pairs]})

    df = spark.range(2000 + n_others).selectExpr(
        "id AS node", "7 AS bucket", "if(id < 2000, 1, NULL) AS clique"
    )
    task_stats = compare_within_buckets(
        df, 2000, TaskSizes(16, 50), count_rows_and_pairs, "n_rows long, n_pairs long"
    ).collect()
    assert sum(stats.n_pairs for stats in task_stats) == 2000 * n_others
    assert sum(stats.n_rows for stats in task_stats) == 2000 + n_others * len(
        task_stats
    )
    assert max(stats.n_rows for stats in task_stats) < 100


@pytest.mark.parametrize("bucket_rows", [512, 1])
def test_finds_pairs_just_above_threshold_but_not_below(spark, bucket_rows):
    base, orthogonal = map(
        normalize_rows, np.random.default_rng(7).normal(size=(2, 2000, 100))
    )
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(2000) < 1500, 0.93 + 1e-9, 0.93 - 1e-9)[:, None]
    vectors = np.vstack(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    ).tolist()
    df = create_small_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    duplicates = (
        find_near_duplicate_vectors(df, CosineSearchConfig(bucket_rows=bucket_rows))
        .where("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 2000 < 1500 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.995 * 1500


def test_hadamard_transform_matches_explicit_matrix():
    hadamard_2x2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2))
    )


def test_lsh_hash_and_table_counts_scale_with_data_size():
    small, large = (
        CrossPolytope.sized_for(n_buckets, 64, 0.93, 0.999, 3)
        for n_buckets in (10, 10**6)
    )
    assert (small.n_hashes, large.n_hashes) == (
        1,
        3,
    ) and small.n_tables < large.n_tables
