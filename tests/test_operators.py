"""Tests for the operators that handle skewed keys and large groups, including their physical plans."""

import random
from itertools import accumulate, combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from lariat.functions.numeric import floor_divide
from lariat.functions.vectors import VECTOR_TYPE, canonicalize_vector
from lariat.operators import numbering
from lariat.operators.blocks import balance_blocks
from lariat.operators.collinearity import find_collinear_features
from lariat.operators.diagnostics import duality_gap
from lariat.operators.joins import lookup_join, salted_join, hybrid_skew_join
from lariat.operators.matrix import LabeledMatrix, transpose
from lariat.operators.models import ModelSet
from lariat.operators.numbering import with_row_index, with_slot, with_exclusive_cumsum
from lariat.operators.scoring import feature_residual_dot_by_model
from lariat.plans import evaluation, inspection, reshaping
from lariat.workspace import (
    checkpoint_with_count,
    session_settings,
    create_small_dataframe,
)
from tests import tiny
from tests.support import (
    collect_as_dict,
    get_executed_plan,
    get_physical_plan,
    collect_sorted_rows,
)

NO_AQE_OR_AUTO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 != 0, F.col("id") % 97)
    return spark.range(4000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, limits, hot_facts, how):
    lookup_df = spark.range(60).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("extra")
    )
    with limits(cells_per_task=50):
        assert collect_sorted_rows(
            salted_join(hot_facts, lookup_df, ["key"], how)
        ) == collect_sorted_rows(hot_facts.join(lookup_df, "key", how))


def test_hybrid_skew_join_matches_plain_join_without_shuffling_hot_keys(
    spark, limits, hot_facts
):
    lookup_df = spark.range(60).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("extra")
    )
    with session_settings(spark, NO_AQE_OR_AUTO_BROADCAST_CONF), limits(
        broadcast_bytes=500, cells_per_task=50
    ):
        joined = hybrid_skew_join(hot_facts.repartition(8), lookup_df, ["key"])
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            hot_facts.join(lookup_df, "key")
        )
        assert get_largest_partition_fraction(joined) < 0.3


def test_lookup_join_broadcasts_within_limit_and_avoids_skew_above_it(
    spark, limits, hot_facts, capsys
):
    lookup_df = spark.range(100).toDF("key")
    with session_settings(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        with limits(broadcast_bytes=4800):
            assert "SortMergeJoin" not in get_physical_plan(
                lookup_join(hot_facts, lookup_df, ["key"]), capsys
            )
        with limits(broadcast_bytes=4799, cells_per_task=50):
            joined = lookup_join(hot_facts, lookup_df, ["key"])
            assert "SortMergeJoin" in get_physical_plan(joined, capsys)
            assert get_largest_partition_fraction(joined) < 0.3


def test_row_index_across_many_partitions(spark):
    df = spark.range(500).select((F.col("id") * 37 % 500).alias("key"))
    with session_settings(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        indexed = with_row_index(df, [F.desc("key")])
        assert collect_sorted_rows(indexed) == [(key, 499 - key) for key in range(500)]
        assert get_largest_partition_fraction(indexed) < 0.3


def test_exclusive_cumsum_for_groups_spanning_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, "a", *["hot"] * 4, f"z{n % 9}"]), n, rng.randint(0, 5))
        for n in range(600)
    ]
    expected = {}
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        expected |= zip(
            (row[1] for row in group_rows),
            accumulate((row[2] for row in group_rows), initial=0),
            strict=False,
        )
    with session_settings(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        df = create_small_dataframe(spark, rows, "name string, n int, amount int")
        totals = with_exclusive_cumsum(
            df, F.col("amount"), ["n"], "total", within=["name"]
        )
        assert collect_as_dict(totals, "n", "total") == expected


def test_slots_are_consecutive_across_batches_and_partitions_without_extra_shuffle(
    spark, capsys
):
    df = spark.range(900).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 3).otherwise(F.col("id") % 14)
    )
    with session_settings(
        spark,
        NO_AQE_OR_AUTO_BROADCAST_CONF
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": 25},
    ):
        indexed = with_slot(df, "key", ["id"])
        rows = collect_sorted_rows(indexed, "key", "id", "slot")
        plan = get_physical_plan(indexed, capsys)
    keys = [key for key, _, _ in rows]
    assert [slot for _, _, slot in rows] == [
        i - keys.index(key) for i, key in enumerate(keys)
    ]
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_transpose_sums_duplicates_and_assigns_slots_in_one_sort(spark, capsys):
    labels = spark.range(500).selectExpr("id AS row_id", "1D AS label")
    terms = spark.range(4000).selectExpr(
        "id div 8 AS row_id", "if(id % 2 = 0, 0, id % 4) AS feature_id", "1D AS value"
    )
    with session_settings(spark, NO_AQE_OR_AUTO_BROADCAST_CONF), mock.patch.object(
        numbering, "pin", wraps=numbering.pin
    ) as pin_spy:
        transposed = transpose(LabeledMatrix(labels, terms))
        plan = get_physical_plan(pin_spy.call_args.args[0], capsys)
        assert get_largest_partition_fraction(transposed) < 0.3
    # Expect one shuffle and one sort per join side, plus one of each for slot assignment.
    assert (plan.count(") Exchange"), plan.count(") Sort ")) == (3, 3)
    assert "HashAggregate" not in plan
    assert collect_sorted_rows(transposed) == [
        (key, i, i, 2.0 if key else 4.0) for key in (0, 1, 3) for i in range(500)
    ]


def test_transpose_handles_null_keys_duplicate_labels_and_empty_input(spark):
    labeled_rows = [(None, 1.0), (4, 1.0), (4, 2.0), (5, None), (6, 1.0), (7, 1.0)]
    labels = create_small_dataframe(spark, labeled_rows, "row_id long, label double")
    rows = [
        (4, 9, 1.0),
        (4, 9, 1.0),
        (7, 9, 3.0),
        (7, 9, -3.0),
        (7, 2, 5.0),
        (7, 3, None),
        (5, 9, 1.0),
        (None, 9, 1.0),
    ]
    cells = create_small_dataframe(
        spark, rows, "row_id long, feature_id long, value double"
    )
    expected = [(2, 0, 4, 5.0), (9, 0, 1, 2.0), (9, 1, 2, 2.0), (9, 2, 4, 0.0)]
    assert (
        collect_sorted_rows(transpose(LabeledMatrix.from_tables(labels, cells)))
        == expected
    )
    assert (
        collect_sorted_rows(
            transpose(
                LabeledMatrix(labels, cells.where("value = 5"), has_repeats=False)
            )
        )
        == expected[:1]
    )
    assert (
        collect_sorted_rows(
            transpose(LabeledMatrix.from_tables(labels, cells.limit(0)))
        )
        == []
    )


def test_feature_without_cells_appears_only_for_models_with_its_coefficient(spark):
    catalog = create_small_dataframe(
        spark,
        [(1, -0.1, 1.0), (2, 0.1, 1.0)],
        "model_id long, reg_param double, l1_ratio double",
    )
    weights = create_small_dataframe(
        spark,
        [(2, 7, 1.0), (2, 8, 1.0)],
        "model_id long, feature_id long, coefficient double",
    )
    dot_products = feature_residual_dot_by_model(
        tiny.build_labeled_matrix(spark, ["2 1:1"]),
        ModelSet.from_tables(catalog, weights),
    )
    assert collect_sorted_rows(dot_products, "model_id", "feature_id") == [
        (1, 0),
        (2, 0),
        (2, 7),
        (2, 8),
    ]


@pytest.mark.parametrize(
    ("condition", "rows"), [("true", 7), ("key > 7", 0), ("false", 0)]
)
def test_checkpoint_with_count_returns_row_count(spark, condition, rows):
    checkpointed, row_count = checkpoint_with_count(
        spark.range(100).selectExpr("id % 7 AS key").distinct().where(condition)
    )
    assert row_count == checkpointed.count() == rows


@pytest.mark.parametrize(("broadcast_bytes", "cell_scans"), [(2**20, 2), (10_000, 3)])
def test_duality_gap_pivots_and_scores_models_once(
    spark, awkward_dir, limits, capsys, broadcast_bytes, cell_scans
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with limits(broadcast_bytes=broadcast_bytes, cells_per_task=20):
            plan = get_executed_plan(inspection.duality_gap(spark, awkward_dir), capsys)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("value#" in scan for scan in scans) == cell_scans
    assert sum("coefficient#" in scan for scan in scans) == 1


@pytest.mark.parametrize("broadcast_bytes", [2**20, 100])
def test_duality_gap_handles_null_keys_and_duplicate_rows(
    spark, limits, broadcast_bytes
):
    labels = create_small_dataframe(
        spark,
        [(1, 3.0), (1, 3.0), (2, 1.0), (None, 2.0), (3, None)],
        "row_id long, label double",
    )
    terms = [(1, 0, 1.0), (1, 0, 1.0), (2, None, 8.0), (None, 0, 5.0), (3, 0, 1.0)]
    matrix = LabeledMatrix.from_tables(
        labels,
        create_small_dataframe(
            spark, terms, "row_id long, feature_id long, value double"
        ),
    )
    catalog = create_small_dataframe(
        spark,
        [(1, 0.1, 1.0), (2, 0.1, 1.0)],
        "model_id long, reg_param double, l1_ratio double",
    )
    weight_rows = [(1, 0, 1.0), (1, 0, 1.0), (1, None, 4.0)]
    weights = create_small_dataframe(
        spark, weight_rows, "model_id long, feature_id long, coefficient double"
    )
    with limits(broadcast_bytes=broadcast_bytes):
        gaps = duality_gap(
            matrix, ModelSet.from_tables(catalog, weights), reg_param=1.0
        )
    expected = [(1, 7 / 8 + 6, 11 / 8 - 7 / 32), (2, 23 / 8, 23 / 12 - 23 / 72)]
    np.testing.assert_allclose(
        collect_sorted_rows(gaps, "model_id", "objective", "dual_bound"), expected
    )


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-9, -8, -1, 0, 7, 8, 2**62 + 7]
    df = create_small_dataframe(spark, zip(numbers), "n long")
    assert collect_sorted_rows(
        df.select("n", floor_divide("n", 8).alias("eighth"))
    ) == [(n, n // 8) for n in numbers]


def test_canonicalize_vector(spark):
    raw = [
        (5, 1.0),
        None,
        (2, 0.5),
        (None, 1.0),
        (5, -1.0),
        (9, float("nan")),
        (2, 0.5),
        (2, None),
        (7, 3.0),
        (2, 1.0),
    ]
    df = create_small_dataframe(
        spark,
        [(0, raw), (1, None), (2, [(3, 1.0), (1, 2.0)])],
        f"n int, features {VECTOR_TYPE}",
    )
    expected = [(0, [(2, 2.0), (5, 0.0), (7, 3.0)]), (1, []), (2, [(1, 2.0), (3, 1.0)])]
    assert (
        collect_sorted_rows(df.withColumn("features", canonicalize_vector("features")))
        == expected
    )


def test_each_feature_gets_own_block_when_blocks_outnumber_features(spark, tmp_path):
    assignment = balance_blocks(
        tiny.build_labeled_matrix(spark, tiny.TRAIN_LINES), 16, str(tmp_path)
    )
    assert collect_sorted_rows(assignment) == [(0, 3, 0), (1, 3, 1), (2, 3, 2)]


@pytest.mark.parametrize("short_row", [1, 9, 64])
def test_finds_all_collinear_pairs_in_short_and_long_rows(spark, short_row):
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(60, 5)) * (rng.random((60, 5)) < 0.4)
    noise = rng.normal(1, 0.8, (60, 30)) * (rng.random((60, 30)) < 0.7)
    features = factors[:, np.arange(30) % 5] * noise * rng.choice([-1, 9], 30)
    normalized = features / np.linalg.norm(features, axis=0)
    nonzero = (features != 0).astype(int)
    pairs = [
        (a, b, nonzero[:, a] @ nonzero[:, b], normalized[:, a] @ normalized[:, b])
        for a, b in combinations(range(30), 2)
    ]
    expected = [
        (a, b, n_shared, cosine)
        for a, b, n_shared, cosine in pairs
        if abs(cosine) >= 0.5 and n_shared >= 10
    ]
    cells = [
        (int(row), int(column), features[row, column])
        for row, column in zip(*np.nonzero(features), strict=True)
    ]
    labels = spark.range(60).select(
        F.col("id").alias("row_id"), F.lit(1.0).alias("label")
    )
    matrix = LabeledMatrix(
        labels,
        create_small_dataframe(
            spark, cells, "row_id long, feature_id long, value double"
        ),
    )
    actual = find_collinear_features(
        matrix, spark.range(30).toDF("feature_id"), 0.5, 10, short_row
    )
    assert len(expected) > 10
    np.testing.assert_allclose(collect_sorted_rows(actual), expected)


def test_finds_collinear_pairs_for_features_in_many_long_rows(spark):
    """Features 0 and 1 have most of their norm in short rows, so their 1500 long rows are looked up in slices."""
    features = np.random.default_rng(0).normal(size=(1600, 5))
    features[:100] *= [20, 0, 0, 0, 0]
    features[:, 1] += features[:, 0]
    cells = [
        (int(row), int(column), features[row, column])
        for row, column in np.argwhere(features)
    ]
    labels = spark.range(1600).select(
        F.col("id").alias("row_id"), F.lit(1.0).alias("label")
    )
    matrix = LabeledMatrix(
        labels,
        create_small_dataframe(
            spark, cells, "row_id long, feature_id long, value double"
        ),
    )
    first, second = (features / np.linalg.norm(features, axis=0)).T[:2]
    actual = find_collinear_features(
        matrix, spark.range(5).toDF("feature_id"), 0.5, 10, short_row=2
    )
    assert collect_sorted_rows(actual) == [(0, 1, 1600, pytest.approx(first @ second))]


@pytest.mark.parametrize(
    "query",
    [
        evaluation.objective,
        evaluation.feature_residual_dot,
        inspection.duality_gap,
        reshaping.block_load_report,
    ],
)
def test_plans_prune_columns_push_down_filters_and_avoid_cross_joins(
    spark, awkward_dir, capsys, query
):
    plan = get_physical_plan(query(spark, awkward_dir), capsys)
    assert "GreaterThanOrEqual(value," in plan and "cohort" not in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


def test_top_features_applies_partial_limit_before_shuffle(spark, awkward_dir, capsys):
    assert "row_number(), 20, Partial" in get_physical_plan(
        inspection.top_features_by_effect(spark, awkward_dir), capsys
    )
