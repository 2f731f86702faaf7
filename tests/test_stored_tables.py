"""Tests that stored tables recover from interrupted writes and that merges are idempotent."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lariat.operators import updates
from lariat.plans import inspection, maintenance
from lariat.sources.example_store import ExampleStore, LabelStore
from lariat.sources.model_store import (
    COEFFICIENTS_SCHEMA,
    load_model,
    model_versions,
    save_model,
)
from lariat.sources.tables import Tables
from lariat.sources.versioned import VersionedTable
from lariat.streaming.runner import BatchAppendTable
from lariat.workspace import save, shared_folder, create_small_dataframe
from tests import brute_force
from tests.support import (
    collect_as_dict,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    interrupt_before_version_commit,
)


@pytest.fixture
def weights(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, COEFFICIENTS_SCHEMA)


def count_distinct_rows(data_dir: str, from_clause: str) -> int:
    return run_sql(data_dir, f"SELECT DISTINCT * FROM {from_clause}").num_rows


def test_versioned_merge_inserts_updates_and_deletes(spark, weights, tmp_path):
    table = model_versions(spark, str(tmp_path))
    assert table.latest() is None and collect_sorted_rows(table.read()) == []
    table.replace(weights((1, 1.0), (2, 2.0), (3, 3.0)), version=4)
    table.merge(weights((2, 5.0), (4, 4.0)), version=5, delete=weights((3, 0.0)))
    table.merge(weights((3, 6.0)), version=10)
    table.merge(weights((1, 99.0)), version=10)
    assert collect_as_dict(table.read(as_of=5)) == {1: 1.0, 2: 5.0, 4: 4.0}
    assert collect_as_dict(table.read()) == {1: 1.0, 2: 5.0, 3: 6.0, 4: 4.0}


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, weights, tmp_path):
    table = model_versions(spark, str(tmp_path))
    table.replace(weights((1, 1.0)), version=0)
    with interrupt_before_version_commit():
        table.merge(weights((1, 2.0), (2, 2.0)), version=1)
    assert (table.latest(), collect_as_dict(table.read())) == (0, {1: 1.0})
    table.merge(weights((1, 3.0)), version=1)
    assert collect_as_dict(table.read()) == {1: 3.0}


def test_merges_are_compacted_into_snapshot(spark, weights, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), COEFFICIENTS_SCHEMA, ["feature_id"], rewrite_after=2
    )
    for version in range(5):
        table.merge(
            weights((version, 1.0), (100, float(version))),
            version,
            delete=weights((version - 2, 0.0)),
        )
    assert collect_as_dict(table.read()) == {3: 1.0, 4: 1.0, 100: 4.0}
    assert {
        path.split("/")[-2].split("_")[1] for path in table.read().inputFiles()
    } == {"3", "4"}


def test_save_backs_up_replaced_output_and_preserves_output_on_failure(
    spark, weights, tmp_path
):
    original = save(weights((1, 1.0)), f"{tmp_path}/out")
    with pytest.raises(PySparkException, match="stopped"):
        save(
            original.withColumn("coefficient", F.raise_error("stopped").cast("double")),
            f"{tmp_path}/out",
        )
    assert collect_as_dict(
        save(
            original.withColumn("coefficient", 2 * F.col("coefficient")),
            f"{tmp_path}/out",
        )
    ) == {1: 2.0}
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert collect_as_dict(spark.read.parquet(str(backup_path))) == {1: 1.0}


@pytest.mark.parametrize("name", ["", "notes.txt"])
def test_save_does_not_overwrite_unrelated_files(weights, tmp_path, name):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        save(weights((1, 1.0)), str(tmp_path / name))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_batch_append_is_idempotent(spark, weights, tmp_path):
    table = BatchAppendTable(
        spark, str(tmp_path), COEFFICIENTS_SCHEMA, partition_by=["feature_id"]
    )
    for batch_id in (0, 1, 1):
        table.append(weights((batch_id, 1.0)), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 1.0), (1, 1.0)]


def test_model_save_and_load_round_trip(spark, weights, tmp_path):
    settings = {
        "reg_param": 0.1 + 0.2,
        "seed": 2**40,
        "order": "random",
        "converged": True,
    }
    save_model(
        weights((1, 1 / 3), (2, 0.0), (2**40, -1e-300)),
        settings | {"num_features": None},
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    assert (collect_as_dict(model.coefficients), model.settings) == (
        {1: 1 / 3, 2**40: -1e-300},
        settings,
    )


def test_merge_coefficient_updates_is_idempotent(spark, awkward_dir, tmp_path):
    maintenance.merge_coefficient_updates(spark, awkward_dir, str(tmp_path))
    replayed = maintenance.merge_coefficient_updates(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(replayed, awkward_dir, maintenance.MERGE_COEFFICIENT_UPDATES_SQL)
    assert {action for (action,) in collect_sorted_rows(replayed, "action")} == {
        "insert",
        "update",
        "delete",
        "keep",
    }
    stored = model_versions(spark, f"{tmp_path}/model").read()
    assert collect_as_dict(stored) == pytest.approx(
        collect_as_dict(replayed.where(F.col("action") != "delete"))
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").distinct()
    assert quarantined.count() == count_distinct_rows(
        awkward_dir, "weight_deltas WHERE isfinite(delta) IS NOT TRUE"
    )


def test_late_update_for_earlier_round_is_applied_to_stored_model(spark, tmp_path):
    schema = "round_no int, block_id long, feature_id long, delta double"
    early_log = [(1, 0, 4, 1.0), (2, 0, 4, 0.5)]
    late_log = [(2, 0, 4, 0.5), (2, 1, 9, 5.0), (3, 0, 4, 0.25)]
    for log in (early_log, late_log, early_log + late_log):
        merged = updates.merge_latest_round(
            create_small_dataframe(spark, log, schema), str(tmp_path)
        )
    assert collect_sorted_rows(merged) == [
        (4, 1.5, 1.75, "update"),
        (9, 5.0, 5.0, "keep"),
    ]
    stored = model_versions(spark, f"{tmp_path}/model")
    assert (collect_as_dict(stored.read()), stored.latest()) == ({4: 1.75, 9: 5.0}, 3)


def test_overlapping_residual_logs_are_deduplicated(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    labels = tables.matrix().labels
    log = tables.read("residual_deltas")
    for batch in (log.where(F.col("round_no") > 1), log, log):
        merged = updates.merge_residual_updates(labels, batch, str(tmp_path))
    assert_matches_sql(merged, awkward_dir, maintenance.MERGE_RESIDUAL_UPDATES_SQL)
    n_applied = merged.agg(F.sum("n_updates")).first()[0]
    assert n_applied + spark.read.parquet(
        f"{tmp_path}/quarantine"
    ).count() == count_distinct_rows(awkward_dir, "residual_deltas")


def test_upsert_examples_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        merged = maintenance.upsert_examples(spark, awkward_dir, str(tmp_path))
    expected_sql = f"SELECT * EXCLUDE action FROM ({maintenance.UPSERT_EXAMPLES_SQL})"
    assert_matches_sql(merged.drop("action"), awkward_dir, expected_sql)
    block = (
        ExampleStore(spark, str(tmp_path), 4).read().terms.where(F.col("block_id") == 2)
    )
    assert {
        feature_id % 4 for (feature_id,) in collect_sorted_rows(block, "feature_id")
    } == {2}


def test_merge_late_labels_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    store = LabelStore(spark, str(tmp_path))
    late_labels = tables.read("late_labels")
    for batch in (late_labels.where(F.col("label") < 0.5), late_labels, late_labels):
        store.add_examples(tables.read("live_examples"))
        store.merge_late_labels(batch)
    assert_matches_sql(store.read(), awkward_dir, maintenance.UPSERT_LATE_LABELS_SQL)
    invalid_labels_sql = "late_labels WHERE isfinite(label) IS NOT TRUE OR row_id NOT IN (SELECT row_id FROM live_examples)"
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == count_distinct_rows(
        awkward_dir, invalid_labels_sql
    )


def test_screened_matrix_preserves_lasso_solution(spark, awkward_dir, tmp_path):
    data = brute_force.load_training_matrix(awkward_dir)
    screening_results = inspection.safe_feature_screening(
        spark, awkward_dir, str(tmp_path)
    )
    keep_mask = data.vector(collect_as_dict(screening_results, value="kept")).astype(
        bool
    )
    assert (
        not keep_mask.all()
        and not brute_force.solve_elastic_net(
            data, screening_results.first().reg_param
        )[~keep_mask].any()
    )
    assert spark.read.parquet(str(tmp_path)).count() == keep_mask[data.columns].sum()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
