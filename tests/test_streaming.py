"""Tests that streaming jobs match batch results despite out-of-order input, duplicates, a crash and restarts."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lariat.operators import joins
from lariat.plans.sql import (
    LINES_CTE,
    LIVE_CTE,
    LIVE_PREDICTIONS_CTE,
    MODELS_CTE,
    REPORTS_CTE,
)
from lariat.sources.tables import SCHEMAS, Tables
from lariat.sources.versioned import VersionedTable
from lariat.streaming.ingest import LibsvmIngest
from lariat.streaming.refit import RefitStream
from lariat.streaming.runner import (
    BatchAppendTable,
    read_parquet_stream,
    drop_local_duplicates,
)
from lariat.streaming.scoring import (
    HourlyErrorStream,
    LateLabelErrorStream,
    PredictionStream,
)
from lariat.streaming.statistics import FeatureStatisticsStream, ModelUpdateStream
from lariat.training.penalties import ElasticNet
from lariat.workspace import session_settings, create_small_dataframe
from tests import brute_force
from tests.awkward_tables import MONDAY, write_tables
from tests.support import collect_as_dict, assert_matches_sql, collect_sorted_rows

PREDICTIONS_CTE = f"WITH {LIVE_CTE}, {MODELS_CTE}, {LIVE_PREDICTIONS_CTE}"


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Stream tables in two interleaved batches. The second crashes between write and commit, then is retried."""

    def write_input_batch(table_name: str, batch_index: int) -> None:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        source_dir = Path(tmp_path, "feeds", table_name)
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(np.arange(batch_index, table.num_rows, 2)),
            source_dir / f"{batch_index}.parquet",
        )

    def run(job, table_names: list[str], crash_after: tuple[type, str]) -> None:
        def process_available_input() -> None:
            with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
                streams = [
                    read_parquet_stream(
                        spark, f"{tmp_path}/feeds/{name}", SCHEMAS[name]
                    )
                    for name in table_names
                ]
                job.start(*streams).awaitTermination()

        def write_then_crash(*args, write=getattr(*crash_after)) -> None:
            write(*args)
            raise InterruptedError("crash made up for the test")

        for batch_index in range(2):
            for name in table_names:
                write_input_batch(name, batch_index)
            if batch_index:
                crash_patch = mock.patch.object(*crash_after, write_then_crash)
                with crash_patch, pytest.raises(
                    StreamingQueryException, match="made up"
                ):
                    process_available_input()
            process_available_input()

    return run


@pytest.fixture
def model(spark, awkward_dir):
    return Tables(spark, awkward_dir).models().current()


def test_drop_local_duplicates_deduplicates_within_partitions(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, id, -1) AS key"
    )
    deduplicated = drop_local_duplicates(df, ["key"])
    assert (
        deduplicated.distinct().count(),
        deduplicated.where("key = -1").count(),
    ) == (3001, 3)


def test_ingest(spark, awkward_dir, tmp_path, replay):
    job = LibsvmIngest(spark, f"{tmp_path}/job", num_blocks=3)
    assert job.read().count() == 0
    replay(job, ["train_lines"], (BatchAppendTable, "append"))
    expected = {
        job.cells.read(): "SELECT line_id, feature_id, feature_id % 3 AS block_id, value FROM line_pairs WHERE",
        job.labels.read(): "SELECT line_id, label FROM line_examples WHERE",
        job.quarantine.read().select(
            "line_id"
        ): "SELECT line_id FROM parsed WHERE status = 'malformed' AND",
    }
    for df, sql in expected.items():
        assert_matches_sql(df, awkward_dir, f"WITH {LINES_CTE} {sql} dataset = 'train'")


def test_predictions(spark, awkward_dir, tmp_path, replay, model):
    job = PredictionStream(spark, f"{tmp_path}/job", model)
    replay(job, ["live_examples"], (BatchAppendTable, "append"))
    sql = (
        f"{PREDICTIONS_CTE} SELECT row_id, event_time, prediction FROM live_predictions"
    )
    assert_matches_sql(job.read(), awkward_dir, sql)


def test_hourly_errors(spark, awkward_dir, tmp_path, replay, model):
    job = HourlyErrorStream(spark, f"{tmp_path}/job", model)
    replay(job, ["live_examples"], (VersionedTable, "mark_complete"))
    sql = """
        SELECT date_trunc('hour', event_time) AS window_start, count(*) AS n_examples,
            sqrt(avg(pow(label - prediction, 2))) AS rmse, avg(label - prediction) AS mean_residual
        FROM live_predictions WHERE label IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(job.read(), awkward_dir, PREDICTIONS_CTE + sql)


def test_late_label_errors(spark, awkward_dir, tmp_path, replay, model):
    job = LateLabelErrorStream(spark, f"{tmp_path}/job", model)
    replay(job, ["live_examples", "late_labels"], (BatchAppendTable, "append"))
    sql = """
        SELECT DISTINCT row_id, labeled_at, late.label, prediction, late.label - prediction AS residual
        FROM late_labels late JOIN live_predictions USING (row_id)
        WHERE isfinite(late.label) AND labeled_at BETWEEN event_time AND event_time + INTERVAL 48 HOURS"""
    assert_matches_sql(job.read(), awkward_dir, PREDICTIONS_CTE + sql)


def test_late_labels_for_hot_key_are_all_matched_without_skew(spark, tmp_path, model):
    labels = spark.range(600).selectExpr(
        "1L AS row_id", "timestamp_seconds(id) AS labeled_at", "double(id) AS label"
    )
    example = spark.range(1, 2).selectExpr(
        "id AS row_id", "timestamp_seconds(0) AS event_time"
    )
    job = LateLabelErrorStream(spark, f"{tmp_path}/job", model)
    for batch_index in range(2):
        labels.where(f"label % 2 = {batch_index}").write.parquet(
            f"{tmp_path}/late_labels", mode="append"
        )
        example.limit(batch_index).write.parquet(
            f"{tmp_path}/live_examples", mode="append"
        )
        streams = [
            read_parquet_stream(spark, f"{tmp_path}/{name}", SCHEMAS[name])
            for name in ("live_examples", "late_labels")
        ]
        with session_settings(spark, {"spark.sql.shuffle.partitions": 4}):
            query = job.start(*streams)
        query.awaitTermination()
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in Path(job.errors.path).glob("*/*.parquet")
    ]
    assert (
        sum(rows_per_file) == job.read().select("label").distinct().count() == 600
        and max(rows_per_file) < 300
    )
    assert {state.operatorName for state in query.lastProgress.stateOperators} == {
        "dedupe"
    }


def run_stream_with_irregular_input(
    spark, base_dir: Path, coefficients
) -> LateLabelErrorStream:
    """Run a job on three batches: early labels, examples and labels with duplicates and null keys, and late labels."""
    at_cutoff = MONDAY + timedelta(hours=48)
    past_cutoff = MONDAY + timedelta(hours=49)
    examples = [(row_id, MONDAY, MONDAY, None, [(0, 1.0)]) for row_id in (1, 1, None)]
    examples += [(2, MONDAY, MONDAY, 9.0, None), (3, None, MONDAY, None, [])]
    batches = [
        {
            "late_labels": [
                (1, at_cutoff, 3.0),
                (1, at_cutoff, 3.0),
                (None, at_cutoff, 1.0),
                (3, at_cutoff, 1.0),
            ]
        },
        {
            "live_examples": examples,
            "late_labels": [
                (1, at_cutoff, 3.0),
                (2, MONDAY, 4.0),
                (2, at_cutoff, None),
            ],
        },
        {
            "late_labels": [
                (1, at_cutoff, 5.0),
                (1, past_cutoff, 6.0),
                (None, at_cutoff, 2.0),
            ]
        },
    ]
    job = LateLabelErrorStream(spark, f"{base_dir}/job", coefficients)
    for batch_index, tables in enumerate(batches):
        Path(base_dir, f"delivery-{batch_index}").mkdir()
        write_tables(Path(base_dir, f"delivery-{batch_index}"), tables)
        table_names = ("live_examples", "late_labels")
        streams = [
            read_parquet_stream(
                spark, f"{base_dir}/delivery-*/{name}.parquet", SCHEMAS[name]
            )
            for name in table_names
        ]
        with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            job.start(*streams).awaitTermination()
    return job


@pytest.mark.parametrize("broadcast_bytes", [2**20, 64])
def test_late_labels_with_null_keys_duplicates_and_label_only_batches(
    spark, tmp_path, limits, broadcast_bytes
):
    coefficients = create_small_dataframe(
        spark, [(0, 2.0), (1, 1.0)], "feature_id long, coefficient double"
    )
    with limits(broadcast_bytes=broadcast_bytes):
        job = run_stream_with_irregular_input(spark, tmp_path, coefficients)
    assert collect_sorted_rows(job.read(), "row_id", "label", "residual") == [
        (1, 3.0, 1.0),
        (1, 5.0, 3.0),
        (2, 4.0, 4.0),
    ]
    assert collect_sorted_rows(job.predictions.read(), "row_id", "prediction") == [
        (1, 2.0),
        (2, 0.0),
        (None, 2.0),
    ]
    assert collect_sorted_rows(job.early_labels.read(), "row_id", "label") == [
        (1, 3.0),
        (3, 1.0),
        (None, 1.0),
        (None, 2.0),
    ]


def test_late_label_stream_reads_model_once_and_skips_lookup_counts(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    weights = spark.sparkContext.parallelize([(0, 2.0)], 1).map(
        lambda weight: read_count.add(1) or weight
    )
    with mock.patch.object(
        joins, "fits_broadcast", wraps=joins.fits_broadcast
    ) as fits_broadcast_spy:
        run_stream_with_irregular_input(
            spark,
            tmp_path,
            spark.createDataFrame(weights, "feature_id long, coefficient double"),
        )
    assert read_count.value == 1
    assert fits_broadcast_spy.called and all(
        call.args[1] is not None for call in fits_broadcast_spy.call_args_list
    )


def test_feature_statistics(spark, awkward_dir, tmp_path, replay):
    job = FeatureStatisticsStream(spark, f"{tmp_path}/job")
    replay(job, ["live_examples"], (VersionedTable, "mark_complete"))
    sql = """
        SELECT feature_id, count(*) AS n_cells, sum(value * value) AS sq_norm, sum(value * label) AS label_dot
        FROM live_cells JOIN live USING (row_id) WHERE label IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(job.read(), awkward_dir, f"WITH {LIVE_CTE} {sql}")


def test_model_updates(spark, awkward_dir, tmp_path, replay):
    job = ModelUpdateStream(spark, f"{tmp_path}/job")
    replay(job, ["weight_deltas"], (VersionedTable, "mark_complete"))
    sql = """
        SELECT feature_id, sum(delta) AS coefficient, count(*) AS n_updates, max(round_no) AS last_round
        FROM weight_reports GROUP BY ALL HAVING abs(coefficient) >= 1e-12"""
    assert_matches_sql(job.read(), awkward_dir, f"WITH {REPORTS_CTE} {sql}")


def test_refit(spark, awkward_dir, tmp_path, replay):
    data = brute_force.load_live_matrix(awkward_dir)
    job = RefitStream(spark, f"{tmp_path}/job", ElasticNet(0.01, 0.5))
    replay(job, ["live_examples"], (BatchAppendTable, "append"))
    weights = collect_as_dict(job.read().all_coefficients())
    assert (job.examples.read().count(), job.model.latest(), sorted(weights)) == (
        data.n,
        1,
        data.feature_ids.tolist(),
    )
    assert data.objective(
        data.vector(weights), 0.01, 0.5
    ) <= 1.001 * brute_force.optimal_objective(data, 0.01, 0.5)
