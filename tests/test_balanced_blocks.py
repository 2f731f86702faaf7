"""Test that partition sizes stay bounded when writing balanced blocks."""

from unittest import mock

from pyspark.sql import functions as F

from lariat.operators import blocks
from lariat.operators.matrix import LabeledMatrix
from tests.support import collect_sorted_rows


def test_low_frequency_feature_join_has_bounded_partition_size(spark, limits, tmp_path):
    labels_df = spark.range(3000).selectExpr("id AS row_id", "1d AS label")
    cells_df = labels_df.selectExpr(
        "row_id", "explode(array(0L, 1 + row_id)) AS feature_id", "1d AS value"
    )
    with (
        limits(broadcast_bytes=5000, cells_per_shard=1000),
        mock.patch.object(
            blocks, "write_blocks", wraps=blocks.write_blocks
        ) as write_blocks_spy,
    ):
        assignment_df = blocks.balance_blocks(
            LabeledMatrix(labels_df, cells_df), 4, str(tmp_path)
        )
    partition_counts_df = (
        write_blocks_spy.call_args.args[0]
        .groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(feature_id > 0) AS n_short"))
    )
    assert max(row.n_short for row in partition_counts_df.collect()) <= 1000
    stored_df = (
        spark.read.parquet(str(tmp_path))
        .groupBy("feature_id", "block_id")
        .agg(F.count("*").alias("n_cells"))
    )
    assert collect_sorted_rows(
        stored_df, *assignment_df.columns
    ) == collect_sorted_rows(assignment_df)
