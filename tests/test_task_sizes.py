"""Tests that per-task data size stays bounded as the input grows."""

from lariat.operators.matrix import LabeledMatrix
from lariat.training.packing import ShardedMatrix


def test_shard_size_stays_bounded_as_input_grows(spark, limits):
    def get_max_shard_size(n_rows: int) -> int:
        labels = spark.range(n_rows).selectExpr("id AS row_id", "1d AS label")
        cells = labels.selectExpr(
            "row_id", "explode(sequence(1L, 10)) AS feature_id", "1d AS value"
        )
        with limits(cells_per_shard=5000), ShardedMatrix.pack(
            LabeledMatrix(labels, cells)
        ) as shards:
            return shards.packed.selectExpr(
                "max(aggregate(counts, 0L, (total, n) -> total + n))"
            ).first()[0]

    assert get_max_shard_size(2000) < 5500 and get_max_shard_size(20_000) < 5500
