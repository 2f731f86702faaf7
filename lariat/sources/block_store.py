"""Storage for matrix cells, partitioned by feature block so that each block can be read independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.workspace import save

_FILES_PER_TASK = 16


def feature_block_id(num_blocks: int) -> Column:
    """Return a `block_id` column that assigns features round-robin: `feature_id` modulo `num_blocks`."""
    return F.pmod("feature_id", F.lit(num_blocks)).cast("int").alias("block_id")


def repartition_by_block(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Rebalance cells by `block_id` if each task could otherwise write too many files.

    Spark splits a skewed block across several tasks when it rebalances.
    """
    return (
        cells if num_blocks <= _FILES_PER_TASK else cells.hint("rebalance", "block_id")
    )


def write_blocks(cells: DataFrame, num_blocks: int, path: str) -> DataFrame:
    """Write cells partitioned by their `block_id` column and return the written table."""
    return save(
        repartition_by_block(cells, num_blocks), path, partition_by=["block_id"]
    )


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the cells of all blocks."""
    return spark.read.schema(
        "row_id long, feature_id long, value double, block_id int"
    ).parquet(path)


def read_block(spark: SparkSession, path: str, block_id: int) -> DataFrame:
    """Read the cells of one block, using partition pruning to skip the others."""
    return read_blocks(spark, path).where(F.col("block_id") == block_id)
