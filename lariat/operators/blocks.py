"""Partition the features of a matrix into blocks, and report the workload of each block."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import floor_divide, is_finite, null_to_zero
from lariat.limits import Limits
from lariat.operators.joins import max_broadcast_rows, fits_broadcast
from lariat.operators.matrix import LabeledMatrix
from lariat.operators.numbering import with_slot, with_exclusive_cumsum
from lariat.sources.block_store import feature_block_id, write_blocks
from lariat.workspace import pin, pin_columns, create_small_dataframe

MIN_BLOCKS = 4
EXAMPLES_PER_BLOCK = 100_000
_SHORT_FEATURES_PER_TASK = 64


def default_block_count(matrix: LabeledMatrix) -> int:
    """Return a block count that scales with the number of examples, keeping the typical block size constant."""
    return max(MIN_BLOCKS, math.ceil(matrix.labels.count() / EXAMPLES_PER_BLOCK))


def assign_blocks(matrix: LabeledMatrix, num_blocks: int, path: str) -> DataFrame:
    """Write the cells to `path`, partitioned into blocks by `feature_id mod num_blocks`.

    Returns each feature's `block_id`, its `slot` among the block's features, and its `n_cells`.
    """
    stored = write_blocks(
        matrix.cells().select("*", feature_block_id(num_blocks)), num_blocks, path
    )
    features = stored.groupBy("block_id", "feature_id").agg(
        F.count("*").alias("n_cells")
    )
    return with_slot(features, "block_id", ["feature_id"]).select(
        "feature_id", "block_id", "slot", "n_cells"
    )


def balance_blocks(matrix: LabeledMatrix, num_blocks: int, path: str) -> DataFrame:
    """Write the cells to `path` in blocks of nearly equal size, without splitting any feature.

    A feature that alone reaches the target block size gets a dedicated block. The rest are sorted largest first and
    range-partitioned by cumulative cell count, so no block exceeds its target by more than its smallest feature.
    Returns each feature's `n_cells` and `block_id`.
    """
    cells = pin_columns(matrix.cells(), "cells")
    largest_first = [F.desc("n_cells"), F.col("feature_id")]
    counts = cells.groupBy("feature_id").agg(F.count("*").alias("n_cells"))
    features = with_exclusive_cumsum(
        counts, F.col("n_cells"), largest_first, "cells_before"
    )

    n_cells = cells.count()
    hot_feature_ids = []
    n_hot_cells = 0
    for feature in counts.orderBy(*largest_first).take(num_blocks - 1):
        if (
            feature.n_cells * (num_blocks - len(hot_feature_ids))
            < n_cells - n_hot_cells
        ):
            break
        hot_feature_ids.append(feature.feature_id)
        n_hot_cells += feature.n_cells
    n_shared_blocks = num_blocks - len(hot_feature_ids)
    shared_index = floor_divide(
        (F.col("cells_before") - n_hot_cells) * n_shared_blocks,
        max(1, n_cells - n_hot_cells),
    )
    dedicated_block = (
        F.array_position(
            F.lit(hot_feature_ids).cast("array<long>"), F.col("feature_id")
        )
        - 1
    )
    block = F.when(F.col("cells_before") < n_hot_cells, dedicated_block).otherwise(
        len(hot_feature_ids) + shared_index
    )

    assignment = pin(
        features.select("feature_id", "n_cells", block.cast("int").alias("block_id"))
    )
    write_blocks(_with_block_ids(cells, assignment, n_cells), num_blocks, path)
    return assignment


def _with_block_ids(cells: DataFrame, assignment: DataFrame, n_cells: int) -> DataFrame:
    """Join each cell to its feature's `block_id`.

    If the full assignment is too large to broadcast, only the rows for hot features are broadcast, which avoids
    skew. The rest use a shuffle join with a partition count sized to the number of cells.
    """
    blocks = assignment.drop("n_cells")
    if fits_broadcast(blocks):
        return cells.join(F.broadcast(blocks), "feature_id")
    capacity = Limits.of(cells.sparkSession).cells_per_shard
    is_hot = F.col("n_cells") > max(
        capacity // _SHORT_FEATURES_PER_TASK,
        n_cells // max(1, max_broadcast_rows(blocks)),
    )
    hot = F.broadcast(assignment.where(is_hot).drop("n_cells"))
    cold = assignment.where(~is_hot).drop("n_cells")
    sides = (cells.join(hot, "feature_id", "anti"), cold)
    left, right = (
        side.repartition(math.ceil(n_cells / capacity), "feature_id") for side in sides
    )
    return cells.join(hot, "feature_id").unionByName(left.join(right, "feature_id"))


def block_load_report(matrix: LabeledMatrix, block_counts: Sequence[int]) -> DataFrame:
    """Report `n_features`, `n_cells` and `n_rows` (distinct examples) for each `num_blocks` and `block_id`."""
    keys = ["num_blocks", "block_id"]
    assignments = [
        F.struct(F.lit(count).alias("num_blocks"), feature_block_id(count))
        for count in block_counts
    ]
    feature_counts = (
        matrix.cells()
        .groupBy("feature_id")
        .count()
        .select("count", F.inline(F.array(*assignments)))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_features"), F.sum("count").alias("n_cells"))
    )
    block_id_sets = [
        F.struct(
            F.lit(count).alias("num_blocks"),
            F.collect_set(feature_block_id(count)).alias("block_ids"),
        )
        for count in block_counts
    ]
    row_counts = (
        matrix.terms.groupBy("row_id")
        .agg(F.array(*block_id_sets).alias("touched"))
        .join(matrix.labels, "row_id", "semi")
        .select(F.inline("touched"))
        .select("num_blocks", F.explode("block_ids").alias("block_id"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
    )
    all_blocks = create_small_dataframe(
        matrix.labels.sparkSession, zip(block_counts), "num_blocks int"
    ).select(
        "num_blocks",
        F.explode(F.sequence(F.lit(0), F.col("num_blocks") - 1)).alias("block_id"),
    )
    return (
        all_blocks.join(feature_counts, keys, "left")
        .join(row_counts, keys, "left")
        .fillna(0)
    )


def dataset_shape(matrix: LabeledMatrix, requests: DataFrame) -> DataFrame:
    """Return the matrix dimensions and the `local_steps` per block and round for each `run_id`.

    `local_steps` is null if the request's `num_blocks` or `local_fraction` is invalid or the result would overflow.
    """
    n_cells, n_observed, num_features = (
        matrix.cells()
        .groupBy("feature_id")
        .count()
        .agg(
            null_to_zero(F.sum("count")),
            F.count("*"),
            null_to_zero(F.max("feature_id") + 1),
        )
        .first()
    )
    n_examples = matrix.labels.count()
    shape = {
        "n_examples": n_examples,
        "n_cells": n_cells,
        "n_observed": n_observed,
        "num_features": num_features,
    }
    fraction = F.coalesce("local_fraction", F.lit(1.0))
    num_blocks = F.coalesce("num_blocks", F.lit(1))
    steps = F.greatest(
        F.try_divide(fraction * float(num_features), num_blocks), F.lit(1.0)
    )
    is_valid = (num_blocks >= 1) & is_finite(fraction) & (steps < 2.0**63)
    return requests.select(
        "run_id",
        *[F.lit(value).cast("long").alias(name) for name, value in shape.items()],
        F.when(is_valid, F.floor(steps)).alias("local_steps"),
    )
