"""Estimate the maximum curvature of each feature block, which sets the step size of a gradient-based local solver."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import square
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.sources.block_store import feature_block_id
from lariat.training.arrays import from_payloads
from lariat.training.curvature import Curvature
from lariat.training.descent import FeatureBlocks
from lariat.training.optimizer import NotConvergedError
from lariat.training.packing import ShardedMatrix
from lariat.workspace import pin, pin_columns, scratch_scope, union_all

_FEWEST_STEPS, _MOST_STEPS = 24, 1000
_STEPS_PER_CHECK = 4
# An estimate has converged once its relative increase in a step, or the relative residual norm, is within this value.
_CONVERGENCE_TOLERANCE = 1e-7
_SCHEMA = "block_id int, curvature double"


def block_curvatures(matrix: LabeledMatrix, num_blocks: int) -> DataFrame:
    """Return the largest eigenvalue of `A'A / n` for each `block_id` as `curvature`, or 0 for an empty block.

    A block that fits in one task is processed in memory from its compact form. All larger blocks are processed
    together using join-based products. Both use the Lanczos method and raise `NotConvergedError` on non-convergence.
    """
    with ShardedMatrix.pack(matrix) as shards, FeatureBlocks(
        shards, num_blocks
    ) as blocks:
        results = [
            pin(
                blocks.exchange.parts.table.mapInArrow(
                    partial(_compute_part_curvatures, num_blocks), _SCHEMA
                )
            )
        ]
    if blocks.tiers > 1:
        large_blocks = (
            results[0].where(F.col("curvature").isNull()).select("block_id").distinct()
        )
        cells = matrix.cells().select("*", feature_block_id(num_blocks))
        with scratch_scope(shards.spark):
            results += _lanczos_distributed(
                lookup_join(cells, large_blocks, ["block_id"], "semi"),
                num_blocks,
                matrix.labels.count(),
            )
    estimates = union_all(
        [
            shards.spark.range(num_blocks).selectExpr(
                "int(id) AS block_id", "0d AS curvature"
            ),
            *results,
        ]
    )
    return estimates.groupBy("block_id").agg(F.max("curvature").alias("curvature"))


def _get_converged_eigenvalue(
    diagonal: Sequence[float], beside: Sequence[float]
) -> float | None:
    """Return the largest eigenvalue of the Lanczos tridiagonal matrix, or None if more steps are needed.

    `beside` is the off-diagonal: `beside[i]` is the residual norm of step `i`. Once it is negligible, later steps
    contain only rounding noise.
    """

    def estimate_eigenvalue(steps: int) -> float:
        return np.linalg.eigvalsh(
            np.diag(diagonal[:steps]) + np.diag(beside[: steps - 1], -1)
        )[-1].item()

    for steps, residual_norm in enumerate(beside, 1):
        if residual_norm <= _CONVERGENCE_TOLERANCE * max(diagonal[:steps]):
            return estimate_eigenvalue(steps)
    steps = len(diagonal)
    if steps >= _FEWEST_STEPS and estimate_eigenvalue(steps - 1) >= (
        1 - _CONVERGENCE_TOLERANCE
    ) * estimate_eigenvalue(steps):
        return estimate_eigenvalue(steps)
    if steps >= _MOST_STEPS:
        raise NotConvergedError(
            f"a block's curvature has not settled after {steps} steps"
        )
    return None


def _compute_part_curvatures(
    num_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the curvature of each unsplit block, and null for each partition of a split block."""
    for batch in batches:
        for part in from_payloads(batch):
            eigenvalue = (
                None
                if part.span
                else _lanczos_in_memory(part.curvature(1 / part.fold_sizes))
            )
            columns = [
                pa.array([part.part % num_blocks], pa.int32()),
                pa.array([eigenvalue], pa.float64()),
            ]
            yield pa.record_batch(columns, names=["block_id", "curvature"])


def _lanczos_in_memory(curvature: Curvature) -> float:
    residual = np.random.default_rng(0).standard_normal(curvature.size) * np.sqrt(
        curvature.sq_norms
    )
    current = np.zeros(curvature.size)
    diagonal = []
    off_diagonal = []
    estimate = None if residual.any() else 0.0
    while estimate is None:
        previous = current
        current = residual / np.linalg.norm(residual)
        product = curvature.times(current)
        diagonal.append(product @ current)
        residual = product - diagonal[-1] * current - (product @ previous) * previous
        off_diagonal.append(np.linalg.norm(residual))
        estimate = _get_converged_eigenvalue(diagonal, off_diagonal)
    return estimate


def _lanczos_distributed(
    cells: DataFrame, num_blocks: int, n_examples: int
) -> Iterator[DataFrame]:
    """Yield block curvatures as they converge. All Lanczos vectors share one table keyed by block and feature."""

    @F.arrow_udf("double")
    def get_eigenvalues(histories: pa.Array) -> pa.Array:
        runs = [
            [[step[name] for step in steps] for name in ("quotient", "length")]
            for steps in histories.to_pylist()
        ]
        return pa.array(
            [
                _get_converged_eigenvalue(quotients, norms[1:])
                for quotients, norms in runs
            ],
            pa.float64(),
        )

    cells = pin_columns(cells, "cells")
    keys = ["block_id", "feature_id"]
    initial_vector = F.xxhash64("feature_id") / 2.0**63 * F.sqrt(F.sum(square("value")))
    vectors = pin(
        cells.groupBy(*keys).agg(
            initial_vector.alias("current"), F.lit(0.0).alias("previous")
        )
    )
    n_features, history = vectors.count(), []
    for step in count(1):
        scores = lookup_join(
            cells, vectors.drop("previous"), keys, rows=n_features
        ).groupBy("block_id", "row_id")
        scores = scores.agg(F.expr("sum(value * current) AS score"))
        products = (
            cells.join(scores, ["block_id", "row_id"])
            .groupBy(*keys)
            .agg(F.expr("sum(value * score) AS image"))
        )
        vectors = pin_columns(vectors.join(products, keys), "vectors")
        step_stats = vectors.groupBy("block_id", F.lit(step).alias("step")).agg(
            F.expr("sqrt(sum(current * current)) AS length"),
            F.expr(
                "coalesce(try_divide(sum(image * current), sum(current * current)), 0) AS quotient"
            ),
            F.expr("sum(image * previous) AS overlap"),
        )
        history.append(pin(step_stats))
        vectors = lookup_join(
            vectors, history[-1], ["block_id"], rows=num_blocks
        ).selectExpr(
            *keys,
            "coalesce(try_divide(image - quotient * current - overlap * previous, length), 0) AS current",
            "coalesce(try_divide(current, length), 0) AS previous",
        )
        if step % _STEPS_PER_CHECK == 0:
            steps = F.sort_array(F.collect_list(F.struct("step", "quotient", "length")))
            estimates = (
                union_all(history)
                .groupBy("block_id")
                .agg(steps.alias("steps"))
                .where(F.size("steps") == step)
            )
            estimates = pin(
                estimates.select(
                    "block_id",
                    (get_eigenvalues("steps") / n_examples).alias("curvature"),
                )
            )
            yield estimates
            unconverged = estimates.where(F.col("curvature").isNull())
            if unconverged.isEmpty():
                return
            vectors = lookup_join(
                vectors, unconverged, ["block_id"], "semi", rows=num_blocks
            )
