"""Run pairwise comparisons within each bucket, in tasks of bounded size.

Buckets are hashed into cells of roughly equal size to amortize the call overhead across small buckets. A cell
skewed by a large bucket is split into slices, and each pair of slices is compared independently on any executor.
Rows already known to be linked form a clique. A cell's largest clique gets dedicated slices that are compared
only with the rest of the cell, so its cost is linear in its size rather than quadratic.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero
from lariat.operators.joins import lookup_join
from lariat.workspace import pin, ship_package


@dataclass(frozen=True)
class SlicePair:
    """Rows from one or two slices of a cell. Rows at the `left` indices are compared with those at `right`.

    When a slice is paired with itself, `is_mirrored` is true and both sides cover all rows, so each pair appears
    in both orders.
    """

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    is_mirrored: bool


@dataclass(frozen=True)
class TaskSizes:
    """Controls how comparisons are partitioned into tasks. These sizes never affect the result.

    Attributes:
        cell_rows: the mean number of rows per cell.
        slice_rows: the approximate maximum number of rows per slice.
    """

    cell_rows: int = 1024
    slice_rows: int = 8192

    def n_slices(self, n_rows: Column) -> Column:
        """Return the slice count. Each slice replicates the cell, so it grows as sqrt(n_rows) until slices are full."""
        return F.ceil(
            F.greatest(F.sqrt(n_rows / (2 * self.cell_rows)), n_rows / self.slice_rows)
        )


def compare_within_buckets(
    df: DataFrame,
    n_rows: int,
    sizes: TaskSizes,
    compare: Callable[[SlicePair], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply `compare` to slice pairs that together cover every pair of rows in the same `bucket` exactly once.

    `df` is read twice and has about `n_rows` rows, each with a `node` that is unique within its bucket.
    Rows from different buckets may also be paired. Pairs with the same non-null `clique` may be skipped.
    """
    ship_package(df.sparkSession)
    n_cells = max(1, math.ceil(n_rows / sizes.cell_rows))
    cell_df = df.withColumn("_cell", F.pmod(F.xxhash64("bucket"), F.lit(n_cells)))
    in_clique = F.col("clique") == F.col("_clique")
    salt = F.xxhash64("node", "_cell")
    n_mixed = F.greatest("_mixed_slices", F.lit(1))
    n_partners = F.when(in_clique, n_mixed).otherwise(
        n_mixed + null_to_zero("_clique_slices")
    )
    sliced_df = lookup_join(
        cell_df, _plan_skewed_cell_splits(cell_df, sizes), ["_cell"], "left"
    ).select(
        *cell_df.columns,
        F.when(in_clique, n_mixed + F.pmod(salt, "_clique_slices"))
        .otherwise(F.pmod(salt, n_mixed))
        .alias("_slice"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("_partner"),
    )
    paired_df = sliced_df.withColumns(
        {
            "_low": F.least("_slice", "_partner"),
            "_high": F.greatest("_slice", "_partner"),
        }
    )

    def compare_slice_pair(group: pa.Table) -> pa.Table:
        slices = group["_slice"].to_numpy()
        low = group["_low"][0].as_py()
        high = group["_high"][0].as_py()
        return compare(
            SlicePair(
                group,
                np.flatnonzero(slices == low),
                np.flatnonzero(slices == high),
                low == high,
            )
        )

    return (
        paired_df.drop("_partner")
        .groupBy("_cell", "_low", "_high")
        .applyInArrow(compare_slice_pair, output_schema)
    )


def _plan_skewed_cell_splits(cell_df: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Return each skewed cell's largest clique, if any, and the slice counts for that clique and the other rows."""
    clique = F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    counts = cell_df.groupBy("_cell", "clique").count()
    cell_stats = counts.groupBy("_cell").agg(
        F.sum("count").alias("n_rows"), F.max(clique).alias("largest")
    )
    return pin(
        cell_stats.where(sizes.n_slices(F.col("n_rows")) > 1).select(
            "_cell",
            F.col("largest.clique").alias("_clique"),
            sizes.n_slices(F.col("largest.count")).alias("_clique_slices"),
            sizes.n_slices(F.col("n_rows") - null_to_zero("largest.count")).alias(
                "_mixed_slices"
            ),
        )
    )
