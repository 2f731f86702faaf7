"""Distributed row numbering and cumulative sums that avoid sorting a whole table or group in one task.

Rows are range-partitioned by the sort key. Each partition is numbered independently and then offset by
the total of the preceding partitions.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero
from lariat.workspace import pin, session_settings, ship_package, create_small_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]


def with_row_index(
    table: DataFrame, order_by: Sequence[str | Column], output_col: str = "row_id"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order."""
    partitioned = pin(
        _range_partition(table, order_by).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, n_preceding = [], 0
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, n_preceding - first_id))
        n_preceding += n_rows
    # Safe to broadcast: one row per partition, regardless of table size.
    offsets_df = F.broadcast(
        create_small_dataframe(table.sparkSession, offsets, "_range int, _shift long")
    )
    row_index = F.col("_serial") + F.col("_shift")
    return partitioned.join(offsets_df, "_range").select(
        *table.columns, row_index.alias(output_col)
    )


def with_exclusive_cumsum(
    table: DataFrame,
    amount: Column,
    order_by: Sequence[str | Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of an integer `amount` per `within` group, excluding the current row.

    Groups may be of any size. `order_by` must be unique within each group.
    """
    partitioned = pin(
        _range_partition(table.withColumn("_amount", amount), [*within, *order_by])
    )
    window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumsum = null_to_zero(F.sum("_amount").over(window)) + F.col("_carry")
    return _with_partition_offsets(partitioned, F.col("_amount"), within).select(
        *table.columns, cumsum.alias(output_col)
    )


def with_slot(
    table: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    merge: MergeFunction | None = None,
) -> DataFrame:
    """Add `slot`, the zero-based row index within each `key` group. Groups may be of any size.

    Rows are numbered within their sorted partitions, so the sort is the only shuffle. Keys must be non-null integers.
    `merge` may first group the rows by `key` and `order_by`, in that order, reusing the same sort.
    """
    ship_package(table.sparkSession)
    sort_keys = [key, *order_by]
    partitioned = (
        pin(_range_partition(table, sort_keys))
        if merge is None
        else _checkpoint_merged_ranges(table, sort_keys, merge)
    )
    with_offsets = _with_partition_offsets(partitioned, F.lit(1), [key]).select(
        *table.columns, F.col("_carry").alias("slot")
    )
    return with_offsets.mapInArrow(
        partial(_add_group_offsets, key), with_offsets.schema
    )


def _add_group_offsets(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Increment `slot` by the number of preceding rows with the same key in a sorted partition."""
    last_key, last_key_count = None, 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = (
            np.arange(len(keys))
            - np.searchsorted(keys, keys)
            + last_key_count * (keys == last_key)
        )
        last_key = keys[-1]
        last_key_count = offsets[-1] + 1
        yield batch.set_column(
            batch.num_columns - 1,
            batch.field("slot"),
            batch["slot"].to_numpy() + offsets,
        )


def _with_partition_offsets(
    partitioned: DataFrame, amount: Column, within: Sequence[str]
) -> DataFrame:
    """Add `_carry`, the sum of `amount` for each row's group across all preceding partitions."""
    group = F.struct(*within) if within else F.lit(0)
    totals = partitioned.groupBy("_range", group.alias("_group")).agg(
        F.sum(amount).alias("_total")
    )
    # Only a partition's first group can extend into earlier partitions, and only its last into later ones.
    boundaries = totals.groupBy("_range").agg(
        F.min("_group"), F.max("_group"), F.max_by("_total", "_group")
    )
    offsets, prev_group, running_total = [], None, 0
    for partition_id, first_group, last_group, last_total in sorted(
        boundaries.collect()
    ):
        offset = running_total if first_group == prev_group else 0
        offsets.append((partition_id, offset, *(first_group if within else ())))
        prev_group = last_group
        running_total = last_total + (offset if first_group == last_group else 0)

    key_fields = [
        f"_first_{key} {partitioned.schema[key].dataType.simpleString()}"
        for key in within
    ]
    offsets_df = create_small_dataframe(
        partitioned.sparkSession,
        offsets,
        ", ".join(["_range int, _carry long", *key_fields]),
    )
    offset = F.col("_carry")
    for key in within:
        offset = F.when(F.col(key).eqNullSafe(F.col(f"_first_{key}")), offset)
    # Safe to broadcast: one row per partition, regardless of table size.
    return partitioned.join(F.broadcast(offsets_df), "_range").withColumn(
        "_carry", null_to_zero(offset)
    )


def _checkpoint_merged_ranges(
    table: DataFrame, order_by: Sequence[str | Column], merge: MergeFunction
) -> DataFrame:
    """Range-partition, merge rows with equal sort keys (which always share a partition), and checkpoint."""
    merged = merge(
        _range_partition(table, order_by).drop("_range")
    ).sortWithinPartitions(*order_by)
    # Sort-based aggregation combines adjacent rows, avoiding both a hash table and the second sort.
    with session_settings(
        table.sparkSession, {"spark.sql.execution.replaceHashWithSortAgg": True}
    ):
        return pin(merged.withColumn("_range", F.spark_partition_id()))


def _range_partition(table: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort, adding the partition id as `_range`. Bounds are sampled, so checkpoint before reuse."""
    sorted_df = table.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())
