"""Pack the training matrix into row shards of bounded size, which are not reshuffled during training."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lariat.functions.numeric import null_to_zero
from lariat.limits import Limits
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.operators.numbering import with_slot, with_exclusive_cumsum
from lariat.sources.block_store import feature_block_id
from lariat.training.arrays import (
    read_floats,
    read_ints,
    dense_rank,
    sum_by_key,
    to_list_array,
    to_payload,
    to_table,
)
from lariat.training.penalties import INTERCEPT
from lariat.training.shard import Shard
from lariat.training.shuffles import CachedPartitions, partition_count
from lariat.workspace import pin, ship_package

_MIN_SHARDS = 4
_MIN_CELLS_PER_CPU_CORE = 250_000
# The weights and gradients of this many models take about as much memory as the cells themselves.
_MODELS_PER_CELL_BUDGET = 4
_FREQUENT_FEATURES_PER_TASK = 64
# The expected ratio of residual to label magnitude; it only affects which features are tried first.
_EXPECTED_RESIDUAL_SCALE = 0.3

_BUNDLE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        **dict.fromkeys(["row_ids", "feature_ids", "values"], pa.binary()),
    }
)
_PACKED_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "sample": pa.int32(),
        "width": pa.int32(),
        "leading_promise": pa.float64(),
        "feature_ids": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
        "promises": pa.list_(pa.float64()),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShardedMatrix:
    """A checkpointed and cached table of shards. Use it in a `with` block to release the cache.

    Attributes:
        packed: the checkpointed table, whose payloads are serialised `Shard`s.
        shards: its cached copy.
        samples: the mapping from `sample` to `group`, or None if the examples were not grouped.
        n_samples: the number of samples.
        width: the maximum number of shards per sample.
    """

    packed: DataFrame
    shards: CachedPartitions
    samples: DataFrame | None
    n_samples: int
    width: int

    @classmethod
    def pack(
        cls,
        matrix: LabeledMatrix,
        n_folds: int = 1,
        group_by: str | None = None,
        n_models: int = 1,
        with_row_ids: bool = False,
    ) -> "ShardedMatrix":
        """Hash-partition the examples by `row_id` into evenly sized shards.

        With several folds, the labels need a zero-based `fold` column. With `group_by`, each value
        of that label column becomes a sample, with a shard count proportional to its cell count.
        """
        spark = matrix.labels.sparkSession
        ship_package(spark)
        labels = (
            matrix.labels if n_folds > 1 else matrix.labels.withColumn("fold", F.lit(0))
        )
        fold_sizes = F.array(
            *[F.expr(f"count_if(fold = {fold})") for fold in range(n_folds)]
        ).alias("fold_sizes")
        values = labels.select("fold").union(matrix.terms.select(F.lit(None)))
        n_values, total_fold_sizes = values.agg(F.count("*"), fold_sizes).first()
        limits = Limits.of(spark)
        n_shards = _shard_count(
            n_values, n_models, limits, spark.sparkContext.defaultParallelism
        )
        shard = F.expr("int(sample + pmod(xxhash64(bigint(row_id)), width)) AS shard")
        if group_by is None:
            samples = None
            n_samples = 1
            sample_columns = {"sample": F.lit(0), "width": F.lit(n_shards)}
            labels = labels.withColumns(
                {**sample_columns, "fold_sizes": F.lit(total_fold_sizes)}
            )
            terms = matrix.terms.withColumns(sample_columns)
        else:
            labels = labels.select(
                "row_id", "label", "fold", F.struct(group_by).alias("group")
            )
            samples = _allocate_shard_ids(
                labels, matrix.terms, fold_sizes, n_values // n_shards + 1
            )
            n_samples = samples.count()
            labels = lookup_join(labels, samples, ["group"], rows=n_samples * n_folds)
            terms = matrix.summed_terms().join(
                labels.select("row_id", "sample", "width"), "row_id"
            )

        num_partitions = partition_count(
            spark, n_shards + 2 * (n_samples - 1), n_shards
        )
        bundle_fn = partial(
            _bundle_terms, min(limits.cells_per_task, limits.cells_per_shard)
        )
        bundles = terms.select(shard, "row_id", "feature_id", "value").mapInArrow(
            bundle_fn, from_arrow_schema(_BUNDLE_SCHEMA)
        )
        labels = labels.select(
            shard, "sample", "width", "fold_sizes", "row_id", "label", "fold"
        )
        left, right = (
            df.repartitionById(num_partitions, "shard").groupBy("shard")
            for df in (labels, bundles)
        )
        pack_fn = partial(_pack_shard, limits.core_features, with_row_ids)
        packed = pin(
            left.cogroup(right).applyInArrow(pack_fn, from_arrow_schema(_PACKED_SCHEMA))
        )
        return cls(
            packed,
            CachedPartitions(packed, "shard", num_partitions),
            samples,
            n_samples,
            n_shards,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the shards."""
        return self.shards.table.sparkSession

    @property
    def num_partitions(self) -> int:
        """The number of partitions that hold the shards."""
        return self.shards.num_partitions

    @property
    def frequent_from(self) -> int:
        """The cell count at which a feature is frequent: too large to send to a task as individual cells."""
        return max(
            2, Limits.of(self.spark).cells_per_task // _FREQUENT_FEATURES_PER_TASK
        )

    def features(self, leading_only: bool = False) -> DataFrame:
        """Aggregate `n_cells`, `n_shards` and `promise` by `sample` (with its `width`) and observed `feature_id`.

        `promise` is the estimated gradient magnitude. `is_leading` flags the intercept and the features that rank
        highest by it in any shard. With `leading_only`, each shard contributes only its own leading features.
        """
        explode_expr = "inline(arrays_zip(feature_ids, counts, promises)) AS (feature_id, n_cells, promise)"
        shard_stats = self.packed.selectExpr(
            "sample", "width", "leading_promise", explode_expr
        )
        is_leading = F.expr(f"promise >= leading_promise OR feature_id = {INTERCEPT}")
        return (
            (shard_stats.where(is_leading) if leading_only else shard_stats)
            .groupBy("sample", "width", "feature_id")
            .agg(
                F.sum("n_cells").alias("n_cells"),
                F.count("*").alias("n_shards"),
                F.sum("promise").alias("promise"),
                F.max(is_leading).alias("is_leading"),
            )
        )

    @cached_property
    def feature_sizes(self) -> DataFrame:
        """The checkpointed `sample`, `feature_id`, `n_cells` and `n_shards` of all `features`."""
        return pin(
            self.features().select("sample", "feature_id", "n_cells", "n_shards")
        )

    def slots(self, num_blocks: int) -> DataFrame:
        """Map each `feature_id` to its `block_id` and `slot` in that block. Cached per `num_blocks` to sort once."""
        if num_blocks not in self._slots:
            features = self.feature_sizes.select(
                feature_block_id(num_blocks), "feature_id"
            )
            self._slots[num_blocks] = pin(
                with_slot(features, "block_id", ["feature_id"])
            )
        return self._slots[num_blocks]

    def with_features(
        self,
        table: DataFrame,
        rows: int | None,
        task: Callable[[Shard, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `task` to each shard and the matching rows of a per-feature table.

        The table is keyed by `sample` and `feature_id`, and `rows` is an upper bound on its size in rows of scalars.
        If `rows` is None, the table is counted.
        """
        # The alias gives the key a new expression id, which avoids an ambiguous column in a self-cogroup.
        shard_features = self.shards.table.selectExpr(
            "sample", "shard AS shard", "explode(feature_ids) AS feature_id"
        )
        return self.shards.deliver(
            lookup_join(shard_features, table, ["sample", "feature_id"], rows=rows),
            task,
            schema,
        )

    def __enter__(self) -> "ShardedMatrix":
        return self

    def __exit__(self, *exc_info) -> None:
        self.shards.release()

    @cached_property
    def _slots(self) -> dict[int, DataFrame]:
        return {}


def _shard_count(n_values: int, n_models: int, limits: Limits, n_cpu_cores: int) -> int:
    """Return a shard count that bounds per-task memory and, given enough data, uses every CPU core."""
    load = n_values * math.ceil(n_models / _MODELS_PER_CELL_BUDGET)
    shards_for_memory = math.ceil(
        max(load / limits.cells_per_task, n_values / limits.cells_per_shard)
    )
    return max(
        _MIN_SHARDS,
        shards_for_memory,
        min(n_cpu_cores, load // _MIN_CELLS_PER_CPU_CORE),
    )


def _allocate_shard_ids(
    labels: DataFrame, terms: DataFrame, fold_sizes: Column, values_per_shard: int
) -> DataFrame:
    """Assign each group a shard id range proportional to its size, reserving one extra id for a second part."""
    term_counts = terms.groupBy("row_id").agg(F.count("*").alias("n_terms"))
    n_shards = (
        F.ceil(F.sum(1 + null_to_zero("n_terms")) / values_per_shard)
        .cast("int")
        .alias("width")
    )
    group_sizes = (
        labels.join(term_counts, "row_id", "left")
        .groupBy("group")
        .agg(n_shards, fold_sizes)
    )
    samples = with_exclusive_cumsum(
        group_sizes, F.col("width") + 1, ["group"], "sample"
    )
    return pin(samples.withColumn("sample", F.col("sample").cast("int")))


def _bundle_terms(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum duplicate terms and bundle them by shard before the shuffle, flushing once `capacity` terms are buffered."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= capacity:
            yield from _bundle(pa.Table.from_batches(buffer)).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _bundle(pa.Table.from_batches(buffer)).to_batches()


def _bundle(terms: pa.Table) -> pa.Table:
    shards, row_ids, feature_ids, values = (
        column.to_numpy() for column in terms.columns
    )
    unique_idx, sums = _sum_duplicates(
        dense_rank(row_ids), dense_rank(feature_ids), values
    )
    shard_order = np.argsort(shards[unique_idx], kind="stable")
    cell_idx = unique_idx[shard_order]
    shard_ids, sizes = np.unique(shards[cell_idx], return_counts=True)
    fields = {
        "row_ids": row_ids[cell_idx],
        "feature_ids": feature_ids[cell_idx],
        "values": sums[shard_order],
    }
    return to_table(
        _BUNDLE_SCHEMA,
        {
            "shard": shard_ids,
            **{name: to_list_array(field, sizes) for name, field in fields.items()},
        },
    )


def _sum_duplicates(
    major: np.ndarray, minor: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative term index and the sum of values per distinct (major, minor) pair, in ascending order."""
    cell_ids = dense_rank(major * (minor.max(initial=0) + 1) + minor)
    sums = sum_by_key(cell_ids, values)
    unique_idx = np.empty(len(sums), np.intp)
    unique_idx[cell_ids] = np.arange(len(cell_ids))
    return unique_idx, sums


def _pack_shard(
    n_leading: int, with_row_ids: bool, labels: pa.Table, bundles: pa.Table
) -> pa.Table:
    """Pack one shard with its cells sorted by feature and row, dropping the cells of unlabelled rows."""
    if not labels.num_rows:
        return _PACKED_SCHEMA.empty_table()
    labels = labels.sort_by("row_id")
    row_ids = labels["row_id"].to_numpy()
    term_row_ids = read_ints(bundles, "row_ids")
    rows = np.minimum(np.searchsorted(row_ids, term_row_ids), len(row_ids) - 1)
    has_label = row_ids[rows] == term_row_ids
    feature_ids, columns = np.unique(
        read_ints(bundles, "feature_ids")[has_label], return_inverse=True
    )
    cell_idx, values = _sum_duplicates(
        columns, rows[has_label], read_floats(bundles, "values")[has_label]
    )
    shard = Shard(
        **{name: labels[name][0].as_py() for name in ("shard", "sample", "width")},
        fold_sizes=np.array(labels["fold_sizes"][0].as_py()),
        labels=labels["label"].to_numpy().astype(np.float64),
        folds=labels["fold"].to_numpy().astype(np.int32),
        feature_ids=feature_ids,
        counts=np.bincount(columns[cell_idx]).astype(np.int32),
        rows=rows[has_label][cell_idx].astype(np.int32),
        values=values,
        row_ids=row_ids if with_row_ids else None,
    )
    gradient_estimates = _estimate_gradient_magnitudes(shard)
    columns = {name: labels[name][:1] for name in ("shard", "sample", "width")} | {
        "leading_promise": [
            np.sort(gradient_estimates)[-n_leading:].min(initial=np.inf)
        ],
        "feature_ids": to_list_array(feature_ids[None]),
        "counts": to_list_array(shard.counts[None]),
        "promises": to_list_array(gradient_estimates[None]),
        "payload": to_payload(shard),
    }
    return to_table(_PACKED_SCHEMA, columns)


def _estimate_gradient_magnitudes(shard: Shard) -> np.ndarray:
    """Estimate each feature's gradient magnitude from its covariance with the labels and its L1 norm."""
    abs_covariances = np.abs(
        shard.column_sums((shard.labels - shard.labels.mean())[shard.rows])
    )
    l1_norms = shard.column_sums(np.sign(shard.values))
    return (
        abs_covariances
        + _EXPECTED_RESIDUAL_SCALE * np.sqrt(np.square(shard.labels).mean()) * l1_norms
    )
