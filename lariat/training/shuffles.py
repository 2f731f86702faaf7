"""Shuffles keyed by consecutive ids, and the session settings used to run training plans."""

import gc
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lariat.training.arrays import from_payloads
from lariat.workspace import pin, session_settings

# These plans are long shuffle chains over a few large, evenly distributed rows. Adaptive re-planning after each
# shuffle and whole-stage code generation would take longer than running them.
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.constraintPropagation.enabled": False,
}


def partition_count(spark: SparkSession, n_ids: int, n_shards: int) -> int:
    """Return one partition per id, capped at the default parallelism or, for large data, the shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(
            n_ids,
            max(
                spark.sparkContext.defaultParallelism, min(n_shards, shuffle_partitions)
            ),
        ),
    )


def apply_by_key(
    df: DataFrame,
    key: str,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to the rows of each key. Keys are partitioned round-robin, as hashing would cause skew."""

    def process_group(group: pa.Table) -> pa.Table:
        _freeze_worker_gc()
        return func(group)

    return (
        df.repartitionById(num_partitions, key)
        .groupBy(key)
        .applyInArrow(process_group, from_arrow_schema(schema))
    )


def run_shuffle_chain(df: DataFrame) -> DataFrame:
    """Run a chain of shuffles as a single job and checkpoint the result."""
    with session_settings(df.sparkSession, _STATIC_PLAN_SETTINGS):
        return pin(df)


class CachedPartitions:
    """A cached table with one `payload` per key that can be cogrouped with other rows without being reshuffled."""

    def __init__(self, table: DataFrame, key: str, num_partitions: int):
        self.key = key
        self.num_partitions = num_partitions
        # An adaptive plan would hide the cache's partitioning until it is materialised.
        with session_settings(table.sparkSession, _STATIC_PLAN_SETTINGS):
            self.table = (
                table.repartitionById(num_partitions, key)
                .sortWithinPartitions(key)
                .persist()
            )
        self._groups = self.table.select(key, "payload").groupBy(key)

    def deliver(
        self,
        df: DataFrame,
        func: Callable[[object, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `func` to each cached payload and the rows of `df` with the same key. Unmatched rows are dropped."""

        def process_cogroup(cached: pa.Table, incoming: pa.Table) -> pa.Table:
            _freeze_worker_gc()
            return (
                func(*from_payloads(cached), incoming)
                if cached.num_rows
                else schema.empty_table()
            )

        incoming_groups = df.repartitionById(self.num_partitions, self.key).groupBy(
            self.key
        )
        return self._groups.cogroup(incoming_groups).applyInArrow(
            process_cogroup, from_arrow_schema(schema)
        )

    def release(self) -> None:
        """Unpersist the cached table."""
        self.table.unpersist()


@cache
def _freeze_worker_gc() -> None:
    """Exclude the loaded libraries from garbage collection, once per Python worker.

    Workers run a collection after every task, and traversing those objects takes longer than a step on a small shard.
    """
    gc.freeze()
