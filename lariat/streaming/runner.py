"""Shared streaming utilities: file sources, query startup, and tables with idempotent batch writes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lariat.operators.matrix import clean_examples
from lariat.workspace import (
    hadoop_path,
    staged_output,
    session_settings,
    create_small_dataframe,
)

# State without a watermark outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, bytes_per_batch: int = 16 * 2**30
) -> DataFrame:
    """Stream Parquet files from a folder with an explicit schema and a bounded micro-batch size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(folder)
    )


def drop_local_duplicates(
    stream: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select `keys` and `extra_columns`, and deduplicate by key within each Arrow batch.

    Spark deduplicates a stream only after the shuffle, so without this step every copy of a heavily
    duplicated row would go to the same task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(batch.num_rows)]
            )
            yield batch.take(
                indexed.group_by(keys)
                .aggregate([("_place", "min")])["_place_min"]
                .to_numpy()
            )

    projected = stream.select(*keys, *extra_columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema)


def deduplicate_examples(stream: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate and clean raw examples, keeping `row_id`, `label`, `features` and `extra_columns`."""
    return clean_examples(
        drop_local_duplicates(stream, ["row_id"], "label", "features", *extra_columns)
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its id.

    `trigger_interval` is a duration such as "1 minute", or None to process all available data and stop.
    After a restart, the last batch may be replayed with the same id and rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once, however often the handler reads it.
        batch.persist().count()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    spark = stream.sparkSession
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    missing_settings = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_settings):
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_path)


@dataclass(frozen=True)
class BatchAppendTable:
    """A Parquet table partitioned by batch id. Appends are idempotent: a replayed batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its `batch_id` partition."""
        with staged_output(
            self.spark, f"{self.path}/batch_id={batch_id}"
        ) as staging_path:
            batch.select(*self._empty.columns).write.partitionBy(
                *self.partition_by
            ).parquet(staging_path)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        table_path, fs = hadoop_path(self.spark, self.path)
        if not fs.exists(table_path):
            return self._empty
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self._empty.columns)
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Return rows from earlier batches. Partition pruning skips files from an interrupted attempt at this one."""
        table_path, fs = hadoop_path(self.spark, self.path)
        if not fs.exists(table_path):
            return self._empty
        batches = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(
            self.path
        )
        return batches.where(F.col("batch_id") < batch_id).select(*self._empty.columns)

    @property
    def _empty(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], self.schema)
