"""Per-feature tables updated incrementally from a stream. Each micro-batch writes only the features it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lariat.operators.matrix import feature_statistics, filter_labeled, explode_to_cells
from lariat.operators.updates import ZERO_TOLERANCE, clean_update_log
from lariat.sources.versioned import VersionedTable
from lariat.streaming.runner import (
    deduplicate_examples,
    start_foreach_batch,
    drop_local_duplicates,
)


class FeatureStatisticsStream:
    """Maintains each feature's `n_cells`, `sq_norm` and `label_dot` in the `statistics` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "feature_id long, n_cells long, sq_norm double, label_dot double"
        self.statistics = VersionedTable(
            spark, f"{folder}/statistics", schema, ["feature_id"]
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw row-format examples, ignoring unlabelled ones."""
        totals = feature_statistics(
            explode_to_cells(deduplicate_examples(filter_labeled(stream)), "label")
        )
        return start_foreach_batch(
            totals,
            self.statistics.merge,
            f"{self.folder}/checkpoint",
            trigger_interval,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current feature statistics."""
        return self.statistics.read()


class ModelUpdateStream:
    """Maintains a serving copy of a model in the `model` table from a log of per-block coefficient updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "feature_id long, coefficient double, n_updates long, last_round int"
        self.model = VersionedTable(spark, f"{folder}/model", schema, ["feature_id"])

    def start(
        self, update_log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on an unordered stream of `round_no`, `block_id`, `feature_id` and `delta`."""
        totals = (
            clean_update_log(
                drop_local_duplicates(
                    update_log, ["round_no", "block_id", "feature_id"], "delta"
                )
            )
            .groupBy("feature_id")
            .agg(
                F.sum("delta").alias("coefficient"),
                F.count("*").alias("n_updates"),
                F.max("round_no").alias("last_round"),
            )
        )
        return start_foreach_batch(
            totals,
            self._upsert,
            f"{self.folder}/checkpoint",
            trigger_interval,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current non-zero coefficients, each with its update count and latest update round."""
        return self.model.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        is_zero = F.abs("coefficient") < ZERO_TOLERANCE
        self.model.merge(
            updates.where(~is_zero), batch_id, delete=updates.where(is_zero)
        )
