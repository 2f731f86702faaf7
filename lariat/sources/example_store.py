"""Training data stores that support upserts of new examples and late-arriving labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.functions.numeric import finite_or_null, is_finite
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.sources.block_store import feature_block_id, repartition_by_block
from lariat.sources.versioned import VersionedTable
from lariat.workspace import save


@dataclass(frozen=True)
class ExampleStore:
    """Stores labels and block-partitioned matrix cells in a directory.

    Both are partitions of one versioned table keyed by `row_id`, so a merge atomically replaces an
    example's label and all its cells, and writes only the incoming examples.
    """

    spark: SparkSession
    folder: str
    num_blocks: int

    def read(self) -> LabeledMatrix:
        """Read the stored examples. The matrix terms include `block_id` for partition pruning."""
        rows = self._table.read()
        labels = rows.where(F.col("kind") == "label").select(
            "row_id", F.col("value").alias("label")
        )
        return LabeledMatrix(
            labels, rows.where(F.col("kind") == "cell").drop("kind"), has_repeats=False
        )

    def create(self, matrix: LabeledMatrix) -> None:
        """Write the initial examples, unless the store already exists."""
        self._table.replace(self._as_rows(matrix), version=0)

    def merge(self, incoming: LabeledMatrix) -> DataFrame:
        """Upsert examples and return every `row_id` with its `action`: keep, insert or replace."""
        stored_ids = self.read().labels.select("row_id", F.lit(True).alias("is_stored"))
        self._table.merge(self._as_rows(incoming), self._table.next_version())
        action = (
            F.when(F.col("label").isNull(), "keep")
            .when(F.col("is_stored"), "replace")
            .otherwise("insert")
        )
        return stored_ids.join(incoming.labels, "row_id", "full").select(
            "row_id", action.alias("action")
        )

    def _as_rows(self, matrix: LabeledMatrix) -> DataFrame:
        labels = matrix.labels.select(
            F.lit("label").alias("kind"), "row_id", F.col("label").alias("value")
        )
        cells = matrix.cells().select(
            F.lit("cell").alias("kind"),
            "row_id",
            "feature_id",
            "value",
            feature_block_id(self.num_blocks),
        )
        return repartition_by_block(cells, self.num_blocks).unionByName(
            labels, allowMissingColumns=True
        )

    @property
    def _table(self) -> VersionedTable:
        schema = "row_id long, feature_id long, value double, kind string, block_id int"
        return VersionedTable(
            self.spark,
            self.folder,
            schema,
            ["row_id"],
            partition_by=["kind", "block_id"],
        )


@dataclass(frozen=True)
class LabelStore:
    """Stores the latest valid label for each example in a directory.

    `source` is `own` (arrived with the example), `late` (arrived later, with `labeled_at`) or `none` (unlabeled).
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return `row_id`, `label`, `labeled_at` and `source` for every example."""
        return self._table.read()

    def add_examples(self, raw_examples: DataFrame) -> None:
        """Insert examples that are not yet stored, with their original labels."""
        label = F.col("label")
        original_labels = raw_examples.groupBy("row_id").agg(
            F.max(finite_or_null("label")).alias("label")
        )
        new_rows = original_labels.join(self.read(), "row_id", "anti").withColumns(
            {
                "labeled_at": F.lit(None).cast("timestamp"),
                "source": F.when(label.isNull(), "none").otherwise("own"),
            }
        )
        self._table.merge(new_rows, self._table.next_version())

    def merge_late_labels(self, late_labels: DataFrame) -> None:
        """Merge late-arriving labels, keeping the latest per example and breaking ties by the largest label.

        Arrival order and replays do not affect the stored labels. Labels that are not finite or
        match no example are written to `quarantine`.
        """
        stored_labels = self.read().select(
            "row_id", F.struct("labeled_at", "label").alias("stored")
        )
        reason = F.when(finite_or_null("label").isNull(), "label is not finite").when(
            F.col("is_known").isNull(), "no such example"
        )
        stored_ids = stored_labels.select("row_id", F.lit(True).alias("is_known"))
        checked_labels = lookup_join(
            late_labels.distinct(), stored_ids, ["row_id"], "left"
        ).select(*late_labels.columns, reason.alias("reason"))
        save(
            checked_labels.where(F.col("reason").isNotNull()),
            f"{self.folder}/quarantine",
        )

        latest_expr = F.max(F.struct("labeled_at", "label")).alias("late")
        latest_labels = (
            late_labels.where(is_finite("label")).groupBy("row_id").agg(latest_expr)
        )
        # Original labels have a null `labeled_at`, which sorts before any timestamp.
        updates = latest_labels.join(stored_labels, "row_id").where(
            F.col("late") > F.col("stored")
        )
        self._table.merge(
            updates.select("row_id", "late.*", F.lit("late").alias("source")),
            self._table.next_version(),
        )

    @property
    def _table(self) -> VersionedTable:
        schema = "row_id long, label double, labeled_at timestamp, source string"
        return VersionedTable(self.spark, f"{self.folder}/labels", schema, ["row_id"])
