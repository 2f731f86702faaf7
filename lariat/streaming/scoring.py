"""Score streaming examples with a fixed model, and track its errors as labels arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lariat.functions.numeric import floor_divide, square
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import filter_labeled
from lariat.operators.scoring import predict, residuals
from lariat.sources.versioned import VersionedTable
from lariat.streaming.runner import (
    BatchAppendTable,
    deduplicate_examples,
    start_foreach_batch,
    drop_local_duplicates,
)
from lariat.workspace import checkpoint_with_count

_MICROS_PER_HOUR = 3_600_000_000
_PREDICTIONS_SCHEMA = "row_id long, event_time timestamp, prediction double"


class PredictionStream:
    """Appends one prediction per example to the `predictions` table, ignoring duplicate deliveries."""

    def __init__(self, spark: SparkSession, folder: str, coefficients: DataFrame):
        self.folder = folder
        self.coefficients = coefficients
        self.predictions = BatchAppendTable(
            spark, f"{folder}/predictions", _PREDICTIONS_SCHEMA
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw row-format examples with an `event_time`."""
        examples = deduplicate_examples(stream, "event_time").drop("label")
        return start_foreach_batch(
            examples, self._append, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return `row_id`, `event_time` and `prediction` for all examples scored so far."""
        return self.predictions.read()

    def _append(self, examples: DataFrame, batch_id: int) -> None:
        self.predictions.append(predict(examples, self.coefficients), batch_id)


class HourlyErrorStream:
    """Aggregates model error per UTC hour of `event_time` into the `hours` table. Late data updates past windows."""

    def __init__(self, spark: SparkSession, folder: str, coefficients: DataFrame):
        self.folder = folder
        self.coefficients = coefficients
        schema = "window_start timestamp, n_examples long, residual_sum double, square_sum double"
        self.hours = VersionedTable(spark, f"{folder}/hours", schema, ["window_start"])

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on raw row-format examples, ignoring those missing a label or event time."""
        hour = F.timestamp_micros(
            floor_divide(F.unix_micros("event_time"), _MICROS_PER_HOUR)
            * _MICROS_PER_HOUR
        )
        valid_examples = deduplicate_examples(
            filter_labeled(stream).where(F.col("event_time").isNotNull()), "event_time"
        )
        examples = valid_examples.select(
            "row_id", hour.alias("window_start"), "label", "features"
        )
        return start_foreach_batch(
            examples, self._upsert, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return `window_start`, `n_examples`, `rmse` and `mean_residual` for each hourly window."""
        n_examples = F.col("n_examples")
        return self.hours.read().select(
            "window_start",
            n_examples,
            F.sqrt(F.col("square_sum") / n_examples).alias("rmse"),
            (F.col("residual_sum") / n_examples).alias("mean_residual"),
        )

    def _upsert(self, examples: DataFrame, batch_id: int) -> None:
        metrics = {
            "n_examples": F.lit(1),
            "residual_sum": F.col("residual"),
            "square_sum": square("residual"),
        }
        increments = (
            residuals(examples, self.coefficients)
            .withColumns(metrics)
            .select("window_start", *metrics)
        )
        existing = self.hours.read().join(
            examples.select("window_start").distinct(), "window_start", "semi"
        )
        updates = (
            increments.unionByName(existing)
            .groupBy("window_start")
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        self.hours.merge(updates, batch_id)


class LateLabelErrorStream:
    """Joins examples to labels assigned up to `max_delay_hours` later, and appends the matches to the `errors` table.

    Either side may arrive first, with any delay. Each example is scored once into the `predictions` table, and labels
    that arrive before their example are buffered in `early_labels`. The state store holds only deduplication keys.
    Labels are matched to predictions by lookup join, so one example's labels never have to be grouped in one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        coefficients: DataFrame,
        max_delay_hours: int = 48,
    ):
        self.folder = folder
        self.coefficients = coefficients
        self.max_delay_hours = max_delay_hours
        label_schema = "row_id long, labeled_at timestamp, label double"
        self.predictions = BatchAppendTable(
            spark, f"{folder}/predictions", _PREDICTIONS_SCHEMA
        )
        self.early_labels = BatchAppendTable(
            spark, f"{folder}/early_labels", label_schema
        )
        self.errors = BatchAppendTable(
            spark,
            f"{folder}/errors",
            f"{label_schema}, prediction double, residual double",
        )

    def start(
        self,
        stream: DataFrame,
        late_labels: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw examples and a stream of `row_id`, `labeled_at` and `label`."""
        examples = deduplicate_examples(
            stream.where(F.col("event_time").isNotNull()), "event_time"
        ).drop("label")
        labels = drop_local_duplicates(
            filter_labeled(late_labels), ["row_id", "labeled_at", "label"]
        ).dropDuplicates()
        events = examples.unionByName(labels, allowMissingColumns=True)
        return start_foreach_batch(
            events, self._match, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return `row_id`, `labeled_at`, the late `label`, `prediction` and `residual` for all matches so far."""
        return self.errors.read()

    @cached_property
    def _model(self) -> tuple[DataFrame, int]:
        """The checkpointed coefficients and their row count, reused across batches."""
        return checkpoint_with_count(self.coefficients)

    def _match(self, events: DataFrame, batch_id: int) -> None:
        examples = events.where(F.col("label").isNull()).select(
            "row_id", "event_time", "features"
        )
        labels = events.where(F.col("label").isNotNull()).select(
            "row_id", "labeled_at", "label"
        )
        coefficients, n_weights = self._model
        scored, n_scored = checkpoint_with_count(
            predict(examples, coefficients, n_weights)
        )
        predictions = self.predictions.read_before(batch_id).unionByName(scored)
        labeled_ids, n_labeled = checkpoint_with_count(
            labels.select("row_id").distinct()
        )
        matched_predictions, n_matched = checkpoint_with_count(
            lookup_join(predictions, labeled_ids, ["row_id"], "semi", n_labeled)
        )
        early_label_matches = lookup_join(
            self.early_labels.read_before(batch_id), scored, ["row_id"], rows=n_scored
        )
        self.predictions.append(scored, batch_id)
        self.early_labels.append(
            lookup_join(labels, matched_predictions, ["row_id"], "anti", n_matched),
            batch_id,
        )

        matches = lookup_join(
            labels, matched_predictions, ["row_id"], rows=n_matched
        ).unionByName(early_label_matches)
        delay_micros = F.unix_micros("labeled_at") - F.unix_micros("event_time")
        valid_matches = matches.where(
            delay_micros.between(0, self.max_delay_hours * _MICROS_PER_HOUR)
        )
        self.errors.append(
            valid_matches.withColumn("residual", F.col("label") - F.col("prediction")),
            batch_id,
        )
