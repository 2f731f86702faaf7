"""Continuously refit a model on all labelled examples received so far."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lariat.functions.vectors import VECTOR_TYPE
from lariat.operators.matrix import LabeledMatrix, filter_labeled, explode_to_cells
from lariat.sources.model_store import model_versions
from lariat.streaming.runner import (
    BatchAppendTable,
    deduplicate_examples,
    start_foreach_batch,
)
from lariat.training.estimators import Fit, get_objective_settings, fit
from lariat.training.optimizer import DEFAULT_TOLERANCE
from lariat.training.penalties import Penalty


class RefitStream:
    """Appends each micro-batch to the `examples` table, refits with a warm start and publishes a full `model` snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        penalty: Penalty,
        tolerance: float = DEFAULT_TOLERANCE,
    ):
        self.folder = folder
        self.penalty = penalty
        self.tolerance = tolerance
        self.examples = BatchAppendTable(
            spark,
            f"{folder}/examples",
            f"row_id long, label double, features {VECTOR_TYPE}",
        )
        self.model = model_versions(spark, f"{folder}/model")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw row-format examples, ignoring unlabelled ones."""
        return start_foreach_batch(
            deduplicate_examples(filter_labeled(stream)),
            self._refit,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def read(self) -> Fit:
        """Return the latest published model."""
        features = (
            explode_to_cells(self.examples.read()).select("feature_id").distinct()
        )
        return Fit(
            self.model.read(),
            features,
            {**get_objective_settings(self.penalty), "version": self.model.latest()},
        )

    def _refit(self, examples: DataFrame, batch_id: int) -> None:
        if self.model.has(batch_id):
            return
        self.examples.append(examples, batch_id)
        # Training temporarily changes the session config, so it uses the streaming query's own session.
        all_examples = replace(self.examples, spark=examples.sparkSession).read()
        warm_start = None if self.model.latest() is None else self.model.read()
        refitted = fit(
            LabeledMatrix.from_examples(all_examples),
            self.penalty,
            tolerance=self.tolerance,
            start=warm_start,
        )
        self.model.replace(refitted.coefficients, batch_id)
