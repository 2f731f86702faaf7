"""Schemas and readers for the input tables, each a Parquet file or directory named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lariat.functions.libsvm import parse_valid_examples
from lariat.functions.vectors import VECTOR_TYPE
from lariat.operators.matrix import LabeledMatrix, filter_labeled, clean_examples
from lariat.operators.models import ModelSet
from lariat.workspace import hadoop_path

_MIN_SPLIT_BYTES = 4 * 2**20
_LINES_SCHEMA = "line_id long, file_name string, line string"

SCHEMAS = {
    "train_lines": _LINES_SCHEMA,
    "test_lines": _LINES_SCHEMA,
    "matrix_cells": "row_id long, feature_id long, value double",
    "row_labels": "row_id long, label double, cohort string",
    "live_examples": (
        f"row_id long, event_time timestamp, arrived_at timestamp, label double, features {VECTOR_TYPE}"
    ),
    "late_labels": "row_id long, labeled_at timestamp, label double",
    "stored_models": "model_id long, reg_param double, l1_ratio double",
    "model_weights": "model_id long, feature_id long, coefficient double",
    "run_requests": (
        "run_id long, reg_param double, l1_ratio double, num_blocks int, local_fraction double, num_rounds int"
    ),
    "weight_deltas": "round_no int, block_id long, feature_id long, delta double",
    "residual_deltas": "round_no int, block_id long, row_id long, delta double",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory, either raw or cleaned for use by the operators."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def lines(self, name: str) -> DataFrame:
        """Read text lines. Parsing is expensive, so tables too small to split are repartitioned across all cores."""
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        path, fs = hadoop_path(self.spark, self._path(name))
        is_small = (
            fs.getContentSummary(path).getLength() < parallelism * _MIN_SPLIT_BYTES
        )
        return df.repartition(parallelism, "line_id") if is_small else df

    def line_examples(self, name: str) -> DataFrame:
        """Parse a table's valid lines into `line_id`, `file_name`, `label` and `features`."""
        return parse_valid_examples(self.lines(name))

    def matrix(self) -> LabeledMatrix:
        """Read the training matrix with its labels and cohorts."""
        return LabeledMatrix.from_tables(
            self.read("row_labels"), self.read("matrix_cells")
        )

    def dense_matrix(self) -> LabeledMatrix:
        """Read the dense embeddings as a matrix with one feature per vector index."""
        return LabeledMatrix.from_dense(
            self.read("embeddings"), key="vec_id", vector="embedding"
        )

    def live_examples(self) -> DataFrame:
        """Return the deduplicated live examples, including unlabeled ones."""
        return clean_examples(
            self.read("live_examples").select("row_id", "label", "features")
        )

    def labeled_examples(self) -> DataFrame:
        """Return the deduplicated live examples that arrived with a finite label."""
        return clean_examples(
            filter_labeled(self.read("live_examples")).select(
                "row_id", "label", "features"
            )
        )

    def models(self) -> ModelSet:
        """Read the stored models."""
        return ModelSet.from_tables(
            self.read("stored_models"), self.read("model_weights")
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
