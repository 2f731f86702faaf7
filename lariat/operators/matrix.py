"""The two dataset formats and the conversions between them.

Row format is a DataFrame with `row_id`, `label` and a sparse vector `features`. Coordinate (COO) format is a
`LabeledMatrix`: a table of labels and a table of `(row_id, feature_id, value)` cells.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import finite_or_null, is_finite, square
from lariat.functions.vectors import (
    from_dense,
    null_to_empty_vector,
    canonicalize_vector,
)
from lariat.operators.numbering import with_row_index, with_slot


@dataclass(frozen=True)
class LabeledMatrix:
    """A sparse design matrix with its targets.

    Attributes:
        labels: `row_id`, a finite `label` and any other columns. One row per example,
            including examples without cells.
        terms: `row_id`, `feature_id` and a finite `value`. Terms with the same example and feature are
            summed into one cell, and terms of unlabeled rows are ignored.
        has_repeats: whether `terms` may have duplicate `(row_id, feature_id)` keys; if not, a shuffle is skipped.
    """

    labels: DataFrame
    terms: DataFrame
    has_repeats: bool = True

    @classmethod
    def from_tables(cls, labels: DataFrame, cells: DataFrame) -> "LabeledMatrix":
        """Build a matrix from raw label and cell tables, dropping non-finite labels and values."""
        terms = cells.where(is_finite("value")).select("row_id", "feature_id", "value")
        return cls(labels.where(is_finite("label")), terms)

    @classmethod
    def from_examples(cls, examples: DataFrame) -> "LabeledMatrix":
        """Build a matrix from the labeled rows of cleaned row-format examples."""
        labeled = filter_labeled(examples)
        return cls(
            labeled.drop("features"), explode_to_cells(labeled), has_repeats=False
        )

    @classmethod
    def from_dense(
        cls, table: DataFrame, key: str, vector: str, label: str = "label"
    ) -> "LabeledMatrix":
        """Build a matrix from a table with a unique `key` and a dense array column indexed by feature id."""
        return cls.from_examples(
            table.select(
                F.col(key).cast("long").alias("row_id"),
                F.col(label).cast("double").alias("label"),
                from_dense(vector).alias("features"),
            )
        )

    def summed_terms(self) -> DataFrame:
        """Return the terms with duplicates summed, including those of unlabeled rows."""
        if not self.has_repeats:
            return self.terms
        return self.terms.groupBy("row_id", "feature_id").agg(
            F.sum("value").alias("value")
        )

    def cells(self, *label_columns: str) -> DataFrame:
        """Return one row per cell of each example, joined to `label_columns`. Cells that sum to zero are kept."""
        return self.summed_terms().join(
            self.labels.select("row_id", *label_columns), "row_id"
        )

    def where(self, condition: Column) -> "LabeledMatrix":
        """Filter the examples by a condition on the labels table."""
        return replace(self, labels=self.labels.where(condition))


def clean_examples(raw_examples: DataFrame) -> DataFrame:
    """Clean row-format examples from a batch or stream that may contain duplicates.

    Deduplicates by `row_id`, canonicalizes the feature vectors, and replaces non-finite labels with null.
    """
    return raw_examples.dropDuplicates(["row_id"]).withColumns(
        {"label": finite_or_null("label"), "features": canonicalize_vector("features")}
    )


def filter_labeled(examples: DataFrame) -> DataFrame:
    """Return the rows with a finite label."""
    return examples.where(is_finite("label"))


def explode_to_cells(examples: DataFrame, *columns: str) -> DataFrame:
    """Explode row-format examples into cells, keeping `columns` (by default `row_id`)."""
    return examples.select(*(columns or ["row_id"]), F.inline("features"))


def to_examples(matrix: LabeledMatrix) -> DataFrame:
    """Convert a matrix to row-format examples. Examples without cells get an empty vector."""
    # Once duplicates are summed, partial aggregation before the shuffle would not reduce the data.
    vectors = (
        matrix.summed_terms()
        .repartition("row_id")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("feature_id", "value"))).alias(
                "features"
            )
        )
    )
    return matrix.labels.join(vectors, "row_id", "left").withColumn(
        "features", null_to_empty_vector("features")
    )


def extract_labels(examples: DataFrame) -> DataFrame:
    """Return the label vector: each finite label with its `row_index` in `row_id` order."""
    indexed_labels = with_row_index(
        filter_labeled(examples).select("row_id", "label"), ["row_id"], "row_index"
    )
    return indexed_labels.select("row_id", "row_index", "label")


def transpose(matrix: LabeledMatrix) -> DataFrame:
    """Transpose the matrix into one sparse vector per feature: `feature_id`, `slot`, `row_index`, `value`.

    The output has one row per element, since a frequent feature's vector can be as long as the dataset.
    """
    row_indices = extract_labels(matrix.labels).select("row_id", "row_index")
    # Swap the axes: features become rows and row indices become columns.
    terms = matrix.terms.join(row_indices, "row_id").selectExpr(
        "feature_id AS row_id", "row_index AS feature_id", "value"
    )
    # The sort that assigns slots co-locates duplicate terms, so summing them there avoids a shuffle.
    elements = with_slot(
        terms,
        "row_id",
        ["feature_id"],
        lambda ordered: replace(matrix, terms=ordered).summed_terms(),
    )
    return elements.selectExpr(
        "row_id AS feature_id", "slot", "feature_id AS row_index", "value"
    )


def feature_statistics(cells: DataFrame) -> DataFrame:
    """Compute `n_cells`, `sq_norm` and `label_dot` per feature from a batch or stream of labeled cells."""
    return cells.groupBy("feature_id").agg(
        F.count("*").alias("n_cells"),
        F.sum(square("value")).alias("sq_norm"),
        F.sum(F.col("value") * F.col("label")).alias("label_dot"),
    )


def feature_sq_norms(matrix: LabeledMatrix) -> DataFrame:
    """Compute each feature's cell count and squared norm, which is the curvature along that coordinate."""
    return feature_statistics(matrix.cells("label")).drop("label_dot")
