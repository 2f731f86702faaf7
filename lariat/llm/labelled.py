"""Training data for the corpus models: labelled documents and deterministic samples of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.operators.joins import fits_broadcast
from lariat.workspace import pin


def uniform_draw(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def join_labels(docs: DataFrame, labels: DataFrame, value: Column) -> DataFrame:
    """Join `docs` to the 0/1 labels in `labels` (`doc_id`, `label`) and return pinned `doc_id`, `value`, `label` rows.

    Null ids, other label values and documents with conflicting labels are dropped, and rows are deduplicated.
    Only the computed values are shuffled, never the document text.
    """
    doc_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    doc_labels = pin(
        doc_labels.where("label = highest").select("doc_id", F.col("label").cast("int"))
    )
    if fits_broadcast(doc_labels):
        docs = docs.join(F.broadcast(doc_labels.select("doc_id")), "doc_id", "semi")
    return pin(
        docs.select("doc_id", value.alias("value"))
        .distinct()
        .join(doc_labels, "doc_id")
    )


def collect_sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Collect at most `max_rows` rows, sampled and ordered by a hash of their content."""
    sample_key = uniform_draw(seed, *df.columns)
    # Without the filter, every partition would send `max_rows` candidates.
    candidates = df.where(sample_key < 2 * max_rows / max(df.count(), 1))
    return candidates.orderBy(sample_key).limit(max_rows).toArrow()


def struct_fields(structs: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Return the numeric fields of a struct column as NumPy arrays, keyed by field name."""
    return {
        field.name: values.to_numpy()
        for field, values in zip(structs.type, structs.flatten(), strict=True)
    }
