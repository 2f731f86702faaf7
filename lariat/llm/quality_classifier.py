"""A quality classifier: an additive model of text statistics, trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lariat.llm.additive_model import AdditiveModel, BoostingConfig
from lariat.llm.labelled import collect_sample, join_labels, struct_fields
from lariat.llm.text_counts import (
    RATIOS,
    Counts,
    count_texts,
    compute_ratios,
    text_counts,
)
from lariat.llm.texts import map_chunks, text_or_empty

FEATURES = (*RATIOS, "n_words")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> AdditiveModel:
    """Train on a sample of at most `max_training_rows` documents labelled 1 or 0 in `labels` (`doc_id`, `label`).

    The model uses only the `FEATURES` of each `text`. It predicts a constant score if the sample contains
    only one class, and 0.5 if the sample is empty.
    """
    sample = collect_sample(
        join_labels(docs, labels, text_counts("text")), max_training_rows, seed
    )
    return AdditiveModel.fit(
        _build_feature_matrix(struct_fields(sample["value"])),
        sample["label"].to_numpy(),
        boosting,
    )


def with_quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the predicted probability of label 1 for the full `text`, in one pass without a shuffle.

    Null and empty texts are scored as an all-zero feature vector.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(count_texts(texts))))

    return docs.withColumn(
        "score", map_chunks(text_or_empty("text"), score_batch, "double")
    )


def _build_feature_matrix(counts: Counts) -> np.ndarray:
    return np.column_stack(
        [compute_ratios(counts, FEATURES[:-1]), counts[FEATURES[-1]]]
    )
