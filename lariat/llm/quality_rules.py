"""Quality rules: two fixed thresholds, then an isolation forest that rejects documents with anomalous statistics."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.llm.isolation_forest import IsolationForest
from lariat.llm.labelled import collect_sample, join_labels, struct_fields
from lariat.llm.text_counts import (
    COUNT_SCHEMA,
    COUNT_NAMES,
    Counts,
    as_struct,
    count_texts,
    compute_ratios,
    text_counts,
)
from lariat.llm.texts import map_chunks, text_or_empty

RULE_STATISTICS = (
    "word_length",
    "symbols_per_word",
    "punctuation_share",
    "capital_share",
    "top_word_share",
    "repeat_word_share",
    "dup_line_share",
)
_SCORE_STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and an optional anomaly model for quality filtering.

    Attributes:
        min_words: minimum word count required to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated trigrams allowed by the base rules.
        forest: isolation forest that scores the `RULE_STATISTICS`. If None, every anomaly score is 0.
        threshold: documents with a higher anomaly score are rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    forest: IsolationForest | None = None
    threshold: float = 1.0

    def base_failed(self, counts: Counts | Column) -> np.ndarray | Column:
        """Flag documents that fail a base rule, given their counts as arrays or as a struct column."""
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def anomaly_scores(self, counts: Counts) -> np.ndarray:
        """Return each document's anomaly score, from 0 to 1."""
        features = compute_ratios(counts, RULE_STATISTICS)
        return self.forest.scores(features) if self.forest else np.zeros(len(features))


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: QualityRules = QualityRules(),
    max_training_rows: int = 20_000,
    n_trees: int = 128,
    samples_per_tree: int = 256,
    seed: int = 0,
) -> QualityRules:
    """Extend `base_rules` with an isolation forest and threshold fitted on binary `labels` (`doc_id`, `label`).

    Only documents that pass the base rules are used. The forest is trained on the positive examples (label 1)
    in a sample of at most `max_training_rows`. The threshold minimizes misclassifications over all labelled
    documents. Unless both classes are present, the forest rejects nothing.
    """
    labelled_df = join_labels(docs, labels, text_counts("text")).where(
        ~base_rules.base_failed(F.col("value"))
    )
    sample = collect_sample(labelled_df, max_training_rows, seed)
    is_positive = sample["label"].to_numpy() == 1
    if not is_positive.any():
        return base_rules
    features = compute_ratios(struct_fields(sample["value"]), RULE_STATISTICS)
    low = np.zeros(features.shape[1])
    high = np.maximum(features[is_positive].max(axis=0), 1.0)
    rules = replace(
        base_rules,
        forest=IsolationForest.fit(
            features[is_positive], low, high, n_trees, samples_per_tree, seed
        ),
    )
    return replace(rules, threshold=_find_best_threshold(labelled_df, rules))


def with_quality_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the counts of each `text`, `base_failed`, `anomaly_score` and `kept`, in one pass without a shuffle.

    A null or empty text has no words, so it fails the base rules.
    """
    verdict = _verdict(rules)
    return docs.withColumns(
        {
            name: verdict[name]
            for name in (*COUNT_NAMES, "base_failed", "anomaly_score", "kept")
        }
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows whose `text` passes the rules. Duplicate rows are either all kept or all dropped."""
    return docs.where(_verdict(rules)["kept"])


def _verdict(rules: QualityRules) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts)
        base_failed = rules.base_failed(counts)
        scores = rules.anomaly_scores(counts)
        keep_mask = ~base_failed & (scores <= rules.threshold)
        return as_struct(
            counts
            | {"base_failed": base_failed, "anomaly_score": scores, "kept": keep_mask}
        )

    schema = f"{COUNT_SCHEMA}, base_failed boolean, anomaly_score double, kept boolean"
    return map_chunks(text_or_empty("text"), evaluate_batch, schema)


def _find_best_threshold(labelled_df: DataFrame, rules: QualityRules) -> float:
    """Return the threshold with the fewest errors on a histogram of all labelled scores, taking the median on ties."""

    @F.arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(rules.anomaly_scores(struct_fields(counts)))

    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    binned_df = labelled_df.select(
        "label", F.ceil(score("value") * _SCORE_STEPS).alias("step")
    )
    for label, bin_idx, count in binned_df.groupBy("label", "step").count().collect():
        histogram[label, bin_idx] = count
    false_positives, true_positives = histogram.cumsum(axis=1)
    if not false_positives[-1]:
        return 1.0
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
