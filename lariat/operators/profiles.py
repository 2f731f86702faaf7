"""Profile data before training: approximate summary statistics and test set feature coverage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero, square
from lariat.operators.joins import lookup_join
from lariat.workspace import pin

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def profile_examples(examples: DataFrame) -> DataFrame:
    """Compute a summary row in one pass: `n_examples`, `n_pairs`, `approx_features`, `median_pairs` and `p99_pairs`."""
    pairs = examples.select(
        F.size("features").cast("long").alias("length"),
        F.posexplode_outer("features.feature_id").alias("place", "feature_id"),
    )
    length = F.when(null_to_zero("place") == 0, F.col("length"))
    quantiles = F.percentile_approx(length, [0.5, 0.99], _QUANTILE_ACCURACY)
    return pairs.agg(
        F.count(length).alias("n_examples"),
        F.count("feature_id").alias("n_pairs"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg("feature_id", _DISTINCT_SKETCH_BITS)
        ).alias("approx_features"),
        quantiles[0].alias("median_pairs"),
        quantiles[1].alias("p99_pairs"),
    )


def frequent_features(cells: DataFrame, min_share: float) -> DataFrame:
    """Return the features that account for at least `min_share` (0.0002 or more) of the rows, with their `n_rows`.

    A frequent-items sketch with `2 / min_share` counters selects the candidates. Only those are
    counted, so the long tail of rare features is never shuffled.
    """
    sketch = cells.freqItems(["feature_id"], min_share / 2).toDF("candidates")
    return (
        cells.join(
            F.broadcast(sketch.select(F.explode("candidates").alias("feature_id"))),
            "feature_id",
        )
        .groupBy("feature_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= math.floor(min_share * cells.count()))
    )


def unseen_feature_coverage(
    train: DataFrame, test: DataFrame, key: str, group: str
) -> DataFrame:
    """Measure, per `group`, how much row-form test examples rely on features that are always 0 in training.

    Counts all examples (identified by `key`), affected examples and distinct unseen features.
    `unseen_share` is the fraction of the sum of squared values that comes from unseen features.
    """
    seen_features = pin(
        train.select(F.inline("features"))
        .where(F.col("value") != 0)
        .select("feature_id")
        .distinct()
    )
    pairs = test.select(
        key, group, F.posexplode_outer("features").alias("place", "cell")
    ).select(key, group, "place", "cell.*")
    is_unseen = F.col("seen").isNull() & (F.col("value") != 0)
    unseen_sq_sum = null_to_zero(F.sum(F.when(is_unseen, square("value"))))
    return (
        lookup_join(
            pairs, seen_features.withColumn("seen", F.lit(True)), ["feature_id"], "left"
        )
        .groupBy(group)
        .agg(
            F.count_if(null_to_zero("place") == 0).alias("n_examples"),
            F.count_distinct(F.when(is_unseen, F.col(key))).alias("n_affected"),
            F.count_distinct(F.when(is_unseen, F.col("feature_id"))).alias(
                "n_unseen_features"
            ),
            F.try_divide(unseen_sq_sum, F.sum(square("value"))).alias("unseen_share"),
        )
    )
