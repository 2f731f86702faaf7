"""Model evaluation: objectives, regression errors and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero, root_mean_square, square
from lariat.operators.matrix import filter_labeled, clean_examples
from lariat.operators.models import ModelSet, elastic_net_penalty
from lariat.operators.numbering import with_exclusive_cumsum
from lariat.operators.scoring import Examples, residuals, residuals_by_model

_HASH_RANGE = 2**32
_QUANTILE_ACCURACY = 10_000
_SCORE_DECIMALS = 9


def objective(examples: Examples, models: ModelSet) -> DataFrame:
    """Compute each model's `loss` (half the mean squared residual), `penalty`, and their sum, the `objective`."""
    losses = (
        residuals_by_model(examples, models)
        .groupBy("model_id")
        .agg((F.avg(square("residual")) / 2).alias("loss"))
    )
    return (
        elastic_net_penalty(models)
        .join(losses, "model_id", "left")
        .select(
            "model_id",
            "loss",
            "penalty",
            (F.col("loss") + F.col("penalty")).alias("objective"),
        )
    )


def rmse(examples: Examples, models: ModelSet) -> DataFrame:
    """Compute each model's `rmse` over the `n_examples` labeled examples, or null if there are none."""
    errors = (
        residuals_by_model(examples, models)
        .groupBy("model_id")
        .agg(
            F.count("residual").alias("n_examples"),
            root_mean_square("residual").alias("rmse"),
        )
    )
    return models.catalog.join(errors, "model_id", "left").select(
        "model_id", null_to_zero("n_examples").alias("n_examples"), "rmse"
    )


def sampled_rmse(
    raw_examples: DataFrame, coefficients: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate a model's RMSE on raw examples by scoring only a random `fraction` of the labeled rows.

    Rows are sampled by a hash of `row_id`, so the sample does not depend on partitioning or duplicate rows.
    Returns one row: `n_examples`, `n_sampled` and `rmse_estimate`, whose square is unbiased.
    """
    labeled = filter_labeled(raw_examples).select("row_id", "label", "features")
    n_examples = labeled.select("row_id").distinct().count()
    is_sampled = (
        F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(_HASH_RANGE))
        < fraction * _HASH_RANGE
    )
    mse = F.try_divide(
        null_to_zero(F.sum(square("residual"))), F.lit(fraction * n_examples)
    )
    return residuals(clean_examples(labeled.where(is_sampled)), coefficients).agg(
        F.lit(n_examples).cast("long").alias("n_examples"),
        F.count("*").alias("n_sampled"),
        F.sqrt(mse).alias("rmse_estimate"),
    )


def error_by_group(
    examples: Examples, coefficients: DataFrame, group_column: str
) -> DataFrame:
    """Compute error metrics grouped by a column of the labels table. `r2` is null where all labels are equal."""
    unexplained_variance_ratio = F.try_divide(
        F.avg(square("residual")), F.var_pop("label")
    )
    return (
        residuals(examples, coefficients)
        .groupBy(group_column)
        .agg(
            F.count("*").alias("n_examples"),
            root_mean_square("residual").alias("rmse"),
            F.avg(F.abs("residual")).alias("mae"),
            F.avg("residual").alias("mean_residual"),
            F.when(
                F.min("label") < F.max("label"), 1 - unexplained_variance_ratio
            ).alias("r2"),
        )
    )


def residual_quantiles(
    examples: Examples, models: ModelSet, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the approximate `residual` per model and `percentile`, with a rank error of at most about 0.01%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        residuals_by_model(examples, models)
        .groupBy("model_id")
        .agg(
            F.percentile_approx("residual", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            )
        )
    )
    return (
        models.catalog.join(quantiles, "model_id", "left")
        .select(
            "model_id",
            "quantiles",
            F.posexplode(F.lit(list(percentiles))).alias("place", "percentile"),
        )
        .select("model_id", "percentile", F.get("quantiles", "place").alias("residual"))
    )


def classification_metrics(examples: Examples, models: ModelSet) -> DataFrame:
    """Evaluate models as binary classifiers, returning confusion matrix counts and the exact ROC AUC.

    Labels and scores above 0 are positive. Scores are rounded so that the order of summation does
    not break ties. AUC is computed from ranks rather than pairs of examples, and ties count as half.
    """
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    by_score = (
        residuals_by_model(examples, models)
        .groupBy("model_id", F.round("prediction", _SCORE_DECIMALS).alias("score"))
        .agg(
            F.count_if(F.col("label") > 0).alias("positives"),
            F.count_if(F.col("label") <= 0).alias("negatives"),
        )
    )
    ranked = with_exclusive_cumsum(
        by_score, negatives, ["score"], "negatives_below", within=["model_id"]
    )
    u_statistic = F.sum(positives * (F.col("negatives_below") + negatives / 2))
    counts = {
        "true_pos": F.when(score > 0, positives),
        "false_pos": F.when(score > 0, negatives),
        "true_neg": F.when(score <= 0, negatives),
        "false_neg": F.when(score <= 0, positives),
    }
    by_model = ranked.groupBy("model_id").agg(
        *[F.sum(count).alias(name) for name, count in counts.items()],
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
    return models.catalog.join(by_model, "model_id", "left").select(
        "model_id", *[null_to_zero(name).alias(name) for name in counts], "auc"
    )
