"""Model and regularization diagnostics that take one pass over the matrix and need no training."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lariat.functions.numeric import is_finite, null_to_zero, soft_threshold, square
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix, feature_sq_norms, feature_statistics
from lariat.operators.models import ModelSet, elastic_net_penalty
from lariat.operators.scoring import (
    feature_residual_dot,
    feature_residual_dot_by_model,
    residuals_by_model,
    score_model_batches,
)
from lariat.workspace import pin, create_small_dataframe


class NullModel(NamedTuple):
    """The all-zero model: its objective, and the feature with the largest absolute gradient.

    `pull` is that feature's `|sum(cell * label)| / n`, the smallest L1 strength that keeps all weights at zero.
    """

    objective: float | None
    feature_id: int | None
    pull: float


def evaluate_null_model(matrix: LabeledMatrix) -> NullModel:
    """Evaluate the all-zero model, breaking ties by the smaller feature id."""
    n_examples, objective = matrix.labels.agg(
        F.count("*"), F.avg(square("label")) / 2
    ).first()
    top_feature = (
        feature_statistics(matrix.cells("label"))
        .orderBy(F.abs("label_dot").desc(), "feature_id")
        .first()
    )
    if top_feature is None:
        return NullModel(objective, None, 0.0)
    return NullModel(
        objective, top_feature.feature_id, abs(top_feature.label_dot) / n_examples
    )


def lambda_max(matrix: LabeledMatrix, l1_percents: Sequence[int]) -> DataFrame:
    """Return the smallest `reg_param` that zeroes all weights (the regularization path's start) per L1 percentage."""
    null_model = evaluate_null_model(matrix)
    rows = [
        (
            pct,
            null_model.pull / (pct / 100),
            null_model.feature_id,
            null_model.objective,
        )
        for pct in l1_percents
    ]
    schema = "l1_percent int, lambda_max double, feature_id long, null_objective double"
    return create_small_dataframe(matrix.labels.sparkSession, rows, schema)


def proximal_step(
    matrix: LabeledMatrix,
    coefficients: DataFrame,
    reg_param: float,
    l1_ratio: float,
    sigma: float = 1.0,
) -> DataFrame:
    """Compute each feature's `proposed` weight and its `delta`, holding all other weights fixed.

    `sigma` scales the curvature, as the number of blocks does in training. This is a diagnostic:
    applying all updates at once can diverge.
    """
    strength = matrix.labels.count() * reg_param
    weight = null_to_zero("coefficient")
    curvature = sigma * F.col("sq_norm")
    thresholded = soft_threshold(F.col("dot") + curvature * weight, strength * l1_ratio)
    proposed = null_to_zero(
        F.try_divide(thresholded, curvature + strength * (1 - l1_ratio))
    )
    return (
        feature_residual_dot(matrix, coefficients)
        .join(coefficients, "feature_id", "left")
        .select(
            "feature_id", proposed.alias("proposed"), (proposed - weight).alias("delta")
        )
    )


def screen_features(
    matrix: LabeledMatrix, share_of_max: float
) -> tuple[DataFrame, DataFrame]:
    """Screen out features whose lasso weight is provably zero at a penalty of `share_of_max` times lambda max.

    This is the SAFE sphere test (El Ghaoui, Viallon and Rabbani, 2010). Returns the screening results, with
    `feature_id`, `reg_param`, the `bound` on the absolute gradient and `kept`, and the retained features' cells.
    """
    n_examples, label_sq_norm = matrix.labels.agg(
        F.count("*"), null_to_zero(F.sum(square("label")))
    ).first()
    features = pin(feature_statistics(matrix.cells("label")))
    reg_param = (
        share_of_max
        * features.agg(null_to_zero(F.max(F.abs("label_dot")))).first()[0]
        / max(1, n_examples)
    )
    norm_product = F.sqrt(F.col("sq_norm") * label_sq_norm)
    bound = (
        share_of_max * F.abs("label_dot") + (1 - share_of_max) * norm_product
    ) / max(1, n_examples)
    results = features.select(
        "feature_id",
        F.lit(reg_param).alias("reg_param"),
        bound.alias("bound"),
        (bound >= reg_param).alias("kept"),
    )
    return results, lookup_join(
        matrix.cells(),
        results.where("kept").select("feature_id"),
        ["feature_id"],
        "semi",
    )


def optimality_check(
    matrix: LabeledMatrix, models: ModelSet, tolerance: float = 1e-6
) -> DataFrame:
    """Check each model with finite hyperparameters against the KKT conditions for its own penalty.

    Returns the `max_violation`, and counts the features whose violation exceeds `tolerance`, split into
    non-zero weights (`n_wrong_weight`) and zero weights (`n_left_out`).
    """
    catalog = models.catalog.where(is_finite("reg_param") & is_finite("l1_ratio"))
    weight = F.col("coefficient")
    l1 = F.col("reg_param") * F.col("l1_ratio")
    neg_gradient = (
        F.col("dot") / max(1, matrix.labels.count())
        - F.col("reg_param") * (1 - F.col("l1_ratio")) * weight
    )
    excess = F.greatest(F.abs(neg_gradient) - l1, F.lit(0.0))
    violation = F.when(
        weight != 0, F.abs(neg_gradient - l1 * F.signum(weight))
    ).otherwise(excess)
    metrics = {
        "max_violation": F.max(violation),
        "n_wrong_weight": F.count_if((violation > tolerance) & (weight != 0)),
        "n_left_out": F.count_if((violation > tolerance) & (weight == 0)),
    }
    by_model = (
        lookup_join(
            feature_residual_dot_by_model(matrix, models),
            catalog,
            ["model_id"],
            rows=len(models.model_ids),
        )
        .groupBy("model_id")
        .agg(*[value.alias(name) for name, value in metrics.items()])
    )
    all_models = catalog.join(by_model, "model_id", "left")
    return all_models.select(
        "model_id", *[null_to_zero(name).alias(name) for name in metrics]
    )


def duality_gap(matrix: LabeledMatrix, models: ModelSet, reg_param: float) -> DataFrame:
    """Compute each model's lasso `objective`, a lower bound on the optimum (`dual_bound`), and the duality `gap`.

    The dual point is the model's residual vector, scaled so that no feature's absolute gradient exceeds `reg_param`.
    """
    scored = score_model_batches(matrix, [batch.pinned() for batch in models.passes])
    errors = (
        residuals_by_model(matrix, models, scored)
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_examples"),
            (F.avg(square("residual")) / 2).alias("loss"),
            F.avg(F.col("label") * F.col("residual")).alias("label_dot"),
        )
    )
    dots = feature_residual_dot_by_model(matrix, models, scored)
    max_dots = dots.groupBy("model_id").agg(F.max(F.abs("dot")).alias("dot"))
    max_gradient = F.col("dot") / F.col("n_examples")
    scale = F.when(max_gradient > reg_param, reg_param / max_gradient).otherwise(1.0)
    objective = F.col("loss") + reg_param * F.col("l1_norm")
    bound = scale * F.col("label_dot") - square(scale) * F.col("loss")
    return (
        elastic_net_penalty(models)
        .join(errors, "model_id", "left")
        .join(max_dots, "model_id", "left")
        .select(
            "model_id",
            objective.alias("objective"),
            bound.alias("dual_bound"),
            (objective - bound).alias("gap"),
        )
    )


def top_features_by_effect(
    matrix: LabeledMatrix, models: ModelSet, top: int = 20
) -> DataFrame:
    """Return each model's `top` features by `effect`, the root mean square of their contribution to predictions."""
    effect = F.abs("coefficient") * F.sqrt(
        F.col("sq_norm") / max(1, matrix.labels.count())
    )
    # Spark applies the rank filter in each partition before it shuffles by model.
    rank = F.row_number().over(
        Window.partitionBy("model_id").orderBy(F.desc("effect"), "feature_id")
    )
    return (
        models.weights.where(F.col("model_id").isin(models.model_ids))
        .join(feature_sq_norms(matrix), "feature_id")
        .withColumn("effect", effect)
        .where(F.col("effect") > 0)
        .select("model_id", rank.alias("rank"), "feature_id", "coefficient", "effect")
        .where(F.col("rank") <= top)
    )
