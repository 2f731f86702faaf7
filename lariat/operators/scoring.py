"""Score examples with linear models: predictions, residuals and feature-residual dot products.

A model is a table of `feature_id` and `coefficient`; missing features have a coefficient of 0. Examples
are a `LabeledMatrix`, or a row-form table whose columns other than `features` uniquely identify a row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lariat.operators.joins import fits_broadcast, lookup_join, hybrid_skew_join
from lariat.operators.matrix import LabeledMatrix, explode_to_cells
from lariat.operators.models import ModelSet, SideBySide
from lariat.workspace import pin, union_all

Examples = LabeledMatrix | DataFrame
ScoredModelBatches = Sequence[tuple[SideBySide, DataFrame]]


def predict(
    examples: Examples, coefficients: DataFrame, n_weights: int | None = None
) -> DataFrame:
    """Return each example's non-feature columns and `prediction`, which is 0 if none of its features are in the model.

    Pass `n_weights`, an upper bound on the number of coefficients, to avoid counting them.
    """
    return _compute_scores(
        examples,
        coefficients.select("feature_id", F.col("coefficient").alias("prediction")),
        n_weights,
    )


def residuals(examples: Examples, coefficients: DataFrame) -> DataFrame:
    """Return the predictions with a `residual` column, defined as `label - prediction`."""
    return _with_residual(predict(examples, coefficients))


def score_model_batches(
    examples: Examples, batches: Sequence[SideBySide]
) -> ScoredModelBatches:
    """Pair each model batch with its scores: the examples' non-feature columns and one prediction column per model.

    Passing the result to several operators lets them reuse its scans and shuffles within one query.
    """
    return [
        (
            batch,
            _compute_scores(examples, batch.weights, batch.size_bound, batch.is_pinned),
        )
        for batch in batches
    ]


def residuals_by_model(
    examples: Examples, models: ModelSet, scored: ScoredModelBatches | None = None
) -> DataFrame:
    """Like `residuals`, with one row per example and `model_id`.

    `scored` is an optional precomputed result of `score_model_batches` for the same examples and models.
    """
    batch_dfs = []
    for batch, scores in scored or score_model_batches(examples, models.passes):
        batch_dfs.append(
            scores.select("*", batch.unpivot(prediction="{}")).drop(*batch.columns)
        )
    return _with_residual(union_all(batch_dfs))


def feature_residual_dot(matrix: LabeledMatrix, coefficients: DataFrame) -> DataFrame:
    """Compute `dot` (the dot product with the residuals) and `sq_norm` for each feature present in the matrix."""
    residuals_df = residuals(matrix, coefficients).select("row_id", "residual")
    value = F.col("value")
    return (
        matrix.summed_terms()
        .join(residuals_df, "row_id")
        .groupBy("feature_id")
        .agg(
            F.sum(value * F.col("residual")).alias("dot"),
            F.sum(value * value).alias("sq_norm"),
        )
    )


def feature_residual_dot_by_model(
    matrix: LabeledMatrix, models: ModelSet, scored: ScoredModelBatches | None = None
) -> DataFrame:
    """Return `model_id`, `feature_id`, `dot` and `coefficient` for every feature with a cell or a non-zero weight.

    `scored` is an optional precomputed result of `score_model_batches` for the same matrix and models.
    """
    batch_dfs = []
    for batch, scores in scored or score_model_batches(matrix, models.passes):
        dot_exprs = [
            F.expr(f"sum(value * (label - {name})) AS dot_{name}")
            for name in batch.columns
        ]
        by_feature = (
            matrix.summed_terms()
            .join(scores, "row_id")
            .groupBy("feature_id")
            .agg(F.count("*").alias("n_cells"), *dot_exprs)
            .join(batch.weights, "feature_id", "full")
        )
        per_model = batch.unpivot(
            dot="coalesce(dot_{}, 0)", coefficient="coalesce({}, 0)"
        )
        # Keep a feature that is absent from the matrix only for models where its weight is non-zero.
        batch_df = by_feature.select("feature_id", "n_cells", per_model).where(
            "n_cells IS NOT NULL OR coefficient != 0"
        )
        batch_dfs.append(batch_df.drop("n_cells"))
    return union_all(batch_dfs)


def explain_predictions(
    examples: DataFrame, coefficients: DataFrame, top: int = 3
) -> DataFrame:
    """Return the `top` non-zero contributions (`value * coefficient`) by magnitude for each cleaned row-form example."""
    contributions = (
        lookup_join(explode_to_cells(examples), coefficients, ["feature_id"])
        .withColumn("contribution", F.col("value") * F.col("coefficient"))
        .where(F.col("contribution") != 0)
    )
    by_magnitude = Window.partitionBy("row_id").orderBy(
        F.abs("contribution").desc(), "feature_id"
    )
    return contributions.select(
        "row_id",
        F.row_number().over(by_magnitude).alias("rank"),
        "feature_id",
        "contribution",
    ).where(F.col("rank") <= top)


def _with_residual(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("residual", F.col("label") - F.col("prediction"))


def _compute_scores(
    examples: Examples,
    weights: DataFrame,
    n_weights: int | None = None,
    is_checkpointed: bool = False,
) -> DataFrame:
    """Return each example's non-feature columns and its dot product with each weight column, named after that column."""
    weight_cols = [name for name in weights.columns if name != "feature_id"]
    # The count keeps the aggregation valid when there are no models.
    agg_exprs = [
        F.count("*"),
        *[F.expr(f"sum(value * {name}) AS {name}") for name in weight_cols],
    ]
    if isinstance(examples, LabeledMatrix):
        passthrough_cols = examples.labels.columns
        # Scores are linear in the terms, so duplicate terms do not need to be pre-aggregated.
        if fits_broadcast(weights, n_weights):
            weighted = examples.terms.join(F.broadcast(weights), "feature_id")
        else:
            weighted = hybrid_skew_join(
                examples.terms,
                weights if is_checkpointed else pin(weights),
                ["feature_id"],
            )
        scored = examples.labels.join(
            weighted.groupBy("row_id").agg(*agg_exprs), "row_id", "left"
        )
    else:
        passthrough_cols = examples.drop("features").columns
        # Give empty examples a null-valued cell with a hashed feature id to avoid skew from null join keys.
        join_key = F.coalesce("feature_id", F.xxhash64(*passthrough_cols))
        cells = examples.select(
            *passthrough_cols, F.inline_outer("features")
        ).withColumn("feature_id", join_key)
        scored = (
            lookup_join(cells, weights, ["feature_id"], "left", n_weights)
            .groupBy(*passthrough_cols)
            .agg(*agg_exprs)
        )
    return scored.select(
        *passthrough_cols,
        *[F.expr(f"coalesce({name}, 0) AS {name}") for name in weight_cols],
    )
