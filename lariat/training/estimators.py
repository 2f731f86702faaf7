"""Fit lasso, ridge, elastic net and related models to a certified optimality tolerance.

Unless stated otherwise, models have no intercept, and neither features nor labels are scaled.
"""

from dataclasses import asdict, dataclass, is_dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero, square
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.operators.models import DEFAULT_REG_PARAM
from lariat.sources.model_store import Model, Setting, save_model
from lariat.training.losses import LOGISTIC, SQUARED, Loss
from lariat.training.optimizer import DEFAULT_TOLERANCE, Problem, minimize
from lariat.training.penalties import INTERCEPT, ElasticNet, GroupLasso, Penalty
from lariat.workspace import pin


@dataclass(frozen=True)
class Fit:
    """A trained model.

    Attributes:
        coefficients: `feature_id` and `coefficient` of the non-zero weights.
        features: every `feature_id` in the training data.
        settings: training parameters and, where available, `objective`, `dual_bound` and `rounds`.
    """

    coefficients: DataFrame
    features: DataFrame
    settings: dict[str, Setting | None]

    def all_coefficients(self, output_col: str = "coefficient") -> DataFrame:
        """Return every feature with its weight in `output_col`, filling in 0 for unselected features."""
        weights_df = self.features.join(self.coefficients, "feature_id", "left")
        return weights_df.select(
            *self.features.columns, null_to_zero("coefficient").alias(output_col)
        )

    def save(self, path: str) -> Model:
        """Write the non-zero coefficients and the settings to a model directory."""
        return save_model(self.coefficients, self.settings, path)


def get_objective_settings(
    penalty: Penalty, loss: Loss = SQUARED
) -> dict[str, Setting]:
    """Return the loss and penalty settings to store with a model."""
    penalty_params = asdict(penalty) if is_dataclass(penalty) else {}
    return {
        "loss": type(loss).__name__,
        "penalty": type(penalty).__name__,
        **penalty_params,
    }


def fit(
    matrix: LabeledMatrix,
    penalty: Penalty,
    loss: Loss = SQUARED,
    tolerance: float = DEFAULT_TOLERANCE,
    start: DataFrame | None = None,
) -> Fit:
    """Minimise mean loss plus penalty to within a factor of `1 + tolerance`, optionally warm-starting from `start`."""
    solution = minimize(matrix, [Problem(penalty)], loss, tolerance, start)
    summary = solution.summary.select(
        "n_train", "objective", "dual_bound", "rounds", "converged"
    ).first()
    settings = {
        **get_objective_settings(penalty, loss),
        "tolerance": tolerance,
        **(summary.asDict() if summary else {}),
    }
    return Fit(solution.weights.drop("model"), solution.features, settings)


def fit_elastic_net(
    matrix: LabeledMatrix,
    reg_param: float = DEFAULT_REG_PARAM,
    l1_ratio: float = 0.5,
    **options
) -> Fit:
    """Fit least squares with a mixed L1 and L2 penalty, which selects correlated features together."""
    return fit(matrix, ElasticNet(reg_param, l1_ratio), **options)


def fit_lasso(
    matrix: LabeledMatrix, reg_param: float = DEFAULT_REG_PARAM, **options
) -> Fit:
    """Fit least squares with an L1 penalty, which produces a sparse model."""
    return fit(matrix, ElasticNet(reg_param, 1.0), **options)


def fit_ridge(
    matrix: LabeledMatrix, reg_param: float = DEFAULT_REG_PARAM, **options
) -> Fit:
    """Fit least squares with an L2 penalty, which produces a dense model with a weight for every feature."""
    return fit(matrix, ElasticNet(reg_param, 0.0), **options)


def fit_least_squares(matrix: LabeledMatrix, **options) -> Fit:
    """Fit ordinary least squares, with no penalty."""
    return fit(matrix, ElasticNet(0.0), **options)


def fit_group_lasso(
    matrix: LabeledMatrix, reg_param: float, group_size: int, **options
) -> Fit:
    """Fit a group lasso, which selects or drops whole groups of `group_size` consecutive features."""
    return fit(matrix, GroupLasso(reg_param, group_size), **options)


def fit_logistic(
    matrix: LabeledMatrix,
    reg_param: float = DEFAULT_REG_PARAM,
    l1_ratio: float = 1.0,
    **options
) -> Fit:
    """Fit penalised logistic regression, treating labels above 0 as the positive class."""
    binary_labels_df = matrix.labels.withColumn(
        "label", F.when(F.col("label") > 0, 1.0).otherwise(-1.0)
    )
    return fit(
        replace(matrix, labels=binary_labels_df),
        ElasticNet(reg_param, l1_ratio),
        LOGISTIC,
        **options
    )


def fit_scaled_lasso(
    matrix: LabeledMatrix, reg_param: float, tolerance: float = DEFAULT_TOLERANCE
) -> Fit:
    """Fit a lasso on features scaled to unit variance, with an unpenalised intercept.

    Columns are not centred, to preserve sparsity. Coefficients are returned on the original feature
    scale, `features` includes a `std_dev` column, and the settings include the `intercept`.
    """
    density = F.count("*") / max(1, matrix.labels.count())
    entry_variance = F.when(
        F.min("value") < F.max("value"), F.var_pop("value")
    ).otherwise(0.0)
    variance = density * (entry_variance + (1 - density) * square(F.avg("value")))
    features = pin(
        matrix.cells().groupBy("feature_id").agg(F.sqrt(variance).alias("std_dev"))
    )

    scaled_df = lookup_join(
        matrix.summed_terms(), features.where(F.col("std_dev") > 0), ["feature_id"]
    ).select("row_id", "feature_id", (F.col("value") / F.col("std_dev")).alias("value"))
    intercept_df = matrix.labels.select(
        "row_id", F.lit(INTERCEPT).alias("feature_id"), F.lit(1.0).alias("value")
    )
    design_matrix = LabeledMatrix(
        matrix.labels, scaled_df.union(intercept_df), has_repeats=False
    )
    model = fit_lasso(design_matrix, reg_param, tolerance=tolerance)

    intercept = (
        model.coefficients.where(F.col("feature_id") == INTERCEPT)
        .agg(null_to_zero(F.sum("coefficient")))
        .first()[0]
    )
    unscaled_weights_df = model.coefficients.join(features, "feature_id").select(
        "feature_id", (F.col("coefficient") / F.col("std_dev")).alias("coefficient")
    )
    return Fit(
        unscaled_weights_df, features, {**model.settings, "intercept": intercept}
    )


def refit_selected(
    matrix: LabeledMatrix, model: Fit, tolerance: float = DEFAULT_TOLERANCE
) -> Fit:
    """Refit the features selected by `model` without a penalty to remove shrinkage bias."""
    terms_df = lookup_join(
        matrix.summed_terms(),
        model.coefficients.select("feature_id"),
        ["feature_id"],
        "semi",
    )
    reduced_matrix = LabeledMatrix(matrix.labels, terms_df, has_repeats=False)
    refit = fit_least_squares(
        reduced_matrix, tolerance=tolerance, start=model.coefficients
    )
    return replace(refit, features=model.features)


def coefficient_changes(start: DataFrame, model: Fit) -> DataFrame:
    """Return the `initial` and final `coefficient` of every feature in the training data or in `start`."""
    initial_df = start.select("feature_id", F.col("coefficient").alias("initial"))
    return initial_df.join(model.all_coefficients(), "feature_id", "full").fillna(
        0.0, ["initial", "coefficient"]
    )


def fit_per_group(
    matrix: LabeledMatrix,
    group_col: str,
    penalty: Penalty,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Fit one model per value of `group_col` in the labels. All groups share the same jobs, regardless of skew.

    Returns the group, `feature_id` and `coefficient` of every feature with an entry in that group.
    """
    solution = minimize(
        matrix, [Problem(penalty)], tolerance=tolerance, group_by=group_col
    )
    zero_weights_df = solution.features.withColumn("coefficient", F.lit(0.0))
    # Union and aggregate because an equi-join would not match null group keys.
    combined_df = zero_weights_df.unionByName(solution.weights.drop("model"))
    return combined_df.groupBy(group_col, "feature_id").agg(
        F.sum("coefficient").alias("coefficient")
    )
