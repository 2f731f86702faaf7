"""Queries that fit models to a certified optimality tolerance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.functions.numeric import floor_divide
from lariat.operators.matrix import LabeledMatrix
from lariat.sources.tables import Tables
from lariat.training import estimators, requests
from lariat.training.penalties import ElasticNet
from lariat.workspace import new_folder, pin


def fit_lasso(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a lasso (L1) model for feature selection, save it and return all coefficients."""
    model = estimators.fit_lasso(Tables(spark, data_dir).matrix(), reg_param=0.01)
    model.save(output or new_folder(spark, "model"))
    return model.all_coefficients()


def fit_ridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge (L2) model on all training features, save it and return all coefficients."""
    model = estimators.fit_ridge(Tables(spark, data_dir).matrix(), reg_param=0.01)
    model.save(output or new_folder(spark, "model"))
    return model.all_coefficients()


def fit_elastic_net(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a sparse elastic net that selects correlated features together, save it and return all coefficients."""
    model = estimators.fit_elastic_net(
        Tables(spark, data_dir).matrix(), reg_param=0.01, l1_ratio=0.5
    )
    model.save(output or new_folder(spark, "model"))
    return model.all_coefficients()


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the dense vectors and return each dimension's coefficient."""
    return estimators.fit_least_squares(
        Tables(spark, data_dir).dense_matrix(), tolerance=1e-6
    ).all_coefficients()


def fit_lasso_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model on the dense vectors and return each dimension's coefficient."""
    model = estimators.fit_lasso(
        Tables(spark, data_dir).dense_matrix(), reg_param=0.01, tolerance=1e-6
    )
    return model.all_coefficients()


def fit_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start training from the current model, save the new model and return the coefficient changes."""
    tables = Tables(spark, data_dir)
    initial_weights = tables.models().current()
    model = estimators.fit_elastic_net(
        tables.matrix(), reg_param=0.01, l1_ratio=0.5, start=initial_weights
    )
    model.save(output or new_folder(spark, "model"))
    return estimators.coefficient_changes(initial_weights, model)


def fit_to_certified_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an elastic net until the duality gap is within 1%, and save it with its optimality certificate."""
    model = estimators.fit_elastic_net(
        Tables(spark, data_dir).matrix(), reg_param=0.01, l1_ratio=0.5, tolerance=0.01
    )
    model.save(output or new_folder(spark, "model"))
    certificate_cols = {
        name: F.lit(model.settings.get(name)).cast("double")
        for name in ("objective", "dual_bound")
    }
    return model.all_coefficients().withColumns(certificate_cols)


def fit_group_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a group lasso that selects or drops training features in groups of eight consecutive ids."""
    group_size = 8
    model = estimators.fit_group_lasso(
        Tables(spark, data_dir).matrix(), reg_param=0.01, group_size=group_size
    )
    group_id = floor_divide("feature_id", group_size).alias("group_id")
    return model.all_coefficients().select("feature_id", group_id, "coefficient")


def fit_scaled_lasso_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scale-invariant lasso and return each feature's scale and coefficient, plus the intercept."""
    model = estimators.fit_scaled_lasso(
        Tables(spark, data_dir).matrix(), reg_param=0.05, tolerance=0.005
    )
    return model.all_coefficients().withColumn(
        "intercept", F.lit(model.settings["intercept"])
    )


def fit_sparse_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L1-penalised logistic regression on the examples parsed from `train_lines`."""
    examples = Tables(spark, data_dir).line_examples("train_lines")
    checkpointed = pin(
        examples.select(F.col("line_id").alias("row_id"), "label", "features")
    )
    model = estimators.fit_logistic(
        LabeledMatrix.from_examples(checkpointed), reg_param=0.001, tolerance=0.01
    )
    return model.all_coefficients()


def refit_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso, refit the selected features without a penalty, and return both coefficients per feature."""
    matrix = Tables(spark, data_dir).matrix()
    lasso = estimators.fit_lasso(matrix, reg_param=0.01)
    refit = estimators.refit_selected(matrix, lasso)
    return lasso.all_coefficients("lasso_coefficient").join(
        refit.all_coefficients("refit_coefficient"), "feature_id"
    )


def fit_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one elastic-net model per cohort in a single training run."""
    penalty = ElasticNet(reg_param=0.01, l1_ratio=0.5)
    return estimators.fit_per_group(
        Tables(spark, data_dir).matrix(), "cohort", penalty, tolerance=0.01
    )


def fit_requested_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reject training requests with an invalid penalty, then train and save models for the rest."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_folder(spark, "runs")
    runs = requests.fit_requested_runs(
        tables.matrix(), tables.read("run_requests"), output_dir, tolerance=0.01
    )
    return runs.drop("reason")
