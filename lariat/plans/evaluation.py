"""Queries that score examples with the stored models and compute error metrics."""

from pyspark.sql import DataFrame, SparkSession

from lariat.operators import metrics, scoring
from lariat.plans.sql import (
    ERRORS_CTE,
    LIVE_CTE,
    LIVE_PREDICTIONS_CTE,
    MATRIX_CTE,
    MODELS_CTE,
    PENALTIES_CTE,
)
from lariat.sources.tables import Tables

PREDICT_SQL = f"WITH {LIVE_CTE}, {MODELS_CTE}, {LIVE_PREDICTIONS_CTE} SELECT row_id, label, prediction FROM live_predictions"


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's prediction for every live example."""
    tables = Tables(spark, data_dir)
    return scoring.predict(tables.live_examples(), tables.models().current())


EXPLAIN_PREDICTIONS_SQL = f"""
WITH {LIVE_CTE}, {MODELS_CTE}
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY abs(value * w) DESC, feature_id)::INT AS rank,
    feature_id, value * w AS contribution
FROM live_cells JOIN current_weights USING (feature_id) WHERE value * w <> 0 QUALIFY rank <= 3"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each live example's prediction."""
    tables = Tables(spark, data_dir)
    return scoring.explain_predictions(
        tables.live_examples(), tables.models().current(), top=3
    )


RESIDUALS_SQL = f"WITH {MATRIX_CTE}, {MODELS_CTE}, {ERRORS_CTE} SELECT row_id, r AS residual FROM current_errors"


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's residual for each training example."""
    tables = Tables(spark, data_dir)
    return scoring.residuals(tables.matrix(), tables.models().current()).select(
        "row_id", "residual"
    )


FEATURE_RESIDUAL_DOT_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE}, {ERRORS_CTE}
SELECT feature_id, sum(value * r) AS dot FROM cells JOIN current_errors USING (row_id) GROUP BY ALL"""


def feature_residual_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each training feature with the current model's residuals."""
    tables = Tables(spark, data_dir)
    return scoring.feature_residual_dot(
        tables.matrix(), tables.models().current()
    ).select("feature_id", "dot")


OBJECTIVE_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE}, {PENALTIES_CTE}, {ERRORS_CTE}
SELECT model_id, avg(r * r) / 2 AS loss, penalty, loss + penalty AS objective
FROM penalties LEFT JOIN errors USING (model_id) GROUP BY model_id, penalty"""


def objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic-net objective of every stored model on the training matrix."""
    tables = Tables(spark, data_dir)
    return metrics.objective(tables.matrix(), tables.models())


RMSE_SQL = f"""
WITH {LIVE_CTE}, {MODELS_CTE},
scores AS (
    SELECT model_id, row_id, sum(value * w) AS score FROM live_cells JOIN weights USING (feature_id) GROUP BY ALL)
SELECT model_id, count(label) AS n_examples, sqrt(avg(pow(coalesce(score, 0) - label, 2))) AS rmse
FROM models LEFT JOIN live ON true LEFT JOIN scores USING (model_id, row_id) GROUP BY ALL"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of every stored model on the labelled live examples."""
    tables = Tables(spark, data_dir)
    return metrics.rmse(tables.labeled_examples(), tables.models())


def sampled_test_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the current model's RMSE from a 10% random sample of the labelled live examples."""
    tables = Tables(spark, data_dir)
    return metrics.sampled_rmse(
        tables.read("live_examples"), tables.models().current(), fraction=0.1, seed=0
    )


ERROR_BY_COHORT_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE}, {ERRORS_CTE}
SELECT cohort, count(*) AS n_examples, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae, avg(r) AS mean_residual,
    if(min(label) < max(label), 1 - avg(r * r) / var_pop(label), NULL) AS r2
FROM current_errors GROUP BY ALL"""


def error_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's training error per cohort, to identify where it fits poorly."""
    tables = Tables(spark, data_dir)
    return metrics.error_by_group(tables.matrix(), tables.models().current(), "cohort")


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's residual quantiles, including the tails, to expose outliers that RMSE hides."""
    tables = Tables(spark, data_dir)
    return metrics.residual_quantiles(
        tables.matrix(), tables.models(), [1, 5, 25, 50, 75, 95, 99]
    )
