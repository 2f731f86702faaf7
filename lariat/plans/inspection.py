"""Queries that inspect stored models and candidate penalties without training."""

from pyspark.sql import DataFrame, SparkSession

from lariat.operators import collinearity, diagnostics, models
from lariat.operators.blocks import default_block_count
from lariat.plans.sql import ERRORS_CTE, MATRIX_CTE, MODELS_CTE, PENALTIES_CTE
from lariat.sources.tables import Tables
from lariat.training.spectral import block_curvatures
from lariat.workspace import new_folder, save

ELASTIC_NET_PENALTY_SQL = f"WITH {MODELS_CTE}, {PENALTIES_CTE} SELECT * FROM penalties"


def elastic_net_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-zero coefficient count, L1 and L2 norms and elastic net penalty of each stored model."""
    return models.elastic_net_penalty(Tables(spark, data_dir).models())


COMPARE_MODELS_SQL = f"""
WITH {MODELS_CTE},
pairs AS (SELECT a.model_id AS model_a, b.model_id AS model_b FROM models a JOIN models b ON a.model_id < b.model_id),
sides AS (
    SELECT model_a, model_b, coalesce(sum(w) FILTER (model_id = model_a), 0) AS a,
        coalesce(sum(w) FILTER (model_id = model_b), 0) AS b
    FROM pairs LEFT JOIN weights ON model_id IN (model_a, model_b) GROUP BY model_a, model_b, feature_id)
SELECT model_a, model_b, count(*) FILTER (a <> 0 AND b <> 0) AS n_both,
    count(*) FILTER (a <> 0 OR b <> 0) AS n_either, count(*) FILTER (sign(a) * sign(b) < 0) AS n_opposite,
    n_both / nullif(n_either, 0) AS jaccard, sqrt(sum(pow(a - b, 2))) AS l2_distance
FROM sides GROUP BY model_a, model_b"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of stored models by overlap of selected features and L2 distance between weights."""
    return models.compare_models(Tables(spark, data_dir).models())


TOP_FEATURES_BY_EFFECT_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE},
effects AS (
    SELECT model_id, feature_id, w AS coefficient, abs(w) * sqrt(sum(value * value) / n) AS effect
    FROM weights JOIN cells USING (feature_id), sizes GROUP BY model_id, feature_id, w, n)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY effect DESC, feature_id)::INT AS rank,
    feature_id, coefficient, effect
FROM effects WHERE effect > 0 QUALIFY rank <= 20"""


def top_features_by_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's top 20 features by effect on its predictions for the training matrix."""
    tables = Tables(spark, data_dir)
    return diagnostics.top_features_by_effect(tables.matrix(), tables.models(), top=20)


COLLINEAR_MODEL_FEATURES_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE},
used AS (
    SELECT *, sqrt(sum(value * value) OVER (PARTITION BY feature_id)) AS norm
    FROM cells JOIN current_weights USING (feature_id))
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b,
    count(*) FILTER (abs(a.value) > 1e-12 AND abs(b.value) > 1e-12) AS n_shared,
    sum(a.value * b.value) / any_value(a.norm * b.norm) AS cosine
FROM used a JOIN used b ON a.row_id = b.row_id AND a.feature_id < b.feature_id
GROUP BY ALL HAVING n_shared >= 5 AND round(abs(cosine), 6) >= 0.5"""


def collinear_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collinear feature pairs in the current model; lasso selects between such features arbitrarily."""
    tables = Tables(spark, data_dir)
    return collinearity.find_collinear_features(
        tables.matrix(), tables.models().current(), min_cosine=0.5, min_shared=5
    )


PROXIMAL_STEP_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE}, {ERRORS_CTE},
features AS (
    SELECT feature_id, coalesce(any_value(w), 0) AS weight, 4 * sum(value * value) AS curvature,
        sum(value * r) + curvature * weight AS z
    FROM cells JOIN current_errors USING (row_id) LEFT JOIN current_weights USING (feature_id) GROUP BY feature_id)
SELECT feature_id, sign(z) * greatest(abs(z) - n * 0.005, 0) / (curvature + n * 0.005) AS proposed,
    proposed - weight AS delta
FROM features, sizes"""


def proximal_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's proximal update from the current model, assuming 4 blocks and other weights fixed."""
    tables = Tables(spark, data_dir)
    return diagnostics.proximal_step(
        tables.matrix(), tables.models().current(), 0.01, l1_ratio=0.5, sigma=4.0
    )


OPTIMALITY_CHECK_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE}, {ERRORS_CTE},
pulls AS (
    SELECT model_id, feature_id, sum(value * r) / any_value(n) AS pull
    FROM cells JOIN errors USING (row_id), sizes GROUP BY ALL),
violations AS (
    SELECT model_id, w, coalesce(pull, 0) - reg_param * (1 - l1_ratio) * coalesce(w, 0) AS g,
        if(w IS NULL, greatest(abs(g) - reg_param * l1_ratio, 0), abs(g - reg_param * l1_ratio * sign(w))) AS v
    FROM pulls FULL JOIN weights USING (model_id, feature_id) JOIN models USING (model_id))
SELECT model_id, coalesce(max(v), 0) AS max_violation,
    count(*) FILTER (v > 1e-6 AND w IS NOT NULL) AS n_wrong_weight,
    count(*) FILTER (v > 1e-6 AND w IS NULL) AS n_left_out
FROM models LEFT JOIN violations USING (model_id) WHERE isfinite(reg_param) AND isfinite(l1_ratio) GROUP BY ALL"""


def optimality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored model's maximum KKT violation and counts of violating features on the training matrix."""
    tables = Tables(spark, data_dir)
    return diagnostics.optimality_check(tables.matrix(), tables.models())


DUALITY_GAP_SQL = f"""
WITH {MATRIX_CTE}, {MODELS_CTE}, {PENALTIES_CTE}, {ERRORS_CTE},
pulls AS (
    SELECT model_id, feature_id, abs(sum(value * r)) / any_value(n) AS pull
    FROM cells JOIN errors USING (row_id), sizes GROUP BY ALL),
scales AS (
    SELECT model_id, if(max(pull) > 0.01, 0.01 / max(pull), 1) AS s
    FROM models LEFT JOIN pulls USING (model_id) GROUP BY ALL)
SELECT model_id, avg(r * r) / 2 + 0.01 * l1_norm AS objective,
    s * avg(label * r) - s * s * avg(r * r) / 2 AS dual_bound, objective - dual_bound AS gap
FROM penalties JOIN scales USING (model_id) LEFT JOIN errors USING (model_id) GROUP BY model_id, l1_norm, s"""


def duality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's lasso duality gap at `reg_param=0.01`, an upper bound on its suboptimality."""
    tables = Tables(spark, data_dir)
    return diagnostics.duality_gap(tables.matrix(), tables.models(), reg_param=0.01)


LAMBDA_MAX_SQL = f"""
WITH {MATRIX_CTE},
strongest AS (
    SELECT feature_id, abs(sum(value * label)) / (SELECT n FROM sizes) AS pull
    FROM cells JOIN examples USING (row_id) GROUP BY feature_id ORDER BY pull DESC, feature_id LIMIT 1)
SELECT l1_percent, coalesce(pull, 0) / (l1_percent / 100) AS lambda_max, feature_id,
    (SELECT avg(label * label) / 2 FROM examples) AS null_objective
FROM (SELECT unnest([10, 50, 100]) AS l1_percent) LEFT JOIN strongest ON true"""


def lambda_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smallest regularization strength that zeroes all weights, for L1 ratios of 10%, 50% and 100%."""
    return diagnostics.lambda_max(Tables(spark, data_dir).matrix(), [10, 50, 100])


SAFE_FEATURE_SCREENING_SQL = f"""
WITH {MATRIX_CTE},
features AS (
    SELECT feature_id, abs(sum(value * label)) AS c, sum(value * value) AS q
    FROM cells JOIN examples USING (row_id) GROUP BY ALL),
totals AS (SELECT (SELECT max(c) FROM features) AS top, sum(label * label) AS b FROM examples)
SELECT feature_id, 0.1 * top / n AS reg_param, (0.1 * c + 0.9 * sqrt(q * b)) / n AS bound, bound >= reg_param AS kept
FROM features, totals, sizes"""


def safe_feature_screening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply safe lasso screening at 10% of lambda max, write the retained cells and return per-feature results."""
    screening_results, retained_cells = diagnostics.screen_features(
        Tables(spark, data_dir).matrix(), share_of_max=0.1
    )
    save(retained_cells, output or new_folder(spark, "screened-cells"))
    return screening_results


def block_spectral_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature block's maximum curvature, whose inverse is a safe step size for gradient methods."""
    matrix = Tables(spark, data_dir).matrix()
    return block_curvatures(matrix, default_block_count(matrix))
