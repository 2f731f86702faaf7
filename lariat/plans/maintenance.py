"""Queries that merge changes into stored tables and audit a run's update logs."""

from pyspark.sql import DataFrame, SparkSession

from lariat.operators import updates
from lariat.operators.blocks import default_block_count
from lariat.operators.matrix import LabeledMatrix, to_examples
from lariat.plans.sql import LIVE_CTE, MATRIX_CTE, REPORTS_CTE
from lariat.sources.example_store import ExampleStore, LabelStore
from lariat.sources.tables import Tables
from lariat.workspace import new_folder

MERGE_COEFFICIENT_UPDATES_SQL = f"""
WITH {REPORTS_CTE},
marked AS (SELECT *, round_no = max(round_no) OVER () AS is_last FROM weight_reports),
sums AS (
    SELECT feature_id, sum(delta) FILTER (NOT is_last) AS earlier, sum(delta) AS total, bool_or(is_last) AS touched
    FROM marked GROUP BY ALL)
SELECT feature_id, if(abs(earlier) >= 1e-12, earlier, 0) AS old_coefficient,
    if(abs(total) >= 1e-12, total, 0) AS coefficient,
    CASE WHEN old_coefficient = 0 THEN 'insert' WHEN coefficient = 0 THEN 'delete'
        WHEN touched THEN 'update' ELSE 'keep' END AS action
FROM sums WHERE old_coefficient <> 0 OR coefficient <> 0"""


def merge_coefficient_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest logged round into the stored model and return each coefficient's merge action."""
    weight_deltas = Tables(spark, data_dir).read("weight_deltas")
    return updates.merge_latest_round(
        weight_deltas, output or new_folder(spark, "merged-model")
    )


MERGE_RESIDUAL_UPDATES_SQL = f"""
WITH {MATRIX_CTE}, {REPORTS_CTE}
SELECT row_id, count(delta) AS n_updates, label + coalesce(sum(delta), 0) AS residual
FROM examples LEFT JOIN residual_reports USING (row_id) GROUP BY row_id, label"""


def merge_residual_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the logged deltas to the stored residuals without scanning the matrix cells."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_folder(spark, "merged-residuals")
    return updates.merge_residual_updates(
        tables.matrix().labels, tables.read("residual_deltas"), output_dir
    )


REPLAY_UPDATE_LOG_SQL = f"""
WITH {MATRIX_CTE}, {LIVE_CTE}, {REPORTS_CTE}, rounds AS (SELECT DISTINCT round_no FROM weight_deltas),
weights AS (
    SELECT rounds.round_no, feature_id, sum(delta) AS w
    FROM rounds JOIN weight_reports ON weight_reports.round_no <= rounds.round_no
    GROUP BY ALL HAVING abs(w) >= 1e-12),
all_labels AS (SELECT true AS trains, row_id, label FROM examples UNION ALL SELECT false, row_id, label FROM live),
all_cells AS (SELECT true AS trains, * FROM cells UNION ALL SELECT false, * FROM live_cells),
scores AS (
    SELECT round_no, trains, row_id, sum(value * w) AS score
    FROM all_cells JOIN weights USING (feature_id) GROUP BY ALL),
errors AS (
    SELECT round_no, avg(pow(label - coalesce(score, 0), 2)) FILTER (trains) AS train_error,
        avg(pow(label - coalesce(score, 0), 2)) FILTER (NOT trains) AS test_error
    FROM rounds LEFT JOIN all_labels ON true LEFT JOIN scores USING (round_no, trains, row_id) GROUP BY ALL)
SELECT round_no, count(w) AS n_nonzero, train_error / 2 + 0.01 * coalesce(sum(abs(w)), 0) AS objective,
    sqrt(test_error) AS test_rmse
FROM errors LEFT JOIN weights USING (round_no) GROUP BY round_no, train_error, test_error"""


def replay_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lasso model at each logged round and evaluate it on training and live examples."""
    tables = Tables(spark, data_dir)
    weight_deltas = tables.read("weight_deltas")
    return updates.replay_update_log(
        weight_deltas,
        tables.matrix(),
        tables.labeled_examples(),
        reg_param=0.01,
        l1_ratio=1.0,
    )


RESIDUAL_DRIFT_AUDIT_SQL = f"""
WITH {MATRIX_CTE}, {REPORTS_CTE}, weights AS (SELECT feature_id, sum(delta) AS w FROM weight_reports GROUP BY ALL),
scores AS (SELECT row_id, sum(value * w) AS score FROM cells JOIN weights USING (feature_id) GROUP BY ALL),
changes AS (SELECT row_id, sum(delta) AS change FROM residual_reports GROUP BY ALL)
SELECT row_id, label + coalesce(change, 0) AS maintained, label - coalesce(score, 0) AS recomputed
FROM examples LEFT JOIN changes USING (row_id) LEFT JOIN scores USING (row_id)
WHERE abs(maintained - recomputed) > 1e-6"""


def residual_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find examples where the weight and residual logs disagree; a run should not resume from drifted residuals."""
    tables = Tables(spark, data_dir)
    return updates.residual_drift(
        tables.matrix(), tables.read("weight_deltas"), tables.read("residual_deltas")
    )


UPSERT_EXAMPLES_SQL = f"""
WITH {MATRIX_CTE}, {LIVE_CTE}, incoming AS (SELECT row_id, label FROM live WHERE label IS NOT NULL),
vectors AS (
    SELECT row_id, list(struct_pack(feature_id, value) ORDER BY feature_id) AS vector
    FROM (SELECT * FROM cells ANTI JOIN incoming USING (row_id)
        UNION ALL SELECT * FROM live_cells SEMI JOIN incoming USING (row_id))
    GROUP BY ALL)
SELECT row_id,
    CASE WHEN incoming.label IS NULL THEN 'keep' WHEN examples.label IS NULL THEN 'insert' ELSE 'replace' END
        AS action,
    coalesce(incoming.label, examples.label) AS label, coalesce(vector, []) AS features
FROM examples FULL JOIN incoming USING (row_id) LEFT JOIN vectors USING (row_id)"""


def upsert_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the training matrix, upsert the labeled live examples and return each example with its merge action."""
    tables = Tables(spark, data_dir)
    training_matrix = tables.matrix()
    store = ExampleStore(
        spark,
        output or new_folder(spark, "examples"),
        default_block_count(training_matrix),
    )
    store.create(training_matrix)
    actions = store.merge(LabeledMatrix.from_examples(tables.labeled_examples()))
    return actions.join(to_examples(store.read()), "row_id")


UPSERT_LATE_LABELS_SQL = f"""
WITH {LIVE_CTE},
winners AS (
    SELECT * FROM late_labels WHERE isfinite(label)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labeled_at DESC, label DESC) = 1)
SELECT row_id, coalesce(winners.label, live.label) AS label, labeled_at,
    CASE WHEN labeled_at IS NOT NULL THEN 'late' WHEN live.label IS NOT NULL THEN 'own' ELSE 'none' END AS source
FROM live LEFT JOIN winners USING (row_id)"""


def upsert_late_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the live examples' original labels and upsert late-arriving labels, keeping the latest per example."""
    tables = Tables(spark, data_dir)
    store = LabelStore(spark, output or new_folder(spark, "labels"))
    store.add_examples(tables.read("live_examples"))
    store.merge_late_labels(tables.read("late_labels"))
    return store.read()
