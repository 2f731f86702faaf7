"""Queries on tables of LIBSVM lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.functions import libsvm
from lariat.operators import metrics, numbering, profiles
from lariat.plans.sql import LINES_CTE, MODELS_CTE
from lariat.sources.tables import Tables
from lariat.workspace import union_all

PARSE_LIBSVM_SQL = f"WITH {LINES_CTE} SELECT line_id, status, label, features FROM parsed WHERE dataset = 'train'"


def parse_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training line, returning its status and, if valid, its label and sparse features."""
    parsed = libsvm.parse_libsvm(Tables(spark, data_dir).lines("train_lines"))
    return parsed.select("line_id", "status", "label", "features")


WITH_ROW_INDEX_SQL = "SELECT line_id, row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_id FROM train_lines"


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based indices to the training lines, ordered by file name and line ID."""
    lines = Tables(spark, data_dir).read("train_lines").select("file_name", "line_id")
    return numbering.with_row_index(lines, ["file_name", "line_id"]).drop("file_name")


def approx_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, distinct feature count and typical line lengths of the training and test data with sketches."""
    tables = Tables(spark, data_dir)
    return union_all(
        profiles.profile_examples(tables.line_examples(f"{name}_lines")).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in ("train", "test")
    )


UNSEEN_FEATURE_COVERAGE_SQL = f"""
WITH {LINES_CTE},
marked AS (
    SELECT line_id, feature_id, value,
        feature_id NOT IN (SELECT feature_id FROM line_pairs WHERE dataset = 'train' AND value <> 0) AS unseen
    FROM line_pairs WHERE dataset = 'test' AND value <> 0)
SELECT file_name, count(DISTINCT line_id) AS n_examples, count(DISTINCT line_id) FILTER (unseen) AS n_affected,
    count(DISTINCT feature_id) FILTER (unseen) AS n_unseen_features,
    coalesce(sum(value * value) FILTER (unseen), 0) / nullif(sum(value * value), 0) AS unseen_share
FROM line_examples LEFT JOIN marked USING (line_id) WHERE dataset = 'test' GROUP BY ALL"""


def unseen_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each test file depends on features unseen in training, which have no learned weights."""
    tables = Tables(spark, data_dir)
    train = tables.line_examples("train_lines")
    test = tables.line_examples("test_lines")
    return profiles.unseen_feature_coverage(
        train, test, key="line_id", group="file_name"
    )


SIGN_CLASSIFICATION_METRICS_SQL = f"""
WITH {LINES_CTE}, {MODELS_CTE},
sums AS (
    SELECT model_id, line_id, sum(value * w) AS total
    FROM line_pairs JOIN weights USING (feature_id) WHERE dataset = 'test' GROUP BY ALL),
scored AS (
    SELECT model_id, label > 0 AS positive, round(coalesce(total, 0), 9) AS score
    FROM (SELECT * FROM models, line_examples WHERE dataset = 'test') LEFT JOIN sums USING (model_id, line_id)),
areas AS (
    SELECT model_id, avg((1 + sign(p.score - q.score)) / 2) AS auc
    FROM scored p JOIN scored q USING (model_id) WHERE p.positive AND NOT q.positive GROUP BY ALL)
SELECT model_id, count(*) FILTER (positive AND score > 0) AS true_pos,
    count(*) FILTER (NOT positive AND score > 0) AS false_pos,
    count(*) FILTER (NOT positive AND score <= 0) AS true_neg,
    count(*) FILTER (positive AND score <= 0) AS false_neg, auc
FROM models LEFT JOIN scored USING (model_id) LEFT JOIN areas USING (model_id) GROUP BY ALL"""


def sign_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and ROC AUC of each stored model on the test lines."""
    tables = Tables(spark, data_dir)
    return metrics.classification_metrics(
        tables.line_examples("test_lines").drop("file_name"), tables.models()
    )
