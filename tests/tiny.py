"""A regression dataset with five examples and three features, with expected results as exact fractions."""

from pyspark.sql import DataFrame, SparkSession

from lariat.functions.libsvm import parse_valid_examples
from lariat.operators.matrix import LabeledMatrix
from lariat.workspace import create_small_dataframe

TRAIN_LINES = ["3 1:1 2:2", "-1 2:1 3:1", "2 1:2 3:1", "1 1:1 2:1 3:1", "1"]
TEST_LINES = ["2 1:1 2:1", "-1 3:2", "1"]

# Weights that minimise the objective, keyed by (reg_param, l1_ratio).
OPTIMAL_WEIGHTS = {
    (0.2, 1.0): [47 / 39, 5 / 13, -6 / 13],
    (0.6, 1.0): [7 / 9, 1 / 9, 0],
    (1.6, 1.0): [0, 0, 0],
    (0.2, 0.5): [219 / 181, 85 / 181, -107 / 181],
    (0.2, 0.0): [6 / 5, 8 / 15, -2 / 3],
    (0.0, 1.0): [70 / 39, 8 / 13, -20 / 13],
}

# Weights after one round from zero initial weights, using two blocks with two cyclic coordinate descent steps each.
FIRST_ROUND_WEIGHTS = {
    (0.2, 1.0): [7 / 12, 5 / 12, -1 / 12],
    (0.6, 1.0): [5 / 12, 1 / 4, 0],
    (0.2, 0.5): [3 / 5, 11 / 25, -11 / 65],
    (0.2, 0.0): [8 / 13, 6 / 13, -22 / 91],
}


def parse_examples(spark: SparkSession, lines: list[str]) -> DataFrame:
    return parse_valid_examples(
        create_small_dataframe(spark, enumerate(lines), "row_id long, line string")
    )


def build_labeled_matrix(spark: SparkSession, lines: list[str]) -> LabeledMatrix:
    return LabeledMatrix.from_examples(parse_examples(spark, lines))


def dense(coefficients: DataFrame, size: int = 3) -> list[float]:
    weights = [0.0] * size
    for row in coefficients.collect():
        weights[row.feature_id] += row.coefficient
    return weights
