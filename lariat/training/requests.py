"""Validate and process a table of training requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lariat.functions.numeric import is_finite
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.operators.models import with_default_penalty
from lariat.sources.model_store import COEFFICIENTS_SCHEMA
from lariat.sources.versioned import VersionedTable
from lariat.training.optimizer import DEFAULT_TOLERANCE, Problem, minimize
from lariat.training.penalties import ElasticNet
from lariat.workspace import save, create_small_dataframe

_PENALTY = ["reg_param", "l1_ratio"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each `run_id` with its penalty parameters (defaults applied) and a rejection `reason`, null if valid."""
    reason = F.when(
        ~is_finite("reg_param") | (F.col("reg_param") <= 0),
        "reg_param must be finite and positive",
    ).when(~F.col("l1_ratio").between(0, 1), "l1_ratio must lie between 0 and 1")
    return with_default_penalty(requests).select(
        "run_id", *_PENALTY, reason.alias("reason")
    )


def requested_models(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the table of non-zero coefficients for all runs under `output_path`, keyed by `run_id`."""
    return VersionedTable(
        spark,
        f"{output_path}/models",
        f"run_id long, {COEFFICIENTS_SCHEMA}",
        ["run_id"],
    )


def fit_requested_runs(
    matrix: LabeledMatrix,
    requests: DataFrame,
    output_path: str,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Train a model for every valid request, and write the `models` and `runs` tables to `output_path`.

    Each distinct penalty is fitted once, and all fits share their passes over the data. The requests' solver
    settings are not needed, as training stops at a certified tolerance. A rerun replaces each run's model.
    Returns `run_id`, `status`, `reg_param`, `l1_ratio`, `objective` and the rejection `reason`.
    """
    spark = requests.sparkSession
    validated = validate_requests(requests)
    penalties = sorted(
        validated.where(F.col("reason").isNull()).select(*_PENALTY).distinct().collect()
    )
    model_rows = [(model, *penalty) for model, penalty in enumerate(penalties)]
    model_lookup = create_small_dataframe(
        spark, model_rows, "model int, reg_param double, l1_ratio double"
    )
    runs = validated.join(model_lookup, _PENALTY, "left")
    weights = create_small_dataframe(spark, [], f"model int, {COEFFICIENTS_SCHEMA}")
    objectives = create_small_dataframe(spark, [], "model int, objective double")
    if penalties:
        solution = minimize(
            matrix,
            [Problem(ElasticNet(*penalty)) for penalty in penalties],
            tolerance=tolerance,
        )
        weights = solution.weights
        objectives = solution.summary.select("model", "objective")

    models = requested_models(spark, output_path)
    run_weights = lookup_join(weights, runs.select("model", "run_id"), ["model"]).drop(
        "model"
    )
    models.merge(run_weights, models.next_version(), delete=validated)
    status = (
        F.when(F.col("reason").isNull(), "trained")
        .otherwise("rejected")
        .alias("status")
    )
    report = runs.join(objectives, "model", "left").select(
        "run_id", status, *_PENALTY, "objective", "reason"
    )
    return save(report, f"{output_path}/runs")
