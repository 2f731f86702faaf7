"""Deduplicate, merge and replay the update logs that feature blocks emit during a run.

A log has `round_no`, `block_id`, a `feature_id` or `row_id`, and a `delta`. Retried tasks emit their updates
again, so rows are deduplicated. Deltas from different blocks are summed, never averaged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lariat.functions.numeric import finite_or_null, is_finite, null_to_zero, zero_below
from lariat.operators.matrix import LabeledMatrix
from lariat.operators.metrics import objective, rmse
from lariat.operators.models import ModelSet, elastic_net_penalty
from lariat.operators.scoring import Examples, residuals
from lariat.sources.model_store import model_versions
from lariat.sources.versioned import VersionedTable
from lariat.workspace import pin, save, create_small_dataframe

# Summed deltas below this magnitude are rounding error from a coefficient that returned to 0.
ZERO_TOLERANCE = 1e-12

_NON_FINITE_REASON = "delta is not finite"
_REPORT_COLUMNS = ["round_no", "block_id", "feature_id"]
_REPORTS_SCHEMA = "round_no int, block_id long, feature_id long, delta double"
_REPORT_KEYS_TYPE = "array<struct<round_no:int,block_id:bigint>>"


def clean_update_log(log: DataFrame) -> DataFrame:
    """Filter a batch or streaming log to rows with a finite delta, and deduplicate on the other columns."""
    return log.where(is_finite("delta")).dropDuplicates(
        [name for name in log.columns if name != "delta"]
    )


def merge_coefficient_updates(coefficients: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to a sparse model, returning `old_coefficient`, `coefficient` and `action` per feature.

    The action is `insert`, `delete`, `update` or `keep`. Features that are 0 both before and after are omitted.
    """
    deltas = (
        clean_update_log(updates)
        .groupBy("feature_id")
        .agg(F.sum("delta").alias("delta"))
    )
    old = null_to_zero("coefficient")
    new = zero_below(old + null_to_zero("delta"), ZERO_TOLERANCE)
    has_no_update = F.col("delta").isNull()
    action = (
        F.when(old == 0, "insert")
        .when(new == 0, "delete")
        .when(has_no_update, "keep")
        .otherwise("update")
    )
    return (
        coefficients.join(deltas, "feature_id", "full")
        .where((old != 0) | (new != 0))
        .select(
            "feature_id",
            old.alias("old_coefficient"),
            new.alias("coefficient"),
            action.alias("action"),
        )
    )


def merge_latest_round(log: DataFrame, output_dir: str) -> DataFrame:
    """Update the `model` table in `output_dir` through the latest logged round, and return that round's changes.

    Updates are recorded in the `reports` table, so logs may overlap, be redelivered, or contain late-arriving rows
    from earlier rounds. Each call with new updates adds two model versions: before and after the latest
    round. The merge is idempotent. Rows with a non-finite delta are written to `quarantine`.
    """
    save(
        log.where(finite_or_null("delta").isNull()).withColumn(
            "reason", F.lit(_NON_FINITE_REASON)
        ),
        f"{output_dir}/quarantine",
    )
    updates_table = VersionedTable(
        log.sparkSession, f"{output_dir}/reports", _REPORTS_SCHEMA, _REPORT_COLUMNS
    )
    new_updates = pin(
        clean_update_log(log).join(updates_table.read(), _REPORT_COLUMNS, "anti")
    )
    if not updates_table.has(0) or not new_updates.isEmpty():
        updates_table.merge(new_updates, updates_table.next_version())
    updates = updates_table.read()
    base_version = 2 * updates_table.latest()

    latest_round = updates.agg(null_to_zero(F.max("round_no"))).first()[0]
    model = model_versions(log.sparkSession, f"{output_dir}/model")
    model.replace(
        _aggregate_coefficients(
            updates.where(F.col("round_no") < latest_round), ZERO_TOLERANCE
        ),
        version=base_version,
    )
    merged = merge_coefficient_updates(
        model.read(as_of=base_version), updates.where(F.col("round_no") == latest_round)
    )
    upserts = merged.where(F.col("action").isin("insert", "update")).select(
        "feature_id", "coefficient"
    )
    model.merge(
        upserts,
        version=base_version + 1,
        delete=merged.where(F.col("action") == "delete"),
    )
    return merged


def merge_residual_updates(
    labels: DataFrame, log: DataFrame, output_dir: str
) -> DataFrame:
    """Merge updates into the `residuals` table in `output_dir`, which is initialised from the finite labels.

    Each row tracks the updates already applied to it, at most one per round and block, so logs may
    overlap or be redelivered. Updates that are non-finite or match no example are written to `quarantine`.
    Returns `row_id`, `n_updates` and `residual`.
    """
    schema = f"row_id long, residual double, applied {_REPORT_KEYS_TYPE}"
    table = VersionedTable(
        labels.sparkSession, f"{output_dir}/residuals", schema, ["row_id"]
    )
    empty_applied = F.array().cast(_REPORT_KEYS_TYPE).alias("applied")
    table.replace(
        labels.select("row_id", F.col("label").alias("residual"), empty_applied),
        version=0,
    )

    update_key = F.struct("round_no", "block_id")
    reason = F.when(finite_or_null("delta").isNull(), _NON_FINITE_REASON).when(
        F.col("residual").isNull(), "no such example"
    )
    joined = (
        log.distinct().join(table.read(), "row_id", "left").withColumn("reason", reason)
    )
    save(
        joined.where(F.col("reason").isNotNull()).select(*log.columns, "reason"),
        f"{output_dir}/quarantine",
    )
    updated_rows = (
        joined.where(
            F.col("reason").isNull() & ~F.array_contains("applied", update_key)
        )
        .groupBy("row_id")
        .agg(
            (F.first("residual") + F.sum("delta")).alias("residual"),
            F.concat(F.first("applied"), F.collect_list(update_key)).alias("applied"),
        )
    )
    table.merge(updated_rows, table.next_version())
    return table.read().select(
        "row_id", F.size("applied").cast("long").alias("n_updates"), "residual"
    )


def models_by_round(log: DataFrame, reg_param: float, l1_ratio: float) -> ModelSet:
    """Reconstruct the model after each round of a coefficient log, using the round number as `model_id`."""
    rounds = sorted(row.round_no for row in log.select("round_no").distinct().collect())
    window = Window.partitionBy("feature_id").orderBy("round_no")
    effective_rounds = F.filter(
        F.lit(rounds).cast("array<long>"),
        lambda model_round: (model_round >= F.col("round_no"))
        & ~(model_round >= F.col("next_change")).eqNullSafe(True),
    )
    weights = (
        clean_update_log(log)
        .groupBy("feature_id", "round_no")
        .agg(F.sum("delta").alias("delta"))
        .withColumns(
            {
                "coefficient": F.sum("delta").over(window),
                "next_change": F.lead("round_no").over(window),
            }
        )
        .where(F.abs("coefficient") >= ZERO_TOLERANCE)
        .select(
            F.explode(effective_rounds).alias("model_id"), "feature_id", "coefficient"
        )
    )
    catalog_rows = [(round_no, reg_param, l1_ratio) for round_no in rounds]
    catalog = create_small_dataframe(
        log.sparkSession,
        catalog_rows,
        "model_id long, reg_param double, l1_ratio double",
    )
    return ModelSet(catalog, pin(weights))


def replay_update_log(
    log: DataFrame, train: Examples, test: Examples, reg_param: float, l1_ratio: float
) -> DataFrame:
    """Evaluate the model after each logged round, returning `round_no`, `n_nonzero`, `objective` and `test_rmse`."""
    models = models_by_round(log, reg_param, l1_ratio)
    return (
        elastic_net_penalty(models)
        .join(objective(train, models), "model_id")
        .join(rmse(test, models), "model_id")
        .selectExpr(
            "int(model_id) AS round_no", "n_nonzero", "objective", "rmse AS test_rmse"
        )
    )


def residual_drift(
    matrix: LabeledMatrix,
    weight_log: DataFrame,
    residual_log: DataFrame,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return examples whose `maintained` residual is beyond `tolerance` of the one `recomputed` from logged weights."""
    deltas = (
        clean_update_log(residual_log)
        .groupBy("row_id")
        .agg(F.sum("delta").alias("delta"))
    )
    return (
        residuals(matrix, _aggregate_coefficients(weight_log, smallest=0.0))
        .join(deltas, "row_id", "left")
        .selectExpr(
            "row_id",
            "label + coalesce(delta, 0) AS maintained",
            "residual AS recomputed",
        )
        .where(F.abs(F.col("maintained") - F.col("recomputed")) > tolerance)
    )


def _aggregate_coefficients(log: DataFrame, smallest: float) -> DataFrame:
    coefficients = (
        clean_update_log(log)
        .groupBy("feature_id")
        .agg(F.sum("delta").alias("coefficient"))
    )
    return coefficients.where(F.abs("coefficient") >= smallest)
