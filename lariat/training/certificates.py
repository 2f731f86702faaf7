"""Convergence check after each optimizer stage: compute each model's duality gap and select features to update.

Every shard reports the gradient of all its features. Each task aggregates and evaluates the gradients for
one partition of the features, so the check covers every feature although no task holds a whole model.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.training.arrays import (
    safe_divide,
    read_floats,
    to_single_list_at,
    read_ints,
    dense_rank,
    sum_by_key,
    to_list_array,
    to_table,
)
from lariat.training.losses import Loss
from lariat.training.penalties import Penalty
from lariat.training.shard import TOTAL_COLUMNS, DataFit, Destinations, Shard

_NEAR_ACTIVE_THRESHOLD = 0.6
ROUNDING_TOLERANCE = 1e-12

_ARRAY_COLUMNS = [
    "fold_sizes",
    "totals",
    "feature_ids",
    "counts",
    "sq_norms",
    "pulls",
    "kept_ids",
    "kept_weights",
]
_SAMPLE_FIELDS = {"sample": pa.int32(), "width": pa.int32()}
GRADIENTS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "shard": pa.int32(),
        **_SAMPLE_FIELDS,
        **dict.fromkeys(_ARRAY_COLUMNS, pa.binary()),
    }
)

_SUM_COLUMNS = (
    *TOTAL_COLUMNS,
    "penalty",
    "conjugate",
    "unpenalised_gain",
    "n_unpenalised",
)
_METRICS_TYPE = pa.struct(
    {
        "slot": pa.int32(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "overshoot": pa.float64(),
    }
    | dict.fromkeys(_SUM_COLUMNS, pa.float64())
)
_CANDIDATE_TYPE = pa.struct(
    dict.fromkeys(["feature_id", "n_cells"], pa.int64())
    | dict.fromkeys(["weights", "priorities"], pa.list_(pa.float64()))
)
REPORT_SCHEMA = pa.schema(
    {
        **_SAMPLE_FIELDS,
        "measures": pa.list_(_METRICS_TYPE),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)


def send_gradients(
    fit: DataFit, group_size: int, shard: Shard, weights: np.ndarray
) -> pa.Table:
    """Compute a shard's `GRADIENTS_SCHEMA` rows at the given weights, one for each part its features hash to."""
    destinations = Destinations.of(shard, shard.hashed_parts(group_size, shard.width))
    neg_gradients, totals = fit.evaluate(shard, weights)
    ids = shard.feature_ids
    sq_norms = shard.column_sums(shard.values)
    active_indices = np.flatnonzero(weights.any(axis=1))
    columns = {
        **destinations.addresses(),
        **destinations.to_all(
            sample=shard.sample, width=shard.width, fold_sizes=shard.fold_sizes
        ),
        "totals": to_single_list_at(totals, shard.shard, len(destinations.parts)),
        **destinations.split(
            slice(None),
            feature_ids=ids,
            counts=shard.counts,
            sq_norms=sq_norms,
            pulls=neg_gradients,
        ),
        **destinations.split(
            active_indices,
            kept_ids=ids[active_indices],
            kept_weights=weights[active_indices],
        ),
    }
    return to_table(GRADIENTS_SCHEMA, columns)


def evaluate_features(
    fit: DataFit, penalties: Sequence[Penalty], inbox: pa.Table
) -> pa.Table:
    """Build one part's `REPORT_SCHEMA` row: partial metrics for each model, and candidate features to update."""
    inbox = inbox.sort_by("shard")
    fold_sizes = read_ints(inbox.slice(0, 1), "fold_sizes")
    ids, feature_indices = np.unique(
        read_ints(inbox, "feature_ids"), return_inverse=True
    )
    curvature = (
        sum_by_key(feature_indices, read_floats(inbox, "sq_norms")) / fold_sizes.sum()
    )
    neg_gradients = sum_by_key(
        feature_indices, read_floats(inbox, "pulls", fit.n_models)
    )
    weights = np.zeros_like(neg_gradients)
    priorities = np.empty_like(neg_gradients)
    weights[np.searchsorted(ids, read_ints(inbox, "kept_ids"))] = read_floats(
        inbox, "kept_weights", fit.n_models
    )
    totals = (
        read_floats(inbox, "totals")
        .reshape(-1, fit.n_models, len(TOTAL_COLUMNS))
        .sum(axis=0)
    )

    metrics = []
    for slot, (penalty, model_weights, neg_gradient) in enumerate(
        zip(penalties, weights.T, neg_gradients.T, strict=True)
    ):
        constraint_ratio, conjugate = penalty.dual_terms(ids, neg_gradient)
        metrics.append(
            dict(
                zip(TOTAL_COLUMNS, totals[slot], strict=True),
                slot=slot,
                n_train=fold_sizes @ fit.uses_fold[slot],
                n_test=fold_sizes @ fit.tests_fold[slot],
                penalty=penalty.value(ids, model_weights),
                overshoot=constraint_ratio,
                conjugate=conjugate,
                unpenalised_gain=safe_divide(np.square(neg_gradient), 2 * curvature)
                @ penalty.unpenalised(ids),
                n_unpenalised=float(penalty.unpenalised(ids).sum()),
            )
        )
        priorities[:, slot] = _compute_priorities(
            penalty, ids, curvature, model_weights, neg_gradient
        )

    selected = np.flatnonzero(priorities.any(axis=1))
    n_cells = sum_by_key(feature_indices, read_ints(inbox, "counts")).astype(np.int64)
    arrays = [
        ids[selected],
        n_cells[selected],
        to_list_array(weights[selected]),
        to_list_array(priorities[selected]),
    ]
    candidates = pa.ListArray.from_arrays(
        [0, len(selected)],
        pa.StructArray.from_arrays(arrays, fields=list(_CANDIDATE_TYPE)),
    )
    sample_columns = {name: inbox[name][:1] for name in _SAMPLE_FIELDS}
    return pa.table(
        {**sample_columns, "measures": [metrics], "candidates": candidates},
        schema=REPORT_SCHEMA,
    )


def stationarity_tolerance(tolerance: float) -> float:
    """Return the relative objective decrease that coordinate steps on unpenalised features may still yield at convergence."""
    return (tolerance / 10) ** 2


def summarize(report: DataFrame, loss: Loss, tolerance: float) -> DataFrame:
    """Aggregate row counts, `objective`, `dual_bound`, `test_rmse` and `converged` per `sample` and `slot`.

    The dual point is the residual vector, scaled down until the penalty's conjugate is finite. Strong
    concavity of the dual objective bounds its value there; the bound is exact for squared error.
    That point is feasible only if the gradient of unpenalised features is exactly 0, so `dual_bound` is null
    for models with such features. `shortfall` is the duality gap plus `unpenalised_gain`, and is used to track progress.
    """
    sums = [F.expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS]
    concavity = f"sq_residual / {2 * loss.smoothness}d"
    gap_within_tolerance = f"objective - dual_bound <= {tolerance}d * dual_bound + {ROUNDING_TOLERANCE}d * null_loss"
    is_stationary = f"unpenalised_gain <= {stationarity_tolerance(tolerance)}d * objective + {ROUNDING_TOLERANCE**2}d * null_loss"
    return (
        report.selectExpr("sample", "inline(measures)")
        .groupBy("sample", "slot", "n_train", "n_test")
        .agg(F.expr("1 / greatest(max(overshoot), 1) AS scale"), *sums)
        .selectExpr(
            "*",
            "loss + penalty AS objective",
            f"scale * (loss + score_dot + (1 - scale) * {concavity}) - conjugate AS dual_bound",
            "sqrt(try_divide(test_sq_error, n_test)) AS test_rmse",
        )
        .selectExpr(
            "*",
            f"{gap_within_tolerance} AND {is_stationary} AND objective < double('inf') AS converged",
        )
        .withColumn(
            "shortfall", F.expr("abs(objective - dual_bound) + unpenalised_gain")
        )
        .withColumn("dual_bound", F.expr("if(n_unpenalised = 0, dual_bound, NULL)"))
        .drop("scale", *_SUM_COLUMNS)
    )


def _compute_priorities(
    penalty: Penalty,
    ids: np.ndarray,
    curvature: np.ndarray,
    weights: np.ndarray,
    neg_gradient: np.ndarray,
) -> np.ndarray:
    """Compute each feature's priority for inclusion in the core. Features in a group share the same priority.

    Active features score above 2 and those about to become active above 1, both ordered by their effect on
    the predictions. Near-active features score below 1, and all others score 0.
    """
    groups = (
        np.arange(len(ids))
        if penalty.group_size == 1
        else dense_rank(ids // penalty.group_size)
    )
    proposed_weights = penalty.proximal_step(ids, curvature)(weights, neg_gradient)
    effect = np.sqrt(
        sum_by_key(
            groups, curvature * (np.square(weights) + np.square(proposed_weights))
        )
    )[groups]
    is_active = sum_by_key(groups, weights != 0)[groups] > 0
    activation_ratio = penalty.pressure(ids, neg_gradient)
    inactive_priority = np.where(
        activation_ratio > _NEAR_ACTIVE_THRESHOLD, activation_ratio.clip(max=1), 0.0
    )
    return np.where(
        is_active | (effect > 0),
        1 + is_active + effect / (1 + effect),
        inactive_priority,
    )
