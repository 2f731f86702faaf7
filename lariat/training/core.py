"""Solve exactly for a bounded set of features (the core) in one pass over the shards.

Each shard computes one Gram matrix of the core features for each group of folds used by the same models.
These are summed by tree aggregation, so that no task receives more than a few, and the resulting small problem
is solved once per sample.

A core is a DataFrame with columns `sample`, `width` (the sample's shard count), `feature_id` and `weights` (one per model).
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lariat.training.arrays import (
    read_floats,
    from_payloads,
    read_ints,
    to_list_array,
    to_payload,
    to_table,
)
from lariat.training.curvature import Curvature, gram_matrix
from lariat.training.local_solvers import LocalSolver, solve_each_model
from lariat.training.packing import ShardedMatrix
from lariat.training.penalties import Penalty
from lariat.training.shard import DataFit, Shard
from lariat.training.shuffles import apply_by_key

_FAN_IN = 16
# When each sender has several Gram matrices, the fan-in is reduced to fit this limit, but never below two.
_GRAMS_PER_NODE = 32

_SYSTEMS_SCHEMA = pa.schema(
    {
        "node": pa.int32(),
        "source": pa.int32(),
        "feature_ids": pa.binary(),
        "payload": pa.binary(),
    }
)
_WEIGHTS_SCHEMA = pa.schema(
    {
        "sample": pa.int32(),
        "width": pa.int32(),
        "feature_id": pa.int64(),
        "weights": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class _GramSystem:
    """A partial aggregate for the core: `weights` and `pulls` (negative gradients) by feature and model, and a `gram` per fold group."""

    sample: int
    width: int
    fold_sizes: np.ndarray
    feature_ids: np.ndarray
    weights: np.ndarray
    pulls: np.ndarray
    gram: np.ndarray

    def sent_up(self, source: int, fan_in: int) -> pa.Table:
        """Serialize the system as a row keyed by the parent of `source`, a shard or node in the aggregation tree."""
        parent = self.sample + (source - self.sample) // fan_in
        ids = to_list_array(self.feature_ids[None])
        return to_table(
            _SYSTEMS_SCHEMA,
            {
                "node": [parent],
                "source": [source],
                "feature_ids": ids,
                "payload": to_payload(self),
            },
        )


def solve_core(
    matrix: ShardedMatrix,
    core: DataFrame,
    fit: DataFit,
    penalties: Sequence[Penalty],
    solver: LocalSolver,
) -> DataFrame:
    """Lazily compute the core's optimal `weights` with all other weights fixed at 0. The loss must be quadratic."""
    systems = _replicate_to_shards(
        matrix, core, partial(_compute_shard_system, fit), _SYSTEMS_SCHEMA
    )
    num_partitions = matrix.num_partitions
    n_senders = matrix.width
    fan_in = _fan_in(fit)
    while n_senders > fan_in:
        systems = apply_by_key(
            systems,
            "node",
            num_partitions,
            partial(_reduce_tree_node, fan_in),
            _SYSTEMS_SCHEMA,
        )
        n_senders /= fan_in
    num_partitions = 1 if matrix.n_samples == 1 else num_partitions
    return apply_by_key(
        systems,
        "node",
        num_partitions,
        partial(_solve, fit, penalties, solver),
        _WEIGHTS_SCHEMA,
    )


def apply_core(
    matrix: ShardedMatrix,
    core: DataFrame,
    n_models: int,
    func: Callable,
    schema: pa.Schema,
) -> DataFrame:
    """Lazily apply `func` to each shard, passing the core weights aligned to that shard's features."""

    def apply_with_weights(shard: Shard, rows: pa.Table) -> pa.Table:
        return func(
            shard, shard.spread(*_get_shard_core_weights(shard, rows, n_models))
        )

    return _replicate_to_shards(matrix, core, apply_with_weights, schema)


def _replicate_to_shards(
    matrix: ShardedMatrix, core: DataFrame, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Replicate each sample's core to its shards and apply `func`. With many shards, repartition first to replicate in parallel."""
    if matrix.width > _FAN_IN:
        core = core.repartition(matrix.num_partitions, "sample", "feature_id")
    replicated = core.selectExpr(
        "explode(sequence(sample, sample + width - 1)) AS shard",
        "feature_id",
        "weights",
    )
    return matrix.shards.deliver(replicated, func, schema)


def _get_shard_core_weights(
    shard: Shard, core: pa.Table, n_models: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and weights of the core features present in the shard."""
    ids = core["feature_id"].to_numpy()
    present = np.searchsorted(shard.feature_ids, ids, "right") > np.searchsorted(
        shard.feature_ids, ids, "left"
    )
    return ids[present], read_floats(core, "weights", n_models)[present]


def _group_folds(fit: DataFit) -> list[list[int]]:
    """Group the training folds so that each model uses either all folds in a group or none."""
    groups = defaultdict(list)
    for fold, model_mask in enumerate(fit.uses_fold.T):
        if model_mask.any():
            groups[tuple(model_mask)].append(fold)
    return list(groups.values())


def _fan_in(fit: DataFit) -> int:
    """Return the maximum number of children (shards or nodes) per node in the aggregation tree."""
    return min(_FAN_IN, max(2, _GRAMS_PER_NODE // max(1, len(_group_folds(fit)))))


def _compute_shard_system(fit: DataFit, shard: Shard, core: pa.Table) -> pa.Table:
    ids, weights = _get_shard_core_weights(shard, core, fit.n_models)
    shard = shard.only(ids)
    weights = shard.spread(ids, weights)
    columns = shard.per_cell(np.arange(len(ids)))
    groups = _group_folds(fit)
    gram = np.empty((len(groups), len(ids), len(ids)))
    for group, folds in enumerate(groups):
        in_group = np.isin(shard.folds, folds)[shard.rows]
        gram[group] = gram_matrix(
            shard.rows[in_group], columns[in_group], shard.values[in_group], len(ids)
        )
    neg_gradients, _ = fit.evaluate(shard, weights)
    system = _GramSystem(
        shard.sample,
        shard.width,
        shard.fold_sizes,
        shard.feature_ids,
        weights,
        neg_gradients,
        gram,
    )
    return system.sent_up(shard.shard, _fan_in(fit))


def _sum_systems(rows: pa.Table) -> _GramSystem:
    """Sum Gram systems, deserializing one at a time in `source` order so the result is independent of shuffle order."""
    systems = chain.from_iterable(
        from_payloads(rows.slice(i, 1)) for i in np.argsort(rows["source"].to_numpy())
    )
    first = next(systems)
    ids = np.unique(read_ints(rows, "feature_ids"))
    weights, neg_gradients = np.zeros((2, len(ids), first.weights.shape[1]))
    gram = np.zeros((len(first.gram), len(ids), len(ids)))
    for system in chain([first], systems):
        feature_indices = np.searchsorted(ids, system.feature_ids)
        weights[feature_indices] = system.weights
        neg_gradients[feature_indices] += system.pulls
        if len(feature_indices) == len(ids):
            gram += system.gram
        else:
            gram[:, feature_indices[:, None], feature_indices] += system.gram
    return _GramSystem(
        first.sample, first.width, first.fold_sizes, ids, weights, neg_gradients, gram
    )


def _reduce_tree_node(fan_in: int, rows: pa.Table) -> pa.Table:
    return _sum_systems(rows).sent_up(rows["node"][0].as_py(), fan_in)


def _solve(
    fit: DataFit, penalties: Sequence[Penalty], solver: LocalSolver, rows: pa.Table
) -> pa.Table:
    system = _sum_systems(rows)
    ids = system.feature_ids
    first_folds = [folds[0] for folds in _group_folds(fit)]
    factors = fit.fold_factors(system.fold_sizes)[:, first_folds]
    curvatures = (
        Curvature.from_matrix(np.tensordot(model_factors, system.gram, 1))
        for model_factors in factors
    )
    weights = solve_each_model(
        solver, ids, system.weights, system.pulls, curvatures, penalties
    )
    sample = np.full(len(ids), system.sample)
    width = np.full(len(ids), system.width)
    return to_table(
        _WEIGHTS_SCHEMA,
        {
            "sample": sample,
            "width": width,
            "feature_id": ids,
            "weights": to_list_array(weights),
        },
    )
