"""Benchmark solver settings by progress per round and by time to reach a target objective on the current cluster."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero, square
from lariat.operators.matrix import LabeledMatrix
from lariat.training.certificates import ROUNDING_TOLERANCE
from lariat.training.descent import (
    Damping,
    FeatureBlocks,
    RunName,
    Snapshot,
    get_objective_history,
)
from lariat.training.estimators import fit
from lariat.training.packing import ShardedMatrix
from lariat.training.penalties import ElasticNet
from lariat.training.schedule import ONE_SWEEP, Schedule
from lariat.workspace import create_small_dataframe

_TRIALS_SCHEMA = (
    "num_blocks int, local_fraction double, damping string, rounds int, elapsed_ms double, objective double, "
    "reached boolean, is_best boolean"
)
# A trial is considered to have reached the minimum if its objective has not improved in this many checks.
_PATIENCE = 10


def block_count_sweep(
    matrix: LabeledMatrix,
    penalty: ElasticNet,
    block_counts: Sequence[int],
    rounds: int,
    damping: Damping = "blocks",
) -> DataFrame:
    """Return the `objective` after each `round` for each `num_blocks`, with one sweep over the features per round."""
    snapshots = {}
    with ShardedMatrix.pack(matrix) as shards:
        for num_blocks in block_counts:
            with FeatureBlocks(shards, num_blocks, damping=damping) as blocks:
                snapshots[num_blocks] = list(
                    blocks.descend(penalty, ONE_SWEEP, range(1, rounds + 1))
                )
    return get_objective_history(snapshots).withColumnRenamed("run", "num_blocks")


def compare_runs(
    matrix: LabeledMatrix,
    num_blocks: int,
    runs: Mapping[RunName, tuple[ElasticNet, Schedule]],
    rounds: int,
) -> DataFrame:
    """Return the `objective` after each `round` of each named `run`. All runs share the same block layout."""
    with ShardedMatrix.pack(matrix) as shards, FeatureBlocks(
        shards, num_blocks
    ) as blocks:
        snapshot_rounds = range(1, rounds + 1)
        return get_objective_history(
            {
                name: list(blocks.descend(*settings, snapshot_rounds))
                for name, settings in runs.items()
            }
        )


def target_objective(
    matrix: LabeledMatrix, penalty: ElasticNet, progress: float
) -> float:
    """Interpolate between the null model's objective (`progress` 0) and the minimum objective (`progress` 1)."""
    null_objective = matrix.labels.agg(
        null_to_zero(F.avg(square("label")) / 2)
    ).first()[0]
    min_objective = fit(matrix, penalty, tolerance=(1 - progress) / 5).settings.get(
        "objective", null_objective
    )
    # If the null model is optimal, rounding error must not push the target below its objective.
    return (null_objective - progress * (null_objective - min_objective)) * (
        1 + ROUNDING_TOLERANCE
    )


def tune_by_wall_time(
    matrix: LabeledMatrix,
    penalty: ElasticNet,
    target: float,
    block_counts: Sequence[int],
    local_fractions: Sequence[float],
    dampings: Sequence[Damping] = ("rows", "blocks"),
    check_every: int = 3,
) -> DataFrame:
    """Time each combination of settings until its objective is at most `target`.

    The first trial has no time limit; a target below the minimum raises an error. Later trials are
    stopped early once they have taken longer than the best so far, so list the most promising settings first.
    Returns one row per trial with its `rounds`, `elapsed_ms`, final `objective`, whether it `reached` the
    target, and `is_best`, which is true for exactly one trial.
    """
    trials, best_trial, best_ms = [], None, math.inf
    with ShardedMatrix.pack(matrix) as shards:
        for damping, num_blocks in product(dampings, block_counts):
            with FeatureBlocks(shards, num_blocks, damping=damping) as blocks:
                # Warm the caches with one untimed round so that this cost does not count against the first trial.
                next(blocks.descend(penalty, Schedule(min(local_fractions)), [1]))
                for fraction in local_fractions:
                    snapshots = blocks.descend(
                        penalty, Schedule(fraction), count(check_every, check_every)
                    )
                    rounds, elapsed_ms, objective = _run_trial(
                        snapshots, target, best_ms
                    )
                    trials.append(
                        (
                            num_blocks,
                            fraction,
                            damping,
                            rounds,
                            elapsed_ms,
                            objective,
                            objective <= target,
                        )
                    )
                    if objective <= target and elapsed_ms < best_ms:
                        best_trial, best_ms = trials[-1], elapsed_ms
    return create_small_dataframe(
        shards.spark,
        [(*trial, trial is best_trial) for trial in trials],
        _TRIALS_SCHEMA,
    )


def _run_trial(
    snapshots: Iterable[Snapshot], target: float, limit_ms: float
) -> tuple[int, float, float]:
    """Return the round, elapsed time and objective at which a run reaches the target or exceeds the time limit."""
    objectives = []
    for snapshot in snapshots:
        objectives.append(
            sum(
                row.objective
                for row in get_objective_history({"trial": [snapshot]}).collect()
            )
        )
        if objectives[-1] <= target or snapshot.elapsed_ms > limit_ms:
            return snapshot.round_no, snapshot.elapsed_ms, objectives[-1]
        if (
            math.isinf(limit_ms)
            and len(objectives) > _PATIENCE
            and not objectives[-1] < objectives[-1 - _PATIENCE]
        ):
            raise ValueError(
                f"the objective stopped falling at {objectives[-1]}, above the target {target}"
            )
