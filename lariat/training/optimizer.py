"""Minimise penalised losses to a certified tolerance, fitting many models in shared passes over the data.

Plain block coordinate descent slows down as the number of blocks grows, so this optimizer runs in stages.
Each stage updates only a working set: the features that are active (non-zero) or close to becoming active.

- While the models are sparse, the top-ranked candidates form a bounded-size core that is solved exactly.
- Wider ridge and least-squares models take conjugate-gradient steps on all features.
- Otherwise accelerated rounds update the whole working set, including the core. A row's curvature is scaled
  only by the number of parts with entries in that row, not by the total number of parts.

After each stage, a dual bound over all features determines which models have converged. The same gradient
selects the next working set, so no feature is excluded without an optimality check. Stages repeat until every
model has converged; if one stalls, `NotConvergedError` is raised and no model is returned.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import null_to_zero
from lariat.limits import Limits
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.training.certificates import (
    GRADIENTS_SCHEMA,
    REPORT_SCHEMA,
    ROUNDING_TOLERANCE,
    evaluate_features,
    send_gradients,
    summarize,
)
from lariat.training.conjugate import ConjugateGradients
from lariat.training.core import apply_core, solve_core
from lariat.training.exchange import STEPS_PER_JOB, Exchange, Routing, State
from lariat.training.local_solvers import (
    LocalSolver,
    proximal_gradient,
    solve_each_model,
    solve_precisely,
)
from lariat.training.losses import SQUARED, Loss
from lariat.training.packing import ShardedMatrix
from lariat.training.parts import Part
from lariat.training.penalties import ElasticNet, Penalty
from lariat.training.shard import DataFit, Shard
from lariat.training.shuffles import apply_by_key, run_shuffle_chain
from lariat.training.working_set import WorkingSet
from lariat.workspace import pin, session_settings, create_small_dataframe, union_all

logger = logging.getLogger(__name__)

DEFAULT_TOLERANCE = 1e-3

_CORE_TIER = 1
_FIRST_ROUNDS, _MOST_ROUNDS = 8, 64
# Tighten the core solver's tolerance by this factor so that its error does not dominate the duality gap.
_CORE_PRECISION = 1e-3
# Number of doubles a task can receive per matrix cell of its capacity.
_VALUES_PER_CELL = 8
# The core may exceed its size limit by this factor if it then covers all candidates, which avoids ranking them.
_FULL_CORE_FACTOR = 2
# A model has stalled if this many stages neither lower its objective nor reduce its shortfall by this fraction.
_PATIENCE, _LEAST_PROGRESS = 5, 0.01


class NotConvergedError(RuntimeError):
    """A model stopped improving before its accuracy was proven."""


@dataclass(frozen=True)
class Problem:
    """Specification of one model: its penalty, training folds (None for all) and test folds."""

    penalty: Penalty
    folds: Sequence[int] | None = None
    test_folds: Sequence[int] = ()


@dataclass(frozen=True)
class Solutions:
    """Fitted models, keyed by `model` (the problem's index) and by the group column, if any.

    Attributes:
        weights: `model`, `feature_id` and the non-zero `coefficient`s.
        summary: one row per model with `n_train`, `n_test`, `objective`, `dual_bound` (a lower bound on
            the objective; null with unpenalised features), `test_rmse`, the `rounds` used, and
            `converged`, which records that the optimality certificate holds.
        features: every `feature_id` with at least one matrix entry.
    """

    weights: DataFrame
    summary: DataFrame
    features: DataFrame


def minimize(
    matrix: LabeledMatrix,
    problems: Sequence[Problem],
    loss: Loss = SQUARED,
    tolerance: float = DEFAULT_TOLERANCE,
    start: DataFrame | None = None,
    n_folds: int = 1,
    group_by: str | None = None,
) -> Solutions:
    """Fit each problem until its objective is at most `1 + tolerance` times the minimum.

    Args:
        matrix: the training data. With multiple folds, its labels need a zero-based `fold` column.
        problems: the models to fit; their penalties must share a group size.
        loss: the data-fit term.
        tolerance: the relative duality gap at which to stop. Unpenalised features have no
            dual bound, so their gradient must also vanish.
        start: initial weights (`feature_id` and `coefficient`) used to warm-start every model.
        n_folds: the number of folds.
        group_by: a label column; if set, every problem is fitted separately for each of its values.

    Raises:
        NotConvergedError: if a model stops improving before meeting the convergence criteria.
    """
    if len({problem.penalty.group_size for problem in problems}) != 1:
        raise ValueError(
            "give at least one problem, and penalties that share a group size"
        )
    if not 0 < tolerance < 1:
        raise ValueError("tolerance must lie between 0 and 1")
    problem_batches = _batch_problems(
        problems, Limits.of(matrix.labels.sparkSession).models_per_pass
    )
    results = []
    with ShardedMatrix.pack(
        matrix, n_folds, group_by, n_models=max(map(len, problem_batches))
    ) as shards:
        features = shards.features()
        if start is not None or not all(
            problem.penalty.is_sparse for problem in problems
        ):
            features = pin(features)
        for problems_by_id in problem_batches:
            batch = _Batch.of(problems_by_id, loss, n_folds, tolerance)
            # Sparse models initialised at zero need only enough candidates for the initial core.
            is_sparse_cold_start = start is None and batch.penalties[0].is_sparse
            initial_features = (
                shards.features(leading_only=True) if is_sparse_cold_start else features
            )
            results += _run_stages(
                shards,
                batch,
                WorkingSet.initial(initial_features, batch.penalties, start),
            )

    weights, summaries = zip(*results, strict=True)
    result_dfs = [
        union_all(weights),
        union_all(summaries),
        features.select("sample", "feature_id"),
    ]
    if group_by is not None:
        groups = shards.samples.select("sample", "group.*")
        result_dfs = [
            lookup_join(df, groups, ["sample"], rows=shards.n_samples)
            for df in result_dfs
        ]
    return Solutions(*[df.drop("sample") for df in result_dfs])


def _batch_problems(problems: Sequence[Problem], size: int) -> list[dict[int, Problem]]:
    """Batch problems, keyed by index. Sparse ones are batched separately, as they update far fewer features."""
    by_sparsity = {True: [], False: []}
    for model_id, problem in enumerate(problems):
        by_sparsity[problem.penalty.is_sparse].append((model_id, problem))
    return [
        dict(batch) for group in by_sparsity.values() for batch in batched(group, size)
    ]


@dataclass(frozen=True)
class _Batch:
    """Models trained together in a stage, one per array slot, and their per-part update steps."""

    numbers: Sequence[int]
    penalties: Sequence[Penalty]
    fit: DataFit
    tolerance: float

    @classmethod
    def of(
        cls, problems: dict[int, Problem], loss: Loss, n_folds: int, tolerance: float
    ) -> "_Batch":
        folds = range(n_folds)
        train_mask = np.array(
            [
                np.isin(folds, folds if p.folds is None else p.folds)
                for p in problems.values()
            ]
        )
        test_mask = np.array([np.isin(folds, p.test_folds) for p in problems.values()])
        return cls(
            list(problems),
            [p.penalty for p in problems.values()],
            DataFit(loss, train_mask, test_mask),
            tolerance,
        )

    @property
    def group_size(self) -> int:
        return self.penalties[0].group_size

    @property
    def core_solver(self) -> LocalSolver:
        return partial(solve_precisely, tolerance=self.tolerance * _CORE_PRECISION)

    @property
    def is_linear_system(self) -> bool:
        is_ridge = all(
            isinstance(penalty, ElasticNet) and not penalty.is_sparse
            for penalty in self.penalties
        )
        return is_ridge and self.fit.loss == SQUARED

    def only(self, slots: list[int]) -> "_Batch":
        fit = DataFit(
            self.fit.loss, self.fit.uses_fold[slots], self.fit.tests_fold[slots]
        )
        model_ids, penalties = (
            [items[slot] for slot in slots] for items in (self.numbers, self.penalties)
        )
        return _Batch(model_ids, penalties, fit, self.tolerance)

    def part_of(self, shard: Shard, tiers: np.ndarray) -> np.ndarray:
        """Assign features to parts. A sample has one part per shard (at least two); the last holds its core."""
        n_hashed = max(1, shard.width - 1)
        return np.where(
            tiers == _CORE_TIER,
            shard.sample + n_hashed,
            shard.hashed_parts(self.group_size, n_hashed),
        )

    def send_gradients(self, shard: Shard, weights: np.ndarray) -> pa.Table:
        return send_gradients(self.fit, self.group_size, shard, weights)

    def advance(
        self, curvature_scale: int, momentum: float, part: Part, state: State
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one accelerated round. `curvature_scale` is 2 if other parts are updated along with the core."""
        weights = self._solve(part, state, curvature_scale, proximal_gradient)
        return weights, weights + momentum * (weights - state.weights)

    def settle_core(self, part: Part, state: State) -> tuple[np.ndarray, np.ndarray]:
        """Solve the core subproblem to high precision, holding all other weights fixed."""
        weights = (
            self._solve(part, state, 1, self.core_solver)
            if part.tier == _CORE_TIER
            else state.weights
        )
        return weights, weights

    def _solve(
        self, part: Part, state: State, curvature_scale: int, solver: LocalSolver
    ) -> np.ndarray:
        curvatures = map(
            part.curvature, curvature_scale * self.fit.fold_factors(part.fold_sizes)
        )
        return solve_each_model(
            solver,
            part.feature_ids,
            state.probes,
            state.pulls,
            curvatures,
            self.penalties,
        )


def _run_stages(
    shards: ShardedMatrix, batch: _Batch, working_set: WorkingSet
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Fit a batch, yielding the weights and summaries of its models as they converge."""
    core_size = Limits.of(shards.spark).core_features
    rounds_used = 0
    next_rounds = _FIRST_ROUNDS
    history = defaultdict(list)
    for stage in count(1):
        if (
            batch.fit.loss.is_quadratic
            and (core := _find_covering_core(working_set, core_size)) is not None
        ):
            report = _run_core_stage(shards, batch, core)
            rounds_used += 1
        elif batch.is_linear_system:
            report, steps = _run_conjugate_stage(shards, batch, working_set, stage)
            rounds_used += steps + 1
        else:
            report = _run_accelerated_stage(shards, batch, working_set, next_rounds)
            rounds_used += next_rounds + 1
            next_rounds = min(_MOST_ROUNDS, next_rounds * 3 // 2)

        summary = summarize(report, batch.fit.loss, batch.tolerance).withColumn(
            "rounds", F.lit(rounds_used)
        )
        if shards.n_samples == 1:
            # Only one row per model in the batch; collecting them avoids a Spark job on every later use.
            status_rows = summary.collect()
            summary = create_small_dataframe(
                shards.spark, status_rows, summary.schema.toDDL()
            )
        else:
            sum_exprs = [F.sum(name).alias(name) for name in ("objective", "shortfall")]
            status_rows = (
                summary.groupBy("slot")
                .agg(F.every("converged").alias("converged"), *sum_exprs)
                .collect()
            )
        pending_slots = sorted(row.slot for row in status_rows if not row.converged)
        logger.info(
            "stage %d: %d rounds used, %d models unfinished",
            stage,
            rounds_used,
            len(pending_slots),
        )
        for row in status_rows:
            history[model_id := batch.numbers[row.slot]].append(
                (row.objective, row.shortfall)
            )
            if not row.converged and _has_stalled(history[model_id]):
                details = (
                    f"objective {row.objective}, still {row.shortfall} from a proof"
                )
                raise NotConvergedError(
                    f"model {model_id} stopped improving after {stage} stages: {details}"
                )
        if converged := {
            slot: model_id
            for slot, model_id in enumerate(batch.numbers)
            if slot not in pending_slots
        }:
            yield _extract_results(report, summary.drop("shortfall"), converged)
        if not pending_slots:
            return
        batch, working_set = batch.only(pending_slots), WorkingSet.from_report(
            report, pending_slots, batch.group_size
        )


def _has_stalled(history: Sequence[tuple[float, float]]) -> bool:
    """Return whether recent stages made too little progress on both the best objective and the best shortfall."""
    if len(history) <= _PATIENCE:
        return False
    previous_best = np.min(history[:-_PATIENCE], axis=0)
    recent_best = np.min(history[-_PATIENCE:], axis=0)
    return not (
        recent_best < previous_best * [1 - ROUNDING_TOLERANCE, 1 - _LEAST_PROGRESS]
    ).any()


def _find_covering_core(working_set: WorkingSet, core_size: int) -> DataFrame | None:
    """Return a bounded-size core containing all active features, or None if they do not fit."""
    if working_set.fits(core_size):
        return working_set.core(core_size)
    return (
        working_set.whole()
        if working_set.fits_whole(_FULL_CORE_FACTOR * core_size)
        else None
    )


def _run_core_stage(shards: ShardedMatrix, batch: _Batch, core: DataFrame) -> DataFrame:
    """Solve for the core features only and return the convergence report."""
    solution = solve_core(shards, core, batch.fit, batch.penalties, batch.core_solver)
    return _report(
        shards,
        batch,
        apply_core(
            shards, solution, batch.fit.n_models, batch.send_gradients, GRADIENTS_SCHEMA
        ),
    )


def _run_accelerated_stage(
    shards: ShardedMatrix, batch: _Batch, working_set: WorkingSet, rounds: int
) -> DataFrame:
    """Run accelerated rounds, solve the core to high precision, and return the convergence report."""
    routing = Routing(
        batch.part_of,
        shards.num_partitions,
        listed_only=True,
        shares_rows=True,
        separate_tier=_CORE_TIER,
    )
    exchange, fits_in_core = _open_exchange(shards, batch, working_set, routing)
    with exchange:
        messages = exchange.opening
        for round_index in range(rounds):
            momentum = (
                0.0 if round_index == rounds - 1 else round_index / (round_index + 3)
            )
            messages = exchange.step(
                messages, partial(batch.advance, 1 if fits_in_core else 2, momentum)
            )
            if (round_index + 1) % STEPS_PER_JOB == 0:
                messages = run_shuffle_chain(messages)
        return _report(
            shards,
            batch,
            exchange.last_step(
                messages, batch.settle_core, batch.send_gradients, GRADIENTS_SCHEMA
            ),
        )


def _run_conjugate_stage(
    shards: ShardedMatrix, batch: _Batch, working_set: WorkingSet, stage: int
) -> tuple[DataFrame, int]:
    """Run conjugate-gradient steps and return the convergence report and the step count.

    The stopping criterion sums over all samples and may leave one unconverged, so later stages tighten the tolerance.
    """
    routing = Routing(
        batch.part_of,
        shards.num_partitions,
        listed_only=True,
        separate_tier=_CORE_TIER,
        diagonal_only=True,
    )
    cg_solver = ConjugateGradients(
        batch.fit, batch.penalties, batch.tolerance / 10 ** (stage - 1), _CORE_TIER
    )
    exchange, _ = _open_exchange(shards, batch, working_set, routing)
    with exchange:
        messages, steps = cg_solver.run(exchange, restart_after=working_set.size)
        gradients = exchange.last_step(
            messages, _identity_update, batch.send_gradients, GRADIENTS_SCHEMA
        )
        return _report(shards, batch, gradients), steps


def _identity_update(part: Part, state: State) -> tuple[np.ndarray, np.ndarray]:
    return state.weights, state.weights


def _open_exchange(
    shards: ShardedMatrix, batch: _Batch, working_set: WorkingSet, routing: Routing
) -> tuple[Exchange, bool]:
    """Return an exchange and whether the core alone suffices; if not, the exchange covers all candidates."""
    limits = Limits.of(shards.spark)
    # The core receives messages from every shard in each round, so cap its size when there are many shards.
    max_core_size = (
        _VALUES_PER_CELL * limits.cells_per_task // (shards.width * batch.fit.n_models)
    )
    core_size = min(limits.core_features, max_core_size)
    fits_in_core = working_set.fits(core_size)
    n_selected = shards.n_samples * max(core_size, batch.group_size)
    selected = (
        working_set.core(core_size)
        .drop("width")
        .selectExpr("*", f"{_CORE_TIER} AS tier", "true AS is_frequent")
    )
    if not fits_in_core:
        joined = lookup_join(
            working_set.candidates,
            selected.drop("weights"),
            ["sample", "feature_id"],
            "left",
            n_selected,
        )
        is_frequent = F.coalesce(
            "is_frequent", F.col("n_cells") >= shards.frequent_from
        )
        selected = joined.withColumns(
            {"tier": null_to_zero("tier"), "is_frequent": is_frequent}
        ).select(*selected.columns)
        n_selected = working_set.size
    return Exchange(shards, batch.fit, routing, selected, n_selected), fits_in_core


def _report(shards: ShardedMatrix, batch: _Batch, gradients: DataFrame) -> DataFrame:
    """Run the shuffle chain that produces `gradients` and evaluate them to build the convergence report."""
    evaluate = partial(evaluate_features, batch.fit, batch.penalties)
    num_partitions = shards.num_partitions
    with session_settings(
        shards.spark, {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return run_shuffle_chain(
            apply_by_key(gradients, "part", num_partitions, evaluate, REPORT_SCHEMA)
        )


def _extract_results(
    report: DataFrame, summary: DataFrame, model_ids: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-zero weights and the summary for the given slots, mapping each slot to its model ID."""
    when_clauses = " ".join(
        f"WHEN {slot} THEN {model_id}" for slot, model_id in model_ids.items()
    )
    weights = report.selectExpr("sample", "inline(candidates)").selectExpr(
        "sample", "feature_id", "posexplode(weights) AS (slot, coefficient)"
    )
    return tuple(
        df.selectExpr(f"CASE slot {when_clauses} END AS model", "*")
        .where("model IS NOT NULL")
        .drop("slot")
        for df in (weights.where("coefficient != 0"), summary)
    )
