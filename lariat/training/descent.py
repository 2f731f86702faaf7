"""Block coordinate descent on the elastic-net objective, for a fixed number of rounds.

Features are assigned to `K` blocks by `feature_id mod K`. In each round, every block updates its own
weights against the same residuals, with its curvature scaled by `K`. This damping makes it safe to sum
the updates from all blocks, so the objective never increases.

A block too large for one task is split into parts (feature partitions) that run sequentially within the
round, each seeing the updates from the block's earlier parts. Coordinate descent produces the same
weights regardless of how blocks are split.

On very large data, many blocks shrink the step size, while few blocks require many sequential updates.
Using many blocks with `damping="rows"` avoids both slowdowns. It weights each row only by the number of
blocks with an entry in that row, which gives the same guarantee.

On large data with an L1 penalty, rounds skip features that provably stay at zero; see `screening`.
"""

import logging
import math
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lariat.functions.numeric import floor_divide, null_to_zero
from lariat.limits import SETTINGS, Limits
from lariat.operators.joins import lookup_join
from lariat.operators.matrix import LabeledMatrix
from lariat.operators.metrics import rmse
from lariat.operators.models import ModelSet
from lariat.operators.numbering import with_exclusive_cumsum
from lariat.operators.scoring import Examples
from lariat.sources.block_store import feature_block_id
from lariat.training.arrays import sum_by_key
from lariat.training.coordinate_descent import coordinate_descent
from lariat.training.exchange import STEPS_PER_JOB, Exchange, Routing, State
from lariat.training.local_solvers import LocalSolver, Subproblem
from lariat.training.losses import SQUARED
from lariat.training.packing import ShardedMatrix
from lariat.training.parts import Part
from lariat.training.penalties import INTERCEPT, ElasticNet
from lariat.training.schedule import ONE_SWEEP, Schedule, Span
from lariat.training.screening import Screen, ScreenedRule
from lariat.training.shard import TOTAL_COLUMNS, DataFit, Shard
from lariat.training.shuffles import run_shuffle_chain
from lariat.training.turns import Turns
from lariat.workspace import pin, create_small_dataframe, union_all

logger = logging.getLogger(__name__)

Damping = Literal["blocks", "rows"]
RunName = int | float | str

# Each epoch of a screened round may need replaying on the full matrix, so screening stops paying off above this.
_MAX_SCREENED_EPOCHS = 64

_REPORTS_SCHEMA = pa.schema(
    {"block_id": pa.int32(), "id": pa.int64(), "delta": pa.float64()}
)
_SINGLE_MODEL_FIT = DataFit(
    SQUARED, uses_fold=np.array([[True]]), tests_fold=np.array([[False]])
)


@dataclass(frozen=True)
class Snapshot:
    """Checkpointed state of a training run. Remains valid after the run is closed.

    Attributes:
        round_no: number of completed rounds.
        elapsed_ms: training time, excluding time spent in the caller between snapshots.
        penalty: the run's penalty.
        messages: exchange messages holding the run's state.
        is_start: whether this is the initial state, before any update.
    """

    round_no: int
    elapsed_ms: float
    penalty: ElasticNet
    messages: DataFrame
    is_start: bool

    @property
    def coefficients(self) -> DataFrame:
        """The `feature_id` and `coefficient` of each non-zero weight."""
        weight_cols = F.inline(F.arrays_zip("kept_ids", "kept_weights")).alias(
            "feature_id", "coefficient"
        )
        nonzero_df = self.messages.select(weight_cols).where("coefficient != 0")
        # Deduplicate the initial state, where every shard containing a feature reports its weight.
        return nonzero_df.distinct() if self.is_start else nonzero_df

    @property
    def objective_shares(self) -> DataFrame:
        """Rows whose `share` values sum to the objective. Uses per-shard losses to avoid scanning the matrix."""
        l1 = self.penalty.l1_strength
        l2 = self.penalty.l2_strength
        loss_expr = f"coalesce(get(totals, {TOTAL_COLUMNS.index('loss')}), 0)"
        penalty_expr = f"aggregate(kept_weights, 0d, (total, w) -> total + {l1}d * abs(w) + {l2}d * w * w / 2)"
        return self.messages.selectExpr(f"{loss_expr} + {penalty_expr} AS share")


class FeatureBlocks:
    """A matrix partitioned into feature blocks, reusable across training runs.

    Runs are initialised from the `start` coefficients, or from 0. Initial weights of features with no matrix
    entries are dropped, as they belong to no block. Use as a context manager to release cached data.

    Attributes:
        num_blocks: number of blocks, including empty ones.
        features: every `feature_id` with at least one matrix entry.
        n_features: number of such features.
    """

    def __init__(
        self,
        matrix: ShardedMatrix,
        num_blocks: int,
        start: DataFrame | None = None,
        damping: Damping = "blocks",
    ):
        if num_blocks < 1:
            raise ValueError(f"num_blocks must be at least 1, got {num_blocks}")
        self.num_blocks = num_blocks
        self._damping = damping
        self._by_rows = damping == "rows"
        self._matrix = matrix
        self._limits = Limits.of(matrix.spark)
        self._caches = ExitStack()
        self._first_screens: dict[float, Screen] = {}
        self._described = _describe_features(matrix, num_blocks, start)
        self.features = self._described.select("feature_id")
        self._blocks = self._described.groupBy("block_id").agg(
            F.count("*").alias("block_size"),
            *(F.sum(name).alias(name) for name in ("load", "n_cells")),
            F.count_if("is_listed").alias("n_listed"),
            F.count_if(F.col("coefficient") != 0).alias("n_weights"),
            F.max(F.col("feature_id") == INTERCEPT).alias("has_intercept"),
        )
        self._census = self._blocks.selectExpr(
            "coalesce(sum(block_size), 0) AS n_features",
            "coalesce(sum(n_cells), 0) AS n_cells",
            "coalesce(sum(n_listed), 0) AS n_listed",
            "coalesce(max(load), 0) AS largest_load",
            "max(n_weights) AS most_weights",
            "max(has_intercept) AS has_intercept",
            "min(block_size) AS smallest_block",
        ).first()
        self.n_features = self._census.n_features

    @property
    def tiers(self) -> int:
        """The maximum number of parts per block, without screening."""
        return self._layout.tiers

    @cached_property
    def exchange(self) -> Exchange:
        """The exchange over all features, without screening."""
        partitioner = partial(_assign_parts, self.num_blocks)
        layout = self._layout
        routing = Routing(
            partitioner,
            self.num_blocks * self.tiers,
            shares_rows=self._by_rows,
            n_teams=self.num_blocks,
        )
        exchange = Exchange(
            self._matrix,
            _SINGLE_MODEL_FIT,
            routing,
            layout.listed,
            layout.n_listed,
            layout.spans,
        )
        return self._caches.enter_context(exchange)

    def descend(
        self,
        penalty: ElasticNet,
        schedule: Schedule,
        snapshot_rounds: Iterable[int],
        solver: LocalSolver = coordinate_descent,
        completed_rounds: int = 0,
    ) -> Iterator[Snapshot]:
        """Train from round `completed_rounds`, yielding a snapshot at each of the ascending `snapshot_rounds`.

        Solvers other than coordinate descent need a whole block's subproblem, so split blocks raise `ValueError`.
        """
        if solver is not coordinate_descent and self.tiers > 1:
            hint = f"use more blocks or raise {SETTINGS['cells_per_task']}"
            raise ValueError(
                f"a block needs {self.tiers} tasks, but this solver must see it whole; {hint}"
            )
        steps = schedule.steps(self.n_features, self.num_blocks)
        rule = _BlockRule(
            self.num_blocks, self._by_rows, penalty, schedule, steps, solver
        )
        blocks, screen = self, self._screen(rule)
        snapshot = Snapshot(
            completed_rounds,
            0.0,
            penalty,
            (screen or self).exchange.opening,
            is_start=True,
        )
        for target_round in snapshot_rounds:
            for rounds in batched(
                range(snapshot.round_no + 1, target_round + 1), STEPS_PER_JOB
            ):
                start_time = time.perf_counter()
                if screen is None:
                    messages = blocks._after_rounds(snapshot.messages, rule, rounds)
                elif (
                    messages := _run_screened_rounds(screen, snapshot, rounds)
                ) is None:
                    unscreened = FeatureBlocks(
                        self._matrix,
                        self.num_blocks,
                        snapshot.coefficients,
                        self._damping,
                    )
                    blocks = self._caches.enter_context(unscreened)
                    screen = None
                    messages = blocks._after_rounds(
                        blocks.exchange.opening, rule, rounds
                    )
                elapsed_ms = snapshot.elapsed_ms + 1000 * (
                    time.perf_counter() - start_time
                )
                snapshot = Snapshot(
                    rounds[-1], elapsed_ms, penalty, messages, is_start=False
                )
            yield snapshot

    def __enter__(self) -> "FeatureBlocks":
        return self

    def __exit__(self, *exc_info) -> None:
        self._caches.close()

    @cached_property
    def _layout(self) -> "_Layout":
        features = self._described.withColumn("tier", F.lit(0))
        n_listed = self._census.n_listed
        tiers, min_split_block_size, spans = 1, None, None
        if self._census.largest_load > self._limits.cells_per_task:
            features, spans = _split_blocks(
                self._described, self.num_blocks, self._limits.cells_per_task
            )
            tiers, min_split_block_size = spans.selectExpr(
                "coalesce(max(tiers), 1)", "min(span.block_size)"
            ).first()
            n_listed = self.n_features
            spans = spans.drop("tiers")
        listed_df = features.where("is_listed OR tier > 0").select(
            "sample",
            "feature_id",
            "tier",
            "is_frequent",
            F.array(null_to_zero("coefficient")).alias("weights"),
        )
        return _Layout(listed_df, n_listed, tiers, min_split_block_size, spans)

    @cached_property
    def _places(self) -> DataFrame:
        block_sizes_df = pin(self._blocks.select("block_id", "block_size"))
        return lookup_join(
            self._matrix.slots(self.num_blocks),
            block_sizes_df,
            ["block_id"],
            rows=self.num_blocks,
        )

    def _screen(self, rule: "_BlockRule") -> Screen | None:
        """Return a feature screen if the data is large and the active set's Gram matrix fits in one task."""
        stats = self._census
        max_active_features = math.isqrt(self._limits.cells_per_task)
        n_epochs = rule.schedule.laps(rule.steps, stats.smallest_block)
        supports_screening = (
            rule.solver is coordinate_descent and rule.penalty.l1_strength > 0
        )
        if not supports_screening or stats.n_cells <= self._limits.unscreened_cells:
            return None
        if (
            stats.most_weights > max_active_features
            or n_epochs > _MAX_SCREENED_EPOCHS
            or stats.has_intercept
        ):
            return None
        screened_rule = ScreenedRule(
            self.num_blocks,
            self._by_rows,
            rule.penalty,
            rule.schedule,
            rule.steps,
            n_epochs,
        )
        if (l1_strength := rule.penalty.l1_strength) not in self._first_screens:
            start = self._described.where("coefficient != 0").select(
                "feature_id", "coefficient"
            )
            start = (
                pin(start.hint("rebalance")) if stats.most_weights else start.limit(0)
            )
            initial_screen = Screen(
                self._matrix,
                _SINGLE_MODEL_FIT,
                screened_rule,
                self._places,
                start,
                max_active_features,
            )
            self._first_screens[l1_strength] = self._caches.enter_context(
                initial_screen
            )
        screen = self._first_screens[l1_strength].for_run(screened_rule)
        return self._caches.enter_context(screen) if screen.exchange else None

    @cached_property
    def _turns(self) -> Turns:
        logger.warning(
            "blocks are cut into up to %d parts that take turns; more blocks would need fewer",
            self.tiers,
        )
        runner = Turns(
            self._matrix,
            self.exchange,
            self._layout.listed,
            self.num_blocks,
            self.tiers,
            self._by_rows,
        )
        self._caches.callback(runner.release)
        return runner

    def _after_rounds(
        self, messages: DataFrame, rule: "_BlockRule", rounds: Sequence[int]
    ) -> DataFrame:
        if self.tiers > 1:
            n_epochs = rule.schedule.laps(rule.steps, self._layout.smallest_cut_block)
            for round_no in rounds:
                messages = self._turns.round(
                    messages, n_epochs, partial(rule.move, round_no)
                )
            return messages
        for round_no in rounds:
            messages = self.exchange.step(messages, partial(rule.update, round_no))
        return run_shuffle_chain(messages)


class _Layout(NamedTuple):
    """The partitioning of unscreened blocks, and the feature metadata to send to the shards."""

    listed: DataFrame
    n_listed: int
    tiers: int
    smallest_cut_block: int | None
    spans: DataFrame | None


def _run_screened_rounds(
    screen: Screen, snapshot: Snapshot, rounds: Sequence[int]
) -> DataFrame | None:
    """Run screened rounds and return the verified messages, or None if the active set exceeds its size limit."""
    messages, candidates = screen.attempt(snapshot.messages, rounds)
    while candidates is not None:
        screen.widen(candidates, snapshot.coefficients)
        if screen.exchange is None:
            return None
        messages, candidates = screen.attempt(screen.exchange.opening, rounds)
    return messages


def get_objective_history(runs: Mapping[RunName, Sequence[Snapshot]]) -> DataFrame:
    """Return `run`, `round` and `objective` for each snapshot. Snapshots must have completed at least one round."""
    contributions_df = union_all(
        snapshot.objective_shares.withColumns(
            {"run": F.lit(run_name), "round": F.lit(snapshot.round_no)}
        )
        for run_name, snapshots in runs.items()
        for snapshot in snapshots
    )
    return contributions_df.groupBy("run", "round").agg(
        F.sum("share").alias("objective")
    )


def trace(snapshots: Sequence[Snapshot], test: Examples | None = None) -> DataFrame:
    """Return `round`, `objective`, `test_rmse` and `elapsed_ms` per snapshot, scoring them together on `test`."""
    timings = [(snapshot.round_no, snapshot.elapsed_ms) for snapshot in snapshots]
    rounds_df = create_small_dataframe(
        snapshots[0].messages.sparkSession, timings, "round int, elapsed_ms double"
    )
    rmse_df = rounds_df.select("round", F.lit(None).cast("double").alias("test_rmse"))
    if test is not None:
        weights_df = union_all(
            snapshot.coefficients.withColumn("model_id", F.lit(snapshot.round_no))
            for snapshot in snapshots
        )
        models = ModelSet(
            rounds_df.select(F.col("round").alias("model_id")),
            pin(weights_df.hint("rebalance")),
        )
        rmse_df = rmse(test, models).select(
            F.col("model_id").alias("round"), F.col("rmse").alias("test_rmse")
        )
    return (
        rounds_df.join(get_objective_history({"traced": snapshots}), "round", "left")
        .join(rmse_df, "round")
        .select("round", "objective", "test_rmse", "elapsed_ms")
    )


def block_descent_round(
    matrix: LabeledMatrix,
    coefficients: DataFrame,
    penalty: ElasticNet,
    num_blocks: int,
    schedule: Schedule = ONE_SWEEP,
    smallest_change: float = 0.0,
) -> DataFrame:
    """Run one round from `coefficients` and return each block's updates as `block_id`, `kind`, `id`, `delta`.

    `id` is a feature id when `kind` is `coefficient`, and the id of the affected example when it is
    `residual`. Deltas with an absolute value of at most `smallest_change` are filtered out.
    """
    with ShardedMatrix.pack(matrix, with_row_ids=True) as shards:
        with FeatureBlocks(shards, num_blocks, coefficients) as blocks:
            before, after = blocks.descend(penalty, schedule, [0, 1])
        signed_df = after.coefficients.unionByName(
            before.coefficients.withColumn("coefficient", -F.col("coefficient"))
        )
        deltas_df = pin(
            signed_df.groupBy("feature_id")
            .agg(F.sum("coefficient").alias("delta"))
            .where(F.col("delta") != 0)
        )
        residual_fn = partial(_compute_residual_deltas, num_blocks)
        residual_deltas_df = pin(
            shards.with_features(
                deltas_df.withColumn("sample", F.lit(0)),
                deltas_df.count(),
                residual_fn,
                _REPORTS_SCHEMA,
            )
        )
    kind_col = F.lit("coefficient").alias("kind")
    weight_deltas_df = deltas_df.select(
        feature_block_id(num_blocks), kind_col, F.col("feature_id").alias("id"), "delta"
    )
    return weight_deltas_df.unionByName(
        residual_deltas_df.withColumn("kind", F.lit("residual"))
    ).where(F.abs("delta") > smallest_change)


def _compute_residual_deltas(
    num_blocks: int, shard: Shard, moves: pa.Table
) -> pa.Table:
    """Compute a shard's residual deltas per block and example from the coefficient deltas in `moves`."""
    feature_ids = moves["feature_id"].to_numpy()
    n_rows = len(shard.labels)
    subset = shard.only(feature_ids)
    keys, key_indices = np.unique(
        subset.per_cell(subset.feature_ids % num_blocks) * n_rows + subset.rows,
        return_inverse=True,
    )
    deltas = sum_by_key(
        key_indices,
        -subset.values
        * subset.per_cell(subset.spread(feature_ids, moves["delta"].to_numpy())),
    )
    return pa.table(
        [keys // n_rows, shard.row_ids[keys % n_rows], deltas], schema=_REPORTS_SCHEMA
    )


@dataclass(frozen=True)
class _BlockRule:
    """The update rule applied to each part in a round."""

    num_blocks: int
    by_rows: bool
    penalty: ElasticNet
    schedule: Schedule
    steps: int | None
    solver: LocalSolver

    def update(
        self, round_no: int, part: Part, state: State
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and evaluation points of an unsplit block after one round."""
        weights = self.move(round_no, 0, part, state)
        return weights, weights

    def move(self, round_no: int, epoch: int, part: Part, state: State) -> np.ndarray:
        """Return a part's weights after one epoch. An unsplit block runs all its steps in the first epoch."""
        size = len(part.feature_ids)
        span = Span(
            block=part.part % self.num_blocks,
            size=size,
            **(part.span or {"block_size": size, "offset": 0}),
        )
        if part.span:
            update_order = self.schedule.visits(span, self.steps, round_no, epoch)
        else:
            update_order = (
                [] if epoch else self.schedule.all_visits(span, self.steps, round_no)
            )
        weights = state.weights
        if len(update_order):
            curvature = part.curvature(
                (1 if self.by_rows else self.num_blocks) / part.fold_sizes
            )
            initial_weights = weights.flatten()
            neg_gradient = state.pulls.flatten()
            problem = Subproblem(
                part.feature_ids,
                initial_weights,
                neg_gradient,
                curvature,
                self.penalty,
                update_order,
            )
            weights = np.asarray(self.solver(problem), dtype=np.float64)[..., None]
            if weights.shape != state.weights.shape or not np.isfinite(weights).all():
                raise ValueError(
                    "a local solver must return one finite weight per feature"
                )
        return weights


def _assign_parts(num_blocks: int, shard: Shard, tiers: np.ndarray) -> np.ndarray:
    return shard.feature_ids % num_blocks + num_blocks * tiers


def _describe_features(
    matrix: ShardedMatrix, num_blocks: int, start: DataFrame | None
) -> DataFrame:
    """Return each feature's block, initial weight and estimated task `load`.

    `is_listed` flags features that are frequent or have a non-zero weight. Shards need metadata only for these.
    """
    if start is None:
        features = matrix.feature_sizes.withColumn("coefficient", F.lit(0.0))
    else:
        features = pin(
            matrix.feature_sizes.join(
                start.select("feature_id", "coefficient"), "feature_id", "left"
            )
        )
    frequency_threshold = matrix.frequent_from
    return features.withColumn("block_id", feature_block_id(num_blocks)).selectExpr(
        "*",
        f"n_cells >= {frequency_threshold} AS is_frequent",
        f"if(n_cells >= {frequency_threshold}, {frequency_threshold} + n_shards, n_cells) AS load",
        f"n_cells >= {frequency_threshold} OR coefficient != 0 AS is_listed",
    )


def _split_blocks(
    features: DataFrame, num_blocks: int, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each feature a `tier` (part index within its block) and compute the part spans of split blocks."""
    cumulative_df = with_exclusive_cumsum(
        features, F.col("load"), ["feature_id"], "load_before", within=["block_id"]
    )
    features = pin(
        cumulative_df.withColumn(
            "tier", floor_divide("load_before", capacity).cast("int")
        )
    )
    block_window = Window.partitionBy("block_id")
    span_col = F.struct(
        F.sum("count").over(block_window).alias("block_size"),
        (F.sum("count").over(block_window.orderBy("tier")) - F.col("count")).alias(
            "offset"
        ),
    )
    tiers_col = (F.max("tier").over(block_window) + 1).alias("tiers")
    part_col = (F.col("block_id") + num_blocks * F.col("tier")).alias("part")
    spans = (
        features.groupBy("block_id", "tier")
        .count()
        .select(part_col, span_col.alias("span"), tiers_col)
    )
    return features, pin(spans.where("tiers > 1"))
