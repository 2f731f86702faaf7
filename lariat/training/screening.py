"""Safe feature screening: run block descent on an active set and verify that no other weight would have changed.

Under an L1 penalty, a zero weight stays at zero unless its gradient magnitude exceeds the L1 strength. On large data
this excludes nearly all features, so the rounds read and exchange only a small active set, and a block needs only the
Gram matrix of its active features. Afterwards, every shard bounds the gradient that each inactive feature would have
had at its position in any sweep, using bounds on the residuals or, where those are too loose, by replaying the sweeps.
Any feature that could have become non-zero is added to the active set and the rounds are rerun. The resulting weights
therefore match those of an unscreened run.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from copy import copy
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.operators.joins import lookup_join
from lariat.training.arrays import read_floats, read_ints, sum_by_key
from lariat.training.coordinate_descent import coordinate_descent
from lariat.training.exchange import MESSAGE_SCHEMA, Exchange, Inbox, Routing, State
from lariat.training.local_solvers import Subproblem
from lariat.training.packing import ShardedMatrix
from lariat.training.parts import Part
from lariat.training.penalties import ElasticNet
from lariat.training.schedule import Schedule
from lariat.training.shard import DataFit, Shard
from lariat.training.shuffles import run_shuffle_chain
from lariat.workspace import pin

logger = logging.getLogger(__name__)

# Gradient thresholds as fractions of the L1 strength: below the first, shards need not report a feature; from the
# second, it is a candidate for the active set; from the third, it must be added. The third allows for rounding error.
_UNREPORTED = 0.15
_WORTH_WATCHING = 0.55
_MAY_MOVE = 0.99
# Skip the replay for features whose gradient is known to within this fraction of the L1 strength.
_SCREENING_MARGIN = 0.1
# Expected common shift of a feature's residuals, relative to their magnitude. Only affects the initial active set.
_EXPECTED_GRADIENT_DRIFT = 0.1
_COOCCURRENCE_BUCKETS = 2**22

_NEG_GRADIENT_RANGES_SCHEMA = pa.schema(
    {"feature_id": pa.int64(), "rise": pa.float64(), "fall": pa.float64()}
)


@dataclass(frozen=True)
class ScreenedRule:
    """Block and shard computations for screened rounds. `laps` is the maximum number of sweeps per block and round."""

    num_blocks: int
    by_rows: bool
    penalty: ElasticNet
    schedule: Schedule
    steps: int | None
    laps: int

    def block_of(self, shard: Shard, tiers: np.ndarray | None = None) -> np.ndarray:
        """Return the block id of each feature in a shard."""
        return shard.feature_ids % self.num_blocks

    def damping(self, shard: Shard) -> np.ndarray:
        """Return each row's multiplier in a block's curvature. Inactive features also count towards it."""
        if not self.by_rows:
            return np.full(len(shard.labels), self.num_blocks)
        keys = np.sort(self._meetings(shard))
        return np.bincount(
            keys[np.diff(keys, prepend=-1) > 0] // self.num_blocks,
            minlength=len(shard.labels),
        )

    def update(
        self, rounds: Sequence[int], round_idx: int, part: Part, state: State
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `rounds[round_idx]` on a block. The weights before and after every sweep are appended to its probes."""
        path = np.zeros((len(part.feature_ids), 1 + len(rounds) * self.laps))
        history = state.probes[:, 1:] if round_idx else state.weights
        path[:, : history.shape[1]] = history
        if part.span:
            slots = np.array(part.span["slots"])
            block_size = part.span["block_size"]
            start = state.weights.flatten()
            neg_gradient = state.pulls.flatten()
            curvature = part.curvature(1 / part.fold_sizes)
            problem = Subproblem(
                part.feature_ids,
                start,
                neg_gradient,
                curvature,
                self.penalty,
                np.arange(0),
            )
            for sweep in range(self.laps):
                visits = self.schedule.visits_among(
                    slots, part.part, block_size, self.steps, rounds[round_idx], sweep
                )
                problem = problem.moved_to(
                    coordinate_descent(replace(problem, visits=visits))
                )
                path[:, round_idx * self.laps + sweep + 1] = problem.weights
        weights = path[:, [(round_idx + 1) * self.laps]]
        if not np.isfinite(weights).all():
            raise ValueError("a local solver must return one finite weight per feature")
        return weights, np.hstack([weights, path])

    def pulls_at_start(self, shard: Shard, start: pa.Table) -> pa.Table:
        """Estimate the range of a shard's negative gradient contribution for features with no initial weight."""
        ids = start["feature_id"].to_numpy()
        residuals = shard.labels - shard.scores(
            shard.spread(ids, start["coefficient"].to_numpy())
        )
        neg_gradients = shard.column_sums(residuals[shard.rows])
        drift = (
            _EXPECTED_GRADIENT_DRIFT
            * np.abs(residuals).mean()
            * shard.column_sums(np.sign(shard.values))
        )
        return self._report(shard, ids, neg_gradients - drift, neg_gradients + drift)

    def pulls_on_path(self, shard: Shard, messages: pa.Table) -> pa.Table:
        """Bound a shard's contribution to each inactive feature's negative gradient along the blocks' weight paths."""
        ids = read_ints(messages, "feature_ids")
        damping = self.damping(shard)
        path = (
            read_floats(messages, "vectors").reshape(len(ids), -1)
            if len(ids)
            else np.zeros((0, 1 + self.laps))
        )
        active = shard.only(ids)
        ids, path = active.feature_ids, active.spread(ids, path)
        midpoint, radius = self._residual_ranges(active, path, damping)
        neg_gradients = shard.column_sums(midpoint.take(shard.rows))
        error_bounds = shard.column_sums(
            np.copysign(radius.take(shard.rows), shard.values)
        )
        lower = neg_gradients - error_bounds
        upper = neg_gradients + error_bounds

        replay_mask = error_bounds > _SCREENING_MARGIN * self._unit(shard) / shard.width
        active_idx = shard.feature_ids.searchsorted(ids)
        replay_mask[active_idx] = False
        if replay_mask.any():
            replay_mask[active_idx] = is_updated = np.diff(path).any(axis=1)
            replay_shard = shard.only(shard.feature_ids[replay_mask])
            lower[replay_mask], upper[replay_mask] = self._replay(
                replay_shard, active, path, is_updated, damping
            )
        return self._report(shard, ids, lower, upper)

    def _residual_ranges(
        self, active: Shard, path: np.ndarray, damping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per row, the midpoint and radius of an interval containing every residual seen by any block.

        A block sees the residual from the start of the round, minus its own updates since then scaled by the damping.
        """
        start_weights = path[:, : -1 : self.laps]
        abs_shard = replace(active, values=np.abs(active.values))
        low = start_weights.min(axis=1)
        high = start_weights.max(axis=1)
        max_deltas = np.abs(path[:, 1:] - start_weights.repeat(self.laps, axis=1)).max(
            axis=1
        )
        radius = abs_shard.scores((high - low) / 2) + damping * abs_shard.scores(
            max_deltas
        )
        return active.labels - active.scores((low + high) / 2), radius

    def _replay(
        self,
        shard: Shard,
        active: Shard,
        path: np.ndarray,
        is_updated: np.ndarray,
        damping: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each inactive feature's min and max negative gradient. `shard` must include the updated features."""
        ids = active.feature_ids[is_updated]
        row_block_keys = self._meetings(shard)
        n_features = len(shard.feature_ids)
        # Within a round, an update affects only cells that share a row and a block with the updated feature.
        cells = _find_mixed_bucket_cells(
            row_block_keys, shard.per_cell(shard.spread(ids, np.ones(len(ids), bool)))
        )
        # Group those cells by (row, block), preserving the order in which a sweep visits their features.
        order = cells[np.argsort(row_block_keys[cells], kind="stable")]
        columns = shard.per_cell(np.arange(n_features))[order]
        values = shard.values[order]
        group_starts = np.flatnonzero(np.diff(row_block_keys[order], prepend=-1))
        group_sizes = np.diff(group_starts, append=len(order))
        damped_values = values * damping[shard.rows[order]]

        lower = np.full(n_features, np.inf)
        upper = np.full(n_features, -np.inf)
        for sweep, weight_deltas in enumerate(np.diff(path[is_updated]).T):
            if sweep % self.laps == 0:
                start_neg_gradients = shard.column_sums(
                    (shard.labels - active.scores(path[:, sweep])).take(shard.rows)
                )
                group_shifts = np.zeros(len(group_starts))
            prefix_sums = np.append(
                0.0,
                np.cumsum(
                    damped_values * shard.spread(ids, weight_deltas).take(columns)
                ),
            )
            residual_deltas = (
                np.repeat(group_shifts + prefix_sums[group_starts], group_sizes)
                - prefix_sums[:-1]
            )
            neg_gradients = start_neg_gradients + sum_by_key(
                columns, values * residual_deltas, n_features
            )
            lower = np.minimum(lower, neg_gradients)
            upper = np.maximum(upper, neg_gradients)
            group_shifts -= np.diff(prefix_sums[group_starts], append=prefix_sums[-1])
        return lower, upper

    def _unit(self, shard: Shard) -> float:
        return self.penalty.l1_strength * shard.fold_sizes.sum()

    def _meetings(self, shard: Shard) -> np.ndarray:
        return shard.rows.astype(np.int64) * self.num_blocks + shard.per_cell(
            self.block_of(shard)
        )

    def _report(
        self, shard: Shard, active_ids: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> pa.Table:
        """Return how far each bound exceeds this shard's share of `_UNREPORTED`, in units of the L1 strength."""
        scale = self._unit(shard)
        threshold = _UNREPORTED / shard.width
        upper_excess = upper / scale - threshold
        lower_excess = -lower / scale - threshold
        omitted = ((upper_excess <= 0) & (lower_excess <= 0)) | shard.spread(
            active_ids, np.ones(len(active_ids), bool)
        )
        return pa.table(
            [
                shard.feature_ids[~omitted],
                upper_excess[~omitted],
                lower_excess[~omitted],
            ],
            schema=_NEG_GRADIENT_RANGES_SCHEMA,
        )


class Screen:
    """The active feature set of one run. Use it as a context manager to release its cache.

    Attributes:
        exchange: the exchange over the active features, or None once a block has more than `max_active` of them.
            The run must then fall back to using all features.
    """

    def __init__(
        self,
        matrix: ShardedMatrix,
        fit: DataFit,
        rule: ScreenedRule,
        layout: DataFrame,
        start: DataFrame,
        max_active: int,
    ):
        """`layout` has every feature's `block_id`, `block_size` and `slot`; `start` has the non-zero coefficients."""
        self._matrix = matrix
        self._fit = fit
        self._rule = rule
        self._places = layout
        self._most_watched = max_active
        self.exchange = None
        self._watched = start
        self._caches = ExitStack()
        ranges = matrix.with_features(
            start.withColumn("sample", F.lit(0)),
            None,
            rule.pulls_at_start,
            _NEG_GRADIENT_RANGES_SCHEMA,
        )
        self.widen(_find_candidate_features(ranges), start)

    def for_run(self, rule: ScreenedRule) -> "Screen":
        """Return a copy for a run with any schedule or L2 strength. It shares this exchange until `widen` is called."""
        screen = copy(self)
        screen._rule, screen._caches = rule, ExitStack()
        return screen

    def attempt(
        self, messages: DataFrame, rounds: Sequence[int]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Run `rounds` and return the checkpointed messages and the features to activate (None if verified safe)."""
        for round_idx in range(len(rounds)):
            messages = self.exchange.step(
                messages, partial(self._rule.update, rounds, round_idx)
            )
        messages = run_shuffle_chain(messages)
        paths = self.exchange.parts.deliver(
            messages,
            partial(_send_weight_path, 1 + len(rounds) * self._rule.laps),
            MESSAGE_SCHEMA,
        )
        candidates = _find_candidate_features(
            run_shuffle_chain(
                self._matrix.shards.deliver(
                    paths, self._rule.pulls_on_path, _NEG_GRADIENT_RANGES_SCHEMA
                )
            )
        )
        return messages, (
            None
            if candidates.where(F.col("pull") >= _MAY_MOVE).isEmpty()
            else candidates
        )

    def widen(self, candidates: DataFrame, coefficients: DataFrame) -> None:
        """Add `candidates` to the active set and rebuild the exchange, initialised with `coefficients`."""
        self.release()
        ids = self._watched.select("feature_id").union(candidates.select("feature_id"))
        weights = (
            ids.withColumn("coefficient", F.lit(0.0))
            .unionByName(coefficients)
            .groupBy("feature_id")
        )
        weights = pin(weights.agg(F.array(F.sum("coefficient")).alias("weights")))
        self._watched = pin(
            lookup_join(self._places, weights, ["feature_id"]).hint("rebalance")
        )
        blocks = self._watched.groupBy(F.col("block_id").alias("part"), "block_size")
        n_active, max_per_block = (
            total or 0
            for total in blocks.count().agg(F.sum("count"), F.max("count")).first()
        )
        logger.info(
            "%d features may move, at most %d in a block", n_active, max_per_block
        )
        if max_per_block > self._most_watched:
            return
        spans = blocks.agg(
            F.struct(
                "block_size", F.sort_array(F.collect_list("slot")).alias("slots")
            ).alias("span")
        )
        features = self._watched.selectExpr(
            "0 AS sample", "feature_id", "0 AS tier", "true AS is_frequent", "weights"
        )
        rule = self._rule
        routing = Routing(
            rule.block_of,
            rule.num_blocks,
            listed_only=True,
            damping=rule.damping,
            gram_size=max_per_block,
            narrows=True,
        )
        exchange = Exchange(
            self._matrix,
            self._fit,
            routing,
            features,
            n_active,
            spans.drop("block_size"),
        )
        self.exchange = self._caches.enter_context(exchange)

    def release(self) -> None:
        """Drop the exchange and release its cache, unless another screen owns it."""
        self._caches.close()
        self.exchange = None

    def __enter__(self) -> "Screen":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()


def _find_mixed_bucket_cells(
    row_block_keys: np.ndarray, is_updated: np.ndarray
) -> np.ndarray:
    """Find cells whose (row, block) key has both updated and other cells. Hash collisions may add false positives."""
    buckets = row_block_keys & (_COOCCURRENCE_BUCKETS - 1)
    has_updated, has_other = np.zeros((2, _COOCCURRENCE_BUCKETS), bool)
    has_updated[buckets[is_updated]] = has_other[buckets[~is_updated]] = True
    return np.flatnonzero((has_updated & has_other).take(buckets))


def _send_weight_path(length: int, part: Part, messages: pa.Table) -> pa.Table:
    """Build the messages that send each shard the weight path of its features."""
    inbox = Inbox(part, messages, 1)
    path = np.zeros((len(part.feature_ids), length))
    history = inbox.state().probes[:, 1:]
    path[:, : history.shape[1]] = history
    return inbox.answers(path)


def _find_candidate_features(ranges: DataFrame) -> DataFrame:
    """Return candidates for the active set, with a gradient magnitude bound (`pull`) in units of the L1 strength."""
    gradient_bound = F.greatest(F.sum("rise"), F.sum("fall")) + _UNREPORTED
    return (
        ranges.groupBy("feature_id")
        .agg(gradient_bound.alias("pull"))
        .where(F.col("pull") >= _WORTH_WATCHING)
    )
