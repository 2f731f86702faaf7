"""Exchange weights and gradients between parts (feature partitions) and shards (row partitions).

Shards and parts are cached and never reshuffled. Each step shuffles only a message table, twice: parts
send each shard the weights of its features, and shards reply with their partial gradients,
pre-aggregated per feature. Residuals stay local to each shard. The messages hold the entire state of a
run, so steps chain into one lazy plan and a single checkpoint saves everything.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.limits import Limits
from lariat.operators.joins import lookup_join
from lariat.training.arrays import (
    read_floats,
    to_single_list_at,
    read_ints,
    sum_by_key,
    to_list_array,
    to_payload,
    to_table,
)
from lariat.training.packing import ShardedMatrix
from lariat.training.parts import (
    PAIR_KEYS,
    PART_SCHEMA,
    PIECE_SCHEMA,
    Part,
    FeatureRoles,
    split_into_pieces,
    merge_pieces,
)
from lariat.training.shard import DataFit, Destinations, Shard
from lariat.training.shuffles import CachedPartitions, apply_by_key, partition_count
from lariat.workspace import pin

# Longer lineages take longer to plan, and to recompute if an executor is lost.
STEPS_PER_JOB = 5
# Merging this many Gram matrix entries uses about as much memory as processing one shard entry.
_PAIRS_PER_SHARD_CELL = 4
# Batch filtered shards, since a step on just one takes less time than launching a task.
_NARROWED_SHARDS_PER_TASK = 16

# Each shard sets `totals` on only one of its messages; each part does the same for `kept_*` and `notes`.
MESSAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "shard": pa.int32(),
        "size": pa.int32(),
        "feature_ids": pa.binary(),
        "vectors": pa.binary(),
        "totals": pa.list_(pa.float64()),
        "kept_ids": pa.list_(pa.int64()),
        "kept_weights": pa.list_(pa.float64()),
        "kept_probes": pa.binary(),
        "notes": pa.list_(pa.float64()),
    }
)
_INITIAL_MESSAGE_SCHEMA = pa.schema(
    [*MESSAGE_SCHEMA, *PIECE_SCHEMA, pa.field("payload", pa.binary())]
)


@dataclass(frozen=True)
class Routing:
    """Configuration for assigning a shard's features to parts.

    Attributes:
        part_of: partitioner that maps a shard and its feature tiers to part ids.
        n_parts: maximum number of Spark partitions that the parts can fill.
        listed_only: whether to exclude unlisted features, fixing their weights at 0.
            Otherwise they are included in tier 0 with an initial weight of 0.
        shares_rows: whether to weight each row by the number of parts with an entry in it.
        separate_tier: a tier whose parts are excluded from that row weighting.
        n_teams: if set, parts with equal ids modulo this never update concurrently, so they count once per row.
        diagonal_only: whether parts outside `separate_tier` need only the diagonal of their curvature.
        damping: optional function that maps an unfiltered shard to per-row curvature weights.
        gram_size: maximum number of frequent features per part, if known.
        narrows: whether to compute gradients from cached shard copies with the excluded features filtered out.
    """

    part_of: Callable[[Shard, np.ndarray], np.ndarray]
    n_parts: int
    listed_only: bool = False
    shares_rows: bool = False
    separate_tier: int = -1
    n_teams: int | None = None
    diagonal_only: bool = False
    damping: Callable[[Shard], np.ndarray] | None = None
    gram_size: int | None = None
    narrows: bool = False


@dataclass(frozen=True)
class State:
    """A part's optimizer state at one step, indexed by feature and model.

    Attributes:
        weights: current model weights.
        probes: evaluation points, i.e. the weights last sent to the shards. Extra columns are private to the part.
        pulls: negative gradient of the mean loss, aggregated from the shards.
    """

    weights: np.ndarray
    probes: np.ndarray
    pulls: np.ndarray


# Returns a part's new weights and evaluation points, and optionally values for the `notes` column.
Update = Callable[[Part, State], tuple[np.ndarray, ...]]


class Inbox:
    """A part's incoming messages, one per shard. `places` holds the indices of their features within the part."""

    def __init__(self, part: Part, messages: pa.Table, n_models: int):
        self._part = part
        self._messages = messages.sort_by("shard")
        self._n_models = n_models
        self.places = np.searchsorted(
            part.feature_ids, read_ints(self._messages, "feature_ids")
        )

    def state(self) -> State:
        """Decode the part's state from the messages, summing gradients across shards."""
        feature_ids = self._part.feature_ids
        stored_eval_points = read_floats(self._messages, "kept_probes")
        stored_indices = np.searchsorted(
            feature_ids, read_ints(self._messages, "kept_ids")
        )
        n_columns = (
            len(stored_eval_points) // len(stored_indices)
            if len(stored_indices)
            else self._n_models
        )
        weights = np.zeros((len(feature_ids), self._n_models))
        eval_points = np.zeros((len(feature_ids), n_columns))
        weights[stored_indices] = read_floats(
            self._messages, "kept_weights", self._n_models
        )
        eval_points[stored_indices] = stored_eval_points.reshape(-1, n_columns)
        return State(
            weights,
            eval_points,
            sum_by_key(
                self.places, read_floats(self._messages, "vectors", self._n_models)
            ),
        )

    def answers(self, vectors: np.ndarray) -> pa.Table:
        """Build replies that send each shard the rows of `vectors` for its features."""
        return _build_replies(self._messages, vectors[self.places])

    def requests(
        self,
        weights: np.ndarray,
        eval_points: np.ndarray,
        notes: np.ndarray = np.empty(0),
    ) -> pa.Table:
        """Build requests that store the new state and send each shard the evaluation points for its features."""
        nonzero_indices = np.flatnonzero(weights.any(axis=1) | eval_points.any(axis=1))
        store_once = partial(
            to_single_list_at, place=self._part.part, count=self._messages.num_rows
        )
        return _build_replies(
            self._messages,
            eval_points[self.places, : self._n_models],
            totals=store_once(np.empty(0)),
            kept_ids=store_once(self._part.feature_ids[nonzero_indices]),
            kept_weights=store_once(weights[nonzero_indices]),
            kept_probes=store_once(eval_points[nonzero_indices]),
            notes=store_once(notes),
        )


class Exchange:
    """Message exchange between shards and parts. Use as a context manager to release cached data.

    Attributes:
        parts: cached table whose payloads are serialized `Part` objects.
        opening: initial messages from the shards to the parts.
    """

    def __init__(
        self,
        matrix: ShardedMatrix,
        fit: DataFit,
        routing: Routing,
        listed: DataFrame,
        n_listed: int,
        spans: DataFrame | None = None,
    ):
        """Build the parts and the initial messages.

        Args:
            matrix: the sharded training matrix.
            fit: the loss and the models to evaluate.
            routing: how features are assigned to parts.
            listed: `sample`, `feature_id`, `tier`, `is_frequent` and initial `weights` for a subset of features.
            n_listed: upper bound on the number of features in `listed`.
            spans: optional lookup table from `part` to `span`; need not cover every part.
        """
        self._matrix, self._fit = matrix, fit
        initial_df = pin(
            matrix.with_features(
                listed,
                n_listed * fit.n_models,
                partial(_build_initial_messages, routing, fit),
                _INITIAL_MESSAGE_SCHEMA,
            )
        )
        pieces_df = initial_df.select(
            "part", "shard", "feature_ids", *PIECE_SCHEMA.names
        )
        if spans is not None:
            pieces_df = lookup_join(pieces_df, spans, ["part"], "left")
        pieces_df = self._with_few_pairs(pieces_df, routing.gram_size)
        n_tasks = (
            math.ceil(matrix.width / _NARROWED_SHARDS_PER_TASK)
            if routing.narrows
            else matrix.width
        )
        num_partitions = partition_count(matrix.spark, routing.n_parts, n_tasks)
        self.parts = CachedPartitions(
            apply_by_key(pieces_df, "part", num_partitions, merge_pieces, PART_SCHEMA),
            "part",
            num_partitions,
        )
        self.opening = initial_df.select(*MESSAGE_SCHEMA.names)
        self._narrowed = None
        if routing.narrows:
            filtered_shards_df = initial_df.select("shard", "payload").dropna()
            self._narrowed = CachedPartitions(
                filtered_shards_df,
                "shard",
                partition_count(matrix.spark, matrix.num_partitions, n_tasks),
            )

    def step(
        self, messages: DataFrame, update: Update, fit: DataFit | None = None
    ) -> DataFrame:
        """Lazily apply `update` to each part and return the shards' gradient replies."""
        send_weights = partial(_send_weights, update, self._fit.n_models)
        return self.answer(
            self.parts.deliver(messages, send_weights, MESSAGE_SCHEMA), fit
        )

    def answer(self, requests: DataFrame, fit: DataFit | None = None) -> DataFrame:
        """Lazily compute negative gradients at the requested evaluation points. `fit` overrides the default loss."""
        shards = self._narrowed or self._matrix.shards
        return shards.deliver(
            requests, partial(_send_neg_gradients, fit or self._fit), MESSAGE_SCHEMA
        )

    def last_step(
        self,
        messages: DataFrame,
        update: Update,
        shard_fn: Callable[[Shard, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Update the parts as in `step`, then apply `shard_fn` to each unfiltered shard and its evaluation points."""
        n_models = self._fit.n_models

        def process_shard(shard: Shard, inbox: pa.Table) -> pa.Table:
            return shard_fn(
                shard,
                shard.spread(
                    read_ints(inbox, "feature_ids"),
                    read_floats(inbox, "vectors", n_models),
                ),
            )

        requests = self.parts.deliver(
            messages, partial(_send_weights, update, n_models), MESSAGE_SCHEMA
        )
        return self._matrix.shards.deliver(requests, process_shard, schema)

    def __enter__(self) -> "Exchange":
        return self

    def __exit__(self, *exc_info) -> None:
        self.parts.release()
        if self._narrowed is not None:
            self._narrowed.release()

    def _with_few_pairs(self, pieces_df: DataFrame, gram_size: int | None) -> DataFrame:
        """Pre-aggregate the per-shard Gram matrices if merging them could exceed a task's memory budget."""
        limits = Limits.of(self._matrix.spark)
        max_pairs = (
            self._matrix.width
            * self._fit.uses_fold.shape[1]
            * (gram_size or limits.core_features) ** 2
            // 2
        )
        if max_pairs <= min(
            2 * limits.cells_per_task, _PAIRS_PER_SHARD_CELL * limits.cells_per_shard
        ):
            return pieces_df
        array_cols = [*PAIR_KEYS, "pair_values"]
        aggregated_df = (
            pieces_df.select("part", F.inline(F.arrays_zip(*array_cols)))
            .groupBy("part", *PAIR_KEYS)
            .agg(F.sum("pair_values").alias("pair_values"))
            .select("part", *[F.array(name).alias(name) for name in array_cols])
        )
        return pieces_df.drop(*array_cols).unionByName(
            pin(aggregated_df), allowMissingColumns=True
        )


def _build_initial_messages(
    routing: Routing, fit: DataFit, shard: Shard, listed: pa.Table
) -> pa.Table:
    """Build a shard's initial message and curvature contribution for each destination part."""
    listed_ids = listed["feature_id"].to_numpy()
    damping = routing.damping(shard) if routing.damping else None
    shard = shard.only(listed_ids) if routing.listed_only else shard
    tiers, is_frequent = (
        shard.spread(listed_ids, listed[name].to_numpy())
        for name in ("tier", "is_frequent")
    )
    weights = shard.spread(listed_ids, read_floats(listed, "weights", fit.n_models))

    destinations = Destinations.of(
        shard, routing.part_of(shard, tiers.astype(np.int64))
    )
    neg_gradients, totals = fit.evaluate(shard, weights)
    feature_ids = shard.feature_ids
    nonzero = np.flatnonzero(weights.any(axis=1))
    n_parts = len(destinations.parts)
    is_separate = tiers == routing.separate_tier
    part_groups = (
        destinations.parts % routing.n_teams if routing.n_teams else destinations.parts
    )
    roles = FeatureRoles(
        is_frequent,
        routing.shares_rows & ~is_separate,
        routing.diagonal_only & ~is_separate,
    )
    payload = to_payload(shard) if routing.narrows else [None]
    if damping is not None:
        shard = replace(shard, values=shard.values * np.sqrt(damping)[shard.rows])
    columns = {
        **destinations.addresses(),
        "payload": payload + [None] * (n_parts - 1),
        "notes": to_single_list_at(np.empty(0), 0, n_parts),
        "size": np.bincount(destinations.of_feature, minlength=n_parts),
        "totals": to_single_list_at(totals, shard.shard, n_parts),
        **destinations.split(
            slice(None), feature_ids=feature_ids, vectors=neg_gradients
        ),
        **destinations.split(
            nonzero,
            kept_ids=feature_ids[nonzero],
            kept_weights=weights[nonzero],
            kept_probes=weights[nonzero],
        ),
        **split_into_pieces(shard, destinations, tiers, part_groups, roles),
    }
    return to_table(_INITIAL_MESSAGE_SCHEMA, columns)


def _send_weights(
    update: Update, n_models: int, part: Part, messages: pa.Table
) -> pa.Table:
    """Update a part and send each shard the evaluation points for its features."""
    inbox = Inbox(part, messages, n_models)
    return inbox.requests(*update(part, inbox.state()))


def _send_neg_gradients(fit: DataFit, shard: Shard, inbox: pa.Table) -> pa.Table:
    """Score a shard's examples and send each part the negative gradients for its features."""
    feature_ids = read_ints(inbox, "feature_ids")
    shard = shard.only(feature_ids)
    indices = np.searchsorted(shard.feature_ids, feature_ids)
    eval_points = np.empty((len(feature_ids), fit.n_models))
    eval_points[indices] = read_floats(inbox, "vectors", fit.n_models)
    neg_gradients, totals = fit.evaluate(shard, eval_points)
    return _build_replies(
        inbox,
        neg_gradients[indices],
        totals=to_single_list_at(totals, shard.shard, inbox.num_rows),
    )


def _build_replies(
    inbox: pa.Table, vectors: np.ndarray, **overrides: pa.Array
) -> pa.Table:
    """Return a copy of the messages with `vectors` and any columns in `overrides` replaced."""
    overrides["vectors"] = to_list_array(vectors, inbox["size"].to_numpy())
    return to_table(
        MESSAGE_SCHEMA,
        {name: overrides.get(name, inbox[name]) for name in MESSAGE_SCHEMA.names},
    )
