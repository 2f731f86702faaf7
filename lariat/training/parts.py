"""Feature partitions ("parts"): the data that a task needs to solve for the weights of a group of features.

Every shard aggregates its cells into one partial result ("piece") per part, and each part's pieces are then merged.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lariat.training.arrays import (
    read_floats,
    read_ints,
    sizes_to_offsets,
    sum_by_key,
    to_list_array,
    to_payload,
    to_table,
)
from lariat.training.curvature import Curvature, gram_matrix
from lariat.training.shard import Destinations, Shard

PAIR_KEYS = ["pair_left", "pair_right", "pair_folds"]

PIECE_SCHEMA = pa.schema(
    {
        "tier": pa.int32(),
        **dict.fromkeys(["fold_sizes", "diagonal"], pa.binary()),
        **dict.fromkeys(
            ["cell_counts", "cell_rows", "cell_values", "row_folds"], pa.binary()
        ),
        **dict.fromkeys(PAIR_KEYS, pa.list_(pa.int64())),
        "pair_values": pa.list_(pa.float64()),
    }
)

PART_SCHEMA = pa.schema({"part": pa.int32(), "payload": pa.binary()})


@dataclass(frozen=True)
class Part:
    """A partition of one sample's features, processed by a single task.

    Attributes:
        part: the part's id.
        tier: its tier in the layout.
        fold_sizes: the number of the sample's examples in each fold.
        feature_ids: its feature ids, ascending.
        by_fold: the curvature of those features, with one `diagonal` and one `gram` per fold.
        row_folds: the fold of each row in that curvature.
        span: the part's position within its block, if the block was split.
    """

    part: int
    tier: int
    fold_sizes: np.ndarray
    feature_ids: np.ndarray
    by_fold: Curvature
    row_folds: np.ndarray
    span: dict | None = None

    def curvature(self, fold_factors: np.ndarray) -> Curvature:
        """Return the sum of the per-fold `A'A` matrices, weighted by `fold_factors`."""
        by_fold = self.by_fold
        rows = self.by_fold.rows.astype(np.intp)
        values = by_fold.values * np.sqrt(fold_factors)[self.row_folds][rows]
        diagonal = fold_factors @ by_fold.diagonal
        gram = np.tensordot(fold_factors, by_fold.gram, 1)
        return Curvature(
            diagonal,
            by_fold.counts,
            rows,
            values,
            by_fold.n_rows,
            by_fold.frequent,
            gram,
        )


class FeatureRoles(NamedTuple):
    """Masks over a shard's features: frequent, sharing rows with other update groups, or needing only the diagonal."""

    is_frequent: np.ndarray
    shares_rows: np.ndarray
    diagonal_only: np.ndarray


def split_into_pieces(
    shard: Shard,
    destinations: Destinations,
    tiers: np.ndarray,
    update_groups: np.ndarray,
    roles: FeatureRoles,
) -> dict[str, pa.Array]:
    """Build the `PIECE_SCHEMA` columns that a shard sends to its parts.

    `tiers` holds each feature's tier and `update_groups` each part's group. Groups whose features
    share rows may be updated concurrently: a row shared by `k` groups is weighted by `k` in the
    curvature of each, which makes it safe to sum their updates.
    """
    is_frequent, shares_rows, diagonal_only = roles
    ids = shard.feature_ids
    n_rows = len(shard.labels)
    n_folds = len(shard.fold_sizes)
    rows = shard.rows
    columns = shard.per_cell(np.arange(len(ids)))
    part_idx = destinations.of_feature[columns]
    folds = shard.folds[rows]

    # Group cells by (part, row): a segment is the set of cells that one row has in one part.
    keys, segment_idx, segment_sizes = np.unique(
        part_idx * n_rows + rows, return_inverse=True, return_counts=True
    )
    shared_keys = keys[sum_by_key(segment_idx, shares_rows[columns]) > 0]
    groups_per_row = np.bincount(
        np.unique(update_groups[shared_keys // n_rows] * n_rows + shared_keys % n_rows)
        % n_rows,
        minlength=n_rows,
    )
    values = np.where(
        shares_rows[columns], shard.values * np.sqrt(groups_per_row)[rows], shard.values
    )
    all_frequent = sum_by_key(segment_idx, is_frequent[columns]) == segment_sizes
    has_cross_terms = (segment_sizes > 1)[segment_idx] & ~diagonal_only[columns]
    is_sent = has_cross_terms & ~all_frequent[segment_idx]
    is_paired = has_cross_terms & all_frequent[segment_idx]

    diagonal = sum_by_key(
        columns * n_folds + folds, np.square(values) * ~is_sent, len(ids) * n_folds
    )
    batch_ids = part_idx[is_paired] * n_folds + folds[is_paired]
    left, right, pair_batches, products = _pair_products(
        batch_ids, rows[is_paired], columns[is_paired], values[is_paired]
    )
    part_tiers = np.zeros(len(destinations.parts), np.int32)
    part_tiers[destinations.of_feature] = tiers

    # Each piece uses local zero-based row indices, so that a part can concatenate its pieces without sorting them.
    is_segment_sent = np.bincount(segment_idx[is_sent], minlength=len(keys)) > 0
    row_counts = np.bincount(
        keys[is_segment_sent] // n_rows, minlength=len(destinations.parts)
    )
    local_rows = (
        np.cumsum(is_segment_sent)[segment_idx[is_sent]]
        - 1
        - sizes_to_offsets(row_counts)[part_idx[is_sent]]
    )
    cell_counts = np.bincount(columns[is_sent], minlength=len(ids))
    return {
        "tier": part_tiers,
        **destinations.to_all(fold_sizes=shard.fold_sizes),
        **destinations.split(
            slice(None), diagonal=diagonal.reshape(-1, n_folds), cell_counts=cell_counts
        ),
        **destinations.split(
            columns[is_sent], cell_rows=local_rows, cell_values=values[is_sent]
        ),
        "row_folds": to_list_array(
            shard.folds[keys[is_segment_sent] % n_rows], row_counts
        ),
        **destinations.split(
            left,
            pair_left=ids[left],
            pair_right=ids[right],
            pair_folds=pair_batches % n_folds,
            pair_values=products,
        ),
    }


def merge_pieces(pieces: pa.Table) -> pa.Table:
    """Merge the pieces of one part into a `PART_SCHEMA` row. The result is independent of shuffle order."""
    part = _assemble_part(pieces)
    return to_table(PART_SCHEMA, {"part": [part.part], "payload": to_payload(part)})


def _assemble_part(pieces: pa.Table) -> Part:
    """Build a `Part`, copying each piece's cells directly into the output arrays to avoid part-sized temporaries."""
    order = pc.sort_indices(pieces["shard"])
    shard_pieces = [
        pieces.slice(i, 1)
        for i in order[: len(order) - pieces["shard"].null_count].to_pylist()
    ]
    fold_sizes = read_ints(shard_pieces[0], "fold_sizes")
    n_folds = len(fold_sizes)
    ids = np.sort(read_ints(pieces, "feature_ids"))
    ids = np.delete(ids, np.flatnonzero(ids[1:] == ids[:-1]))
    feature_idx_by_piece = [
        np.searchsorted(ids, read_ints(piece, "feature_ids")) for piece in shard_pieces
    ]

    diagonal = np.zeros((len(ids), n_folds))
    counts = np.zeros(len(ids), np.int32)
    for piece, feature_idx in zip(shard_pieces, feature_idx_by_piece, strict=True):
        diagonal[feature_idx] += read_floats(piece, "diagonal", n_folds)
        counts[feature_idx] += read_ints(piece, "cell_counts")

    write_offsets = sizes_to_offsets(counts)
    row_folds = []
    n_rows = 0
    rows = np.empty(write_offsets[-1], np.int32)
    values = np.empty(write_offsets[-1])
    for piece, feature_idx in zip(shard_pieces, feature_idx_by_piece, strict=True):
        sizes = read_ints(piece, "cell_counts")
        if sizes.any():
            cell_idx = np.arange(sizes.sum()) + np.repeat(
                write_offsets[feature_idx] - sizes_to_offsets(sizes)[:-1], sizes
            )
            rows[cell_idx], values[cell_idx] = n_rows + read_ints(
                piece, "cell_rows"
            ), read_floats(piece, "cell_values")
            row_folds.append(read_ints(piece, "row_folds").astype(np.int32))
            write_offsets[feature_idx] += sizes
            n_rows += len(row_folds[-1])

    pieces = pieces.select([*PAIR_KEYS, "pair_values"]).take(order)
    pairs = np.searchsorted(
        ids, [read_ints(pieces, "pair_left"), read_ints(pieces, "pair_right")]
    )
    frequent = np.flatnonzero(np.bincount(pairs.ravel()))
    upper = np.zeros((n_folds, len(frequent), len(frequent)))
    np.add.at(
        upper,
        (read_ints(pieces, "pair_folds"), *np.searchsorted(frequent, pairs)),
        read_floats(pieces, "pair_values"),
    )

    by_fold = Curvature(
        diagonal.T,
        counts,
        rows,
        values,
        n_rows,
        frequent,
        upper + upper.transpose(0, 2, 1),
    )
    first_piece = shard_pieces[0]
    row_folds = np.concatenate([np.empty(0, np.int32), *row_folds])
    metadata = {
        name: first_piece[name][0].as_py()
        for name in ("part", "tier", "span")
        if name in first_piece.schema.names
    }
    return Part(
        fold_sizes=fold_sizes,
        feature_ids=ids,
        by_fold=by_fold,
        row_folds=row_folds,
        **metadata
    )


def _pair_products(
    batch_ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the non-zero entries above the diagonal of each batch's Gram matrix as (left, right, batch, value)."""
    empty_idx = np.empty(0, np.intp)
    entries = [(empty_idx, empty_idx, empty_idx, np.empty(0))]
    order = np.argsort(batch_ids, kind="stable")
    unique_batch_ids, sizes = np.unique(batch_ids, return_counts=True)
    for batch_id, start, size in zip(
        unique_batch_ids, sizes_to_offsets(sizes)[:-1], sizes, strict=True
    ):
        cell_idx = order[start : start + size]
        features, feature_idx = np.unique(columns[cell_idx], return_inverse=True)
        gram = gram_matrix(rows[cell_idx], feature_idx, values[cell_idx], len(features))
        left, right = np.nonzero(np.triu(gram, 1))
        entries.append(
            (
                features[left],
                features[right],
                np.full(len(left), batch_id),
                gram[left, right],
            )
        )
    return tuple(np.concatenate(field) for field in zip(*entries, strict=True))
