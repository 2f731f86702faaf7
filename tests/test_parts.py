"""Tests that merging pieces into a part is exact and has low memory overhead."""

import tracemalloc

import numpy as np
import pyarrow as pa

from lariat.training.arrays import from_payloads, to_table
from lariat.training.parts import (
    PIECE_SCHEMA,
    FeatureRoles,
    split_into_pieces,
    merge_pieces,
)
from lariat.training.shard import Destinations, Shard


def make_piece_table(shard_id: int, features: np.ndarray) -> pa.Table:
    n_rows, n_features = features.shape
    feature_ids = np.arange(n_features)
    zeros = np.zeros(n_features, int)
    all_false = np.zeros(n_features, bool)
    cells = (
        feature_ids,
        np.full(n_features, n_rows),
        np.tile(np.arange(n_rows), n_features),
        features.T.ravel(),
    )
    shard = Shard(
        shard_id,
        0,
        1,
        np.array([n_rows]),
        np.zeros(n_rows),
        np.zeros(n_rows, int),
        *cells,
    )
    destinations = Destinations.of(shard, zeros)
    fields = split_into_pieces(
        shard,
        destinations,
        zeros,
        destinations.parts,
        FeatureRoles(all_false, all_false, all_false),
    ) | destinations.split(slice(None), feature_ids=feature_ids)
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("shard", pa.int32()),
            ("feature_ids", pa.binary()),
            *PIECE_SCHEMA,
        ]
    )
    return to_table(schema, fields | destinations.addresses())


def test_merge_pieces_avoids_full_size_temporary_arrays():
    features = np.random.default_rng(0).normal(size=(20_000, 20))
    pieces = pa.concat_tables(
        [
            make_piece_table(20 - i, rows)
            for i, rows in enumerate(np.split(features, 20))
        ]
    )
    tracemalloc.start()
    try:
        merged = merge_pieces(pieces)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    (part,) = from_payloads(merged)
    np.testing.assert_allclose(
        part.curvature(np.ones(1)).as_matrix(), features.T @ features, atol=1e-8
    )
    assert peak_bytes < 3 * merged.nbytes
