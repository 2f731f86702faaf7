"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and an exact, tiled Hamming distance search.

Fingerprints are deduplicated, sorted by popcount and split into tiles. Each pair of tiles is compared using XOR
and popcount, or pruned if their popcounts differ by more than the Hamming radius.

Popcount pruning alone would leave a constant fraction of all pairs to compare, so each fingerprint is split into
bands. Fingerprints within the radius agree on all but at most `radius` bands, so each is assigned to one bucket per
such band combination, and tiles are built within each resulting cell. This introduces no false negatives. A larger
corpus uses more bands and therefore longer bucket keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lariat.llm.components import union_components, with_component_minimum
from lariat.llm.meetings import SlicePair, TaskSizes, compare_within_buckets
from lariat.llm.texts import as_bytes, map_chunks, text_or_empty
from lariat.operators.joins import lookup_join, salted_join
from lariat.workspace import pin

_BITS = 64
_SHINGLES_PER_VOTE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing and matching SimHash fingerprints.

    Attributes:
        shingle_words: words per shingle. Shorter texts form a single shingle; texts with no words get fingerprint 0.
        radius: maximum Hamming distance between matching fingerprints.
        seed: XXH64 seed for hashing shingles.
        tile_rows: fingerprints per tile.
        tasks: fingerprints per task. Task and tile sizes do not affect the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    tile_rows: int = 128
    tasks: TaskSizes = TaskSizes(slice_rows=2**16)

    def __post_init__(self):
        if not 0 <= self.radius < _BITS or min(self.shingle_words, self.tile_rows) < 1:
            raise ValueError(
                "the radius must be from 0 to 63, and all sizes at least 1"
            )


def fingerprint(
    text: str | Column, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingle hashes, after ASCII lowercasing."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text.lower().split(), settings) for text in as_bytes(texts)]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_chunks(text_or_empty(text), fingerprint_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Null ids are ignored, so `component_id`
    is null only if every id in the group is null. Rows with the same id but different texts are grouped independently.
    """
    fingerprints_df = pin(
        docs.select("doc_id", fingerprint("text", settings).alias("node"))
    )
    groups_df = _with_group_minimum(fingerprints_df, F.col("doc_id"), settings)
    return groups_df.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("minimum").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`.

    Null ids sort last. Ties are broken by a hash of the id and text, and identical rows are deduplicated.
    """
    keys = {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "digest": F.xxhash64("doc_id", "text"),
    }
    keyed_df = docs.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    fingerprints_df = pin(
        keyed_df.select(*keys, fingerprint("row.text", settings).alias("node"))
    )
    groups_df = _with_group_minimum(fingerprints_df, F.struct(*keys), settings)
    key_counts_df = groups_df.groupBy(
        *keys, (F.col("minimum") == F.struct(*keys)).alias("is_first")
    ).count()
    duplicate_keys_df = pin(key_counts_df.where("NOT is_first OR count > 1"))

    deduped_df = lookup_join(keyed_df, duplicate_keys_df.select(*keys), keys, "anti")
    tied_keys_df = duplicate_keys_df.where("is_first").select(*keys)
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            lookup_join(keyed_df, tied_keys_df, keys, "semi").dropDuplicates(list(keys))
        )
    return deduped_df.select("row.*")


def build_band_masks(n_fingerprints: int, settings: SimHashConfig) -> list[int]:
    """Build bitmasks such that any two fingerprints within the radius are equal under at least one mask.

    More bands mean more replicas of each fingerprint but fewer bucket collisions. The band count with the lowest
    estimated cost is used: by default, three 21-bit keys up to two billion fingerprints and six 32-bit keys beyond.
    """

    def estimate_comparisons(n_bands: int) -> float:
        key_bits = _BITS * (n_bands - settings.radius) // n_bands
        return math.comb(n_bands, settings.radius) * (
            settings.tasks.cell_rows + n_fingerprints / 2**key_bits
        )

    n_bands = min(range(settings.radius + 1, _BITS + 1), key=estimate_comparisons)
    bands = [
        2**end - 2**start
        for start, end in pairwise(
            _BITS * band // n_bands for band in range(n_bands + 1)
        )
    ]
    return [
        sum(key_bands) for key_bands in combinations(bands, n_bands - settings.radius)
    ]


def iter_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int, tile_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each unpruned tile pair, yield the left and right indices of unsigned fingerprints within the radius."""
    right_tiles = list(_iter_tiles(right, tile_rows))
    for left_indices, left_min, left_max in _iter_tiles(left, tile_rows):
        for right_indices, right_min, right_max in right_tiles:
            if right_min - left_max <= radius and left_min - right_max <= radius:
                matches = np.flatnonzero(
                    np.bitwise_count(left[left_indices, None] ^ right[right_indices])
                    <= radius
                )
                yield left_indices[matches // len(right_indices)], right_indices[
                    matches % len(right_indices)
                ]


def _iter_tiles(
    fingerprints: np.ndarray, tile_rows: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield each tile's fingerprint indices with its minimum and maximum popcount."""
    popcounts = np.bitwise_count(fingerprints)
    order = np.argsort(popcounts, kind="stable")
    for start in range(0, len(order), tile_rows):
        indices = order[start : start + tile_rows]
        yield indices, int(popcounts[indices[0]]), int(popcounts[indices[-1]])


def _majority_bits(words: list[bytes], settings: SimHashConfig) -> np.ndarray:
    shifted = [
        islice(words, shift, None)
        for shift in range(min(settings.shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _with_group_minimum(
    fingerprints_df: DataFrame, sort_key: Column, settings: SimHashConfig
) -> DataFrame:
    """Add `minimum`, the smallest `sort_key` in each row's near-duplicate group. `node` holds the fingerprint."""
    distinct_df = pin(
        fingerprints_df.groupBy("node").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("n_copies")
        )
    )
    n_fingerprints = distinct_df.count()
    masks = (
        np.array(build_band_masks(n_fingerprints, settings), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    null_clique = F.lit(None).cast("long").alias("clique")
    bucketed_df = distinct_df.select(
        "node", F.explode(F.array(*buckets)).alias("bucket"), null_clique
    )
    compare = partial(_spanning_links, settings=settings)
    edges_df = compare_within_buckets(
        bucketed_df,
        len(masks) * n_fingerprints,
        settings.tasks,
        compare,
        "node long, other long",
    )
    components_df = with_component_minimum(
        distinct_df.withColumn("minimum", F.col("own")), pin(edges_df), "minimum"
    )
    # Most rows are already their group's minimum, so they need no entry in the lookup table.
    lookup_df = pin(
        components_df.where("n_copies > 1 OR NOT minimum <=> own").select(
            "node", "minimum"
        )
    )
    joined_df = salted_join(
        fingerprints_df, lookup_df, ["node"], "left", fingerprints_df.count()
    )
    return joined_df.withColumn("minimum", F.coalesce("minimum", sort_key))


def _spanning_links(meeting: SlicePair, settings: SimHashConfig) -> pa.Table:
    """Return at most one edge per fingerprint, preserving the connected components of all pairs within the radius."""
    nodes = meeting.rows["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for left, right in iter_pairs_within_radius(
        fingerprints[meeting.left],
        fingerprints[meeting.right],
        settings.radius,
        settings.tile_rows,
    ):
        roots = union_components(roots, meeting.left[left], meeting.right[right])
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]})
