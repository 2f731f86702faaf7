"""Find near-duplicate vectors with cross-polytope LSH, verifying candidates by exact cosine similarity.

Exact duplicates are merged before hashing. The first pass shuffles only short sketches; a full vector is shuffled
only to the buckets where its sketch has a candidate match. Pairs are verified in tiles within each task and are never
materialised as rows: for each vector, a task returns its link count and one link that keeps its component connected.

A dense cluster of near-duplicates would produce quadratically many pairs in its buckets. Its members are instead
verified against the cluster centre, which proves that they form a clique, and within buckets they are compared only
with vectors outside the cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.functions.numeric import is_finite, null_to_zero
from lariat.llm.balls import NO_BALL, Balls
from lariat.llm.components import union_components, with_component_minimum
from lariat.llm.cross_polytope import (
    SKETCH_BITS,
    CrossPolytope,
    max_hamming_distance,
    normalize_rows,
)
from lariat.llm.labelled import collect_sample
from lariat.llm.meetings import SlicePair, TaskSizes, compare_within_buckets
from lariat.llm.texts import split_bytes, flatten_bytes, map_chunks
from lariat.operators.joins import lookup_join, salted_join
from lariat.workspace import pin

_TILE_ROWS = 256
_MIN_CLUSTER_SIZE = 4
_HASH_SCHEMA = "probes array<long>, sketch binary, ball long"
_LIKELY = "node long, position int"
_LINKS = "node long, other long, n_links long"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for the cosine similarity search.

    Attributes:
        threshold: the minimum cosine similarity for two vectors to be linked.
        recall: the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
            Tables are added as the data grows, so the target holds at any scale.
        n_probes: the number of buckets a vector probes per table, including its primary bucket.
        bucket_rows: the maximum expected number of unrelated vectors per bucket; hashes are added to meet it.
        crowd_sample_rows: the maximum sample size for detecting dense clusters of near-duplicates. This only
            saves comparisons: a cluster that the sample misses goes through the regular search.
        tasks: the number of vectors per task.
        seed: the random seed for the rotations.
    """

    threshold: float = 0.93
    recall: float = 0.999
    n_probes: int = 3
    bucket_rows: int = 512
    crowd_sample_rows: int = 2048
    tasks: TaskSizes = TaskSizes()
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    within: str | None = None,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors` (`vec_id`, `embedding`).

    `n_links` counts the other directly linked rows, `component_id` is the smallest id in the connected component,
    and `kept` is true if that is the row's own id. Vectors are compared only if they have the same dimension and the
    same value in the `within` column. A row has no links if its `within` value is null, or if its vector is null,
    empty, zero or has a null or non-finite element. Duplicate rows link to each other; a row with a null id is
    never kept.
    """
    scope = F.col(within) if within else F.lit(0)
    is_valid = F.coalesce(
        scope.isNotNull() & _is_finite_nonzero(F.col("embedding")), F.lit(False)
    )
    digests = [
        F.xxhash64(F.lit(name), "usable", "scope", "embedding").alias(name)
        for name in _DIGEST_COLUMNS
    ]
    rows = vectors.select(
        "vec_id", "embedding", scope.alias("scope"), is_valid.alias("usable")
    ).select("*", *digests)
    members = pin(rows.select("vec_id", *_DIGEST_COLUMNS))

    grouped = rows.where("usable").groupBy(*_DIGEST_COLUMNS, "scope", "embedding")
    deduped = grouped.agg(
        F.min("vec_id").alias("component_id"), F.count("*").alias("n_copies")
    )
    deduped = pin(deduped.withColumn("node", F.monotonically_increasing_id()))
    links = pin(_find_links(deduped, config))
    totals = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = with_component_minimum(
        deduped.drop("scope", "embedding"), links, "component_id"
    )
    nodes = nodes.join(totals, "node", "left").withColumn(
        "n_links", null_to_zero("n_links") + F.col("n_copies") - 1
    )
    linked = pin(
        nodes.where("n_links > 0").select(*_DIGEST_COLUMNS, "n_links", "component_id")
    )

    result = salted_join(
        members, linked, _DIGEST_COLUMNS, "left", members.count()
    ).select(
        "vec_id",
        null_to_zero("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)


def _find_links(deduped: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return links (`node`, `other`) that span each component, with partial `n_links` counts to sum per node."""
    scope = F.xxhash64("scope", F.size("embedding")).alias("scope")
    scope_sizes = deduped.groupBy(scope).agg(
        F.count("*").alias("n"), F.max(F.size("embedding")).alias("length")
    )
    n_vectors, largest_scope = scope_sizes.agg(
        null_to_zero(F.sum("n")), F.max(F.struct("n", "length"))
    ).first()
    max_scope_size, dim = largest_scope or (0, 1)
    family = CrossPolytope.sized_for(
        max_scope_size / config.bucket_rows,
        dim,
        config.threshold,
        config.recall,
        config.n_probes,
        config.seed,
    )
    balls = _find_dense_balls(deduped, n_vectors, config)
    hashes = map_chunks(
        F.col("embedding"),
        partial(_hash_vectors, family=family, balls=balls),
        _HASH_SCHEMA,
        2**17,
    )
    hashed = pin(
        deduped.select("node", "n_copies", "embedding", scope, hashes.alias("hashes"))
    )
    hashed = hashed.withColumn(
        "clique",
        F.when(F.col("hashes.ball") != NO_BALL, F.xxhash64("scope", "hashes.ball")),
    )
    links = _bucket_links(hashed, n_vectors, family, config)
    return links.unionByName(_clique_links(hashed)) if balls.centres else links


def _find_dense_balls(
    deduped: DataFrame, n_vectors: int, config: CosineSearchConfig
) -> Balls:
    """Find balls around the clusters estimated from a sample to be large enough to fill a cell on their own."""
    sample = collect_sample(
        deduped.select("embedding"), config.crowd_sample_rows, config.seed
    )["embedding"]
    min_size = max(
        _MIN_CLUSTER_SIZE, config.tasks.cell_rows * len(sample) / max(n_vectors, 1)
    )
    return Balls.around_crowds(
        (matrix for _, matrix in _group_by_dimension(sample.combine_chunks())),
        config.threshold,
        min_size,
    )


def _clique_links(hashed: DataFrame) -> DataFrame:
    """Return the links among vectors in the same scope and ball, which are counted without pairwise comparison."""
    members = hashed.where("clique IS NOT NULL").select("node", "n_copies", "clique")
    cliques = pin(
        members.groupBy("clique").agg(
            F.min("node").alias("other"), F.sum("n_copies").alias("n_members")
        )
    )
    return lookup_join(members, cliques, ["clique"]).selectExpr(
        "node", "other", "n_members - n_copies AS n_links"
    )


def _bucket_links(
    hashed: DataFrame, n_vectors: int, family: CrossPolytope, config: CosineSearchConfig
) -> DataFrame:
    """Return the links between vectors that share a bucket but not a clique."""
    probe = F.col("hashes.probes")[F.col("position")]
    key_cols = [
        F.xxhash64("scope", probe).alias("bucket"),
        "position",
        "node",
        "clique",
    ]

    n_positions = family.n_tables * family.n_probes
    exploded = hashed.withColumn("position", F.explode(F.lit(list(range(n_positions)))))
    prefilter = partial(
        _filter_by_sketch_distance, family=family, threshold=config.threshold
    )
    n_rows = n_vectors * n_positions
    hits = compare_within_buckets(
        exploded.select(*key_cols, "hashes.sketch"),
        n_rows,
        config.tasks,
        prefilter,
        _LIKELY,
    )
    hits = pin(hits.groupBy("node").agg(F.collect_set("position").alias("positions")))

    candidates = pin(hashed.join(hits, "node")).withColumn(
        "position", F.explode("positions")
    )
    candidate_vectors = candidates.select(
        *key_cols, "n_copies", "scope", "hashes.probes", "embedding"
    )
    verify = partial(_verified_links, family=family, threshold=config.threshold)
    return compare_within_buckets(
        candidate_vectors, candidate_vectors.count(), config.tasks, verify, _LINKS
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(-1, dim)


def _hash_vectors(vectors: pa.Array, family: CrossPolytope, balls: Balls) -> pa.Array:
    """Compute each vector's probe buckets (ordered by table), sketch and ball id."""
    probes = np.zeros((len(vectors), family.n_tables * family.n_probes), np.int64)
    sketches = np.zeros((len(vectors), SKETCH_BITS // 8), np.uint8)
    ball_ids = np.zeros(len(vectors), np.int64)
    for rows, matrix in _group_by_dimension(vectors):
        ball_ids[rows] = balls.numbers(matrix)
        probes[rows], sketches[rows] = family.buckets(matrix).reshape(
            len(rows), -1
        ), family.sketches(matrix)
    probe_lists = pa.FixedSizeListArray.from_arrays(
        probes.ravel(), probes.shape[1]
    ).cast(pa.list_(pa.int64()))
    packed = split_bytes(
        sketches.ravel(), np.arange(len(vectors) + 1) * sketches.shape[1]
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [probe_lists, packed, ball_ids], ["probes", "sketch", "ball"]
    )


def _filter_by_sketch_distance(
    meeting: SlicePair, family: CrossPolytope, threshold: float
) -> pa.Table:
    """Return the rows whose sketch is within the Hamming distance bound of another sketch in the same bucket."""
    bits = np.unpackbits(
        flatten_bytes(meeting.rows["sketch"].combine_chunks())[0]
    ).reshape(-1, SKETCH_BITS)
    signs = 2 * bits.astype(np.float32) - 1
    is_candidate = np.zeros(len(bits), bool)
    min_dot_product = SKETCH_BITS - 2 * max_hamming_distance(threshold)
    for query, target in _iter_similar_pairs(
        meeting, family, [(np.arange(len(signs)), signs)], min_dot_product
    ):
        is_candidate[query] = is_candidate[target] = True
    return meeting.rows.select(["node", "position"]).filter(is_candidate)


def _verified_links(
    meeting: SlicePair, family: CrossPolytope, threshold: float
) -> pa.Table:
    columns = ("node", "n_copies", "scope", "position")
    node, n_copies, scope, position = (
        meeting.rows[name].to_numpy() for name in columns
    )
    probes = (
        pc.list_flatten(meeting.rows["probes"])
        .to_numpy()
        .reshape(-1, family.n_tables, family.n_probes)
    )
    roots = np.arange(len(node))
    n_links = np.zeros(len(node), np.int64)
    unit_vectors = (
        (rows, normalize_rows(matrix))
        for rows, matrix in _group_by_dimension(
            meeting.rows["embedding"].combine_chunks()
        )
    )
    for query, target in _iter_similar_pairs(meeting, family, unit_vectors, threshold):
        same_scope = scope[query] == scope[target]
        query = query[same_scope]
        target = target[same_scope]
        # A pair can collide in several tables and in both directions. Count only its first collision.
        for table in range(family.n_tables):
            query_table = position[query] // family.n_probes
            forward_hit = (probes[query, table] == probes[target, table, :1]).any(
                axis=1
            )
            reverse_hit = (probes[target, table] == probes[query, table, :1]).any(
                axis=1
            )
            already_counted = (table < query_table) & (forward_hit | reverse_hit)
            already_counted |= (
                (table == query_table) & reverse_hit & (node[query] > node[target])
            )
            query = query[~already_counted]
            target = target[~already_counted]
        np.add.at(n_links, query, n_copies[target])
        np.add.at(n_links, target, n_copies[query])
        roots = union_components(roots, query, target)
    has_links = n_links > 0
    return pa.table(
        {
            "node": node[has_links],
            "other": node[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _iter_similar_pairs(
    meeting: SlicePair,
    family: CrossPolytope,
    matrices: Iterable[tuple[np.ndarray, np.ndarray]],
    min_dot_product: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, target) row indices, one tile at a time, for pairs whose dot product meets `min_dot_product`.

    A pair is considered when the query probes the target's primary bucket. Each of the `matrices` comes with its
    row indices in ascending order; only rows of the same matrix are compared. Pairs within a clique are skipped.
    """
    clique = pc.coalesce(meeting.rows["clique"], meeting.rows["node"]).to_numpy()
    bucket = meeting.rows["bucket"].to_numpy()
    is_primary = meeting.rows["position"].to_numpy() % family.n_probes == 0
    left, right = (
        side[np.argsort(bucket[side])] for side in (meeting.left, meeting.right)
    )
    directions = (
        [(left, right)] if meeting.is_mirrored else [(left, right), (right, left)]
    )
    for rows, matrix in matrices:
        for probing, probed in directions:
            queries = probing[np.isin(probing, rows)]
            targets = probed[np.isin(probed, rows) & is_primary[probed]]
            for start in range(0, len(queries), _TILE_ROWS):
                tile = queries[start : start + _TILE_ROWS]
                in_range = targets[
                    (bucket[targets] >= bucket[tile[0]])
                    & (bucket[targets] <= bucket[tile[-1]])
                ]
                dot_products = (
                    matrix[np.searchsorted(rows, tile)]
                    @ matrix[np.searchsorted(rows, in_range)].T
                )
                is_candidate = (bucket[tile, None] == bucket[in_range]) & (
                    clique[tile, None] != clique[in_range]
                )
                query, target = np.nonzero(
                    is_candidate & (dot_products >= min_dot_product)
                )
                yield tile[query], in_range[target]
