"""Connected components of an edge list, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lariat.limits import Limits
from lariat.operators.joins import salted_join
from lariat.workspace import pin, pin_columns, ship_package

_CELLS_PER_LINK = 16


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find within a task. Both `roots` and the result map each node to the smallest member of its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace `column` for each `node` with the minimum over its connected component in `edges` (`node`, `other`).

    `nodes` has one row per node. Both DataFrames are read more than once, so they should be materialised with `pin`.
    """
    members = pin(
        connected_components(edges).join(nodes.select("node", column), "node")
    )
    minima = members.groupBy("component").agg(F.min(column).alias("_minimum"))
    node_minima = salted_join(
        members, minima, ["component"], n_facts=members.count()
    ).select("node", "_minimum")
    return (
        nodes.join(node_minima, "node", "left")
        .withColumn(column, F.coalesce("_minimum", column))
        .drop("_minimum")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component`, an arbitrary representative, for each node with an edge to another node.

    In each iteration, every node merges into the neighbour with the lowest hash. This removes a constant fraction
    of the nodes for any graph shape, so even long chains need only O(log n) iterations. High-degree nodes are
    pre-aggregated before each shuffle and salted in each join to limit skew. Once the remaining edge count fits
    in a single task, the computation finishes there.
    """
    max_local_edges = Limits.of(edges.sparkSession).cells_per_task // _CELLS_PER_LINK
    edges = edges.select("node", "other").where("node != other")
    steps = []
    while (n_edges := edges.count()) > (max_local_edges if steps else 0):
        leaders = pin(_select_leaders(edges, seed=len(steps)))
        steps.append((leaders, 2 * n_edges))
        # A checkpoint would inherit the joins' size estimate, whose digit count multiplies with every iteration.
        edges = pin_columns(_contract_edges(edges, n_edges, leaders), "links")

    ship_package(edges.sparkSession)
    components = edges.coalesce(1).mapInArrow(
        _local_components, "node long, component long"
    )
    for leaders, max_nodes in reversed(steps):
        leader_components = components.withColumnRenamed("node", "leader")
        components = salted_join(
            leaders, leader_components, ["leader"], "left", max_nodes
        )
        components = components.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(rank_endpoint("node"), rank_endpoint("other")).alias("first")
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("end"), min_endpoint
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min_by("first.node", "first.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, n_edges: int, leaders: DataFrame) -> DataFrame:
    for _ in ("node", "other"):
        edges = salted_join(edges, leaders, ["node"], n_facts=n_edges).selectExpr(
            "other AS node", "leader AS other"
        )
    canonical = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return canonical.distinct()


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["other"]]), return_inverse=True
        )
        roots = union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
