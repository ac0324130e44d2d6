"""Distributed connected components over an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tablewright.llm.shuffles import salted_join, materialize_and_cleanup
from tablewright.llm.workers import map_batches
from tablewright.sources.scratch import release

EDGES_PER_SHARD = 250_000
EDGE_SCHEMA = "node long, root long"


def connected_components(
    pairs_df: DataFrame, shard_links: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return a materialized (node, root) table, where root is the component's smallest node id.

    ``pairs_df`` is an edge list with two id columns. Nodes that are their own root are omitted.

    Edges point from larger to smaller node ids. Each iteration contracts shards of about
    ``shard_links`` edges into stars, then applies pointer jumping (redirecting each edge to its
    target's parent), so the number of iterations is logarithmic. Edges are sharded by their larger
    endpoint, where a contracted high-degree node has only one edge per shard.
    """
    edges = materialize_and_cleanup(
        map_batches(pairs_df.toDF("node", "root"), _compute_star_edges, EDGE_SCHEMA)
    )
    n_shards = max(1, math.ceil(edges.count() / shard_links))
    next_edges = edges
    while True:
        sharded_edges = next_edges.withColumn(
            "shard", pmod(xxhash64("node"), lit(n_shards))
        )
        star_edges = materialize_and_cleanup(
            sharded_edges.groupBy("shard").applyInArrow(_contract_shard, EDGE_SCHEMA)
        )
        release(edges)
        edges = star_edges
        if _is_star_forest(edges):
            return edges
        parents_df = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        next_edges = salted_join(
            edges, parents_df, "root", spread_by="node", how="left"
        )
        next_edges = next_edges.select("node", coalesce("onward", "root").alias("root"))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place using vectorized union-find.

    ``roots[i]`` is the smallest index in the set containing ``i``.
    """
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _compute_star_edges(edges: pa.RecordBatch | pa.Table) -> dict:
    endpoints = np.concatenate(
        [column.to_numpy() for column in (edges["node"], edges["root"])]
    )
    nodes, node_indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    merge_roots(roots, *np.split(node_indices, 2))
    is_leaf = nodes[roots] != nodes
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}


def _contract_shard(shard: pa.Table) -> pa.Table:
    return pa.table(_compute_star_edges(shard))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has a total degree of 1."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("is_own", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_own").alias("has_own"), count("*").alias("n")
    )
    return degrees_df.filter("has_own = 1 AND n > 1").count() == 0
