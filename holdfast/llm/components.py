"""Distributed connected components for graphs of any size.

Alternating small-star and large-star operations (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) contract each component into a star rooted at its smallest node. The small-star step is extended to a union-find
over all edges in a task, which eliminates most iterations.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, pmod, xxhash64

from holdfast.operators.joins import salted_join
from holdfast.storage.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 250_000


def connected_components(
    df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Edges are undirected and may be duplicated; self-loops and edges with a null
    endpoint are ignored. Each iteration is checkpointed, so losing an executor costs at most one iteration.
    """
    valid_df = (
        df.toDF("one", "other")
        .selectExpr("bigint(one)", "bigint(other)")
        .filter("one != other")
    )
    edges = valid_df.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    while True:
        edges = materialize(edges.distinct())
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        sharded_df = edges.withColumn("task", pmod(xxhash64("node"), lit(num_tasks)))
        edges = materialize(
            sharded_df.groupBy("task").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if num_tasks == 1:
            return edges

        parents_df = materialize(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        )
        joined_df = materialize(
            salted_join(edges, parents_df, ["root"], row_key=["node"])
        )
        num_edges, num_updated = joined_df.agg(count("*"), count("parent")).first()
        if not num_updated and num_edges == parents_df.count():
            return edges
        edges = joined_df.select("node", coalesce("parent", "root").alias("root"))


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a minimal set: one edge from each non-root node to its component's smallest node."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = indices[: len(src)]
    right = indices[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
        ["node", "root"],
    )
