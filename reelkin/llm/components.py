"""Connected components of an edge list, computed by contracting bounded batches of edges into a star forest."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from reelkin.limits import Limits
from reelkin.llm.frames import lookup_join
from reelkin.operators.skew import group_by_task
from reelkin.sources.scratch import discard, materialize, row_count

EDGE_SCHEMA = "node long, other long"


def connected_components(links: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows, where the component id is its smallest node, which is omitted.

    `links` is an edge list with two non-null id columns. In each iteration, every task contracts about
    `Limits.task_rows` edges into stars, then pointer jumping links each node to its grandparent. High-degree nodes
    only appear as parents, so they do not cause task skew.
    """
    edges = materialize(links.toDF("node", "other"))
    pending_edges = edges
    partition_cols = ["node", "other"]
    while True:
        num_tasks = max(math.ceil(row_count(edges) / Limits.of(links).task_rows), 1)
        star_edges = group_by_task(
            pending_edges, pmod(xxhash64(*partition_cols), lit(num_tasks)), num_tasks
        ).applyInArrow(_contract_edges, EDGE_SCHEMA)
        previous_edges = edges
        edges = materialize(star_edges.distinct() if num_tasks > 1 else star_edges)
        discard(previous_edges)
        if num_tasks == 1 or _is_star_forest(edges):
            return materialize(edges.toDF("node", "component"))
        parents = edges.groupBy("node").agg(F.min("other")).toDF("other", "parent")
        with_grandparents = lookup_join(edges, parents, "other", "left")
        pending_edges = with_grandparents.select(
            "node", coalesce("parent", "other").alias("other")
        )
        partition_cols = ["node"]


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Link each non-root node to the smallest node in its component, given edges as parallel `src` and `dst` arrays."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes[root] != nodes
    return pa.table({"node": nodes[is_child], "other": nodes[root][is_child]})


def _contract_edges(links: pa.Table) -> pa.Table:
    return build_star_edges(links["node"].to_numpy(), links["other"].to_numpy())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether the edges form a star forest: no node has two parents, or both a parent and a child."""
    endpoints = links.select("node", lit(1).alias("is_child")).union(
        links.select("other", lit(0))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return node_stats.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()
