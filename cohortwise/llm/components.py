"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from cohortwise.llm.skew import join_salted
from cohortwise.runtime import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``input_edges`` has bigint columns ``a`` and ``b``. The number of steps is polylogarithmic in the size of the
    largest component. The edge count never grows, and each step is materialised, so losing an executor requires
    recomputing at most one step.
    """
    edges = stage(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    for step in cycle((_large_star, _small_star)):
        nodes = stage(_aggregate_neighbours(edges))
        if nodes.filter("least < node AND weight > 1").isEmpty():
            break
        edges = stage(step(edges, nodes).distinct())
    return edges.withColumnRenamed("parent", "root")


def find_local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes`` - 1. The edges must fit in one task's memory."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree (``weight``) and the minimum id among itself and its neighbours (``least``)."""
    endpoints = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), count("*").alias("weight")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_salted(
        edges, nodes.withColumnRenamed("node", "parent"), "parent", spread_by="node"
    )
    return joined.selectExpr("node", "least AS parent")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined = join_salted(edges, nodes, "node", spread_by="parent")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
