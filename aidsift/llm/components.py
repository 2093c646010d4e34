"""Connected components, both distributed over an edge DataFrame and in memory within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from aidsift.cluster import materialize
from aidsift.operators.joins import find_hot_keys, lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component_id``.

    The component id is the smallest reachable node, which is itself omitted from the output. Each
    iteration hooks every node to its smallest neighbor and moves all edges up one level (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components") until only star graphs
    remain. A long chain takes a logarithmic number of iterations. Each iteration is checkpointed,
    and hot keys are salted.
    """
    edges = _canonicalize_edges(edges_df)
    while True:
        endpoints = edges.selectExpr(
            "stack(2, child, true, parent, false) AS (node, is_child)"
        )
        nodes = endpoints.groupBy("node").agg(
            (F.max("is_child") & (count("*") > 1)).alias("is_inner")
        )
        if not nodes.filter("is_inner").count():
            return edges.toDF("node", "component_id")
        hot_keys = find_hot_keys(endpoints, "node")
        min_parents = edges.groupBy("child").agg(F.min("parent"))
        for join_key, salt_col in (("child", "parent"), ("parent", "child")):
            edges = lookup_join(
                edges,
                min_parents.toDF(join_key, f"{join_key}_up"),
                join_key,
                salt_by=salt_col,
                hot=hot_keys,
            )
        src = when(col("parent") == col("child_up"), col("child"))
        edges = _canonicalize_edges(
            edges.select(
                src.otherwise(col("child_up")), coalesce("parent_up", "parent")
            )
        )


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, orienting edges from larger ``child`` to smaller ``parent``."""
    pairs = edges_df.toDF("one", "other").filter("one <> other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    return materialize(edges.distinct())
