"""Distributed connected components using local contraction.

Each round merges every node into its neighbour with the lowest random priority, which removes a constant
fraction of the nodes regardless of topology (Łącki, Mirrokni and Włodarczyk, 2018). Skew from high-degree
nodes is handled by map-side aggregation before the shuffle and by salting the joins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from cardsieve.functions.shipping import register_module_by_value
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has a neighbour in ``edges_df`` (a, b) with the smallest id in its ``component``.

    Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored. The graph is
    contracted until at most ``edges_per_task`` edges remain, which a single task then resolves with union-find.
    """
    return _compute_components(edges_df, edges_per_task, round_no=0)


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each 0-indexed node over the undirected edges ``src``-``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _compute_components(
    edges_df: DataFrame, edges_per_task: int, round_no: int
) -> DataFrame:
    edges_df = staged(
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges_df.count() <= edges_per_task:
        return staged(
            edges_df.coalesce(1).mapInArrow(
                _union_find, "node bigint, component bigint"
            )
        )

    neighbours_df = edges_df.selectExpr(
        "a", "b", "explode(array(a, b)) AS node"
    ).selectExpr("node", "explode(array(a, b)) AS hub")
    hubs_df = staged(
        neighbours_df.groupBy("node").agg(
            min_by("hub", xxhash64(lit(round_no), "hub")).alias("hub")
        )
    )
    for endpoint in "ab":
        edges_df = (
            join_lookup(edges_df, hubs_df.toDF(endpoint, "hub"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    hub_roots_df = _compute_components(edges_df, edges_per_task, round_no + 1).toDF(
        "hub", "root"
    )

    node_roots_df = staged(
        join_lookup(hubs_df, hub_roots_df, ["hub"], "left").selectExpr(
            "node", "nvl(root, hub) AS root"
        )
    )
    component_ids_df = staged(
        node_roots_df.groupBy("root").agg(F.min("node").alias("component"))
    )
    return staged(join_lookup(node_roots_df, component_ids_df, ["root"]).drop("root"))


def _union_find(batches):
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        node_ids, endpoints = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        roots = min_reachable_nodes(len(node_ids), *np.split(endpoints, 2))
        yield pa.record_batch({"node": node_ids, "component": node_ids[roots]})
