"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import aggregate_by_key, stage

EDGES_PER_TASK = 1_000_000
POINTER_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it. Root nodes are omitted.

    ``edges`` has the long columns ``left`` and ``right``. Each iteration contracts a bounded subset of the edges in
    every task, then points each node's larger neighbours at its smallest one. This converges in a logarithmic number
    of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Edges are partitioned by
    their larger endpoint, so a large component is spread across all tasks.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("component")
    pointers = stage(edges.select(*endpoints))
    while True:
        n_partitions = max(1, math.ceil(pointers.count() / links_per_task))
        partitioned_df = (
            pointers.repartition(n_partitions, "node")
            if n_partitions > 1
            else pointers.coalesce(1)
        )
        contracted_df = partitioned_df.mapInArrow(_contract_edges, POINTER_SCHEMA)
        if n_partitions == 1:
            return stage(contracted_df)
        pointers = stage(contracted_df.distinct())
        if _is_star_forest(pointers):
            return pointers
        pointers = stage(_jump_pointers(pointers))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to the smallest node reachable within that partition."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["component"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_root_mask = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "component": nodes[root][non_root_mask]}
    )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = pointers.select(
        F.posexplode(F.array("component", "node")).alias("points", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return node_stats.filter("points = 1 AND links > 1").isEmpty()


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    min_parents = aggregate_by_key(pointers, "node", F.min("component")).toDF(
        "component", "onward"
    )
    joined_df = pointers.join(min_parents, "component", "left")
    return joined_df.select(
        "node", F.coalesce("onward", "component").alias("component")
    ).distinct()
