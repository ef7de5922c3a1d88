"""Connected components of an edge DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
)

from termbook.llm.support.executors import Batches, map_batches
from termbook.llm.support.frames import join_spread, store

EDGE_SCHEMA = "node long, root long"

_EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``root``) edge list to the minimum node ID in its component.

    Roots are omitted from the ``node`` column. Each iteration connects a node's other neighbours to its
    smallest neighbour, applies pointer jumping, and contracts the edges within each task. The number of
    iterations is logarithmic in the length of the longest path.
    """
    nodes = _group_edges_by_node(edges)
    # Converged once every component is a star: no node has two parents, or both a parent and a child.
    is_unresolved = size("parents") + least("count", lit(1)) > 1
    while not nodes.filter(is_unresolved).isEmpty():
        nodes = _group_edges_by_node(_compress_paths(nodes))
    return nodes.filter(col("root").isNotNull()).select("node", "root")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges that connect each non-root node directly to the minimum node ID in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_child], "root": node_ids[roots[is_child]]}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(pending).columns)
        )

    def contract_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= _EDGES_PER_CONTRACTION:
                yield contract(pending)
                pending = []
        if pending:
            yield contract(pending)

    return map_batches(edges.select("node", "root"), contract_partition, EDGE_SCHEMA)


def _group_edges_by_node(edges: DataFrame) -> DataFrame:
    """Return each node's ``parents``, its minimum parent as ``root``, and the ``count`` of edges from its children.

    Each contraction adds at most one parent per node, regardless of how many children the node has.
    """
    parent_row = struct(col("root").alias("node"), lit(None).cast("long").alias("root"))
    endpoints = _contract_edges(edges).select(
        inline(array(struct("node", "root"), parent_row))
    )
    nodes = endpoints.groupBy("node").agg(
        collect_set("root").alias("parents"),
        count_if(col("root").isNull()).alias("count"),
    )
    return store(nodes.withColumn("root", array_min("parents")), "links")


def _compress_paths(nodes: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent, or to that parent's minimum parent if any."""
    children = nodes.filter(col("root").isNotNull())
    nodes_to_reparent = array_append(array_remove("parents", col("root")), col("node"))
    edges = children.select(explode(nodes_to_reparent).alias("node"), "root")
    parent_lookup = children.select(
        col("node").alias("root"), col("root").alias("parent")
    )
    counts = nodes.select(col("node").alias("root"), "count")
    joined = join_spread(edges, parent_lookup, "root", "node", "left", counts)
    return joined.select("node", coalesce("parent", "root").alias("root"))
