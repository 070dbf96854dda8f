"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.operators.skew import HotKeys, salted_join
from mailweave.workspace import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def find_connected_components(
    edges: DataFrame,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    `edges` has two bigint columns. The result has ``node`` and ``parent``, with no rows for the
    root nodes. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Between iterations, each task also contracts the
    components within its partition, `edges_in_memory` edges at a time, which eliminates most
    iterations. `store` checkpoints an iteration to shared storage.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        links = links.filter(F.col("node") != F.col("parent")).distinct()
        links = store(_contract_local_components(links, edges_in_memory))
        if _is_star_forest(links):
            return links
        hot_nodes = HotKeys.find(_symmetrize_edges(links), ["node"])
        links = _small_star(store(_large_star(links, hot_nodes)), hot_nodes)


def inherit_ancestor_value(nodes: DataFrame, tree_keys: Sequence[str]) -> DataFrame:
    """Fill each node's null ``value`` from its nearest ancestor that has one.

    `nodes` has one row per `tree_keys` and ``node``, with ``parent`` and ``value``. The result
    has ``value``, the ``source`` node that provides it and the distance to it in ``hops``. All
    three are null if the path ends or enters a cycle before reaching a value.

    Uses pointer jumping: each iteration doubles the search distance of unresolved nodes. Stops when
    an iteration finds no value, since distances are contiguous and none can be further away.
    """
    has_value = F.col("value").isNotNull()
    is_pending = ~has_value & F.col("source").isNotNull()
    iterations = [
        materialize(
            nodes.select(
                *tree_keys,
                "node",
                "value",
                F.when(has_value, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("source"),
                F.when(has_value, 0).otherwise(1).alias("hops"),
            )
        )
    ]
    while True:
        finished = [states.filter(~is_pending) for states in iterations[:-1]]
        current = reduce(DataFrame.unionByName, [*finished, iterations[-1]])
        resolved_count, pending_count = (
            iterations[-1].agg(F.count_if(has_value), F.count_if(is_pending)).first()
        )
        if not resolved_count or not pending_count:
            return current.withColumns(
                {name: F.when(has_value, F.col(name)) for name in ("source", "hops")}
            )
        iterations.append(
            materialize(
                _jump_pointers(iterations[-1].filter(is_pending), current, tree_keys)
            )
        )


def _jump_pointers(
    pending_nodes: DataFrame, states: DataFrame, tree_keys: Sequence[str]
) -> DataFrame:
    """Advance each pending node's ``source`` pointer to its source's source, summing the hops."""
    pointers = pending_nodes.select(
        *tree_keys, "node", F.col("source").alias("at"), "hops"
    )
    targets = states.filter(F.col("source").isNotNull()).select(
        *tree_keys,
        F.col("node").alias("at"),
        "value",
        "source",
        F.col("hops").alias("more_hops"),
    )
    joined = salted_join(
        pointers, targets, [*tree_keys, "at"], "left", spread_by=["node"]
    )
    total_hops = F.col("hops") + F.col("more_hops")
    return joined.select(
        *tree_keys, "node", "value", "source", total_hops.alias("hops")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = edges.select("node", F.col("parent").alias("neighbour"))
    return forward.union(edges.select("parent", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    children = edges.select(F.col("parent").alias("node"), F.col("node").alias("child"))
    joined = hot_nodes.join(
        children, min_parents, ["node"], "left", spread_by=["child"]
    )
    return joined.select(
        F.col("child").alias("node"), F.coalesce("smallest", "node").alias("parent")
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = hot_nodes.join(edges, min_parents, ["node"], spread_by=["parent"])
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))


def _contract_local_components(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def build_stars(chunks: list[np.ndarray]) -> pa.RecordBatch:
        nodes, node_indices = np.unique(np.hstack(chunks), return_inverse=True)
        endpoints = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        has_parent = nodes[root] != nodes
        return pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
        )

    def contract_partition(batches):
        chunks, buffered_count = [], 0
        for batch in batches:
            batch_edges = np.stack([column.to_numpy() for column in batch.columns])
            for start in range(0, batch.num_rows, edges_in_memory):
                chunks.append(batch_edges[:, start : start + edges_in_memory])
                buffered_count += chunks[-1].shape[1]
                if buffered_count >= edges_in_memory:
                    yield build_stars(chunks)
                    chunks, buffered_count = [], 0
        if chunks:
            yield build_stars(chunks)

    return edges.mapInArrow(contract_partition, "node bigint, parent bigint")
