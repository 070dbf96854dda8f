"""Tests for connected components and value inheritance against pure Python reference implementations."""

import random

from mailweave.operators.graphs import find_connected_components, inherit_ancestor_value
from tests.support import row_multiset


def reference_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {
        (node, min(component)): 1
        for node, component in components.items()
        if node != min(component)
    }


def reference_ancestor_lookup(nodes, start):
    node, visited = start, []
    while node in nodes and node not in visited:
        parent, value = nodes[node]
        if value is not None:
            return value, node, len(visited)
        visited.append(node)
        node = parent
    return None, None, None


def test_connected_components_match_reference_on_chain_star_and_random_edges(
    spark, like_a_cluster
):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1100)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        (5000, 5000),
    ]
    edges_df = spark.createDataFrame(edges * 2, "one bigint, other bigint")
    assert row_multiset(
        find_connected_components(edges_df, edges_in_memory=10)
    ) == reference_components(edges)


def test_value_inheritance_handles_long_chains_and_cycles(spark, like_a_cluster):
    chain = {node: (node + 1, None) for node in range(40)} | {40: (0, "far")}
    cycle = {
        50: (51, None),
        51: (52, None),
        52: (50, None),
        53: (50, None),
        54: (54, None),
    }
    trees = {
        "deep": chain
        | cycle
        | {60: (99, None), 61: (None, None), 62: (63, None), 63: (0, "")},
        "other": {0: (1, None), 1: (None, "near"), 2: (40, None)},
    }
    rows = [
        (tree, node, *rest)
        for tree, nodes in trees.items()
        for node, rest in nodes.items()
    ]
    nodes_df = spark.createDataFrame(
        rows, "tree string, node bigint, parent bigint, value string"
    )
    assert row_multiset(inherit_ancestor_value(nodes_df, ["tree"])) == {
        (tree, node, *reference_ancestor_lookup(nodes, node)): 1
        for tree, nodes in trees.items()
        for node in nodes
    }
