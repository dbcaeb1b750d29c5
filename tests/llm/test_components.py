"""Tests for connected components, checked against a union-find reference implementation."""

import random
from itertools import pairwise

from socialmart.llm.components import find_component_roots
from tests.support import make_df, values


def brute_force_roots(edges) -> dict:
    """Map each non-root node to the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def test_finds_roots_of_path_and_star_graphs_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = [
        *pairwise(range(200)),
        *pairwise(random.Random(1).sample(range(1000, 1200), 200)),
        *[(9000, node) for node in range(2000, 2200)],
        *[(node, 3000) for node in range(3000, 3200)] * 2,
    ]
    edges_df = make_df(spark, "a BIGINT, b BIGINT", [*edges, (1, None), (None, None)])
    assert dict(values(find_component_roots(edges_df))) == brute_force_roots(edges)


def test_handles_string_nodes_and_empty_graph(spark):
    edges = make_df(spark, "a STRING, b STRING", [("é", "z"), ("😀", "é"), ("b", "a")])
    assert values(find_component_roots(edges)) == [("b", "a"), ("é", "z"), ("😀", "z")]
    assert values(find_component_roots(edges.limit(0))) == []
