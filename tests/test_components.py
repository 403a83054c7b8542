"""Tests for connected components against a union-find reference implementation."""

import random
from itertools import pairwise

from ledgerstar.operators.components import connected_components
from ledgerstar.session import create_small_dataframe
from tests.support import to_sorted_tuples


def union_find(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return sorted((node, find_root(node)) for node in parents)


def test_matches_union_find_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *[(2999, node) for node in range(2000, 2500)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)],
        (-1, -1),
        (1, 0),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert to_sorted_tuples(components_df) == union_find(edges)


def test_empty_graph_returns_no_components(spark):
    assert (
        to_sorted_tuples(
            connected_components(create_small_dataframe(spark, [], "a long, b long"))
        )
        == []
    )
