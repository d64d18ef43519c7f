"""Test connected components, roots, PageRank and co-occurring pairs against brute-force results."""

import itertools
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from emberlake.operators.cooccurrence import find_cooccurring_pairs
from emberlake.operators.graph import connected_components, find_roots, pagerank
from tests.support import rows, table


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = list(itertools.pairwise(range(200)))
    star = [(leaf, 1000) for leaf in range(1001, 1100)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    members = defaultdict(set)
    edges_df = table(spark, chain + star + ring + [(3000, 3000)], "a long, b long")
    for node, component in rows(connected_components(edges_df)):
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    expected = [set(range(200)), set(range(1000, 1100)), {2000, 2001, 2002}]
    assert sorted(members.values(), key=min) == expected


def test_find_roots_handles_long_chain_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (200, 201), (201, 202), (202, 200), (300, 301), (301, 200)]
    roots_df = find_roots(table(spark, chain + cycles, "node long, parent long"))
    assert rows(roots_df) == [(*edge, 0, edge[0]) for edge in chain] + [
        (*edge, None, None) for edge in cycles
    ]


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5), (2, 4, 2), (3, 2, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(6):
        scores = (
            0.85 * scores @ (weights / weights.sum(axis=1, keepdims=True)) + 0.15 / 5
        )
    result_df = pagerank(
        table(spark, edges, "source int, target int, weight long"), iterations=6
    )
    assert dict(rows(result_df)) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_cooccurrence_counts_are_exact_when_one_basket_contains_all_items(spark):
    rng = Random(5)
    data = [(rng.randrange(30), rng.randrange(25)) for _ in range(120)]
    data += [(item, 99) for item in range(40)]
    baskets = defaultdict(set)
    for item, basket in data:
        baskets[item].add(basket)
    pairs = itertools.combinations(sorted(baskets), 2)
    pair_counts = {(a, b): len(baskets[a] & baskets[b]) for a, b in pairs}
    expected = [
        (a, b, count, len(baskets[a]), len(baskets[b]))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    result_df = find_cooccurring_pairs(
        table(spark, data, "thing int, bag int"), "thing", ["bag"]
    )
    assert rows(result_df) == expected
