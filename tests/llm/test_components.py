"""Components of random graphs, chains and hubs against union-find."""

import random

from shelfwise.llm.components import connected_components


def _expected(edges):
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {(node, root(node)) for node in parent}


def test_components(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    hub = [(5000, i) for i in range(4900, 4990)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges = chain + hub + loose + loose[:9] + [(7000, 7000), (None, 3), (None, None)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({row.node for row in got})
    assert {(row.node, row.component) for row in got} == _expected(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
