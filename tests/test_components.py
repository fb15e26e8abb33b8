"""Connected components against sequential union-find, on graphs the test
builds: long chains, stars, isolated pairs and random edge lists."""

import random

import pytest

from stayledger.operators.components import component_labels


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, link in edges:
        find(node)
        if link in first:
            a, b = find(node), find(first[link])
            parent[max(a, b)] = min(a, b)
        else:
            first[link] = node
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def _labels(spark, edges):
    df = spark.createDataFrame(edges, "node bigint, link string")
    return {r.node: r.label for r in component_labels(df, "node", "link").collect()}


def _chain(n, start=0):
    # Node i and i + 1 share link "c<i>"; the nodes are shuffled so the
    # smallest id sits in the middle of the chain.
    order = list(range(start, start + n))
    random.Random(n).shuffle(order)
    return [(order[i], f"c{start}-{i}") for i in range(n - 1)] + \
        [(order[i + 1], f"c{start}-{i}") for i in range(n - 1)]


def test_long_chain_is_one_component(spark):
    edges = _chain(300)
    assert _labels(spark, edges) == _union_find(edges)


def test_star_pairs_and_singletons(spark):
    edges = [(i, "hub") for i in range(50, 90)] + [(1, "p"), (2, "p"), (7, "alone")]
    assert _labels(spark, edges) == _union_find(edges)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(120), f"k{rng.randrange(90)}") for _ in range(150)] + _chain(40, start=500)
    assert _labels(spark, edges) == _union_find(edges)
