"""Connected components against union-find, over made-up random graphs."""

import random

import pytest

from adlens.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    linked = {x for u, v in edges if u != v for x in (u, v)}
    return {(x, find(x)) for x in linked}


def _found(spark, edges):
    return sorted(map(tuple, connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))


def test_two_parents_of_one_child_are_joined(spark):
    edges = [(1, 11), (1, 13), (2, 13), (2, 12)]
    assert _found(spark, edges) == [(n, 1) for n in (1, 2, 11, 12, 13)]


@pytest.mark.parametrize("seed", range(3))
def test_many_small_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(100 * g + rng.randrange(n), 100 * g + rng.randrange(n))
             for g in range(200) for n in [rng.randrange(2, 12)] for _ in range(rng.randrange(1, 12))]
    assert _found(spark, edges) == sorted(_union_find(edges))


def test_no_links(spark):
    assert _found(spark, []) == []
    assert _found(spark, [(3, 3)]) == []
