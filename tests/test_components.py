"""Connected components against a plain union-find, on shapes that need many passes."""

from __future__ import annotations

import random

import pytest

from plexus.operators import components


def reachable_minimum(links):
    """Smallest reachable node of every linked node, by union-find."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in list(parent)}


def chain_with_two_minima(n):
    order = list(range(2, n))
    random.Random(5).shuffle(order)
    order = [0, *order[: n // 2], 1, *order[n // 2:]]
    return list(zip(order, order[1:]))


SHAPES = {
    "long chain": chain_with_two_minima(500),
    "rising chain": [(i, i + 1) for i in range(300)],
    "star around the largest node": [(1000, i) for i in range(400)],
    "many small groups": [(10 * i, 10 * i + j) for i in range(50) for j in range(1, 4)],
    "random": [(random.Random(i).randrange(400), random.Random(i + 999).randrange(400)) for i in range(300)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_labels_are_the_smallest_reachable_node(spark, shape, monkeypatch):
    passes = []
    cut = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: passes.append(1) or cut(df))
    links = SHAPES[shape]
    df = spark.createDataFrame(links + links[:5], "a BIGINT, b BIGINT")
    assert {r.node: r.component for r in components.connected_components(df).collect()} == reachable_minimum(links)
    assert len(passes) < 20


def test_no_links_give_no_labels(spark):
    df = spark.createDataFrame([(1, 1), (None, 2)], "a BIGINT, b BIGINT")
    assert components.connected_components(df).collect() == []
