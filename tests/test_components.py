"""Connected components on deep, dense and odd graphs."""

from __future__ import annotations

import random

from impressa.operators.components import connected_components


def brute_force(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def result(spark, links):
    rows = connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_a_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    links = list(zip(order, order[1:]))
    assert set(result(spark, links).values()) == {0}


def test_random_graphs_repeats_nulls_and_self_links(spark):
    rnd = random.Random(3)
    links = [(rnd.randrange(-40, 400), rnd.randrange(-40, 400)) for _ in range(230)]
    links += links[:20] + [(7, 7), (None, 3), (5, None), (900, 901), (901, 900)]
    assert result(spark, links) == brute_force(links)


def test_no_links(spark):
    assert result(spark, []) == {}
