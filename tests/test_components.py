"""Connected components against union-find, on shapes that converge slowly."""

from __future__ import annotations

import random

from emporium.operators.components import connected_components


def _union_find(links):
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


def _components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_chain_of_random_ids_hub_and_random_links(spark):
    draw = random.Random(4)
    ids = draw.sample(range(10**6), 2000)
    chain = list(zip(ids, ids[1:]))
    hub = [(2_000_000, 2_000_001 + i) for i in range(500)]
    sparse = [(draw.randrange(3_000_000, 3_000_400), draw.randrange(3_000_000, 3_000_400)) for _ in range(180)]
    links = chain + hub + sparse + [(None, 5), (7, 7), chain[0]]
    assert _components(spark, links) == _union_find(links)


def test_no_links(spark):
    assert _components(spark, []) == {}
