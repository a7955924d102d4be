"""Connected components against a plain union-find."""

import random

from docstream.operators.components import connected_components


def _expected(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent if find(x) != x}


def test_chains_hubs_and_scattered_links(spark):
    draw = random.Random(5)
    chain = [(n, n + 1) for n in range(100, 160)]
    hub = [(1000, n) for n in range(1001, 1400)] + [(7, 1399)]
    scattered = [(draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(140)]
    links = [*chain, *hub, *scattered, (5, 5)]
    draw.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row["node"]: row["component"] for row in found} == _expected(links)
    assert len(found) == len(_expected(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
