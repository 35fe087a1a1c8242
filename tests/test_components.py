"""Connected components against a union-find over small made-up graphs."""

import random

from starmart.operators.components import connected_components


def _expected(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _run(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    rows = connected_components(edges, "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_with_odd_rows(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    pairs += [(7, 7), (None, 3), (4, None), (5, 9), (9, 5), (5, 9)]
    assert _run(spark, pairs) == _expected(pairs)


def test_long_chain_and_star(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(5000, 5000 + i) for i in range(1, 400)]
    assert _run(spark, chain + star) == _expected(chain + star)


def test_no_edges(spark):
    assert _run(spark, []) == {}
