"""Connected components on chains, hubs and random graphs."""

import random

from summa.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(150).selectExpr("(id * 37) % 151 as src", "((id + 1) * 37) % 151 as dst")
    rows = connected_components(edges).collect()
    assert len(rows) == 151 and {r.component for r in rows} == {0}


def test_random_graphs_match_a_search(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(7, i) for i in range(300, 340)]
    around = {}
    for a, b in pairs:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(around):
        todo = [node]
        while todo:
            if (at := todo.pop()) not in expected:
                expected[at] = node
                todo += around[at]
    nodes = spark.createDataFrame([(5000,), (7,)], "node long")
    rows = connected_components(spark.createDataFrame(pairs, "src long, dst long"), nodes).collect()
    found = {r.node: r.component for r in rows}
    loops = {a for a, b in pairs if a == b and around[a] == {a}}
    assert len(found) == len(rows) and found == {n: c for n, c in expected.items() if n not in loops} | {5000: 5000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
