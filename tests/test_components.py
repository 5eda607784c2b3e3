import random

from gatehouse.operators import graph
from gatehouse.operators.graph import bipartite_components, connected_components


def _groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(1)
    for nodes, links in ((40, 30), (300, 220), (60, 400)):
        pairs = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(links)]
        df = spark.createDataFrame([*pairs, (None, 1), (2, None)], "a long, b long")
        want = _groups([(a, b) for a, b in pairs if a != b])
        assert {r.node: r.component for r in connected_components(df).collect()} == want


def test_no_links(spark):
    df = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert connected_components(df).collect() == []


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    """1,000 keys, each linked to the next one in the order that spreads labels slowest."""
    rounds = []
    state = graph._state
    monkeypatch.setattr(graph, "_state", lambda e: rounds.append(1) or state(e))
    edges = [(f"v{i}", f"k{i:04d}") for i in range(1000)] + [(f"v{i}", f"k{i + 1:04d}") for i in range(999)]
    got = bipartite_components(spark.createDataFrame(edges, "node string, key string")).collect()
    assert {r.label for r in got} == {"k0000"} and len(got) == 1000
    assert len(rounds) <= 20
