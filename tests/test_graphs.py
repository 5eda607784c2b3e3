import numpy as np

from gatehouse.plans import graphs
from gatehouse.sources.tables import visit_log


def _rows(spark, root, cols):
    return [tuple(r) for r in visit_log(spark, root).select(*cols).collect()]


def test_components_match_union_find(spark, sf0001):
    rows = _rows(spark, sf0001, ["first_name", "last_name", "middle_initial", "uin"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, l, m, u in rows:
        if l is not None and u is not None:
            a, b = find(("v", f, l, m)), find(("u", u))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        uins = [n[1] for n in members if n[0] == "u"]
        visitors = [n[1:] for n in members if n[0] == "v"]
        for v in visitors:
            expected[v] = (min(uins), len(visitors))
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in graphs.visitor_components_job(spark, sf0001).collect()}
    assert got == expected


def test_host_rank_matches_dense_power_iteration(spark, sf0001):
    rows = _rows(spark, sf0001, ["first_name", "last_name", "middle_initial", "visitee_first_name", "visitee_last_name"])
    nodes = {}
    for f, l, m, hf, hl in rows:
        if l is not None:
            nodes.setdefault(("v", f, l, m), len(nodes))
        if hl is not None:
            nodes.setdefault(("h", hf, hl), len(nodes))
    n = len(nodes)
    w = np.zeros((n, n))
    for f, l, m, hf, hl in rows:
        if l is not None and hl is not None:
            a, b = nodes[("v", f, l, m)], nodes[("h", hf, hl)]
            w[a, b] += 1
            w[b, a] += 1
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        if out[i] > 0:
            p[i] = w[i] / out[i]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (p.T @ r + dangling / n)
    got = {(x[0], x[1]): x[2] for x in graphs.host_rank_job(spark, sf0001).collect()}
    hosts = {k: v for k, v in nodes.items() if k[0] == "h"}
    assert set(got) == {(k[1], k[2]) for k in hosts}
    for k, i in hosts.items():
        assert abs(got[(k[1], k[2])] - r[i]) < 1e-8
