import numpy as np
import pytest

from gatehouse.llm import vector_links
from gatehouse.llm.vector_links import link_vectors, plan_tables, same_step
from tests.llm.helpers import union_find


def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for size in (1, 1, 2, 5, 40, 120):
        centre = rng.standard_normal(16)
        rows += [centre + rng.standard_normal(16) * s for s in rng.uniform(0.02, 0.35, size)]
    rows += [rows[3]] * 30 + [rows[3] * 2, -rows[3]]
    return [list(map(float, r)) for r in rows]


@pytest.mark.parametrize("block", [2048, 16])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    monkeypatch.setattr(vector_links, "MISS", 1e-9)
    rows = vectors()
    bad = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    v = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (v @ v.T >= 0.95) & ~np.eye(len(v), dtype=bool)
    groups = union_find(range(len(v)), zip(*map(np.ndarray.tolist, np.nonzero(links))))
    want = [(i, int(links[i].sum()), groups[i], groups[i] == i) for i in range(len(v))]
    want += [(len(rows) + i, 0, len(rows) + i, True) for i in range(len(bad))]
    df = spark.createDataFrame([(i, e, "x") for i, e in enumerate(rows + bad)], "vec_id long, embedding array<double>, id string")
    got = link_vectors(df)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert links.sum() > 1000
    assert link_vectors(df.where("false")).collect() == []


def test_tables_reach_the_wanted_recall_at_the_threshold():
    for n in (100, 10**5, 10**9):
        k, tables = plan_tables(n, 0.95)
        assert 1 - (1 - same_step(0.1**0.5) ** k) ** tables >= 0.999
    assert plan_tables(10**9, 0.95)[1] < 400
