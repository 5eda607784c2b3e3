import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from gatehouse.llm import language_model as lm
from gatehouse.llm.recurrent import GatedNetwork
from tests.llm.helpers import babble, documents


def test_probabilities_of_all_next_entries_sum_to_one():
    net = GatedNetwork(classes=3, width=4, hidden=5)
    for before in ([], [3, 7], list(range(12)) * 4):  # the last one crosses windows
        rest = net.log_probabilities([np.array([*before, e]) for e in range(12)])
        have = net.log_probabilities([np.array(before, int)])[0] if before else 0.0
        assert np.exp(rest - have).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_equal_differences():
    """The steps of one window against numeric differences of its likelihood."""
    net = GatedNetwork(classes=3, width=4, hidden=5)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    rng = np.random.default_rng(2)
    sequences = [rng.integers(0, 12, n) for n in (9, 4, 1, 20)]
    found = {}
    net._step = lambda name, g, rate, rows=slice(None): found.setdefault(name, (g, rows))
    net.learn(sequences, 0.1)
    for name, (g, rows) in found.items():
        whole = np.zeros_like(net.p[name])
        whole[rows] = g
        for at in rng.integers(0, whole.size, 12):
            old, ends = net.p[name].flat[at], []
            for d in (1e-3, -1e-3):
                net.p[name].flat[at] = old + d
                ends.append(-net.log_probabilities(sequences).sum())
            net.p[name].flat[at] = old
            assert whole.flat[at] == pytest.approx((ends[0] - ends[1]) / 2e-3, abs=2e-3)


def texts():
    """Two made-up languages: the words of a text tell which words can follow."""
    rng, out = random.Random(4), []
    for i in range(400):
        own = babble(rng, rng.randrange(5, 120), 60)
        out.append(own if i % 2 else own.replace("w", "Z"))
    return out


def test_counts_and_base_score_equal_their_definition_and_the_model_is_better(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 70)  # so that some words are looked up by the join
    rows = [*texts(), None, "", "never seen words", "ZAAA\tzaaa  zaaa\n"]
    train, docs = rows[:300], documents(spark, rows, word="x", c=1, row=2)
    model, counts = lm.fit(docs.where("doc_id < 300").select("text"))
    c = Counter(w for t in train for w in [*t.lower().split(), None])
    total, every = sum(c.values()), log10(sum(c.values()) + len(c) + 1)
    got = {r.doc_id: r for r in lm.score_texts(docs, model, counts).collect()}
    assert model.total == total and len(got) == len(rows)
    for i, t in enumerate(rows):
        tokens = [*(t or "").lower().split(), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in c for w in tokens))
        assert got[i].base_score == pytest.approx(sum(log10(c[w] + 1) - every for w in tokens))
        assert got[i].score < 0
    held_out = range(300, 400)
    assert sum(got[i].score for i in held_out) > 0.9 * sum(got[i].base_score for i in held_out)
    assert lm.score_texts(docs.where("false"), model, counts).collect() == []
    assert lm.score_texts(docs.union(docs), model, counts).count() == 2 * len(rows)


def test_no_training_documents(spark):
    docs = documents(spark, ["a b", None])
    model, counts = lm.fit(docs.where("false").select("text"))
    assert [r.base_score for r in lm.score_texts(docs, model, counts).collect()] == [0.0, 0.0]
