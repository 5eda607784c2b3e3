import random

import pytest

from gatehouse.llm.toxicity import Grammar, fit, remove_toxic, score_texts
from tests.llm.helpers import babble, documents

INSULTS = ["blarg", "snorf"]  # made up for the test, as are all texts here


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(3)
    texts, toxic = [], []
    for i in range(600):
        words = babble(rng, rng.randrange(5, 80)).split()
        if bad := i % 5 == 0:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice([*INSULTS, "gronk" + rng.choice("abcdefgh") * 2]))
        texts.append(" ".join(words) + ".")
        toxic.append(int(bad))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    return docs, toxic, fit(docs, labels.where("doc_id < 400"))


def test_held_out_accuracy(learned):
    docs, toxic, grammar = learned
    got = {r.doc_id: r.predicted for r in score_texts(docs, grammar).collect()}
    held_out = range(400, 600)
    assert sum(got[i] == toxic[i] for i in held_out) / len(held_out) >= 0.98


def test_what_stands_around_an_insult_counts(learned):
    _, _, g = learned
    g.start()
    aimed, plain, denied, quoted = (g.weight(t) for t in ("You are a blarg.", "A blarg.", "You are not a blarg.", "He said blarg to you."))
    assert aimed > plain > denied > 0 and aimed > quoted > 0
    assert g.weight("I will hurt you.") > 0 == g.weight("It will hurt.") == g.weight("You. blargish waae")
    assert g.weight("A gronkxyz.") > 0  # an inflected form that was not in the labelled texts


def test_odd_rows(spark, learned):
    _, _, grammar = learned
    docs = documents(spark, [None, "", "You blarg, you snorf! " * 5000, "fine"], score="old", toxic=1)
    got = {r.doc_id: (r.score, r.predicted) for r in score_texts(docs, grammar).collect()}
    assert got[0] == got[1] == got[3] and got[0][1] == 0 and 0.99 < got[2][0] <= 1
    kept = remove_toxic(docs.union(docs), grammar)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 1, 3, 3]
    assert {r.score for r in kept.collect()} == {"old"}
    assert score_texts(docs.where("false"), grammar).collect() == []
    assert score_texts(docs, fit(docs, docs.where("false"))).where("predicted = 1").count() == 0


def test_scores_stay_between_0_and_1():
    g = Grammar({"x": 1.0}, {}, (1e9, 0.0, 0.0))
    g.start()
    assert 0 <= g.score("y") < 0.5 < g.score("x") <= 1
