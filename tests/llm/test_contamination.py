import random
import re

from gatehouse.llm.contamination import WINDOW, contamination, remove_contaminated, remove_passages
from tests.llm.helpers import babble, documents


def split(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items):
    """Every window of every item against every position of every document."""
    out = []
    for text in docs:
        have, hit, found = split(text), set(), set()
        for item, passage in items:
            w = split(passage)
            n = min(WINDOW, len(w))
            for s in range(len(w) - n + 1) if n else []:
                for at in range(len(have) - n + 1):
                    if have[at : at + n] == w[s : s + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        out.append((len(have), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(have)))
    return out


def tables(spark):
    rng = random.Random(2)
    items = [(i, babble(rng, n)) for i, n in enumerate([13, 14, 30, 12, 3, 1, 0, 40])]
    items += [(8, None), (9, "waae É-x waai, WAAO!"), (10, items[2][1]), (None, babble(rng, 15))]
    passages = [t for _, t in items if t]
    docs = [None, "", "...", "É x", passages[0], passages[2].upper().replace(" ", ", "), babble(rng, 2000, 9000) + " " + passages[2]]
    for _ in range(60):
        words = babble(rng, rng.randrange(1, 80)).split()
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages).split()
            cut = rng.randrange(len(p))
            words[rng.randrange(len(words)) : 0] = p[cut:] if rng.random() < 0.3 else p
        docs.append(" ".join(words))
    return docs, items, spark.createDataFrame(items, "item_id long, text string")


def test_equals_brute_force(spark, monkeypatch):
    docs, items, benchmark = tables(spark)
    want = brute(docs, [(i, t) for i, t in items if i is not None])
    table = documents(spark, docs, id="a", h=1, w="b", items="c", at=3)
    for most in (10**6, 0):  # by broadcast and by shuffle
        monkeypatch.setattr("gatehouse.llm.contamination.BROADCAST_WINDOWS", most)
        got = contamination(table, benchmark.where("item_id IS NOT NULL")).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in got] == want
    assert 5 < sum(w[3] for w in want) < len(want) - 5


def test_items_without_id_still_count_as_hits(spark):
    docs, items, benchmark = tables(spark)
    text = items[-1][1]
    (row,) = contamination(documents(spark, [text]), benchmark.where("item_id IS NULL")).collect()
    assert (row.n_hit, row["items"], row.contaminated) == (15, [], True)


def test_repeated_rows_empty_tables_and_removal(spark):
    rng = random.Random(4)
    passage, clean = babble(rng, 20), babble(rng, 30, 9000)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, [clean, f"{clean} -- {passage}, {clean}", None], lang="xx")
    twice = docs.union(docs)
    assert sorted(r.n_hit for r in contamination(twice, benchmark).collect()) == [0, 0, 0, 0, 20, 20]
    assert {r.n_hit for r in contamination(docs, benchmark.where("false")).collect()} == {0}
    assert contamination(docs.where("false"), benchmark).collect() == []
    assert sorted(r.doc_id for r in remove_contaminated(twice, benchmark).collect()) == [0, 0, 2, 2]
    cut = {r.doc_id: r.text for r in remove_passages(docs, benchmark).collect()}
    assert cut == {0: clean, 1: f"{clean}, {clean}", 2: None}


def test_only_the_rows_with_the_passage_are_changed_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(5)
    passage, clean = babble(rng, 20), babble(rng, 30, 9000)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(i, t) for i in (None, 7) for t in (clean, passage, None)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in remove_contaminated(docs, benchmark).collect()} == {(i, t) for i in (None, 7) for t in (clean, None)}
    cut = remove_passages(docs, benchmark).collect()
    assert len(cut) == 6 and {(r.doc_id, r.text) for r in cut} == {(i, t) for i in (None, 7) for t in (clean, "", None)}
