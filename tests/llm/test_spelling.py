import random
from collections import Counter

import pytest

from gatehouse.llm import spelling
from tests.llm.helpers import documents


def one_error(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def invented(rng, n, letters="abcé", lengths=(2, 9)):
    """Invented words of few letters, so that many are near."""
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(*lengths))) for _ in range(n)})


@pytest.mark.parametrize("seed,letters,lengths", [(1, "ab", (1, 9)), (2, "abcé", (2, 8)), (3, "abcdefgh\U0001f44d", (3, 5)), (4, "a", (1, 40))])
def test_near_words_equal_brute_force(spark, seed, letters, lengths):
    words = invented(random.Random(seed), 400, letters, lengths)
    want = {(a, b) for a in words for b in words if one_error(a, b)}
    vocabulary = spark.createDataFrame([(w,) for w in words], "word string")
    # One shard, many shards, and blocks that split the words with an equal half.
    for shard_words in (100_000, 150, 7):
        got = [tuple(r) for r in spelling.near_words(vocabulary, shard_words).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße strasse STRASSE; naïve–naïve", "ABCDEF÷abcdef 一二三四五六 abcdef", None, "", "x" * 50_000 + " " + "x" * 50_000, "Éclair éclair"]
    got = {r.word: r.n for r in spelling.count_words(documents(spark, texts, word="old"), least_count=1).collect()}
    assert got == {"straße": 1, "strasse": 2, "abcdef÷abcdef": 1, "abcdef": 1, "x" * 50_000: 2, "Éclair": 1, "éclair": 1}


def by_definition(counts, factor):
    out = {}
    for w, n in counts.items():
        near = [(-counts[v], v) for v in counts if one_error(w, v)]
        best = min(near, default=None)
        ok = best is not None and -best[0] >= factor * n
        out[w] = (best[1] if ok else None, n, len(near), -best[0] if ok else None)
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return {(w, form, root(w), *rest) for w, (form, *rest) in out.items()}


def test_forms_and_roots(spark):
    rng = random.Random(6)
    words = invented(rng, 250, "abc", (6, 8))
    # Chains such as aaaaaa -> aaaaab -> aaaabb, each several times as frequent, and ties.
    counts = {w: rng.choice([5, 5, 6, 30, 31, 160, 900, 5000, 26_000]) for w in words}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.group_variants(vocabulary).collect()]
    assert len(got) == len(counts) and set(got) == by_definition(counts, 5)
    assert spelling.group_variants(vocabulary.where("false")).collect() == []


def test_texts_to_forms(spark):
    docs = documents(spark, ["necessary " * 40, "necesary. " * 5, "NECESARY", "unrelated " * 5])
    got = {r.word: (r.form, r.n) for r in spelling.group_variants(spelling.count_words(docs)).collect()}
    assert got == {"necessary": (None, 40), "necesary": ("necessary", 6), "unrelated": (None, 5)}
