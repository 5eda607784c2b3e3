import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import quality
from tests.llm.helpers import babble, documents


def measured(text):
    """The measures by definition."""
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_capitals": sum("A" <= c <= "Z" for c in text),
    }


def odd_texts():
    rng = random.Random(4)
    parts = ["a", "b", "ab ", " ", "\n", "\t", "\r\n", "\x0b", "\xa0", "É", "👍", "#", "<b>", "A B ", "\x1f", " "]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", " \n ", "a a a", "a a a a", "x\nx\n \n \nx", "Wort " * 20_000, babble(rng, 30_000, 60), "x" * 100_000, *mixed]


def test_measures_equal_their_definition(spark):
    texts = odd_texts()
    rows = quality.measure(documents(spark, texts, words="old", own=1, n_words=7)).orderBy("doc_id").collect()
    assert [{m: r[m] for m in quality.MEASURES} for r in rows] == [measured(t) for t in texts]


def test_most_rejections_is_the_exact_binomial_bound(spark):
    def by_definition(n, p, risk):
        p, risk, total, k = Fraction(p), Fraction(risk), Fraction(0), -1
        while (total := total + math.comb(n, k + 1) * p ** (k + 1) * (1 - p) ** (n - k - 1)) <= risk:
            k += 1
        return k

    sizes = [0, 1, 10, 148, 149, 150, 400]
    df = spark.createDataFrame([(n,) for n in sizes], "n long")
    for limit, risk in [(0.02, 0.05), (0.1, 0.001), (0.3, 0.2)]:
        got = df.select("n", quality.most_rejections(F.col("n"), limit, F.lit(risk)).alias("k")).collect()
        assert {r.n: r.k for r in got} == {n: by_definition(n, limit, risk) for n in sizes}


def reviewed(spark, rows):
    """Made-up reviewed documents: (stratum, good, symbols in a hundred characters)."""
    full = [(s, g, 100, 1000, x * 10, 0, 0, 10, 0) for s, g, x in rows]
    return spark.createDataFrame(full, "lang string, good boolean, " + ", ".join(f"{m} long" for m in quality.MEASURES))


def test_cutoffs_are_the_best_safe_ones(spark):
    rng = random.Random(8)
    rows = [("xx", True, rng.choice([0, 0, 0, 1, 2, 5])) for _ in range(1500)] + [("xx", True, 30)] * 3 + [("xx", False, rng.randrange(3, 60)) for _ in range(300)]
    rows += [(None, True, 0)] * 700 + [(None, False, 9)] * 50  # a stratum without a name
    rows += [("few", True, 0)] * 40 + [("few", False, 50)] * 40  # too few to prove anything
    found = {(r.stratum, r.rule): r for r in quality.safe_cutoffs(reviewed(spark, rows), "lang", "good").collect()}
    assert {k for k in found} == {("xx", "symbols"), (None, "symbols")}
    cut = found["xx", "symbols"]
    lost = lambda c: sum(g and x > c for s, g, x in rows if s == "xx")
    caught = lambda c: sum(not g and x > c for s, g, x in rows if s == "xx")
    assert (cut.good_lost, cut.bad_caught) == (lost(cut.cutoff), caught(cut.cutoff)) and cut.good_lost <= 0.02 * cut.good
    allowed = spark.range(1).select(quality.most_rejections(F.lit(cut.good), quality.LIMIT, F.lit(quality.RISK / 15))).first()[0]
    safe = [c for c in range(100) if lost(c) <= allowed]
    assert caught(cut.cutoff) - lost(cut.cutoff) == max(caught(c) - lost(c) for c in safe)
    assert found[None, "symbols"].bad_caught == 50


def test_true_losses_exceed_the_limit_hardly_ever(spark):
    """Strata drawn from one known distribution: a cutoff that truly loses more than the limit is rarely chosen."""
    rng = random.Random(21)
    # 2.5 in 100 good documents have 40 symbols: rejecting them is unsafe at a limit of 2 in 100.
    rows = [(f"s{s}", True, 40 if rng.random() < 0.025 else 0) for s in range(60) for _ in range(1200)]
    rows += [(f"s{s}", False, 40) for s in range(60) for _ in range(200)]
    assert quality.safe_cutoffs(reviewed(spark, rows), "lang", "good").count() == 0


def test_rules_apply_in_their_stratum_only(spark):
    rng = random.Random(5)
    words = lambda n, mark="": " ".join(w + mark for w in babble(rng, n, 5000).split())
    rows = [(i, "en", words(60), True) for i in range(800)] + [(1000 + i, "en", words(60, "%%"), False) for i in range(60)]
    rows += [(2000, "de", words(60, "%%"), None), (2001, None, words(60, "%%"), None), (2002, "en", words(60, "%%"), None)]
    rows += [(2003, "en", None, None), (2003, "en", None, None), (2004, "en", words(30) + " tick tock tack" * 40, None), (None, "en", words(60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, good boolean")
    found = quality.measure(docs, keep=("doc_id", "lang", "good"))
    judged = quality.judge(found, quality.safe_cutoffs(found, "lang", "good"), "lang").collect()
    assert len(judged) == len(rows)
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judged}
    assert all(kept[i] == (False, i < 800) for i in [*range(800), *range(1000, 1060)])
    assert [kept[i] for i in (2000, 2001, 2002, 2003, 2004, None)] == [(False, True), (False, True), (False, False), (True, False), (True, False), (False, True)]
    assert all("symbols" in r.broken for r in judged if r.doc_id == 2002)


def test_empty_tables(spark):
    docs = documents(spark, ["a"], lang="en").where("false").withColumn("good", F.lit(True))
    found = quality.measure(docs, keep=("doc_id", "lang", "good"))
    cutoffs = quality.safe_cutoffs(found, "lang", "good")
    assert cutoffs.count() == 0 and quality.judge(found, cutoffs, "lang").count() == 0
    alone = quality.measure(documents(spark, ["w" + "x y z" * 30], lang="en"), keep=("doc_id", "lang"))
    assert quality.judge(alone, cutoffs, "lang").count() == 1
