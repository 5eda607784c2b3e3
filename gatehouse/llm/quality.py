"""Quality rules whose cutoffs keep the loss of good documents below a stated limit.

Every text is measured by its words and lines. Two base rules are fixed: too
few words, and too many words in repeated passages. Each further rule rejects
a document when a share, such as capitals among its characters, lies above a
cutoff, and reviewed labels decide that cutoff for each stratum (a language):

* The good documents of the stratum are a sample of all good ones there. A
  cutoff is safe if so few of them lie above it that, by the exact binomial
  distribution, a true share of lost good documents above ``LIMIT`` would
  hardly give so few.
* The chance of calling any unsafe cutoff safe, over all strata and rules
  together, is at most ``RISK``: it is divided by the number of tests
  (Bonferroni). The cutoffs of one rule are tested from the laxest to the
  strictest up to the first that fails, so their number costs nothing.
* Of the safe cutoffs, the one with the most right decisions counts. A stratum
  with too few labels to prove anything has no cutoff, and its documents are
  judged by the base rules alone.

Measures, labels and cutoffs are all DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.columns import let
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table

#: Fewest words, and most percent of words in repeated passages, of a document that passes the base rules.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Words in a passage that counts as repeated.
PASSAGE = 3
#: Most good documents of a stratum that one rule may reject, as a share, and the chance that any rule exceeds it.
LIMIT, RISK = 0.02, 0.05
#: Shares are compared in steps of one to this many.
STEPS = 100
SYMBOLS = "#*$%&|<>"
#: White space between words, as a class of characters.
_SPACE = r"\x20\x09-\x0D"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def _repeated_words(words: Column) -> Column:
    """Words in passages that occur twice or more."""
    last = F.size(words) - PASSAGE
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    passage = lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(PASSAGE))).alias("h"), i.alias("at"))

    def twins(found: Column) -> Column:
        """Places of the passages that stand beside an equal one in sorted order."""
        twin = lambda p, i: (F.get(found, i - 1)["h"] == p["h"]) | (F.get(found, i + 1)["h"] == p["h"])
        return F.transform(F.filter(found, twin), lambda p: p["at"])

    places = F.sort_array(let(F.sort_array(F.transform(starts, passage)), twins))
    # Passages overlap: each adds the words that lie behind the end of the one before.
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda acc, at: F.struct((acc["n"] + at + PASSAGE - F.greatest(acc["end"], at)).alias("n"), (at + PASSAGE).alias("end"))
    return F.aggregate(places, start, step, lambda acc: acc["n"])


def measure(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with its measures, all counts over the whole text.

    ``n_words`` (separated by ASCII white space), ``word_chars`` (code points in
    words), ``n_symbols`` (characters of ``SYMBOLS``), ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words in
    passages of three words found twice or more, the first included), ``n_lines``
    (lines with a word) and ``n_capitals`` (A to Z). A NULL text counts as empty;
    repeated rows are measured each. Passages are compared by 64-bit hashes.
    """
    own = F.struct(*(F.col(c) for c in keep)).alias("own")
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda kind: F.char_length(F.regexp_replace("text", f"[^{kind}]+", ""))
    split = docs.select(own, text.alias("text")).select(
        "own",
        F.filter(F.split("text", f"[{_SPACE}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
        count(SYMBOLS).alias("n_symbols"),
        count("A-Z").alias("n_capitals"),
    )
    found = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    return split.select("own.*", *(found[m].cast("long").alias(m) for m in MEASURES))


def base_failed() -> Column:
    """Whether a measured document fails the fixed rules."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _levels() -> Column:
    """``(rule, level)`` of a measured document: each rule's share in steps, rounded up, at most ``STEPS``."""
    shares = {
        "symbols": ("n_symbols", F.col("word_chars")),
        "capitals": ("n_capitals", F.col("word_chars")),
        "repeated words": ("n_repeat_words", F.col("n_words")),
        "repeated lines": ("n_dup_lines", F.col("n_lines")),
        "long words": ("word_chars", 20 * F.col("n_words")),
    }
    level = lambda part, whole: F.least(F.lit(STEPS), F.coalesce(F.ceil(F.try_divide(F.lit(STEPS) * F.col(part), whole)), F.lit(0))).cast("int")
    return F.array(*(F.struct(F.lit(rule).alias("rule"), level(*of).alias("level")) for rule, of in shares.items()))


def most_rejections(good: Column, limit: float, risk: Column) -> Column:
    """The most of ``good`` documents that a safe cutoff may reject; -1 if none is safe.

    The largest ``k`` for which a binomial variable of ``good`` draws with
    chance ``limit`` is at most ``k`` with a probability of no more than ``risk``.
    """
    odds = F.lit(limit / (1 - limit))
    start = F.struct(F.lit(-1).alias("k"), (good * F.log1p(F.lit(-limit))).alias("log_p"), F.lit(0.0).alias("sum"))

    def step(acc: Column, k: Column) -> Column:
        total = acc["sum"] + F.exp(acc["log_p"])
        following = acc["log_p"] + F.ln(odds * F.greatest(good - k, F.lit(1)) / (k + 1))
        return F.struct(F.when(total <= risk, k).otherwise(acc["k"]).alias("k"), following.alias("log_p"), total.alias("sum"))

    # Half of the distribution lies below its mean, so no k beyond the mean can do.
    counts = F.sequence(F.lit(0), F.ceil(good * limit).cast("int"))
    return F.aggregate(counts, start, step, lambda acc: acc["k"])


def safe_cutoffs(measured: DataFrame, stratum_col: str, good_col: str, limit: float = LIMIT, risk: float = RISK) -> DataFrame:
    """``(stratum, rule, cutoff, good, bad, good_lost, bad_caught)`` for each rule that has a useful safe cutoff.

    ``measured`` holds reviewed documents with their measures and a boolean
    ``good_col``; rows where it is NULL and those that fail the base rules are left out. A NULL
    stratum is a stratum of its own. A document is rejected when its level
    lies above ``cutoff``.
    """
    reviewed = measured.where(~base_failed() & F.col(good_col).isNotNull())
    rows = reviewed.select(F.col(stratum_col).alias("stratum"), F.col(good_col).alias("is_good"), F.inline(_levels()))
    at = rows.groupBy("stratum", "rule", "level").agg(F.count_if("is_good").alias("good_here"), F.count_if(~F.col("is_good")).alias("bad_here"))
    # At most STEPS + 1 rows for each stratum and rule from here on.
    all_levels = Window.partitionBy("stratum", "rule")
    above = all_levels.orderBy(F.desc("level"))
    sums = at.select(
        "stratum",
        "rule",
        (F.col("level") - 1).alias("cutoff"),
        F.sum("good_here").over(all_levels).alias("good"),
        F.sum("bad_here").over(all_levels).alias("bad"),
        F.sum("good_here").over(above).alias("good_lost"),
        F.sum("bad_here").over(above).alias("bad_caught"),
    )
    groups = sums.groupBy("stratum", "rule", "good", "bad").agg(F.collect_list(F.struct("cutoff", "good_lost", "bad_caught")).alias("cuts"))
    allowed = groups.withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))).withColumn(
        "allowed", most_rejections(F.col("good"), limit, F.lit(risk) / F.col("tests"))
    )
    gain = lambda c: c["bad_caught"] - c["good_lost"]
    safe = F.filter("cuts", lambda c: (c["good_lost"] <= F.col("allowed")) & (gain(c) > 0))
    best = F.array_max(F.transform(safe, lambda c: F.struct(gain(c), c["cutoff"].alias("cutoff"), c["good_lost"].alias("good_lost"), c["bad_caught"].alias("bad_caught"))))
    return allowed.withColumn("best", best).where("best IS NOT NULL").select("stratum", "rule", "best.cutoff", "good", "bad", "best.good_lost", "best.bad_caught")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str) -> DataFrame:
    """``measured`` with ``base_failed``, ``broken`` (names of the learned rules it breaks) and ``kept``.

    Columns of these names are replaced.
    """
    rules = cutoffs.groupBy(F.col("stratum").alias("__stratum")).agg(F.collect_list(F.struct("rule", "cutoff")).alias("__rules"))
    joined = measured.join(rules, measured[stratum_col].eqNullSafe(F.col("__stratum")), "left")
    over = F.filter(_levels(), lambda x: F.exists("__rules", lambda r: (r["rule"] == x["rule"]) & (x["level"] > r["cutoff"])))
    broken = F.when(F.col("__rules").isNull(), F.array().cast("array<string>")).otherwise(F.transform(over, lambda x: x["rule"]))
    return (
        joined.withColumns({"base_failed": base_failed(), "broken": broken})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .drop("__stratum", "__rules")
    )


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Which stored documents pass the quality rules; languages are the strata, cutoffs come from the reviewed documents."""
    shared_dir(spark)
    measured = measure(read_table(spark, root, "documents"), keep=("doc_id", "lang")).checkpoint(eager=True)
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = safe_cutoffs(measured.join(labels, "doc_id"), "lang", "good")
    return judge(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken"
    )
