"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Keys, tokens and passwords are long runs of mixed characters, but so are
numbers, addresses, identifiers and file paths. Every such run is a candidate,
and so is all that has an issuer's format or is assigned to a word that names
a secret, as passwords can be short or plain words.
A key in an issuer's format is always a secret. A forest judges all others by
their length, how likely their characters follow each other in the words of
the corpus, how much of them is made of such words, whether they look like a
path, and the words beside them. It is trained on labelled findings: candidates
with a verdict, from a review or from :func:`label_findings`, which labels the
clear cases of a corpus.

Everything runs as DataFrame operations and Spark ML, without Python workers.
"""

from __future__ import annotations

from collections import Counter
from math import log10
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.columns import let
from gatehouse.sources.tables import read_table

#: Characters beside a candidate that are looked at.
BESIDE = 40
#: Most labelled findings that train the forest, those with the lowest hashes.
TRAINING_ROWS = 20_000
MASK = "[SECRET]"
#: A word is ordinary if at least one in so many words of the corpus is this one, so there are at most so many.
ORDINARY_SHARE = 50_000

#: Formats of keys as their issuers publish them, wherever no letter or digit adjoins.
ISSUED = r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_(?:live|test)_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_.-]*)(?![A-Za-z0-9])"
#: Words that name a secret right before it.
NAMING = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|auth|bearer)"
#: What stands between such a word and the value assigned to it; with the word it fits into ``BESIDE``.
ASSIGN = r"[\"'`]?\s{0,12}[=:]{1,2}>?\s{0,12}[\"'`]?"
#: An assigned value: all between quotes, or all up to white space, a closing quote or the next parameter, without the punctuation of the sentence.
_VALUE = r"(?:(?<=\")[^\"\s][^\"\n]*(?=\")|(?<=')[^'\s][^'\n]*(?=')|(?<=`)[^`\s][^`\n]*(?=`)|[^\s\"'`=>]\S*?(?=[.,;:)\]}\"'`]{0,3}(?:\s|\z)|[\"'`]\W|[&,;]\w{1,40}[=:]))"
#: A run of 12 or more characters of keys, with a digit, that begins and ends where such characters do.
_RUN = r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*+[0-9])[A-Za-z0-9+/_.@-]{12,}+=*+"
#: A candidate: a value assigned to a naming word, whatever its characters and length, a key in an issued format, or a run.
#: The short looks back for a word and for a sign of assignment spare most words the long one for the naming word.
CANDIDATE = rf"(?<![A-Za-z0-9])(?=\S)(?:(?<!\w\s)(?<=[=:]>?\s{{0,12}}[\"'`]?)(?<=(?:{NAMING}){ASSIGN}){_VALUE}|(?=[Agxse]){ISSUED}|{_RUN})"
#: Words that name a password, which people may choose to be a plain word.
PASSWORD = r"(?i)(pass(word|wd|phrase)?|pwd)"
#: Code instead of a value: an empty value, a call, an element, or an attribute of something.
CODE = r"^(?i)(none|null|nil|true|false|undefined)$|^[A-Za-z_][\w.]*[(\[]|^[a-z_]+(\.[a-z_]+)+$"
#: A word of running text: between white space or the marks of a sentence, and not assigned to anything.
_WORD = r"(?<!\S)(?<![=:]\s)\p{L}++(?![^\s.,;:!?)])"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

FEATURES = [
    "length", "digits", "uppers", "lowers", "signs", "changes", "distinct", "hex", "covered", "ordinary", "likely", "slashes", "dots", "at_sign", "code", "named", "password", "assigned", "quoted", "digits_before",
]


class Words(NamedTuple):
    """The ordinary words of a corpus, and how likely each letter follows another in them (log10, 27 by 27, 0 for any other character)."""

    ordinary: list[str]
    follows: list[float]


class Judge(NamedTuple):
    """A trained forest with the words that its features were computed from."""

    forest: RandomForestClassificationModel
    words: Words


def ordinary_words(docs: DataFrame, text_col: str = "text") -> Words:
    """The words that make up at least 1 in ``ORDINARY_SHARE`` of all words of all texts, lower-cased."""
    counts = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(_WORD), F.lit(0))).alias("word")).groupBy("word").count()
    counts = counts.groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = {r.word: r.n for r in counts.where(F.col("n") * ORDINARY_SHARE >= total).collect()}
    pairs: Counter[tuple[int, int]] = Counter()
    for word, n in found.items():
        codes = [_LETTERS.find(c) + 1 for c in f" {word} "]
        for pair in zip(codes, codes[1:]):
            pairs[pair] += n
    firsts = [sum(pairs[a, b] for b in range(27)) for a in range(27)]
    return Words(sorted(found), [log10((pairs[a, b] + 1) / (firsts[a] + 27)) for a in range(27) for b in range(27)])


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, row, place, value, before, after, gap_before, gap_after)``: every candidate with what stands beside it.

    ``row`` tells the rows of ``docs`` apart, also where they repeat an id or
    have none; ``place`` counts the candidates of a text from 0. The gaps are how
    many characters of ``before`` and ``after`` belong to no other candidate.
    """
    text = F.col(text_col)
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    found = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.monotonically_increasing_id().alias("row"), values.alias("values"), F.when(F.size(values) > 0, F.split(text, CANDIDATE)).alias("gaps")
    ).where(F.size("values") > 0)
    # Gap i stands before value i. Short values can stand close together, so what is beside one can span several others.
    ends = found.withColumns(
        {
            "tails": F.transform("values", lambda v, i: F.right(F.concat(F.get("gaps", i), v), F.lit(BESIDE))),
            "heads": F.transform("values", lambda v, i: F.left(F.concat(v, F.get("gaps", i + 1)), F.lit(BESIDE))),
        }
    )
    places = F.transform(
        "values",
        lambda v, i: F.struct(
            i.alias("place"),
            v.alias("value"),
            F.right(F.concat(F.array_join(F.slice("tails", F.greatest(i - BESIDE, F.lit(0)) + 1, F.least(i, F.lit(BESIDE))), ""), F.get("gaps", i)), F.lit(BESIDE)).alias("before"),
            F.left(F.concat(F.get("gaps", i + 1), F.array_join(F.slice("heads", i + 2, F.lit(BESIDE)), "")), F.lit(BESIDE)).alias("after"),
            F.least(F.length(F.get("gaps", i)), F.lit(BESIDE)).alias("gap_before"),
            F.least(F.length(F.get("gaps", i + 1)), F.lit(BESIDE)).alias("gap_after"),
        ),
    )
    return ends.select("id", "text_hash", "row", F.inline(places))


def _count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _ordinary(word: Column, words: Words) -> Column:
    return word.isin(words.ordinary) if words.ordinary else F.lit(False)


def _likely(value: Column, words: Words) -> Column:
    """Mean log10 probability of each character after the one before it."""
    codes = F.transform(F.split(F.lower(value), ""), lambda c: F.when(c == "", 0).otherwise(F.position(c, F.lit(_LETTERS))))
    table = F.array(*map(F.lit, words.follows))
    steps = let(codes, lambda c: F.zip_with(c, F.slice(c, F.lit(2), F.size(c)), lambda a, b: F.get(table, a * 27 + F.coalesce(b, F.lit(0)))))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) / F.length(value)


def with_features(found: DataFrame, words: Words) -> DataFrame:
    """Add the forest's inputs to candidates."""
    v, n = F.col("value"), F.length("value").cast("double")
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(v, "[0-9]+", "9"), "[A-Z]+", "A"), "[a-z]+", "a")
    share = lambda pattern: _count(v, pattern) / n
    parts = F.regexp_extract_all(v, F.lit(r"\p{Lu}?\p{Ll}{2,}|\p{Lu}{3,}"), F.lit(0))
    known = F.filter(parts, lambda p: _ordinary(F.lower(p), words))
    return found.withColumns(
        {
            "length": n,
            "digits": share("[0-9]"),
            "uppers": share("[A-Z]"),
            "lowers": share("[a-z]"),
            "signs": share("[^A-Za-z0-9]"),
            "changes": (F.length(kinds) - 1) / n,
            "distinct": F.size(F.array_distinct(F.split(v, ""))) / n,
            "hex": v.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
            "covered": F.length(F.array_join(known, "")) / n,
            "ordinary": F.forall(F.split(F.lower(v), "[ _.-]+"), lambda p: _ordinary(p, words)).cast("double"),
            "likely": _likely(v, words),
            "slashes": _count(v, "/"),
            "dots": _count(v, r"\."),
            "at_sign": _count(v, "@"),
            "code": (~before.rlike("[\"'`]$") & v.rlike(CODE)).cast("double"),
            "named": before.rlike(NAMING + ASSIGN + "$").cast("double"),
            "password": before.rlike(PASSWORD + ASSIGN + "$").cast("double"),
            "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
            "quoted": (before.rlike(r"[\"'`]$") & after.rlike(r"^[\"'`]")).cast("double"),
            "digits_before": before.rlike(r"[0-9)+][ -]?$").cast("double"),
        }
    )


def label_findings(found: DataFrame, words: Words) -> DataFrame:
    """Candidates that are clear cases, with the forest's inputs and ``label``: 1 for a secret, 0 for a false positive.

    A secret has an issuer's format, or is assigned to a word that names a
    secret. Code and, but for passwords, ordinary words in that place are false
    positives; so are an address, a number, a path, and plain words with a number
    elsewhere. All others have no label and are left out, also a plain word
    after a colon, which can be a password or prose.
    """
    v, before = F.col("value"), F.coalesce("before", F.lit(""))
    prose = before.rlike(r":\s+$") & v.rlike("^[A-Za-z]?[a-z]*$")
    plain = v.rlike(r"@|^[0-9+./_-]+$|^[./]|^[a-z]+(/[A-Za-z0-9._-]+)+$|^[A-Za-z]{3,}[._-]?[0-9]{1,4}[.]?$|^([A-Za-z]+[-_.])+[0-9]{0,4}$|\.[a-z]{2,4}$")
    word = (F.col("ordinary") == 1) & (F.col("password") == 0)
    label = F.when(v.rlike(ISSUED), 1.0).when((F.col("code") == 1) | (F.col("named") == 1) & word & ~prose, 0.0)
    label = label.when((F.col("named") == 1) & ~prose, 1.0).when(plain & (F.col("named") == 0), 0.0)
    return with_features(found, words).withColumn("label", label).where("label IS NOT NULL")


def _varied(findings: DataFrame) -> DataFrame:
    """Findings and, for each assigned secret, what else could stand in its place.

    A corpus may hold one kind of secret only. So the forest also sees them
    short and without digits, as passwords and without quotes, and what is none:
    code, and a word of the text where no password is named.
    """
    v, before = F.col("value"), F.col("before")
    letters = F.translate(v, "0123456789", "qzxjkvwypg")
    word = F.regexp_extract(F.concat_ws(" ", "after", "before"), r"(?<!\S)[a-z]{2,}(?!\S)", 0)
    secret, is_password = F.lit(1.0), F.col("password")
    kinds = [(v, secret), (letters, secret), (F.left(v, 3 + F.length(v) % 7), secret), (F.left(letters, 5 + F.length(v) % 7), secret), (word, is_password)]
    code = F.when(~before.rlike("[\"'`]$"), F.concat(word, F.lit("."), word))
    values = F.array(*(F.struct(value.alias("value"), label.alias("label")) for value, label in [*kinds, (code, F.lit(0.0))]))
    befores = F.array(
        F.struct("before", "password"),
        F.struct(F.regexp_replace(before, ASSIGN + "$", "=").alias("before"), "password"),
        F.struct(F.regexp_replace(before, NAMING + ASSIGN + "$", "password=").alias("before"), F.lit(1.0).alias("password")),
    )
    named = findings.where("named = 1 AND label = 1").select("value", "after", F.inline(befores))
    more = named.select("before", "after", F.inline(values)).where("value NOT IN ('', '.')")
    return findings.select("value", "before", "after", "label").unionByName(more)


def train(findings: DataFrame, words: Words) -> Judge | None:
    """A forest from ``(value, before, after, label)`` findings, or None if they hold one kind only."""
    bounded = findings.select("value", "before", "after", "label").orderBy(F.xxhash64("value", "before"), "value", "before", "after").limit(TRAINING_ROWS).checkpoint()
    sizes = {r["label"]: r["count"] for r in bounded.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    # Both kinds weigh the same, however rare secrets are.
    weight = F.when(F.col("label") == 1, F.lit(1 / sizes[1.0])).otherwise(F.lit(1 / sizes[0.0])) * sum(sizes.values())
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=5, weightCol="weight", featureSubsetStrategy="sqrt", subsamplingRate=0.8)
    return Judge(forest.fit(_vectors(with_features(bounded, words)).withColumn("weight", weight).select("features", "label", "weight")), words)


def _vectors(featured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(featured)


def judge_places(found: DataFrame, judge: Judge | None, words: Words) -> DataFrame:
    """The candidates that are secrets, each place on its own, with ``confidence``.

    Keys in an issuer's format are secrets with confidence 1, the forest decides
    about all others. Without a forest the clear cases are secrets.
    """
    issued = F.col("value").rlike(ISSUED)
    if judge is None:
        clear = label_findings(found, words).where("label = 1")
        return clear.select(*found.columns, F.lit(1.0).alias("confidence"))
    judged = judge.forest.transform(_vectors(with_features(found, judge.words)))
    confidence = F.when(issued, 1.0).otherwise(vector_to_array("probability")[1])
    return judged.where(issued | (F.col("prediction") == 1)).select(*found.columns, confidence.alias("confidence"))


def find_secrets(docs: DataFrame, judge: Judge | None, id_col: str = "doc_id", text_col: str = "text", found: DataFrame | None = None) -> DataFrame:
    """``(id, value, before, after, confidence)``: every secret of every text.

    A value is a secret if it is one at any of its places in the text. It is
    one row, with the place that has the highest confidence; ``before`` and
    ``after`` end where another candidate begins. NULL and empty texts have none.
    Without a forest only the clear secrets are returned. ``found`` are the
    candidates of ``docs``, where they are at hand.
    """
    found = candidates(docs, id_col, text_col) if found is None else found
    secrets = judge_places(found, judge, judge.words if judge else ordinary_words(docs, text_col))
    # Only the gaps are shown: what stands further off can be another secret.
    beside = {"before": F.expr("right(before, gap_before)"), "after": F.expr("left(after, gap_after)")}
    surest = F.max(F.struct("confidence", "before", "after")).alias("best")
    return secrets.withColumns(beside).groupBy("row", "id", "value").agg(surest).select("id", "value", "best.before", "best.after", "best.confidence")


def mask_secrets(docs: DataFrame, judge: Judge | None, id_col: str = "doc_id", text_col: str = "text", found: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]``; all rows stay, and texts without one are unchanged.

    A secret goes where it was judged to be one. One that is a key by its looks
    also goes from the other candidates of the text, whole or in part; a password
    like ``cat`` does not, and running text is never touched. ``found`` are the candidates
    of ``docs``, where they are at hand.
    """
    found = judge_places(candidates(docs, id_col, text_col) if found is None else found, judge, judge.words if judge else ordinary_words(docs, text_col))
    secrets = found.groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.collect_set("place").alias("__places"))
    # Rows can share an id or have none, so the text decides too.
    joined = docs.join(secrets, docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__hash")), "left")
    return joined.withColumn(text_col, F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(_masked(F.col(text_col), F.col("__places")))).drop("__id", "__hash", "__places")


def _masked(text: Column, places: Column) -> Column:
    """``text`` without the candidates at ``places``."""

    def rebuild(parts: Column) -> Column:
        values, gaps, secret = parts["values"], parts["gaps"], parts["secret"]
        keys = F.array_distinct(F.filter(values, lambda v, i: F.coalesce(F.get(secret, i), F.lit(False)) & v.rlike(f"^(?:{ISSUED}|{_RUN})$")))
        # Longest first, as one key can begin another.
        ordered = F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
        quoted = F.transform(ordered, lambda k: F.concat(F.lit(r"\Q"), k, F.lit(r"\E")))
        other = lambda pattern: F.transform(
            values, lambda v, i: F.concat(F.get(gaps, i), F.when(F.get(secret, i), F.lit(MASK)).when(pattern == "", v).otherwise(F.regexp_replace(v, pattern, F.lit(MASK))))
        )
        return F.concat(F.array_join(let(F.array_join(quoted, "|"), other), ""), F.element_at(gaps, -1))

    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    # A flag for each candidate up to the last secret.
    gap = lambda at, p, i: F.concat(F.array_repeat(F.lit(False), p - F.coalesce(F.get(at, i - 1), F.lit(-1)) - 1), F.array(F.lit(True)))
    flags = let(F.array_sort(places), lambda at: F.flatten(F.transform(at, lambda p, i: gap(at, p, i))))
    return let(F.struct(values.alias("values"), F.split(text, CANDIDATE).alias("gaps"), flags.alias("secret")), rebuild)


def trained_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", found: DataFrame | None = None) -> Judge | None:
    """A forest trained on the clear cases of ``docs`` themselves; ``found`` are their candidates, where they are at hand."""
    words = ordinary_words(docs, text_col)
    return train(_varied(label_findings(candidates(docs, id_col, text_col) if found is None else found, words)), words)


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every secret in the stored documents: the document, its digest, its place and the forest's confidence.

    The value itself is not returned, so that the report can be passed on.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    # Much smaller than the texts, and read for training and for the report.
    found = candidates(docs).checkpoint()
    return find_secrets(docs, trained_on(docs, found=found), found=found).select(
        F.col("id").alias("doc_id"), F.sha2("value", 256).alias("secret_sha256"), F.length("value").alias("length"), F.right("before", F.lit(12)).alias("before"), "confidence"
    )
