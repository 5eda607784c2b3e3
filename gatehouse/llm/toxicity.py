"""Toxic texts by a weighted finite-state grammar over clauses.

A text is cut into clauses. Each clause is read by small transducers that turn
its words into classes: insult, threat, target, negation and reported speech.
Composed, they weigh the insults and threats of a clause: one aimed at
somebody counts more, a negated or quoted one less. A text is scored by its
clauses together, never by single words on their own.

The arcs of the insult transducer are learned from labelled texts: words, and
word beginnings for inflected forms, that stand in toxic texts far more often
than in others. So is the weight of each kind of pattern in a text's score.
Threats, targets, negations and reporting verbs are closed word classes, given
below for English, German, French and Spanish.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.columns import ship, slices
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table

#: Most labelled texts that the arcs are learned from, those with the lowest hashes of their ids.
TRAINING_ROWS = 20_000
#: An arc needs this many toxic texts, as many different words before it (copies of one text repeat theirs),
#: and this ratio of its share among toxic texts to that among others.
MIN_TEXTS, MIN_RATIO = 6, 20.0
#: Different words that a word beginning needs.
MIN_FORMS = 3
#: Lengths of the word beginnings that can become arcs.
STEMS = (4, 5, 6)
#: Most arcs of the insult transducer.
MAX_ARCS = 20_000

TARGETS = frozenset("you your yours he she they them him her his their du dich dir ihr euch sie er tu te toi vous il elle ils elles tú usted ustedes él ella ellos ellas".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't nicht kein keine keinen nie pas jamais aucun aucune nunca jamás ningún ninguna".split())
REPORTING = frozenset("said says wrote writes called calls quoted quote allegedly sagte sagt schrieb nannte dit écrit appelé dijo escribió llamó".split())
THREATS = frozenset("kill hurt beat shoot stab burn punch destroy töten schlagen umbringen tuer frapper brûler matar golpear quemar".split())
INTENTS = frozenset("will gonna going should must werde wirst werden vais allons voy vamos deben".split())

#: What an insult or threat counts when aimed at somebody in its clause.
AIMED = 1.5
#: Weights of plain, reported and negated patterns before any learning.
PRIOR = (4.0, 1.6, 1.2)
#: Most that one kind of pattern can weigh in a text.
CEILING = 3.0
#: Words after a negation or a reporting verb that it still covers.
REACH = 3

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")


@dataclass
class Grammar:
    """Learned arcs (word or word beginning to output) and the weights of the patterns."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, float, float] = PRIOR
    offset: float = -3.0

    def start(self) -> None:
        """Build the automaton that finds texts with anything to weigh; all others are done after one scan."""
        self._any = ahocorasick.Automaton()
        for w in {*self.words, *self.stems, *THREATS}:
            self._any.add_word(w, True)
        self._any.make_automaton()

    def insult(self, word: str) -> float:
        """Output of the insult transducer for a word, 0 if it has no path."""
        return self.words.get(word) or max((self.stems.get(word[:n], 0.0) for n in STEMS), default=0.0)

    def read(self, words: list[str]) -> tuple[float, float, float]:
        """Output of the composed transducers for a clause: plain, reported and negated patterns."""
        out, denied, reported, intent = [0.0, 0.0, 0.0], -REACH - 1, -REACH - 1, False
        aimed = not TARGETS.isdisjoint(words)
        for i, w in enumerate(words):
            if w in NEGATIONS:
                denied = i
            elif w in REPORTING:
                reported = i
            elif w in INTENTS:
                intent = True
            if found := max(self.insult(w), 1.0 if intent and aimed and w in THREATS else 0.0):
                out[2 if i - denied <= REACH else 1 if i - reported <= REACH else 0] += found * (AIMED if aimed else 1.0)
        return tuple(out)

    def patterns(self, text: str | None) -> tuple[float, float, float]:
        """Summed output over a text's clauses, each kind up to ``CEILING``."""
        lowered = (text or "").lower()
        if next(self._any.iter(lowered), None) is None:
            return 0.0, 0.0, 0.0
        found = [self.read(_WORD.findall(c)) for c in _CLAUSE.split(lowered) if next(self._any.iter(c), None)]
        return tuple(min(CEILING, sum(x)) for x in zip(*found)) if found else (0.0, 0.0, 0.0)

    def weight(self, text: str | None) -> float:
        return sum(w * x for w, x in zip(self.weights, self.patterns(text)))

    def score(self, text: str | None) -> float:
        return 1.0 / (1.0 + exp(-max(-30.0, min(30.0, self.weight(text) + self.offset))))


def _terms(labelled: DataFrame) -> DataFrame:
    """``(term, toxic, other, near)``: in how many toxic and other texts a word stands, and how many words stand before it in toxic ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other, near = defaultdict(int), defaultdict(int), defaultdict(set)
        for part in slices(batches):
            for text, bad in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = _WORD.findall((text or "").lower())
                for w in set(words):
                    (toxic if bad else other)[w] += 1
                for before, w in zip(["", *words], words) if bad else ():
                    if len(near[w]) < MIN_TEXTS:
                        near[w].add(before)
        for table, column in ((toxic, 1), (other, 2)):
            terms = list(table)
            none = [0] * len(terms)
            counts = [[table[w] for w in terms] if column == c else none for c in (1, 2)]
            befores = [list(near[w]) if column == 1 else [] for w in terms]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array(c, pa.int64()) for c in counts), pa.array(befores, pa.list_(pa.string()))], ["term", "toxic", "other", "near"]
            )

    counted = labelled.mapInArrow(run, "term string, toxic long, other long, near array<string>")
    near = F.size(F.array_distinct(F.flatten(F.collect_list(F.when(F.size("near") > 0, F.col("near"))))))
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), near.alias("near"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Grammar:
    """Learn a grammar from the labelled texts, at most ``TRAINING_ROWS`` of them.

    ``labels`` holds ids with 1 for toxic and 0 for other texts; rows with
    neither are ignored. Without toxic texts the insult transducer stays empty.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("__id"), F.col(label_col).alias("__toxic"))
    bounded = marks.orderBy(F.xxhash64("__id"), "__id").limit(TRAINING_ROWS)
    shared_dir(docs.sparkSession)
    rows = docs.join(F.broadcast(bounded), docs[id_col] == F.col("__id")).select(F.col(text_col).alias("text"), F.col("__toxic").alias("toxic"))
    sizes = {r["__toxic"]: r["count"] for r in bounded.groupBy("__toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad:
        return Grammar()
    ratio = (F.col("toxic") / F.lit(bad)) / ((F.col("other") + 0.5) / F.lit(good + 1))
    often = (F.col("toxic") >= MIN_TEXTS) & (F.col("near") >= MIN_TEXTS) & (ratio >= MIN_RATIO)
    words = _terms(rows).checkpoint(eager=True)
    beginnings = F.explode(F.array(*[F.substring("term", 1, n) for n in STEMS])).alias("stem")
    stems = words.select(beginnings, "*").where(F.length("stem") < F.length("term")).groupBy(F.col("stem").alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum("near").alias("near"), F.sum((F.col("near") > 1).cast("int")).alias("forms")
    )

    def arcs(table: DataFrame) -> dict[str, float]:
        best = table.where(often).select("term", F.log(ratio).alias("r")).orderBy(F.desc("r"), "term").limit(MAX_ARCS).collect()
        return {r["term"]: min(1.0, r["r"] / log(10 * MIN_RATIO)) for r in best}

    grammar = Grammar(arcs(words), arcs(stems.where((F.col("forms") >= MIN_FORMS) & (F.length("term") >= min(STEMS)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar.start()
        for part in slices(batches):
            found = [grammar.patterns(t) for t in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in zip(*found)), part.column(1).cast(pa.int64())], ["a", "b", "c", "y"])

    # Equal readings count together, which leaves few rows.
    read = rows.mapInArrow(run, "a double, b double, c double, y long").groupBy("a", "b", "c", "y").count().limit(TRAINING_ROWS).collect()
    table = np.array(read, float).reshape(-1, 5)
    grammar.weights, grammar.offset = _logistic(table[:, :3], table[:, 3], table[:, 4])
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[tuple[float, float, float], float]:
    """Weights and offset of a logistic fit that stays near ``PRIOR`` where the labels say little (Newton's method)."""
    a, prior = np.column_stack([x, np.ones(len(x))]), np.array([*PRIOR, -3.0])
    w = prior.copy()
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(4), a.T @ (n * (y - p)) - 0.1 * (w - prior))
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(np.maximum(w[:3], 0.0).tolist()), float(w[3])


def score_texts(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    NULL and empty texts have nothing to weigh and get the lowest score.
    Columns of ``docs`` with these names are replaced.
    """
    load = ship(docs.sparkSession, grammar)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = load()
        grammar.start()
        for texts in batches:
            yield pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.col(text_col))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts scored 0.5 or higher; all others stay as they are."""
    scored = score_texts(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), grammar)
    return scored.where("predicted = 0").select("row.*")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document; a fifth of the ids is held out from the learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = fit(docs, read_table(spark, root, "labels").where(~held_out))
    return score_texts(docs, grammar).select("doc_id", held_out.alias("held_out"), "score", "predicted")
