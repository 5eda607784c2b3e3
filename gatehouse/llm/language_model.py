"""Log-likelihood of whole documents under a recurrent language model.

The vocabulary is counted over all training documents. The most frequent words
are entries of a gated recurrent network; every other word belongs to one of a
few tail entries by its first letters, and its share of that entry follows
from its count. A document's score is the log probability of all its words and
its end, with the network's state carried through the whole text.

The network starts from one task's documents and is then trained in all tasks
at once, each on its own documents, and their parameters are averaged by the
words each has seen. Counts of frequent words are broadcast as a table of
bounded size; rarer words are looked up by a join.
"""

from __future__ import annotations

import copy
import os
import zlib
from collections import Counter, deque
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.columns import ship, slices
from gatehouse.llm.recurrent import GatedNetwork
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table

#: Classes, entries per class and state size of the network, and its tail entries.
CLASSES, WIDTH, HIDDEN, TAILS = 32, 64, 16, 64
#: Words whose counts are broadcast.
FREQUENT = 200_000
#: Documents that the start of the network is learned from.
START_ROWS = 1_000
#: Tokens that a task holds before the network runs over them, and the step size.
HELD_TOKENS, RATE = 2_000_000, 0.05
#: Rows that a task returns at once.
HANDED_ON = 1_000
#: Different words that a task holds before it hands its counts on.
HELD_WORDS = 300_000
#: The end of a document, counted as a word. No word holds white space.
END = b"\n"


def words(text: str | None) -> list[bytes]:
    """Words in UTF-8, separated by ASCII white space, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def tail_entry(word: bytes) -> int:
    """The entry of a word that has none of its own, by its first two bytes."""
    return CLASSES * WIDTH - TAILS + zlib.crc32(word[:2]) % TAILS


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, c)`` over all rows of ``texts``, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "c"])
            held.clear()
            return out

        held: Counter = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                held.update(words(text))
                held[END] += 1
            if len(held) > HELD_WORDS:
                yield hand_on()
        yield hand_on()

    return texts.mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Model:
    """The network with the counts it needs: what is broadcast to score texts."""

    def __init__(self, frequent: list[tuple[bytes, int]], by_tail: dict[int, tuple[int, int]], total: int, distinct: int):
        self.total, self.distinct = total, distinct
        counts = dict(frequent)
        own = [END] + [w for w, _ in frequent if w != END][: CLASSES * WIDTH - TAILS - 1]
        entries = {w: tail_entry(w) for w in counts} | {w: i for i, w in enumerate(own)}
        # Tokens and different words of each tail entry, without the words that have an entry of their own.
        self.tails = {e: list(by_tail.get(e, (0, 0))) for e in range(CLASSES * WIDTH - TAILS, CLASSES * WIDTH)}
        for w in own:
            if w in counts:
                tail = self.tails[tail_entry(w)]
                tail[0] -= counts[w]
                tail[1] -= 1
        self.network = GatedNetwork(CLASSES, WIDTH, HIDDEN)
        start = np.zeros(CLASSES * WIDTH)
        for i, w in enumerate(own):
            start[i] = counts.get(w, 0)
        for e, (tokens, _) in self.tails.items():
            start[e] = tokens
        self.network.start_from(start)
        # By place of a word, and last for words without one: its entry, and what its count adds to the
        # base score and, as its share of a tail entry, to the model's score.
        self.places = {w: i for i, w in enumerate(counts)}
        self.entries = np.array([*(entries[w] for w in counts), 0], np.int16)
        self.base = np.log10(np.array([*counts.values(), 0], float) + 1)
        self.share = np.where(self.entries >= CLASSES * WIDTH - TAILS, self.base, 0)
        self.spread = np.zeros(CLASSES * WIDTH)
        for e, (tokens, different) in self.tails.items():
            self.spread[e] = np.log10(tokens + different + 1)

    def encode(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Places of a document's words and its end, -1 for words without one, and these words."""
        found = words(text)
        found.append(END)
        places = np.fromiter(map(self.places.get, found, repeat(-1)), np.int32, len(found))
        return places, [found[i] for i in np.flatnonzero(places[:-1] < 0).tolist()]

    def entries_of(self, places: np.ndarray, rare: list[bytes]) -> np.ndarray:
        """The network's entries of an encoded document."""
        entries = self.entries[places]
        entries[-1] = 0
        entries[np.flatnonzero(places[:-1] < 0)] = [*map(tail_entry, rare)]
        return entries

    def learn(self, network: GatedNetwork, documents: Iterator[tuple[np.ndarray, list[bytes]]]) -> int:
        """Gradient steps of ``network`` over encoded documents; returns the tokens seen."""
        held, seen, trained = [], 0, 0
        for places, rare in documents:
            held.append(self.entries_of(places, rare))
            seen += len(places)
            if seen - trained >= HELD_TOKENS:
                network.learn(held, RATE)
                held, trained = [], seen
        network.learn(held, RATE)
        return seen

    def parts(self, documents: Iterator[tuple[np.ndarray, list[bytes]]]) -> Iterator[tuple]:
        """For each encoded document: tokens, known ones, and sums of log10 for base and score without the rare words."""

        def hand_on() -> Iterator[tuple]:
            scores = self.network.log_probabilities([entries for *_, entries in held]) / np.log(10)
            for (n, known, base, share, _), score in zip(held, scores.tolist()):
                yield n, known, base, share + score
            held.clear()

        held, waiting = [], 0
        for places, rare in documents:
            entries = self.entries_of(places, rare)
            share = self.share[places].sum() - self.spread[entries].sum()
            held.append((len(places), int((places >= 0).sum()), self.base[places].sum(), share, entries))
            waiting += len(places)
            if waiting >= HELD_TOKENS:
                yield from hand_on()
                waiting = 0
        yield from hand_on()


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all rows of ``texts`` (one column) and the table of word counts."""
    model, counts = start_model(texts)
    train(model, encode_texts(texts.select(F.lit(None).alias("id"), F.col(texts.columns[0]).alias("text")), model, "id"))
    return model, counts


def start_model(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The untrained model with the vocabulary of all rows of ``texts`` (one column), and the table of word counts."""
    shared_dir(texts.sparkSession)
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    counts = count_words(texts).checkpoint(eager=True)
    tail = F.crc32(F.substring("word", 1, 2)) % TAILS + (CLASSES * WIDTH - TAILS)
    by_tail = {r["e"]: (r["t"], r["d"]) for r in counts.groupBy(tail.alias("e")).agg(F.sum("c").alias("t"), F.count(F.lit(1)).alias("d")).collect()}
    frequent = sorted(((bytes(r["word"]), r["c"]) for r in _most_frequent(counts).collect()), key=lambda x: (-x[1], x[0]))
    if END not in dict(frequent):  # more frequent words than documents
        frequent += [(END, r["c"]) for r in counts.where(F.col("word") == F.lit(END)).collect()]
    return Model(frequent, by_tail, sum(t for t, _ in by_tail.values()), sum(d for _, d in by_tail.values())), counts


def encode_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, id, places, rare)`` for every row, checkpointed: training and scoring both read it.

    Only the model's vocabulary counts, so it may still be untrained.
    """
    shared_dir(docs.sparkSession)
    load = ship(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [load().encode(t) for t in part.column(1).to_pylist()]
            stops = np.concatenate([[0], np.cumsum([len(places) for places, _ in found])]).astype(np.int32)
            places = pa.ListArray.from_arrays(stops, np.concatenate([places for places, _ in found]))
            yield pa.RecordBatch.from_arrays([part.column(0), places, pa.array([rare for _, rare in found], pa.list_(pa.binary()))], ["id", "places", "rare"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, places array<int>, rare array<binary>")
    # The checkpoint fixes the row numbers that bring the rare words' counts back.
    return rows.select(F.monotonically_increasing_id().alias("row"), "*").checkpoint(eager=True)


def _documents(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The encoded documents of a batch with the columns ``places`` and ``rare``."""
    places = part.column("places")
    whole, stops = places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
    return zip((whole[a:b] for a, b in zip(stops, stops[1:])), part.column("rare").to_pylist())


def train(model: Model, encoded: DataFrame) -> None:
    """Train the network: a start in one task on few documents, then in all tasks over all documents, and their mean."""
    rows = encoded.select("places", "rare")
    for some in (rows.limit(START_ROWS).coalesce(1), rows):
        _train(model, some)


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words from a count upwards that at most ``FREQUENT`` words reach.

    Words are first tallied by the size of their count, in eighths of a power
    of two, so that only the words asked for come to the driver.
    """
    level = F.floor(F.log2("c") * 8)
    sizes = {r["level"]: r["n"] for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    taken, least = 0, max(sizes, default=0) + 1
    for at in sorted(sizes, reverse=True):
        taken += sizes[at]
        if taken > FREQUENT:
            break
        least = at
    return counts.where(level >= least)


def _train(model: Model, rows: DataFrame) -> None:
    """Train a copy of the network in every task of ``rows`` and take over their mean, weighted by tokens."""
    load = ship(rows.sparkSession, model)
    names = list(model.network.p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = copy.deepcopy(load().network)
        seen = load().learn(network, (d for part in batches for d in _documents(part)))
        if seen:
            flat = np.concatenate([network.p[n].ravel() for n in names]).astype(float) * seen
            places = pa.array(np.arange(-1, len(flat)))
            yield pa.RecordBatch.from_arrays([places, pa.array(np.concatenate([[seen], flat]))], ["at", "x"])

    summed = rows.mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas().sort_values("at").x.to_numpy()
    if len(summed):
        mean, at = summed[1:] / summed[0], 0
        for n in names:
            p = model.network.p[n]
            model.network.p[n] = mean[at : at + p.size].reshape(p.shape).astype(np.float32)
            at += p.size


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs``.

    Returns ``(id_col, n_tokens, n_known, base_score, score)``: words and end,
    those of them that training has seen, and the log10 probabilities of the
    text by word counts alone and by the model. NULL and empty texts consist
    of their end. Repeated rows are scored as often as they come.
    """
    return score_encoded(encode_texts(docs, model, id_col, text_col), model, counts, id_col)


def score_encoded(encoded: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """:func:`score_texts` for documents that are encoded already."""
    load = ship(encoded.sparkSession, model)
    names = ["row", "id", "n_tokens", "n_known", "base", "score"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: deque = deque()

        def documents() -> Iterator[tuple[np.ndarray, list[bytes]]]:
            for part in batches:
                ids.extend(zip(part.column("row").to_pylist(), part.column("id").to_pylist()))
                yield from _documents(part)

        found = load().parts(documents())
        while rows := list(islice(found, HANDED_ON)):
            columns = zip(*((*ids.popleft(), *row) for row in rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    rows = encoded.mapInArrow(run, "row long, id long, n_tokens long, n_known long, base double, score double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
    added = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    every = float(np.log10(model.total + model.distinct + 1))
    return rows.join(added, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        (F.col("base") + gain - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every stored document; a seventh of the ids is held out from the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model, counts = start_model(docs.where(~held_out).select("text"))
    encoded = encode_texts(docs, model)
    train(model, encoded.withColumnRenamed("id", "doc_id").where(~held_out))
    scored = score_encoded(encoded, model, counts)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
