"""Spelling variants: which words of a corpus are rare misspellings of a frequent one.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Such an error lies in one half of a word, so the other half is
equal. That decides twice:

* Which words meet: words are dealt to shards by each of their halves, so near
  words share a shard and no task sees more than its shards. A half that very
  many words share is spread over several blocks, and each block is asked
  for all words with that half.
* How a shard is searched: its words, joined by delimiters, form an FM-index.
  A word's equal half narrows an interval of suffix ranks character by
  character, then the search goes on over the other half and branches once
  for the error. Errors in first halves are found the same way in an index
  of the words read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.columns import slices
from gatehouse.session import shared_dir

#: Shortest words that are compared, and fewest occurrences of a word.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times as frequent as a word its form must be.
FACTOR = 5
#: Words in a shard on average, and most words with an equal half in one block.
SHARD_WORDS = 20_000
#: Different words that a task holds before it hands its counts on.
HELD_WORDS = 300_000
#: Intervals that are searched at once.
_AT_ONCE = 1 << 20


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters (A to Z, U+00C0 to U+00FF) in whole texts with their occurrences.

    A to Z count as lower case. NULL texts have no words, repeated rows count each time.
    """
    run_of_letters = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return out

        held: Counter = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                # In Latin-1 each of these letters is one byte; all other characters become breaks.
                held.update(run_of_letters.findall((text or "").encode("latin-1", "replace").lower()))
                if len(held) > HELD_WORDS:
                    yield hand_on()
        yield hand_on()

    counted = docs.select(text_col).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class DelimitedIndex:
    """FM-index of distinct words, each read from its start: an interval of suffix ranks holds the words with one beginning."""

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Each word backwards between delimiters, so that a step to the left in the text is a step to the right in the word.
        points = np.frombuffer(("\0" + "\0".join(words) + "\0")[::-1].encode("utf-32-le", "surrogatepass"), np.uint32)
        self.letters, codes = np.unique(points, return_inverse=True)
        ends = np.flatnonzero(codes == 0)
        # Delimiters rank by place, so suffixes differ once they reach one: prefix doubling needs log2(longest word) rounds.
        rank = codes.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        size, reach = len(rank), 1
        while reach <= lengths.max(initial=0) + 1:
            following = np.zeros(size, np.int64)
            following[: size - reach] = rank[reach:] + 1
            rank = np.unique(rank * (size + len(self.letters) + len(ends) + 2) + following, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank)
        before = codes[order - 1]
        self.size, self.words = size, len(ends)
        # Letter and rank of the suffix behind it, sorted: the place of (letter, rank) is the rank after a step.
        self.steps = np.sort(before * size + np.arange(size))
        self.before = before
        self.delimited = np.flatnonzero(before == 0)
        at = np.empty(size, np.int64)
        at[ends] = np.arange(len(ends))
        # Words stand in the text from last to first; the delimiter before a word ends it.
        self.word_at = len(words) - 1 - at[order[self.delimited] - 1]

    def encode(self, words: list[str]) -> np.ndarray:
        """Equally long words as rows of letter codes; unknown letters have a code that occurs nowhere."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
        codes = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[codes] == points, codes, len(self.letters))

    def step(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(interval, letter)``: every letter that follows in a word of each interval."""
        width, letters = high - low, len(self.letters)
        narrow, wide = np.flatnonzero(width < letters), np.flatnonzero(width >= letters)
        width = width[narrow]
        ranks = np.repeat(low[narrow] - np.cumsum(width) + width, width) + np.arange(width.sum())
        seen = np.unique(np.repeat(narrow, width) * letters + self.before[ranks])
        both = np.concatenate([seen[seen % letters > 0], np.add.outer(wide * letters, np.arange(1, letters)).ravel()])
        return both // letters, both % letters

    def finish(self, rows: np.ndarray, codes: np.ndarray, at: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, word)`` for the intervals that go on with the letters from ``at`` on and then end a word."""
        for i in range(at, codes.shape[1]):
            low, high = self.step(low, high, codes[rows, i])
            some = low < high
            rows, low, high = rows[some], low[some], high[some]
        found = np.searchsorted(self.delimited, low)
        there = found < np.searchsorted(self.delimited, high)
        return rows[there], self.word_at[found[there]]

    def one_error(self, words: list[str], exact: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(row, word)`` pairs: rows of ``words`` (equally long) and the indexed words that begin with the same ``exact``
        letters and differ by one replaced letter or have one more."""
        codes = self.encode(words)
        rows, length = np.arange(len(words)), codes.shape[1]
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words, np.int64)
        for i in range(length + 1):
            if i >= exact:
                at, letter = self.branches(low, high)
                if i < length:  # an added letter equal to the next one is found again behind it
                    other = letter != codes[rows[at], i]
                    at, letter = at[other], letter[other]
                lows, highs = self.step(low[at], high[at], letter)
                some = lows < highs
                branch = rows[at[some]], lows[some], highs[some]
                yield self.finish(branch[0], codes, i, *branch[1:])
                if i < length:
                    yield self.finish(branch[0], codes, i + 1, *branch[1:])
            if i < length:
                low, high = self.step(low, high, codes[rows, i])
                some = low < high
                rows, low, high = rows[some], low[some], high[some]


def near_in_shard(listed: list[str], asked: list[str], backwards: bool) -> Iterator[tuple[str, str]]:
    """Near pairs of an asked word and a listed one that is as long or longer by one, where the error lies outside the
    first half (the last, if ``backwards``)."""
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    index = DelimitedIndex([turn(w) for w in listed])
    by_length: dict[int, list[str]] = {}
    for w in asked:
        by_length.setdefault(len(w), []).append(w)
    for length, words in by_length.items():
        exact = length - length // 2 if backwards else length // 2
        step = max(1, _AT_ONCE // len(index.letters))
        for at in range(0, len(words), step):
            part = words[at : at + step]
            for rows, found in index.one_error([turn(w) for w in part], exact):
                yield from ((part[r], listed[f]) for r, f in zip(rows.tolist(), found.tolist()))


def near_words(vocabulary: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(word, near)`` for all words of ``vocabulary`` (distinct, in column ``word``) and their near words, both ways."""
    size = F.char_length("word")
    total = vocabulary.count()
    # As the shorter word of a pair, or as the longer one: the halves are those of the shorter length.
    roles = F.explode(F.array(size, size - 1)).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    keys = F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("backwards"), F.expr("right(word, length - length div 2)").alias("half")),
    )
    entries = vocabulary.select("word", roles).where("length > 0").select("word", "length", F.inline(keys))
    key = ["backwards", "length", "half"]
    large = entries.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / shard_words).cast("int").alias("blocks")).where("blocks > 1")
    dealt = entries.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    listed = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")).withColumn("asked", F.lit(False))
    asked = dealt.where(F.col("length") == size).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asked", F.lit(True))
    shards = max(1, -(-4 * total // shard_words))
    shard = F.pmod(F.xxhash64("length", "half", "block"), F.lit(shards)).alias("shard")
    rows = listed.unionByName(asked).select("backwards", shard, "word", "asked")

    def search(table: pa.Table) -> pa.Table:
        words = {asked: list(dict.fromkeys(table.filter(pc.equal(table["asked"], asked))["word"].to_pylist())) for asked in (False, True)}
        pairs = list(near_in_shard(words[False], words[True], table["backwards"][0].as_py())) if words[True] else []
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.string()), "b": pa.array([b for _, b in pairs], pa.string())})

    # Little data and much work: the number of partitions is set, or adaptive execution would join them.
    found = rows.repartition(2 * shards, "backwards", "shard").groupBy("backwards", "shard").applyInArrow(search, "a string, b string")
    both = [F.struct(F.col(x).alias("word"), F.col(y).alias("near")) for x, y in ("ab", "ba")]
    return found.select(F.inline(F.array(*both))).distinct()


def group_variants(vocabulary: DataFrame, factor: int = FACTOR) -> DataFrame:
    """The form of every word of ``vocabulary`` (distinct ``word`` with its count ``n``).

    Returns ``(word, form, root, n, n_near, form_n)``. ``form`` is the most
    frequent near word, at a tie the smallest by code points, if it is at least ``factor`` times as
    frequent as the word, else NULL. ``root`` is where the forms lead in the
    end, the word itself if it has none. An empty vocabulary gives no rows.
    """
    shared_dir(vocabulary.sparkSession)
    known = vocabulary.select("word", "n").checkpoint(eager=True)
    pairs = near_words(known).join(known.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    has_form = -F.col("best.n") >= factor * F.col("n")
    formed = (
        known.join(best, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n"))
        .checkpoint(eager=True)
    )
    # Each round doubles the steps that a root has been followed; counts grow by ``factor`` a step, so chains are short.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint(eager=True)
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
