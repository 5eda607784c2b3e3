"""Token counts of whole texts under a public tokenizer, without a shuffle.

A tokenizer that drops white space never joins characters across it, so a
text has as many tokens as its white-space separated pieces have together.
Most pieces of a corpus are the same few thousand, so their lengths are looked
up: first in a small table of frequent pieces that is broadcast once, then in
a cache of the worker, and only pieces found in neither are encoded, by the
tokenizer's own library. The tables save time and never change a count.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.columns import slices
from gatehouse.sources.tables import read_table

#: Most pieces in the broadcast table, and most in a worker's cache before it starts anew.
FREQUENT, CACHED = 50_000, 500_000
#: Rows from which the broadcast table's pieces are taken.
SAMPLE_ROWS = 2_000
#: Pieces longer than this many characters are encoded but not kept.
KEPT_CHARS = 64


class PieceLengths:
    """Token counts of white-space separated pieces, encoded when first met."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._frequent, self._cache = frequent or {}, {}

    def encode(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def total(self, text: str) -> int:
        # ASCII white space only: a piece may hold other spaces, which the library treats itself.
        found = list(map(self._frequent.get, pieces := re.split(r"[ \t\n\r]+", text)))
        if None not in found:
            return sum(found)
        rest = [p for p, n in zip(pieces, found) if n is None]
        if new := [p for p in set(rest) if p not in self._cache]:
            if len(self._cache) + len(new) > CACHED:
                self._cache = {}
                new = list(set(rest))
            self._cache.update(zip(new, self.encode(new)))
        total = sum(n for n in found if n is not None) + sum(map(self._cache.__getitem__, rest))
        for p in new:
            if len(p) > KEPT_CHARS:
                del self._cache[p]
        return total


def _drops_white_space(tokenizer_json: str) -> bool:
    lengths = PieceLengths(tokenizer_json)
    whole, one, two = lengths.encode(["ab \n cd", "ab", "cd"])
    return whole == one + two and lengths.encode([" \n\t"]) == [0]


def frequent_lengths(docs: DataFrame, text_col: str, tokenizer_json: str) -> dict[str, int]:
    """The most frequent pieces of some rows with their lengths, at most ``FREQUENT``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                counts.update(p for p in re.split(r"[ \t\n\r]+", text or "") if len(p) <= KEPT_CHARS)
        pieces = [p for p, _ in counts.most_common(FREQUENT)]
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(PieceLengths(tokenizer_json).encode(pieces), pa.int64())], ["piece", "n"])

    sample = docs.select(text_col).limit(SAMPLE_ROWS).coalesce(1)
    return {r[0]: r[1] for r in sample.mapInArrow(run, "piece string, n long").limit(FREQUENT).collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    ``tokenizer_file`` is a ``.json`` file of the ``tokenizers`` library whose
    pre-tokenizer drops white space; it is read once and sent to the workers.
    Counts are those of encoding the whole text without begin, end or other
    added special tokens, without truncation or padding. A NULL text counts as
    empty. A column of ``docs`` with one of the three names is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    if not _drops_white_space(tokenizer_json):
        raise ValueError(f"{tokenizer_file} keeps white space, so texts can't be counted piece by piece")
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((tokenizer_json, frequent_lengths(docs, text_col, tokenizer_json)))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = PieceLengths(*shared.value)
        for texts in batches:
            yield pa.array([lengths.total(t.as_py()) if t.is_valid else 0 for t in texts], pa.int64())

    text = F.col(text_col)
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": n_tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds a context of 2,048 tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, file).select("doc_id", "n_bytes", "n_tokens", "over_limit")
