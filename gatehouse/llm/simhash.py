"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Texts are linked when their fingerprints differ in at most
``max_distance`` bits, and every text gets the smallest id it can reach over
links.

The search never compares all pairs. Each fingerprint is entered in a table
under every value of a small Hamming ball: for each of its segments, the
fingerprint with up to ``max_distance / 2`` bits of it flipped. Two
fingerprints within the distance share an entry half-way between them, and
all fingerprints of one entry lie within the distance of each other, so an
entry holds few fingerprints however large a group of copies is. Each member
is linked with the entry's first one after a check of the complete distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.columns import slices
from gatehouse.operators.graph import connected_components
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table

SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, repeats included.

    Words are separated by ASCII white space and A to Z count as lower case. A
    text of fewer words is one shingle, a text of none has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else iter([b" ".join(found)])
    digest, votes, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), max(1, len(found) - words + 1)
    while hashes := [digest(s, SEED) for s in islice(shingles, _CHUNK)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` for each row; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            fps = np.array([fingerprint(t, words) for t in part.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fps)], ["id", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "id long, fp long")


def ball(radius: int, segments: int = 4) -> list[int]:
    """Signed 64-bit masks with up to ``radius`` bits set, segment by segment, each once."""
    width = 64 // segments
    inside = [m for s in range(segments) for m in combinations(range(s * width, (s + 1) * width), 1)] if radius else []
    across = [m for r in range(2, radius + 1) for m in combinations(range(64), r)]
    masks = [0] + [sum(1 << b for b in bits) for bits in inside + across]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    docs: DataFrame, words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the texts whose fingerprints differ in at most ``max_distance`` bits.

    Returns ``(id_col, fingerprint, component_id)``: the fingerprint as 16 hex
    digits and the smallest id reachable over links, the row's own included.
    NULL and empty texts have fingerprint 0 and are linked like others; rows
    that repeat an id come back as often as they came. Other columns are not
    read. ``max_distance`` must be even, as the table's entries stand half-way.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number")
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, words, id_col, text_col).checkpoint(eager=True)
    # Copies share a fingerprint: from here on each fingerprint counts once,
    # under the smallest id that has it.
    first = marked.groupBy("fp").agg(F.min("id").alias("id")).checkpoint(eager=True)
    entries = first.select("id", "fp", F.explode(F.array([F.col("fp").bitwiseXOR(F.lit(m)) for m in ball(max_distance // 2)])).alias("entry"))
    lead = F.min(F.struct("id", "fp")).over(Window.partitionBy("entry"))
    links = (
        entries.withColumn("lead", lead)
        .where((F.col("id") != F.col("lead.id")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("lead.fp"))) <= max_distance))
        .select(F.col("id").alias("a"), F.col("lead.id").alias("b"))
    )
    found = connected_components(links)
    groups = first.join(found, F.col("id") == F.col("node"), "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "fp").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among the stored documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, max_distance=2)
