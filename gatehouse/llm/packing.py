"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing with variable capacities: a document goes into the open
sequence it fills best; when none has room, a sequence of the length with the
least expected waste is opened. At the end every sequence is cut down to the
shortest permitted length that still holds its contents.

A token here is a word with the white space before it, so the pieces of a
document joined together give its exact text. Documents longer than the
longest sequence are cut into full sequences and a rest. Documents are dealt
to packing groups by a hash; a group holds so many tokens that the few
sequences left half empty at its end do not matter, and fits in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096)
#: Tokens that one group packs on its own, on average.
GROUP_TOKENS = 2_000_000
#: A token: white space and the word after it, or white space at the end.
TOKEN = r"(?s)(\s*\S+|\s+\z)"

SEQUENCES = "sequence_id string, capacity int, used int, pieces array<struct<doc_id:long,start:long,length:int,text_hash:long>>"


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Pack ``lengths``, none above the largest capacity: ``(capacity, indices)`` for each bin.

    Longest first, ties by position. A new bin takes the capacity that leaves
    the smallest share empty when filled with more items like the one it is
    opened for; of equal ones the largest, as it has more chances to fill up.
    """
    sizes = sorted(capacities)
    room: list[tuple[int, int]] = []  # (free, bin), sorted
    bins: list[list[int]] = []
    used: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            size = min((c for c in sizes if c >= n), key=lambda c: ((c % n) / c if n else 0.0, -c))
            free, b = size, len(bins)
            bins.append([])
            used.append(0)
        bins[b].append(i)
        used[b] += n
        if free > n:
            insort(room, (free - n, b))
    return [(next(c for c in sizes if c >= u), items) for u, items in zip(used, bins)]


def pack(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, id_col: str = "doc_id", text_col: str = "text", group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Sequences that hold every token of ``docs`` once.

    Returns ``(sequence_id, capacity, used, pieces)``; a piece is
    ``(doc_id, start, length, text_hash)`` in tokens, in the order in which it
    stands in the sequence; the hash tells rows apart that share an id or have none. NULL and empty texts have no tokens and stand in no
    sequence. Rows that repeat an id are packed as often as they come.
    """
    most = max(capacities)
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("n"), F.xxhash64(text_col).alias("text_hash")).where("n > 0")
    # Cut long documents into full sequences and a rest.
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(most).cast("long"))
    cut = counted.select("doc_id", "text_hash", "n", F.explode(starts).alias("start"))
    cut = cut.select("doc_id", "text_hash", "start", F.least(F.col("n") - F.col("start"), F.lit(most)).cast("int").alias("length"))
    cut = cut.withColumn("spread", F.xxhash64("doc_id", "start"))
    # The number of groups follows from the bytes, which Parquet gives without counting words.
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, round(size / 6 / group_tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for group, members in groupby(rows, key=lambda r: r[0]):
            pieces = [tuple(m[1:]) for m in members]
            packed = best_fit([p[2] for p in pieces], capacities)
            for at in range(0, len(packed), 1000):
                part = [(f"{group}-{at + k}", c, sum(pieces[i][2] for i in items), [dict(zip(("doc_id", "start", "length", "text_hash"), pieces[i])) for i in items]) for k, (c, items) in enumerate(packed[at : at + 1000])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), arrow)], ["sequence_id", "capacity", "used", "pieces"])

    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("text_hash", pa.int64())])
    arrow = [pa.string(), pa.int32(), pa.int32(), pa.list_(piece)]
    # Sorted inside the tasks, so that a task that runs again packs the same sequences.
    dealt = cut.withColumn("g", F.pmod("spread", F.lit(groups))).repartition("g").sortWithinPartitions("g", "spread", "doc_id", "start", "length", "text_hash")
    return dealt.select("g", "doc_id", "start", "length", "text_hash").mapInArrow(run, SEQUENCES)


def sequence_texts(sequences: DataFrame, docs: DataFrame, separator: str = "\n\n", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``text`` to the sequences: their pieces in order, joined by ``separator``.

    Rows are told apart by id and text, so ids can repeat or be NULL. Each
    text is read once, also where whole rows repeat, and only the pieces
    travel on, so a long document is never sent whole to its sequences.
    """
    wanted = sequences.select("sequence_id", F.posexplode("pieces").alias("at", "p")).select("sequence_id", "at", "p.*")
    tokens = F.regexp_extract_all(F.col("text"), F.lit(TOKEN), F.lit(1))
    # A NULL id can't be joined by; the flag keeps it apart from 0.
    key = [F.coalesce("doc_id", F.lit(0).cast("long")).alias("id"), F.col("doc_id").isNull().alias("no_id"), "text_hash"]
    by_doc = wanted.select(*key, "sequence_id", "at", "start", "length").groupBy("id", "no_id", "text_hash").agg(F.collect_list(F.struct("sequence_id", "at", "start", "length")).alias("places"))
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    once = read.select(*key, "text").dropDuplicates(["id", "no_id", "text_hash"])
    cut = once.join(by_doc, ["id", "no_id", "text_hash"]).select(tokens.alias("t"), "places")
    parts = cut.select(F.inline(F.transform("places", lambda p: F.struct(p["sequence_id"].alias("sequence_id"), p["at"].alias("at"), F.array_join(F.slice("t", p["start"].cast("int") + 1, p["length"]), "").alias("text")))))
    texts = parts.groupBy("sequence_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda p: p["text"]), separator).alias("text"))
    return sequences.join(texts, "sequence_id")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents packed into sequences of 512 to 4,096 words."""
    return pack(read_table(spark, root, "documents").select("doc_id", "text"))
