"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors of length one whose cosine is high are close to each other. Each table
cuts random projections into steps of equal width; vectors with the same steps
share a bucket, and the exact cosine decides within a bucket. The number of
projections grows with the logarithm of the number of vectors, which keeps
buckets small, and the number of tables follows from the recall wanted for
pairs right at the threshold.

Equal vectors are compared once, under the smallest id that has them. A bucket
of many near-equal vectors is dealt to several tasks as pairs of blocks. Tasks
return counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.columns import slices
from gatehouse.operators.graph import connected_components
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table

WIDTH = 2.0
#: Unrelated vectors that a vector meets in one table, about.
STRANGERS = 50
#: Chance to miss a pair that is exactly at the threshold.
MISS = 1e-3
#: Vectors in one block of a large bucket.
BLOCK = 2048
SEED = 11


def same_step(distance: float, width: float = WIDTH) -> float:
    """Chance that two points at this distance fall in the same step of one projection."""
    r = width / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def plan_tables(n: int, threshold: float) -> tuple[int, int]:
    """(projections per table, tables) for ``n`` vectors."""
    near, far = same_step(sqrt(2 - 2 * threshold)), same_step(sqrt(2))
    k = max(2, ceil(log(max(n, 2) / STRANGERS) / -log(far)))
    return k, ceil(log(MISS) / log(1 - near**k))


def _buckets(vectors: np.ndarray, k: int, tables: int) -> np.ndarray:
    """A bucket number (32 bits) for each vector and table."""
    rng = np.random.default_rng((SEED, vectors.shape[1]))
    out = np.empty((len(vectors), tables), np.int32)
    for t in range(tables):
        steps = np.floor((vectors @ rng.standard_normal((vectors.shape[1], k)) + rng.uniform(0, WIDTH, k)) / WIDTH).astype(np.int64)
        mix = np.zeros(len(vectors), np.uint64)
        for c in range(k):
            mix = (mix ^ steps[:, c].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mix ^= mix >> np.uint64(29)
        out[:, t] = (mix >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _compare(rows: list[tuple], table: int, split: bool, threshold: float) -> Iterator[tuple[int, int, int]]:
    """``(id, copies of new partners, a member of its tree)`` for the vectors of one bucket that have a partner.

    A pair that already met in an earlier table was counted there. In a group
    made of two blocks, pairs within a block are left to the block's own group.
    """
    ids, copies = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    v, signs, block = np.stack([r[2] for r in rows]).astype(float), np.stack([r[3] for r in rows])[:, :table], np.array([r[4] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(ids), 256):
        i, j = np.nonzero(v[at : at + 256] @ v[at:].T >= threshold)
        i, j = i + at, j + at
        keep = (i < j) & ((block[i] != block[j]) | (not split))
        i, j = i[keep], j[keep]
        for s in range(0, len(i), 1 << 18):
            a, b = i[s : s + (1 << 18)], j[s : s + (1 << 18)]
            new = ~(signs[a] == signs[b]).any(axis=1)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while True:  # join the trees of a and b
                ra, rb = root[a], root[b]
                if (same := ra == rb).all():
                    break
                np.minimum.at(root, np.maximum(ra, rb)[~same], np.minimum(ra, rb)[~same])
                while (root != root[root]).any():
                    root = root[root]
    for x in np.nonzero(links)[0]:
        yield int(ids[x]), int(links[x]), int(ids[root[x]])


def link_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link the vectors whose cosine is ``threshold`` or more.

    Returns ``(id_col, n_links, component_id, kept)`` for every row: the number
    of other vectors linked directly, the smallest id reachable over links, and
    whether that is the row's own. Vectors that are NULL, empty, zero or hold a
    NULL or non-finite component link with nothing, and vectors of different
    lengths never link. Ids must be unique; other columns are not read.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("ok", F.coalesce(finite, F.lit(False)))
    first = rows.where("ok").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)
    k, tables = plan_tables(first.count(), threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = part.column(0).to_pylist()
            signs: list = [None] * len(found)
            for n in {len(v) for v in found}:
                at = [i for i, v in enumerate(found) if len(v) == n]
                v = np.array([found[i] for i in at])
                for i, s in zip(at, _buckets(v / np.abs(v).max(axis=1, keepdims=True) / np.linalg.norm(v / np.abs(v).max(axis=1, keepdims=True), axis=1, keepdims=True), k, tables)):
                    signs[i] = s
            yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), part.column(0), pa.array(signs, pa.list_(pa.int32()))], ["id", "copies", "v", "signs"])

    signed = first.select("v", "id", "copies").mapInArrow(sign, "id long, copies long, v array<double>, signs array<int>").checkpoint(eager=True)
    entries = signed.select("id", F.size("v").alias("d"), F.posexplode("signs").alias("t", "b"))
    full = entries.groupBy("d", "t", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A bucket of g blocks gives one group for each pair of blocks.
    g = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), g).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("g") - 1), lambda o: F.struct(F.least("own", o).alias("i"), F.greatest("own", o).alias("j")))
    dealt = (
        entries.join(full, ["d", "t", "b"])
        .select("id", "d", "t", "b", g.alias("g"), own.alias("own"))
        .select("id", "d", "t", "b", "own", F.inline(pairs))
        .join(signed, "id")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for part in slices(batches):
                key = zip(*(part.column(c).to_pylist() for c in ("d", "t", "b", "i", "j")))
                rest = (part.column(c).to_pylist() for c in ("id", "copies"))
                arrays = (map(lambda x: x.values.to_numpy(zero_copy_only=False), part.column(c)) for c in ("v", "signs"))
                yield from zip(key, zip(*rest, *arrays, part.column("own").to_pylist()))

        for (_, t, _, i, j), members in groupby(each(), key=lambda x: x[0]):
            if found := list(_compare([m for _, m in members], t, i != j, threshold)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "other"])

    keys = ["d", "t", "b", "i", "j"]
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, links long, other long").checkpoint(eager=True)
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        first.join(counts, "id", "left")
        .join(joined, F.col("id") == F.col("node"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.where("ok").join(classes, "v").select("id", "n_links", "component_id")
    alone = rows.where(~F.col("ok")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def vector_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings: cosine 0.95 or more, over all stored vectors."""
    return link_vectors(read_table(spark, root, "embeddings"), threshold=0.95)
