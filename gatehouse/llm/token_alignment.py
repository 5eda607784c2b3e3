"""Which tokens of two tokenizers cover the same stretches of text.

Tokenizer A (a byte-level vocabulary of the ``tokenizers`` library) and B (a
``sentencepiece`` model) cut the same bytes differently. Wherever a token of
each ends at the same byte, a group ends: the tokens in it cover exactly the
same bytes. The two tokens that end there are linked, and how often the corpus
links a pair tells which tokens stand for each other.

Groups come from merging the two sorted lists of token ends. The texts handed
to a task are merged as one long list, cut into pieces of equal work whatever
the lengths of the texts: a binary search along a diagonal of the merge finds
where each piece begins in A and in B. A piece finds its common ends alone; a
group that began in an earlier piece is completed when the pieces are joined.

Of two linked tokens one's bytes end with the other's, so the possible pairs
are known from the vocabularies alone: at most one for each token and length.
Their counts are a table of bounded size, which is broadcast to rate the links.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from gatehouse.llm.columns import slices
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table

#: Token ends that a piece of the merge holds.
PIECE = 1 << 16
#: How byte-level vocabularies cut a text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_bytes(entries: dict[str, int]) -> dict[int, bytes]:
    """The bytes of each entry of a byte-level vocabulary, by id.

    Such a vocabulary writes every byte as one character: printable ones of
    Latin-1 as themselves, the others in order from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {i: bytes(byte[c] for c in entry) for entry, i in entries.items() if all(c in byte for c in entry)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentencepiece piece: U+2581 is a space, ``<0xHH>`` one byte."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def linkable(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Every pair ``a_id * len(b) + b_id`` where one token's bytes end with the other's, sorted."""
    ids: dict[bytes, tuple[list[int], list[int]]] = {}
    for side, tokens in enumerate((a, b)):
        for i, t in enumerate(tokens):
            if t:
                ids.setdefault(t, ([], []))[side].append(i)
    none = ([], [])
    found = set()
    for token, own in ids.items():
        for at in range(len(token)):
            other = ids.get(token[at:], none)
            found.update(x * len(b) + y for x in own[0] for y in other[1])
            found.update(x * len(b) + y for x in other[0] for y in own[1])
    return np.array(sorted(found), np.int64)


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> list[tuple[int, int]]:
    """Where pieces of about ``piece`` steps begin in the merge of two rising lists, as places in both; the last is the end.

    Each cut is found by itself. Equal values are never cut apart.
    """
    diagonal = np.arange(piece, len(a) + len(b), piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(diagonal), bool)
        taken[open_] = a[middle[open_]] <= b[(diagonal - 1 - middle)[open_]]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    i, j = low, diagonal - low
    apart = (i > 0) & (j < len(b))
    apart[apart] = a[i[apart] - 1] == b[j[apart]]
    return [(0, 0), *zip(i.tolist(), (j + apart).tolist()), (len(a), len(b))]


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` (rising token ends) of the ends that both have."""
    cuts = merge_cuts(a, b, piece)
    found = []
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        _, x, y = np.intersect1d(a[i:i_end], b[j:j_end], assume_unique=True, return_indices=True)
        found.append((x + i, y + j))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens; made in a worker from plain data."""

    def __init__(self, a_json: str, a_bytes: list[bytes], ranked: bool, b_model: bytes, b_bytes: list[bytes], pairs: np.ndarray, piece: int = PIECE):
        import sentencepiece
        import tiktoken

        self.a_json, self.a_bytes, self.b_bytes, self.pairs, self.piece = a_json, a_bytes, b_bytes, pairs, piece
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        ranks = {t: i for i, t in enumerate(a_bytes) if t}
        # The same tokens in a fraction of the time, for vocabularies in order of their merges.
        self.ranked = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}) if ranked else None
        self.whole = None
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (a_bytes, b_bytes))
        # Each id as text, first with a comma behind it, then with what ends its side of a group.
        sides = (len(a_bytes), ",", "|"), (len(b_bytes), ",", ";")
        self.written = [f"{i}{mark}" for size, *marks in sides for mark in marks for i in range(size)]

    def encode_a(self, text: str) -> list[int]:
        if self.ranked:
            try:
                return self.ranked.encode_ordinary(text)
            except BaseException as error:  # white space of about a million characters exceeds its stack
                if type(error).__name__ != "PanicException":
                    raise
        if not self.whole:
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_str(self.a_json)
            self.whole.encode_special_tokens = True
        return self.whole.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none unless both reproduce a space and the text."""
        if text:
            whole = " " + text
            a, b, raw = self.encode_a(whole), self.b.encode(text), whole.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """``n_a, n_b, n_groups, groups, links`` for each text."""
        encoded = [self.encode(t) for t in texts]
        n_a, n_b = (np.fromiter((len(e[side]) for e in encoded), np.int64, len(texts)) for side in (0, 1))
        a, b = (np.fromiter((i for e in encoded for i in e[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        del encoded
        # Both sides of a text have equally many bytes, so the texts can stand one behind the other: each ends a group.
        x, y = common_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), self.piece)
        links = np.searchsorted(self.pairs, a[x] * len(self.b_bytes) + b[y]).astype(np.int32)
        stops = np.concatenate([[0], np.cumsum(n_a)])
        bounds = np.searchsorted(x, stops)
        # Groups in writing: the tokens of A, then those of B; a token moves back by the other side's tokens written before it.
        order = np.empty(len(a) + len(b), np.int32)
        a_group, b_group = np.searchsorted(x, np.arange(len(a))), np.searchsorted(y, np.arange(len(b)))
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[x] = b_last[y] = 1
        order[np.arange(len(a)) + np.concatenate([[0], y + 1])[a_group]] = a + a_last * len(self.a_bytes)
        order[np.arange(len(b)) + (x + 1)[b_group]] = b + b_last * len(self.b_bytes) + 2 * len(self.a_bytes)
        places = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = ["".join(map(self.written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(places, places[1:])]
        return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(bounds)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds.astype(np.int32), links)]


def read_tokenizers(a_file: str, b_file: str) -> tuple:
    """What an :class:`Aligner` is made of, as plain data: tokenizer A from a ``.json`` file, B from a ``.model`` file."""
    import sentencepiece

    with open(a_file, encoding="utf-8") as f:
        a_json = f.read()
    with open(b_file, "rb") as f:
        b_model = f.read()
    model = json.loads(a_json)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    special = {t["id"] for t in json.loads(a_json).get("added_tokens", [])}
    known = byte_level_bytes(model["vocab"])
    a_bytes = [b"" if i in special else known.get(i, b"") for i in range(max(known, default=-1) + 1)]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=b_model)
    b_bytes = [piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
    return a_json, a_bytes, merged == sorted(merged), b_model, b_bytes, linkable(a_bytes, b_bytes)


def align_tokens(docs: DataFrame, tokenizers: tuple, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_a, n_b, n_groups, groups, links)`` for every row.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``, ids of A before those of B.
    ``links`` has a number for each two tokens that end together (see
    :func:`rate_links`). A is given a space and the text, B the text, which it
    puts a space before; special tokens are neither added nor recognised. NULL and
    empty texts, and those that a tokenizer does not reproduce, have no tokens.
    Repeated rows are aligned each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    counts = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")]
    fields = [StructField(id_col, docs.schema[id_col].dataType), *counts, StructField("groups", StringType()), StructField("links", ArrayType(IntegerType()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), *aligner.align(part.column(1).to_pylist())], [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(run, StructType(fields))


def link_counts(aligned: DataFrame, tokenizers: tuple) -> np.ndarray:
    """How often each possible pair is linked in all rows of ``aligned``."""
    size = len(tokenizers[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in batches:
            total += np.bincount(part.column(0).flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["link", "n"])

    found = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)  # one for each pair of the vocabularies, however large the corpus
    counts[found["link"].to_numpy()] = found["n"].to_numpy()
    return counts


def rate_links(aligned: DataFrame, tokenizers: tuple) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``, each over the row's links.

    ``n_best`` counts links to the token of A that the link's token of B is most often
    linked with in all rows (ties included), ``count_sum`` adds up how often the
    links' pairs are linked in all rows. ``aligned`` is read twice: checkpoint it first.
    """
    counts = link_counts(aligned, tokenizers)
    b = tokenizers[-1] % len(tokenizers[-2])
    most = np.zeros(len(tokenizers[-2]), np.int64)
    np.maximum.at(most, b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[b]))
    fields = StructType([StructField("n_best", LongType()), StructField("count_sum", LongType())])

    @F.arrow_udf(fields)
    def rated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for links in batches:
            flat = links.flatten().to_numpy()
            stops = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(of[flat], dtype=np.int64)])[stops]) for of in shared.value[::-1]]
            yield pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    return aligned.withColumn("rated", rated("links")).select("*", "rated.*").drop("rated")


def alignment_job(spark: SparkSession, root: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every stored document."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizers = read_tokenizers(a_file or os.path.join(folder, "byte_bpe_50k.json"), b_file or os.path.join(folder, "piece_bpe_32k.model"))
    shared_dir(spark)
    digest: Column = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(read_table(spark, root, "documents"), tokenizers).select("doc_id", "n_a", "n_b", "n_groups", digest, "links").checkpoint(eager=True)
    return rate_links(aligned, tokenizers).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
