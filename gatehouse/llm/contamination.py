"""Benchmark decontamination: find and remove test passages in training texts.

Texts are compared by their words: runs of letters and digits (and of any
character beyond ASCII) with A to Z in lower case. Every 13 consecutive words
of a benchmark item are a window; an item of fewer words is one window. A word
of a document is hit when it lies inside an occurrence of a window, and a
document is contaminated when at least a twentieth of its words are hit.

The benchmark's windows form a hash table that is broadcast; the documents'
windows stream past it inside the scan and only true hits are shuffled. A
benchmark too large to broadcast is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.columns import ascii_lower
from gatehouse.sources.tables import read_table

WINDOW = 13
#: A document is contaminated when its words are at most this many times its hit words.
SHARE = 20
#: Most windows that are broadcast: about 100 bytes each.
BROADCAST_WINDOWS = 1_000_000
#: What stands between words.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAKS), lambda w: w != "")


def _windows(found: Column, length: int) -> Column:
    """``(at, window)`` for each run of ``length`` consecutive words."""
    last = F.size(found) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(found, i + 1, length), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(length, window, items)``: each distinct window with the ids of its items, as strings.

    Items without a word have no window. Rows that repeat an item add nothing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    short = items.where(F.size("w") < WINDOW).select("item", F.size("w").alias("length"), F.array_join("w", " ").alias("window"))
    full = items.where(F.size("w") >= WINDOW).select("item", F.lit(WINDOW).alias("length"), F.explode(_windows(F.col("w"), WINDOW)["window"]).alias("window"))
    return full.unionByName(short).groupBy("length", "window").agg(F.collect_set("item").alias("items"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``(id_col, n_words, n_hit, spans, items, contaminated)`` for every
    row of ``docs``: ``spans`` are the hit stretches as ``(start, stop)`` word
    positions, ``items`` the sorted ids of the items found. NULL and empty
    texts have no words and are clean. Rows that share id and text count once
    and each get the result; an empty benchmark leaves all documents clean.
    """
    return _marked(docs, benchmark, id_col, text_col, item_col, item_text_col).drop("__hash")


def _marked(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """:func:`contamination` with ``__hash``, the text's hash: rows can share an id or have none."""
    known = benchmark_windows(benchmark, item_col, item_text_col)
    sizes = known.groupBy("length").count().collect()  # at most one row for each length up to WINDOW
    small = sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), words(F.col(text_col)).alias("w"))
    hits = None
    for length in sorted(r["length"] for r in sizes):
        table = known.where(F.col("length") == length).select("window", "items")
        seen = rows.where(F.size("w") >= length).select("id", "h", F.inline(_windows(F.col("w"), length)))
        found = seen.join(F.broadcast(table) if small else table, "window").select("id", "h", "at", (F.col("at") + length).alias("end"), "items")
        hits = found if hits is None else hits.unionByName(found)
    counted = rows.select("id", "h", F.size("w").cast("long").alias("n_words"))
    none = "array<struct<start:int,stop:int>>"
    if hits is None:
        joined = counted.withColumns({"spans": F.array().cast(none), "items": F.array().cast("array<string>")})
    else:
        # Overlapping windows join into one stretch; a stretch begins where no earlier window reaches.
        by_doc = Window.partitionBy("id", "h").orderBy("at", "end")
        reach = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
        stretches = (
            hits.withColumn("begins", F.when(F.col("at") <= reach, 0).otherwise(1))
            .withColumn("stretch", F.sum("begins").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "h", "stretch")
            .agg(F.min("at").alias("start"), F.max("end").alias("stop"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        )
        per_doc = stretches.groupBy("id", "h").agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
        )
        joined = counted.join(per_doc.withColumnsRenamed({"id": "hit_id", "h": "hit_h"}), F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("h") == F.col("hit_h")), "left")
    n_hit = F.aggregate(F.coalesce("spans", F.array().cast(none)), F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return joined.select(
        F.col("id").alias(id_col),
        F.col("h").alias("__hash"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array().cast(none)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; all others stay as they are."""
    marked = _marked(docs, benchmark, id_col, text_col)
    gone = marked.where("contaminated").select(F.col(id_col).alias("__gone"), "__hash").distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(F.col("__gone")) & (F.xxhash64(docs[text_col]) == F.col("__hash")), "left_anti")


def remove_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the hit stretches cut out of their texts, words and what stands between them alike.

    Texts without a hit are returned unchanged. The characters before the
    first hit word and after the last one of a stretch stay.
    """
    marked = _marked(docs, benchmark, id_col, text_col).where("n_hit > 0")
    cut = marked.select(F.col(id_col).alias("__cut"), "__hash", F.col("spans").alias("__spans")).dropDuplicates(["__cut", "__hash"])
    joined = docs.join(cut, docs[id_col].eqNullSafe(F.col("__cut")) & (F.xxhash64(docs[text_col]) == F.col("__hash")), "left")
    # A word with what stands before it, in order: entry i holds word i, the last entry may be a tail without a word.
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(r"([\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x60\x7B-\x7F]+\z)"), F.lit(1))
    kept = F.filter(pieces, lambda _, i: ~F.exists("__spans", lambda s: (i >= s["start"]) & (i < s["stop"])))
    return joined.withColumn(text_col, F.when(F.col("__hash").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))).drop("__cut", "__hash", "__spans")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document is benchmark text, and which items it holds."""
    found = contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
