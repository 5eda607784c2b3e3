"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last one returns sequences.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import contamination, packing, secrets, simhash, toxicity
from gatehouse.session import shared_root
from gatehouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a grammar learned from the labels takes for toxic."""
    return toxicity.remove_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Ids can repeat or be NULL, so texts are grouped by their hashes. A document
    without an id stays only where none of its group has one.
    """
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    groups = simhash.near_duplicates(hashed.select("__hash", "text"), words=3, max_distance=2, id_col="__hash")
    groups = groups.groupBy("__hash").agg(F.min("component_id").alias("group"))
    texts = hashed.groupBy("__hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).join(groups, "__hash")
    order = F.struct(F.col("first").isNull().alias("no_id"), "first", "__hash", "n")
    kept = texts.groupBy("group").agg(F.min(order).alias("k")).select("k.*").checkpoint(eager=True)
    # Only texts that stand in several rows are moved, to keep one row of each.
    single = hashed.join(kept.where("n = 1").select("__hash"), "__hash", "left_semi")
    several = kept.where("n > 1").select(F.col("__hash").alias("__several"), "first")
    same = (F.col("__hash") == F.col("__several")) & F.col("doc_id").eqNullSafe(F.col("first"))
    repeated = hashed.join(several, same, "left_semi").dropDuplicates(["__hash"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents of which a twentieth or more is benchmark text."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with keys, tokens and passwords masked; ``n_chars`` follows the text."""
    # Much smaller than the texts, and read for training and for masking.
    found = secrets.candidates(docs).checkpoint()
    masked = secrets.mask_secrets(docs, secrets.trained_on(docs, found=found), found=found)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents packed into training sequences of several lengths, with their texts."""
    return packing.sequence_texts(packing.pack(docs), docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = posixpath.join(shared_root(spark), "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
