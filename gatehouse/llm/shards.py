"""A uniformly shuffled corpus in shards of equal row counts.

A two-pass external shuffle. The first pass scatters the rows by a seeded hash
into buckets that fit in memory; the second shuffles each bucket on its own
(Spark's ``shuffle`` draws a Fisher-Yates permutation) and deals the rows out.
A row's place in the whole is its bucket's offset plus its place in the
bucket, and place ``p`` of ``n`` shards goes to shard ``p mod n``, so shard
sizes differ by one row at most. Both passes are needed only once, and a task
that is run again fills exactly the places of its own buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.columns import free_name
from gatehouse.sources.tables import read_table

#: Bytes of text a bucket holds on average.
BUCKET_BYTES = 16 << 20


def shuffled_shards(
    docs: DataFrame, shards: int = 8, seed: int = 17, bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in its shard).

    All columns come along, whole. The scatter goes by id and text, so only
    rows that repeat both are sure to share a bucket. The same rows and seed
    give the same places, however the input is partitioned and whichever task
    has to run again. NULL texts and ids are rows like others. Columns of
    ``docs`` called ``shard`` or ``slot`` are replaced. An empty table gives an
    empty result.
    """
    docs = docs.drop("shard", "slot")
    row = free_name(docs, "row")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(64))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    dealt = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(buckets))
    sizes = docs.groupBy(dealt.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each bucket
    offsets = sizes.select("b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # Rows reach a bucket in any order; a fixed one makes its shuffle repeatable. Maps have no hash.
    hashed = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    scattered = docs.select(dealt.alias("b"), F.xxhash64(*hashed).alias("h"), F.struct(*docs.columns).alias(row)).repartition(buckets, "b")
    mixed = scattered.sortWithinPartitions("b", "h").groupBy("b").agg(F.shuffle(F.collect_list(row), seed).alias("rows"))
    place = (F.col("offset") + F.col("at")).alias("place")
    placed = mixed.join(offsets, "b").select("offset", F.posexplode("rows").alias("at", row)).select(place, row)
    return placed.select(
        f"{row}.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled corpus as Parquet, one folder ``shard=N`` for each shard, replacing an earlier one.

    ``slot`` is kept as a column: reading a shard in its order gives the shuffled order.
    """
    shuffled_shards(docs, **options).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("shard").parquet(path)


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents dealt into eight shuffled shards of equal row counts, with a digest of each text."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(read_table(spark, root, "documents").select("doc_id", "text"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
