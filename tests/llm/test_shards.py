import os
from collections import Counter

import numpy as np

from gatehouse.llm.shards import shuffled_shards, write_shards
from tests.llm.helpers import documents


def test_round_trip_even_counts_and_gapless_slots(spark, tmp_path):
    texts = [None, "", *(f"text {i} " * (i % 7) for i in range(1001))]
    docs = documents(spark, texts, row="r", b=1, offset=2, shard=9)
    for size in (1 << 30, 2000):  # one bucket and many
        got = shuffled_shards(docs, shards=8, bucket_bytes=size).collect()
        assert sorted((r.doc_id, r.text or "", r.row, r.b, r.offset) for r in got) == [(i, t or "", "r", 1, 2) for i, t in enumerate(texts)]
        counts = Counter(r.shard for r in got)
        assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
        for s in counts:
            assert sorted(r.slot for r in got if r.shard == s) == list(range(counts[s]))
        order = np.argsort([r.slot * 8 + r.shard for r in got])
        ids = np.array([r.doc_id for r in got])[order]
        assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.15
    out = os.path.join(tmp_path, "shards")
    write_shards(docs, out, shards=3)
    write_shards(docs, out, shards=2)
    assert sorted(r.shard for r in spark.read.parquet(out).select("shard").distinct().collect()) == [0, 1]


def test_repeated_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None)] * 5 + [(1, "a")] * 4, "doc_id long, text string")
    got = shuffled_shards(docs, shards=2, bucket_bytes=10).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [4, 5]
    assert shuffled_shards(docs.where("false")).collect() == []


def test_places_do_not_depend_on_the_input_partitions(spark):
    rows = [(None if i % 3 == 0 else i // 2, f"text {i % 700}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    places = lambda df: sorted((str(r) for r in shuffled_shards(df, shards=5, bucket_bytes=9_000).collect()))
    assert places(docs.repartition(1)) == places(docs.repartition(7, "text")) == places(docs.orderBy("text").coalesce(3))


def test_rows_without_an_id_spread_over_the_buckets(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(1000)], "doc_id long, text string")
    plan = shuffled_shards(docs, bucket_bytes=2_000)
    assert plan.count() == 1000 and plan.select("shard", "slot").distinct().count() == 1000
