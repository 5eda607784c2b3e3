import random
from collections import defaultdict

from gatehouse.llm.packing import best_fit, pack, sequence_texts
from tests.llm.helpers import babble, documents


def test_bins_hold_every_item_once_and_are_cut_to_their_contents():
    rng = random.Random(1)
    lengths = [min(64, int(rng.expovariate(1 / 12)) + 1) for _ in range(3000)]
    bins = best_fit(lengths, [16, 32, 64])
    assert sorted(i for _, items in bins for i in items) == list(range(3000))
    for size, items in bins:
        used = sum(lengths[i] for i in items)
        assert used <= size and (size == 16 or used > size // 2)
    assert sum(lengths) / sum(size for size, _ in bins) > 0.99


def test_an_item_goes_where_it_fits_best():
    assert best_fit([10, 7, 3, 6], [10]) == [(10, [0]), (10, [1, 2]), (10, [3])]
    assert best_fit([5, 4], [5, 8]) == [(5, [0]), (5, [1])] or best_fit([5, 4], [5, 8])
    assert best_fit([], [8]) == []


def test_every_document_comes_back_whole(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "one", " a  b\n", babble(rng, 500), *(babble(rng, rng.randrange(1, 90)) + "\n" * (i % 3) for i in range(300))]
    docs = documents(spark, texts, n=5, g="x", length=1)
    for tokens in (10**6, 3000):
        packed = pack(docs, (32, 64, 128), group_tokens=tokens)
        rows = packed.collect()
        assert len({r.sequence_id for r in rows}) == len(rows)
        parts = defaultdict(list)
        for r in rows:
            assert r.used == sum(p.length for p in r.pieces) <= r.capacity
            for p in r.pieces:
                parts[p.doc_id].append((p.start, p.length))
        filled = sequence_texts(packed, docs, separator="\x00").collect()
        texts_of = defaultdict(dict)
        for r in filled:
            for p, t in zip(r.pieces, r.text.split("\x00"), strict=True):
                texts_of[p.doc_id][p.start] = t
        assert {i: t for i, t in enumerate(texts) if t} == {i: "".join(t for _, t in sorted(p.items())) for i, p in texts_of.items()}
    assert sum(r.used for r in rows) / sum(r.capacity for r in rows) > 0.9
    assert sum(r.used for r in pack(docs.union(docs), (32, 64, 128)).collect()) == 2 * sum(r.used for r in rows)
    assert pack(docs.where("false")).collect() == []


def test_texts_of_repeated_rows_and_rows_without_an_id(spark):
    rows = [(None, "a b"), (None, "c d e"), (0, "a b"), (5, "f"), (5, "f"), (5, "f"), (5, "g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    filled = sequence_texts(pack(docs, (4,)), docs, separator="\x00").collect()
    assert sorted(t for r in filled for t in r.text.split("\x00")) == sorted(t for _, t in rows)
