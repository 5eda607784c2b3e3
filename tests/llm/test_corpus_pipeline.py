import random

from corpus_pipeline import drop_near_copies, pack_sequences
from tests.llm.helpers import babble


def test_one_row_of_each_group_stays_and_is_packed_once(spark):
    rng = random.Random(3)
    a, b, c, d = (babble(rng, 60, 9000) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, a), (None, a), (1, b), (None, c), (None, c), (None, d), (3, d.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = {(1, a), (1, b), (None, c), (3, d.upper())}
    got = [tuple(r) for r in kept.collect()]
    assert len(got) == 4 and set(got) == want
    (sequence,) = pack_sequences(spark, kept, "").collect()
    assert sorted(sequence.text.split("\n\n")) == sorted(t for _, t in want)
