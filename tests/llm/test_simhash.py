import random
from itertools import combinations

import pytest
import xxhash

from gatehouse.llm.simhash import ball, near_duplicates
from tests.llm.helpers import babble, documents, union_find


def slow_fingerprint(text, k):
    """The definition, bit by bit."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts():
    rng = random.Random(5)
    out = [None, "", " \n", "ONE", "one", "One two", "ÄÖ Ü É x", babble(rng, 3000)]
    base = babble(rng, 400).split()
    for _ in range(60):  # near copies of one text
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        out.append(" ".join(copy))
    return out + [" ".join(base)] * 30 + [babble(rng, rng.randrange(1, 60)) for _ in range(60)]


@pytest.mark.parametrize("distance", [0, 2])
def test_groups_equal_brute_force_over_all_pairs(spark, distance):
    rows = texts()
    fps = [slow_fingerprint(t, 3) for t in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if (fps[a] ^ fps[b]).bit_count() <= distance]
    want = union_find(range(len(rows)), links)
    got = near_duplicates(documents(spark, rows, id=1, fp="x", entry="y"), 3, distance).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == [(i, f"{fps[i]:016x}", want[i]) for i in range(len(rows))]
    assert len(set(want.values())) < len(rows) - 30


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c d", "a b c d"])
    assert sorted(r.component_id for r in near_duplicates(docs.union(docs)).collect()) == [0, 0, 0, 0]
    assert near_duplicates(docs.where("false")).collect() == []


def test_ball_holds_each_mask_once():
    assert len(ball(1)) == len(set(ball(1))) == 65
    assert len(ball(2)) == len(set(ball(2))) == 1 + 64 + 64 * 63 // 2
    with pytest.raises(ValueError):
        near_duplicates(None, max_distance=3)
