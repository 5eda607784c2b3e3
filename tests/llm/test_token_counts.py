import os
import random

import pytest

from gatehouse.llm import token_counts
from tests.llm.helpers import babble, documents

pytest.importorskip("tokenizers")
FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with the tokenizer")

PARTS = ["<|endoftext|>", " <|startoftext|>", "don't", "'re ", "ΟΔΟΣ ", "ΐİı", "́", "\x85", "\x1c", "​", "한글각", "ﬁ½³2", "👨‍👩‍👧", "\n\n", " ", "\t", "a.b,c", "é"]


def texts():
    rng = random.Random(9)
    odd = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(400)]
    return [None, "", " \n ", "x" * 5000, babble(rng, 3000), *odd]


def test_counts_equal_the_library_on_whole_texts(spark, monkeypatch):
    from tokenizers import Tokenizer

    rows = texts()
    library = Tokenizer.from_file(FILE)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in rows]
    monkeypatch.setattr(token_counts, "SAMPLE_ROWS", 20)
    got = token_counts.count_tokens(documents(spark, rows, n_tokens="old", piece=1), FILE).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in rows]
    assert [r.over_limit for r in got] == [n > 2048 for n in want]
    assert token_counts.count_tokens(documents(spark, rows).where("false"), FILE).collect() == []


def test_a_full_cache_changes_no_count(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED", 3)
    with open(FILE) as f:
        lengths = token_counts.PieceLengths(f.read())
    for text in ["a b c d e", "a b", "d e f g", "a b c d e"]:
        assert lengths.total(text) == lengths.encode([text])[0]


def test_refuses_a_tokenizer_that_keeps_white_space(spark):
    other = os.path.join(os.path.dirname(FILE), "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        token_counts.count_tokens(documents(spark, ["a"]), other)
