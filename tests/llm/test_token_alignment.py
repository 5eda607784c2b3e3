import os
import random
from collections import Counter

import numpy as np
import pytest

from gatehouse.llm import token_alignment as ta
from tests.llm.helpers import babble, documents

pytest.importorskip("sentencepiece")
pytest.importorskip("tiktoken")
FOLDER = os.environ.get("TOKENIZER_DIR", "")
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(A_FILE), reason="TOKENIZER_DIR names no folder with the tokenizers")

PARTS = ["<|endoftext|>", "<s>", "</s>", "<0x41>", "▁", "don't", " re", "Straße", "ﬁ½³", "\U0001f468‍\U0001f469", "\n\n", "  ", "\t", "a.b,c", "一二", "한글", "\x00", "\xa0", "1234", "́"]


def texts():
    rng = random.Random(12)
    odd = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(300)]
    return [None, "", " ", "\n", "x" * 20_000, " " * 3_000 + "a", babble(rng, 4000), *odd, *odd[:20]]


@pytest.fixture(scope="module")
def tokenizers():
    return ta.read_tokenizers(A_FILE, B_FILE)


def by_definition(rows):
    """Groups and links of every text from the libraries' own tokens, token pair by token pair."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_lib, b_lib = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a_lib.encode_special_tokens = True
    a_bytes = ta.byte_level_bytes(a_lib.get_vocab())
    out = []
    for text in rows:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        sides = [(i, a_bytes[i]) for i in a], [(i, ta.piece_bytes(b_lib.id_to_piece(i))) for i in b]
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in sides):
            sides = [], []
        ends = []
        for side in sides:
            at, own = 0, {}
            for i, t in side:
                at += len(t)
                own[at] = i
            ends.append(own)
        groups, links, start = [], [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for at, i in own.items() if start < at <= end) for own in ends))
            links.append((ends[0][end], ends[1][end]))
            start = end
        out.append((len(sides[0]), len(sides[1]), ";".join(groups), links))
    return out


def test_alignment_equals_its_definition(spark, tokenizers):
    rows = texts()
    want = by_definition(rows)
    count = Counter(pair for *_, links in want for pair in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    aligned = ta.align_tokens(documents(spark, rows, links="old", n_a=3), tokenizers).checkpoint()
    got = ta.rate_links(aligned, tokenizers).orderBy("doc_id").collect()
    assert len(got) == len(rows)
    for row, (n_a, n_b, groups, links) in zip(got, want):
        assert (row.n_a, row.n_b, row.groups, row.n_groups, len(row.links)) == (n_a, n_b, groups, len(links), len(links))
        assert (row.n_best, row.count_sum) == (sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links))
    assert sum(n_a == 0 for n_a, *_ in want) < len(rows) / 2
    empty = ta.align_tokens(documents(spark, ["a"]).where("false"), tokenizers).checkpoint()
    assert ta.rate_links(empty, tokenizers).collect() == []


@pytest.mark.parametrize("piece", [1, 2, 7, 64, 10_000])
def test_pieces_of_the_merge_are_equal_work_and_lose_nothing(piece):
    rng = np.random.default_rng(piece)
    for sizes in [(0, 0), (0, 5), (1, 1), (300, 40), (500, 500)]:
        a, b = (np.sort(rng.choice(700, n, replace=False)) for n in sizes)
        cuts = ta.merge_cuts(a, b, piece)
        steps = [i + j for i, j in cuts]
        assert steps[-1] == sum(sizes) and all(y - x <= piece + 1 for x, y in zip(steps, steps[1:]))
        x, y = ta.common_ends(a, b, piece)
        assert a[x].tolist() == b[y].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_a_million_spaces(tokenizers):
    """The fast encoder gives up on such a text; the tokenizer's own library takes over."""
    aligner = ta.Aligner(*tokenizers)
    ids = aligner.encode_a(" " * 1_000_001 + "a")
    assert b"".join(tokenizers[1][i] for i in ids) == b" " * 1_000_001 + b"a"


def test_vocabularies_without_merge_order_use_their_own_library(tokenizers):
    slow = ta.Aligner(*tokenizers[:2], False, *tokenizers[3:])
    fast = ta.Aligner(*tokenizers)
    assert all(slow.encode(t) == fast.encode(t) for t in texts())
