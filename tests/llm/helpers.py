"""Builds small tables for the corpus operators' tests. All texts are made up."""

from __future__ import annotations

import random


def documents(spark, texts, **extra):
    """A documents table with ids 0, 1, ... for ``texts``; ``extra`` adds constant columns."""
    rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
    kinds = {str: "string", int: "long", float: "double"}
    schema = ", ".join(["doc_id long", "text string", *(f"`{k}` {kinds[type(v)]}" for k, v in extra.items())])
    return spark.createDataFrame(rows, schema)


_LETTERS = str.maketrans("0123456789", "aeioubdgkm")


def babble(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """``n`` invented words."""
    return " ".join("w" + f"{rng.randrange(vocabulary):03d}".translate(_LETTERS) for _ in range(n))


def union_find(nodes, links):
    """Each node's smallest reachable node."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
