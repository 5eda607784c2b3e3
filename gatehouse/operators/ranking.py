"""Grouped counts and frequency rankings.

Keys are compared exactly: no trimming, case folding or Unicode
normalization. By default a NULL key part is a group value of its own and a
group counts the non-NULL values of one column (the visitor surname), so a
group can count 0. The alternative reading drops rows with a NULL key part and
counts rows.

Counting runs as a partial aggregate before the shuffle, so a hot key (one
host holding a large share of the rows) sends one partial row per task, not
its rows. Top-k plans as ``TakeOrderedAndProject``: every task keeps its own k
best and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT_COL = "n"


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str | None = "last_name",
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per key combination with ``n``.

    ``count_col`` names the column whose non-NULL values are counted; ``None``
    counts rows. ``drop_null_keys`` removes rows with any NULL key part first.
    """
    keys = list(keys)
    if drop_null_keys:
        df = df.dropna(subset=keys)
    counter = F.count(F.lit(1)) if count_col is None else F.count(F.col(count_col))
    return df.groupBy(*keys).agg(counter.alias(COUNT_COL))


def ranking_order(keys: Sequence[str], count: str = COUNT_COL) -> list[Column]:
    """Count descending, then the keys ascending by code point with NULL last."""
    return [F.col(count).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(counts: DataFrame, keys: Sequence[str], k: int | None = 10, count: str = COUNT_COL) -> DataFrame:
    """The ``k`` groups with the highest count; ties do not extend the result.

    ``k=None`` returns every group in ranking order (a distributed sort).
    """
    ordered = counts.orderBy(*ranking_order(keys, count))
    if k is None:
        return ordered
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return ordered.limit(k)


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    k: int = 10,
    count: str = COUNT_COL,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` best groups within each value of ``group``, with a 1-based rank.

    Filtering ``row_number() <= k`` lets Spark insert a partial window-group
    limit before the shuffle, so a busy group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*ranking_order(keys, count))
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_frequent(
    df: DataFrame,
    keys: Sequence[str],
    k: int = 10,
    count_col: str | None = "last_name",
    drop_null_keys: bool = False,
) -> DataFrame:
    """Count per key and keep the ``k`` most frequent: the ranking of the reports."""
    return top_k(count_by(df, keys, count_col, drop_null_keys), keys, k)
