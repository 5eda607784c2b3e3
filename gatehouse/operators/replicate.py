"""Row replication: the stand-in for a larger log in scaling experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPY = "__copy"


def replicate(df: DataFrame, factor: int) -> DataFrame:
    """Every row ``factor`` times, schema unchanged.

    A generator inside the scan stage: each task copies its own rows, with no
    shuffle. ``factor`` must be at least 1 (``sequence(1, 0)`` would otherwise
    produce two copies).
    """
    if not isinstance(factor, int) or factor < 1:
        raise ValueError(f"factor must be an integer of at least 1, got {factor!r}")
    if factor == 1:
        return df
    return df.withColumn(_COPY, F.explode(F.sequence(F.lit(1), F.lit(factor)))).drop(_COPY)


def deal_out(df: DataFrame) -> DataFrame:
    """The same rows, dealt evenly over ``spark.sql.shuffle.partitions`` tasks.

    Copies multiply the work of a task: a table in few or uneven files would
    leave most cores waiting for the longest one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns)


def check_replicated(original: DataFrame, copied: DataFrame, factor: int) -> int:
    """Fail unless ``copied`` has exactly ``factor`` times the rows of ``original``.

    Both counts run in one job. Returns the copied row count.
    """
    counts = (
        original.select(F.lit(0).alias("side"))
        .unionByName(copied.select(F.lit(1).alias("side")))
        .groupBy()
        .agg(
            F.sum(F.when(F.col("side") == 0, 1).otherwise(0)).cast("long").alias("before"),
            F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).cast("long").alias("after"),
        )
        .first()
    )
    before = counts["before"] or 0
    after = counts["after"] or 0
    if after != factor * before:
        raise AssertionError(f"replicated table has {after} rows, expected {factor} x {before}")
    return after
