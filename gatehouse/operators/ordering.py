"""Consecutive 1-based positions over a global sort, without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned and sorted by Spark, each row gets
its in-partition index from ``monotonically_increasing_id`` (partition id in
the upper bits, index in the lower 33), and the sorted table is checkpointed
so those ids stay fixed. Per-partition row counts, one row per partition,
give each partition its offset; the offsets table is as small as the
partition count and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import shared_dir

_LOW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order)."""
    shared_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _LOW_BITS)
    idx = F.col("__mid") - F.shiftleft(part, _LOW_BITS)
    with_part = ids.withColumn("__part", part).withColumn("__idx", idx)
    sizes = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    ).select("__part", "__offset")
    return (
        with_part.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__idx") + F.lit(1)).cast("long"))
        .drop("__mid", "__part", "__idx", "__offset")
    )
