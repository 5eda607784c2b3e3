"""Results over a fixed small key domain (hours of a day, weekdays, histogram bins).

The grouped values (at most ``size`` rows plus one for an out-of-domain key,
a bound set by the caller's parameter, not by the data) are gathered into one
map, and the key sequence is exploded against it, so every key appears and
missing keys get their default. No join sits above the grouping, so the
optimizer has no inferred filter to push into the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_domain(
    grouped: DataFrame,
    key: str,
    values: Sequence[str],
    first: int,
    last: int,
    default: int = 0,
) -> DataFrame:
    """Rows ``first..last`` of ``key`` with the ``values`` of ``grouped`` (``default`` when absent).

    ``grouped`` holds at most one row per key; a NULL key is ignored.
    """
    entry = F.when(F.col(key).isNotNull(), F.struct(F.col(key).cast("int").alias("k"), F.struct(*[F.col(v) for v in values]).alias("v")))
    as_map = grouped.agg(F.map_from_entries(F.collect_list(entry)).alias("__m"))
    exploded = as_map.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(key), "__m")
    found = F.try_element_at(F.col("__m"), F.col(key))
    cols: list[Column] = [F.col(key).cast("int").alias(key)]
    for v in values:
        cols.append(F.coalesce(found.getField(v), F.lit(default).cast("long")).alias(v))
    return exploded.select(*cols)
