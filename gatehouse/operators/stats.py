"""Global summaries and equal-width histograms, all aggregated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.bins import bin_lower_edge, bin_upper_edge, bucketize


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def summarize(df: DataFrame, value: Column | str) -> DataFrame:
    """Mean, maximum and minimum of a value, ignoring NULLs.

    Always one row; with no values it is all NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    # Project the value once so its expression is evaluated once per row.
    x = df.select(v.alias("__x"))
    return x.agg(
        F.avg("__x").cast("double").alias("avg_value"),
        F.max("__x").alias("max_value"),
        F.min("__x").alias("min_value"),
    )


def histogram(
    df: DataFrame,
    numerator: Column | str,
    lo: int,
    hi: int,
    bins: int,
    closed: str = "left",
    scale: int = 1,
) -> DataFrame:
    """Counts of ``numerator / scale`` in ``bins`` equal bins over ``lo``..``hi``.

    Returns exactly ``bins`` rows ``(bin, bin_lo, bin_hi, n)``; empty bins have
    ``n = 0``. NULL and out-of-range values are not counted. Each task sends at
    most ``bins + 1`` partial counts to the shuffle; the final counts (at most
    ``bins + 1`` rows, a bound set by the parameter) are gathered into one map
    and the bin sequence is exploded against it. No join and no filter sits
    above the binning, so Catalyst has nothing to push into the scan stage
    that would repeat the value expression.
    """
    v = F.col(numerator) if isinstance(numerator, str) else numerator
    # Project the value once: the bin expression refers to it several times.
    x = df.select(v.alias("__x"))
    counts = x.select(bucketize("__x", lo, hi, bins, closed, scale).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    entry = F.when(F.col("bin").isNotNull(), F.struct(F.col("bin"), F.col("n")))
    by_bin = counts.agg(F.map_from_entries(F.collect_list(entry)).alias("m"))
    return by_bin.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "m").select(
        F.col("bin").cast("int").alias("bin"),
        bin_lower_edge(F.col("bin").cast("int"), lo, hi, bins).alias("bin_lo"),
        bin_upper_edge(F.col("bin").cast("int"), lo, hi, bins).alias("bin_hi"),
        F.coalesce(F.try_element_at(F.col("m"), F.col("bin")), F.lit(0).cast("long")).alias("n"),
    )
