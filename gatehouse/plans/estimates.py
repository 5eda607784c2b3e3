"""Approximate answers with stated error bounds, for logs too large to count exactly.

Distinct visitors use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, well inside the 5% bound; quantiles use
Spark's Greenwald-Khanna sketch (``percentile_approx``) with a rank error of
1/10,000. Both merge partial sketches, so no group is gathered in one task.
Heavy hitters are exact: per-host counts are a partial aggregate, smaller
than any sketch of them would need to be to meet a 0.1% bound.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.times import month_text, seconds_between
from gatehouse.plans.activity import any_present, visitor_struct
from gatehouse.schema import VISITEE_KEYS, VISITOR_KEYS
from gatehouse.sources.tables import visit_log
from gatehouse.sources.visit_files import type_visits

DISTINCT_RSD = 0.01
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def _named_visitor():
    return F.when(any_present(VISITOR_KEYS), visitor_struct())


def approx_distinct_visitors(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visitors per month of appointment start."""
    return (
        typed.where(F.col("appt_start").isNotNull())
        .groupBy(month_text("appt_start").alias("month"))
        .agg(F.approx_count_distinct(_named_visitor(), rsd).cast("double").alias("visitors_estimate"))
    )


def approx_distinct_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_visitors(type_visits(visit_log(spark, root).select(*VISITOR_KEYS, "appt_start")))


def approx_visitors_per_host(visits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visitors per host.

    The sketch of a host with few visitors stays as small as they are, which
    matters as most hosts have few.
    """
    size = max(4, min(21, ceil(2 * log2(0.833 / rsd))))  # log2 of the registers that give this deviation
    sketch = F.hll_sketch_agg(F.when(any_present(VISITOR_KEYS), F.xxhash64(visitor_struct())), size)
    return visits.groupBy(*VISITEE_KEYS).agg(F.hll_sketch_estimate(sketch).cast("double").alias("visitors_estimate"))


def approx_visitors_per_host_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_visitors_per_host(visit_log(spark, root))


def approx_lateness_quantiles(typed: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile: a lateness value (seconds) whose rank is within 1/accuracy of q*n."""
    s = typed.select(seconds_between("appt_start", "toa").alias("s")).where(F.col("s").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    approx = s.agg(F.percentile_approx("s", qs, accuracy).alias("v"))
    # With no values the sketch is NULL; keep one row per quantile with a NULL value.
    approx = approx.select(F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("long"), len(quantiles))).alias("v"))
    return approx.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("long").alias("value")
    )


def approx_lateness_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_lateness_quantiles(type_visits(visit_log(spark, root).select("appt_start", "toa")))


def heavy_visitees(visits: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Hosts holding at least ``share`` of all log rows, with their row counts.

    The table total is a scalar subquery over the per-host counts, evaluated
    once and used as a literal.
    """
    counts = visits.groupBy(*VISITEE_KEYS).agg(F.count(F.lit(1)).alias("n_estimate"))
    total = counts.select(F.sum("n_estimate")).scalar()
    return counts.where(F.col("n_estimate") >= F.lit(share) * total)


def approx_top_visitees_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_visitees(visit_log(spark, root))
