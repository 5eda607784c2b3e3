"""How late each host's visitors are, for any period, from one small summary per host and day.

A summary holds the day's lateness values with their counts. A day with many
different values keeps about ``POINTS`` of them, each with the weight of those
just below it. A value's rank within the day is then off by at most one part in ``POINTS``, and
as weights simply add up, so it is within any number of days together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.times import calendar_date, seconds_between
from gatehouse.schema import VISITEE_KEYS
from gatehouse.session import table_path
from gatehouse.sources.tables import visit_log
from gatehouse.sources.visit_files import type_visits, write_table

#: Values that a day's summary keeps, a few more at most.
POINTS = 200
#: Days that the report looks back over, its own included.
DAYS = 28


def lateness_summaries(visits: DataFrame, points: int = POINTS) -> DataFrame:
    """One row ``(host, day, n, values)`` for each host and day of appointment with a lateness; ``values`` are ``(s, n)`` pairs."""
    typed = type_visits(visits.where(F.col("visitee_last_name").isNotNull()).select(*VISITEE_KEYS, "appt_start", "toa"))
    late = typed.select(*VISITEE_KEYS, calendar_date("appt_start").alias("day"), seconds_between("appt_start", "toa").alias("s")).where("s IS NOT NULL")
    # Counted before anything is sorted: a busy host has few different values a day.
    counted = late.groupBy(*VISITEE_KEYS, "day", "s").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy(*VISITEE_KEYS, "day")
    below = F.sum("n").over(day.orderBy("s")) - F.col("n")
    part = F.floor(below * points / F.sum("n").over(day)).alias("part")
    kept = counted.select("*", part).groupBy(*VISITEE_KEYS, "day", "part").agg(F.max("s").alias("s"), F.sum("n").alias("n"))
    return kept.groupBy(*VISITEE_KEYS, "day").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("s", "n"))).alias("values"))


def quantiles(values: Column, n: Column, shares: dict[str, float]) -> Column:
    """The value at each share of ``n``, from the ``(s, n)`` pairs of any summaries together."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), *(F.lit(None).cast("long").alias(name) for name in shares))

    def step(acc: Column, value: Column) -> Column:
        total = acc["sum"] + value["n"]
        reached = (F.coalesce(acc[name], F.when(total >= share * n, value["s"])).alias(name) for name, share in shares.items())
        return F.struct(total.alias("sum"), *reached)

    return F.aggregate(F.sort_array(values), start, step)


def host_punctuality(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """``(host, day, n, median, p90)`` in seconds for each summary's day, over it and the ``days - 1`` days before."""
    host = F.struct(*VISITEE_KEYS).alias("host")
    known = summaries.select(host, F.col("day").alias("at"))
    counted = summaries.select(host, "n", "values", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("at"))
    # A group holds one summary for each day at most.
    merged = counted.join(known, ["host", "at"], "left_semi").groupBy("host", "at").agg(F.sum("n").alias("n"), F.flatten(F.collect_list("values")).alias("values"))
    found = merged.select("host.*", F.col("at").alias("day"), "n", quantiles(F.col("values"), F.col("n"), {"median": 0.5, "p90": 0.9}).alias("q"))
    return found.select(*VISITEE_KEYS, "day", "n", "q.median", "q.p90")


def host_punctuality_job(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(spark, "lateness_summaries", root)
    write_table(lateness_summaries(visit_log(spark, root)), path)
    return host_punctuality(spark.read.parquet(path))
