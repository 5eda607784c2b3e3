"""How many records a month will have once all late ones are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.times import parse_appointment_time
from gatehouse.plans.versions import RECORD
from gatehouse.sources.tables import releases, visit_log

FIRST_MONTH, LAST_MONTH = "2030-11", "2031-06"


def _month(text: Column) -> Column:
    """Months since year 0 of ``yyyy-MM``."""
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int") - 1


def final_volume_estimate(visits: DataFrame, manifest: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """``(month, published, estimate)``: records of a month when its own file comes out, and in the end.

    A record counts in the month of its appointment, from the first file that
    has it. How months grew in the files after their own is the pattern (the chain-ladder
    method): for each delay, the growth of all earlier months for which it is already known.
    Only files up to the month's own decide; later ones change nothing.
    """
    periods = manifest.groupBy(F.col("file_name").alias("source_file")).agg(F.min("period").alias("period"))
    start = parse_appointment_time("appt_start")
    rows = visits.select(*RECORD, "source_file", start.alias("start")).where("start IS NOT NULL").join(periods, "source_file")
    records = rows.groupBy(*RECORD).agg(F.min(F.struct("period", "start")).alias("first"))
    month, period = F.year("first.start") * 12 + F.month("first.start") - 1, _month(F.col("first.period"))
    # One row for each month and file from here on.
    cells = records.groupBy(month.alias("month"), period.alias("period")).agg(F.count(F.lit(1)).alias("n"))
    begun = cells.agg(F.min("period")).first()[0]  # the first file: of earlier months it has only the late records
    bounds = [int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last)]
    asked = F.sequence(F.greatest(F.lit(bounds[0]), F.least(F.greatest("month", "period"), F.lit(bounds[1]))), F.lit(bounds[1]))
    known = cells.withColumn("at", F.explode(asked)).where((F.col("period") <= F.col("at")) & (F.col("month") <= F.col("at")))
    published = known.where("month = at").groupBy("at").agg(F.sum("n").alias("published"))
    # Growth from delay - 1 to delay months, over the months that have seen it when file ``at`` comes out.
    delays = F.when(F.col("month") < F.col("at"), F.sequence(F.lit(1), F.col("at") - F.col("month")))
    grown = known.where(F.col("month") >= F.lit(begun)).withColumn("delay", F.explode(delays)).groupBy("at", "delay").agg(
        F.sum(F.when(F.col("period") <= F.col("month") + F.col("delay"), F.col("n"))).alias("after"),
        F.sum(F.when(F.col("period") < F.col("month") + F.col("delay"), F.col("n"))).alias("before"),
    )
    factors = grown.groupBy("at").agg(F.product(F.coalesce(F.try_divide("after", "before"), F.lit(1.0))).alias("factor"))
    months = visits.sparkSession.range(bounds[0], bounds[1] + 1).select(F.col("id").cast("int").alias("at"))
    return months.join(published, "at", "left").join(factors, "at", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("month"),
        F.coalesce("published", F.lit(0)).alias("published"),
        (F.coalesce("published", F.lit(0)) * F.coalesce("factor", F.lit(1.0))).alias("estimate"),
    )


def final_volume_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return final_volume_estimate(visit_log(spark, root), releases(spark, root))
