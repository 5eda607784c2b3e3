"""Visits with the times the log lacks, taken from the badge's scans at the gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.times import calendar_date, parse_appointment_time, parse_arrival_time
from gatehouse.plans.gates import direction
from gatehouse.sources.tables import gate_scans, visit_log


def last_exits(exits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``(badge, arrived_at, exit)``: the latest exit after each arrival and at most 24 hours after it.

    ``exits`` holds ``(badge, at)``, ``arrivals`` distinct ``(badge, arrived_at)``.
    The latest exit up to 24 hours after the arrival decides: if it lies
    before the arrival there is none. It is looked up among the exits of the
    day on which the 24 hours end, then as the last exit of the day before, so
    a badge that is scanned all year is spread over its days.
    """
    limit = F.col("arrived_at") + F.expr("INTERVAL 24 HOURS")
    asked = arrivals.select("badge", limit.alias("at"), "arrived_at")
    events = asked.unionByName(exits.select("badge", "at", F.lit(None).cast("timestamp_ntz").alias("arrived_at")))
    day = calendar_date("at")
    # Rows of the same moment count too: the range goes up to the row's own time.
    so_far = Window.partitionBy("badge", day).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("exit", F.max(F.when(F.col("arrived_at").isNull(), F.col("at"))).over(so_far)).where("arrived_at IS NOT NULL")
    last_of_day = exits.groupBy("badge", F.date_add(day, 1).alias("next")).agg(F.max("at").alias("before"))
    found = same_day.withColumn("next", day).join(last_of_day, ["badge", "next"], "left")
    latest = F.coalesce("exit", "before")
    return found.select("badge", "arrived_at", F.when(latest > F.col("arrived_at"), latest).alias("exit")).where("exit IS NOT NULL")


def _source(logged: Column, scanned: Column) -> Column:
    return F.when(logged.isNotNull(), "log").when(scanned.isNotNull(), "gate")


def complete_visit_times(visits: DataFrame, scans: DataFrame) -> DataFrame:
    """Every log row with its best known arrival and departure and where each comes from (``log`` or ``gate``).

    Times that parse in the log stay. A missing arrival is the badge's first entry scan on
    the day of the appointment, a missing departure its last exit scan within
    24 hours after the arrival found. Rows keep their number, repeats included; a NULL badge matches no scan.
    """
    read = visits.select(
        "uin",
        "badge_number",
        "source_file",
        parse_arrival_time("toa").alias("toa"),
        parse_arrival_time("tod").alias("tod"),
        calendar_date(parse_appointment_time("appt_start")).alias("day"),
    )
    moves = scans.where(F.col("badge_number").isNotNull()).select(
        F.col("badge_number").alias("badge"), direction(F.col("direction")).alias("direction"), F.col("scanned_at").cast("timestamp_ntz").alias("at")
    )
    entries = moves.where("direction = 'IN'").groupBy("badge", calendar_date("at").alias("day")).agg(F.min("at").alias("entry"))
    arrived = (
        read.join(entries, (F.col("badge_number") == F.col("badge")) & (read["day"] == entries["day"]), "left")
        .withColumn("arrived_at", F.coalesce("toa", "entry"))
        .withColumn("arrival_source", _source(F.col("toa"), F.col("entry")))
        .select("uin", "badge_number", "source_file", "arrived_at", "arrival_source", "tod")
    )
    open_ended = arrived.where("tod IS NULL AND arrived_at IS NOT NULL AND badge_number IS NOT NULL")
    exits = last_exits(moves.where("direction = 'OUT'").select("badge", "at"), open_ended.select(F.col("badge_number").alias("badge"), "arrived_at").distinct())
    exits = exits.withColumnRenamed("arrived_at", "after")
    joined = arrived.join(exits, (F.col("badge_number") == F.col("badge")) & (F.col("arrived_at") == F.col("after")) & F.col("tod").isNull(), "left")
    return joined.select(
        "uin",
        "badge_number",
        "source_file",
        "arrived_at",
        "arrival_source",
        F.coalesce("tod", "exit").alias("left_at"),
        _source(F.col("tod"), F.col("exit")).alias("departure_source"),
    )


def complete_visit_times_job(spark: SparkSession, root: str) -> DataFrame:
    return complete_visit_times(visit_log(spark, root), gate_scans(spark, root))
