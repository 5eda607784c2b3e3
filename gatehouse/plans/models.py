"""Learned and rule-based judgements about visits.

* :func:`no_show_model` predicts, from booking details only, whether a booked
  visitor will not arrive (Spark MLlib logistic regression, trained on nine
  months and scored on the following three).
* :func:`visit_anomaly_flags` lists visit rows that look wrong, one row per
  rule that fires.
* :func:`visitor_entity_resolution` groups name spellings that belong to one
  person: spellings are linked when they fold to the same name, or when they
  share a badge and the same folded surname; linked spellings form one entity
  (connected components).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.names import fold_name
from gatehouse.functions.times import month_text, parse_arrival_time, seconds_between
from gatehouse.operators.graph import bipartite_components
from gatehouse.plans.activity import visitor_struct
from gatehouse.plans.gates import dedupe_scans, direction, match_arrivals
from gatehouse.schema import VISITOR_KEYS
from gatehouse.sources.tables import gate_scans, visit_log
from gatehouse.sources.visit_files import type_visits

# ---------------------------------------------------------------- no-show model

TRAIN_MONTHS = ("2030-07", "2031-03")
SCORE_MONTHS = ("2031-04", "2031-06")
CATEGORICAL = ("access_type", "meeting_location", "post", "last_updated_by")
# Slots that all category values are hashed to.
CATEGORY_SLOTS = 4096
# Stands in for a missing category value.
MISSING_CATEGORY = "(missing)"
NUMERIC = (
    "cancelled",
    "lead_days",
    "lead_missing",
    "log_party",
    "party_missing",
    "booked_hours",
    "start_hour",
    "weekday",
    "is_potus",
    "log_uin_rows",
)
# What names a booked visitor in the result.
BOOKED = ("uin", "first_name", "last_name", "middle_initial", "appt_start")


def booking_features(typed: DataFrame) -> DataFrame:
    """Per-row features known at booking time, plus ``label`` (1 when no arrival is recorded).

    Arrival, departure, badge, edit and release columns are not used. Rows meet
    the size of their appointment with their features only, not with all columns.
    """
    uin_rows = typed.where(F.col("uin").isNotNull()).groupBy("uin").agg(F.count(F.lit(1)).alias("__uin_rows"))
    lead = seconds_between("appt_made", "appt_start") / F.lit(86400.0)
    booked = seconds_between("appt_start", "appt_end") / F.lit(3600.0)
    booked_rows = (
        typed.withColumn("month", month_text("appt_start"))
        .withColumn("cancelled", F.col("appt_cancel").isNotNull().cast("double"))
        .withColumn("lead_missing", lead.isNull().cast("double"))
        .withColumn("lead_days", F.coalesce(F.signum(lead) * F.log1p(F.abs(lead)), F.lit(0.0)))
        .withColumn("party_missing", F.col("total_people").isNull().cast("double"))
        .withColumn("log_party", F.coalesce(F.log1p(F.col("total_people").cast("double")), F.lit(0.0)))
        .withColumn("booked_hours", F.coalesce(F.signum(booked) * F.log1p(F.abs(booked)), F.lit(0.0)))
        .withColumn("start_hour", F.hour("appt_start").cast("double"))
        .withColumn("weekday", F.weekday(F.col("appt_start").cast("date")).cast("double"))
        .withColumn("is_potus", (F.coalesce(F.col("visitee_last_name"), F.lit("")) == "POTUS").cast("double"))
        .withColumn("label", F.col("toa").isNull().cast("double"))
        .fillna(MISSING_CATEGORY, subset=list(CATEGORICAL))
        .select(*BOOKED, "month", *CATEGORICAL, *(c for c in NUMERIC if c != "log_uin_rows"), "label")
    )
    size = F.log1p(F.coalesce(F.col("__uin_rows"), F.lit(1)).cast("double"))
    return booked_rows.join(uin_rows, "uin", "left").withColumn("log_uin_rows", size).drop("__uin_rows")


def no_show_pipeline() -> Pipeline:
    # Hashed categories need no list of all their values.
    hashed = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="categories", numFeatures=CATEGORY_SLOTS)
    asm = VectorAssembler(inputCols=["categories", *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[hashed, asm, lr])


def no_show_model(typed: DataFrame) -> DataFrame:
    """Score rows starting in the scoring months with ``p_no_show``, trained on the earlier months."""
    feats = booking_features(typed).where(F.col("month").isNotNull())
    train = feats.where(F.col("month").between(*TRAIN_MONTHS))
    score = feats.where(F.col("month").between(*SCORE_MONTHS))
    # Training reads its rows twice.
    train = train.select(*CATEGORICAL, *NUMERIC, "label").persist()
    try:
        model = no_show_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(score)
    return scored.select(
        *BOOKED,
        vector_to_array(F.col("probability")).getItem(1).alias("p_no_show"),
    )


def no_show_model_job(spark: SparkSession, root: str) -> DataFrame:
    return no_show_model(type_visits(visit_log(spark, root)))


# ---------------------------------------------------------------- anomaly flags

MAX_STAY_HOURS = 24
MAX_BOOKED_DAYS = 7
MAX_PARTY = 250
FAR_ARRIVAL_HOURS = 4


def _flag(name: str, cond: Column, detail: Column) -> Column:
    return F.when(cond, F.struct(F.lit(name).alias("flag"), detail.cast("string").alias("detail")))


def visit_anomaly_flags(visits: DataFrame, scans: DataFrame) -> DataFrame:
    """One row per visit row and rule that fires, with a short detail value.

    Rules: departure not after arrival; on site over a day; booked end before
    start; booked for over a week; party size 0 or over 250; more distinct
    visitors listed under the appointment than its stated party size; arrival
    over four hours from the booked start; a badge that was read on the way out
    on the day of arrival, but not on the way in within two hours of it. Fewer
    visitors than stated and badges that were not read at all are usual.
    """
    typed = type_visits(visits).withColumn("tod_t", parse_arrival_time("tod"))
    listed = (
        typed.where(F.col("uin").isNotNull())
        .groupBy("uin")
        .agg(F.count_distinct(visitor_struct()).alias("__listed"), F.max("total_people").alias("__stated"))
    )
    arrivals = typed.select("badge_number", "toa").where(F.col("badge_number").isNotNull() & F.col("toa").isNotNull())
    matched = match_arrivals(arrivals, scans).select("badge_number", "toa", F.col("scan_id").alias("__scan"))
    # Rows without a badge or an arrival can't match a scan, so they stay out of that join.
    rows = typed.join(listed, "uin", "left")
    scannable = F.col("badge_number").isNotNull() & F.col("toa").isNotNull()
    left = (
        dedupe_scans(scans)
        .where(direction(F.col("direction")) == "OUT")
        .select("badge_number", F.col("scanned_at").cast("date").alias("__day"), F.lit(True).alias("__left"))
        .distinct()
    )
    seen = rows.where(scannable).join(matched, ["badge_number", "toa"], "left").withColumn("__day", F.col("toa").cast("date"))
    rows = seen.join(left, ["badge_number", "__day"], "left").drop("__day").unionByName(rows.where(~scannable), allowMissingColumns=True)
    stay = seconds_between("toa", "tod_t")
    booked = seconds_between("appt_start", "appt_end")
    late = seconds_between("appt_start", "toa")
    flags = F.array(
        _flag("departure_not_after_arrival", stay <= 0, stay),
        _flag("on_site_over_a_day", stay > MAX_STAY_HOURS * 3600, stay),
        _flag("booked_end_before_start", booked < 0, booked),
        _flag("booked_over_a_week", booked > MAX_BOOKED_DAYS * 86400, booked),
        _flag("party_size_zero", F.col("total_people") == 0, F.col("total_people")),
        _flag("party_size_over_limit", F.col("total_people") > MAX_PARTY, F.col("total_people")),
        _flag(
            "more_listed_than_party_size",
            F.col("__listed") > F.col("__stated"),
            F.concat_ws("/", F.col("__stated").cast("string"), F.col("__listed").cast("string")),
        ),
        _flag("arrival_far_from_booking", F.abs(late) > FAR_ARRIVAL_HOURS * 3600, late),
        _flag("exit_scan_without_entry_scan", F.col("__left") & F.col("__scan").isNull(), F.col("badge_number")),
    )
    return (
        rows.select("uin", "source_file", *VISITOR_KEYS, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("f"))
        .select("uin", "source_file", *VISITOR_KEYS, "f.flag", "f.detail")
    )


def visit_anomaly_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_anomaly_flags(visit_log(spark, root), gate_scans(spark, root))


# ---------------------------------------------------------------- entity resolution


def visitor_entity_resolution(visits: DataFrame, scans: DataFrame) -> DataFrame:
    """Each visitor spelling with its entity, and the entity's size in spellings,
    appointments, badges and gate scans.

    Spellings are exact (first, last, middle) triples with a surname. Two
    spellings are linked when they fold to the same name (case, spacing and
    Unicode forms ignored) or carry the same badge with the same folded
    surname. The entity id is the smallest link key of its component.
    """
    named = visits.where(F.col("last_name").isNotNull()).withColumn("__v", visitor_struct())
    spellings = named.select("__v").distinct()
    folded = spellings.select("__v", *[fold_name(F.col(f"__v.{k}")).alias(f"__f_{k}") for k in VISITOR_KEYS])
    name_key = F.concat(F.lit("name:"), F.concat_ws("|", *[F.coalesce(F.col(f"__f_{k}"), F.lit("")) for k in VISITOR_KEYS]))
    by_name = folded.select(F.col("__v").alias("node"), name_key.alias("key"))
    badge_rows = named.where(F.col("badge_number").isNotNull()).select("__v", "badge_number").distinct()
    by_badge = badge_rows.join(folded, "__v").select(
        F.col("__v").alias("node"),
        F.concat(F.lit("badge:"), F.col("badge_number"), F.lit("|"), F.coalesce(F.col("__f_last_name"), F.lit(""))).alias("key"),
    )
    comp = bipartite_components(by_name.unionByName(by_badge)).select(F.col("node").alias("__v"), F.col("label").alias("entity"))
    members = named.join(comp, "__v")
    scan_counts = dedupe_scans(scans).where(F.col("badge_number").isNotNull()).groupBy("badge_number").agg(F.count(F.lit(1)).alias("__scans"))
    entity_badges = members.where(F.col("badge_number").isNotNull()).select("entity", "badge_number").distinct()
    scans_per_entity = entity_badges.join(scan_counts, "badge_number", "left").groupBy("entity").agg(
        F.count(F.lit(1)).alias("badges"), F.coalesce(F.sum("__scans"), F.lit(0)).cast("long").alias("scans")
    )
    sizes = members.groupBy("entity").agg(F.count_distinct("__v").alias("variants"), F.count_distinct("uin").alias("appointments"))
    return (
        comp.join(sizes, "entity")
        .join(scans_per_entity, "entity", "left")
        .select(
            *[F.col(f"__v.{k}").alias(k) for k in VISITOR_KEYS],
            "entity",
            "variants",
            "appointments",
            F.coalesce(F.col("badges"), F.lit(0).cast("long")).alias("badges"),
            F.coalesce(F.col("scans"), F.lit(0).cast("long")).alias("scans"),
        )
    )


def visitor_entity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_entity_resolution(visit_log(spark, root), gate_scans(spark, root))
