"""Jobs about the people in the log: who comes together, who comes back, whom they see, and whose name is misspelt."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.names import fold_name
from gatehouse.functions.times import calendar_date, parse_appointment_time
from gatehouse.schema import VISITOR_KEYS
from gatehouse.session import shared_dir
from gatehouse.sources.tables import read_table, visit_log
from gatehouse.sources.visit_files import union_positional

#: Parts of a visitor's name in order of comparison.
NAME = ("last_name", "first_name", "middle_initial")
#: Visitors of a party that are listed in one row when they are paired.
BLOCK = 64
#: Pairs of visitors under one appointment that a task counts, about.
PAIRS_PER_TASK = 4_000_000


def visitor_companions(visits: DataFrame, least: int = 3, block: int = BLOCK) -> DataFrame:
    """Pairs of visitors listed together under at least ``least`` appointments, with their number.

    Before anyone is paired, appointments with one visitor drop out, then
    visitors with fewer than ``least`` of the others: that removes most of a large tour. What is left of a
    large party is dealt into blocks, and each visitor meets each block in a group of
    its own, so no task forms all pairs of a party. Visitors are numbered, and a
    visitor is sent once with the numbers of a whole block: pairs are formed
    only where they are counted, never shuffled one by one.
    """
    spark = visits.sparkSession
    shared_dir(spark)
    visitor = F.struct(*NAME).alias("visitor")
    listed = visits.where(F.col("last_name").isNotNull() & F.col("uin").isNotNull()).select("uin", visitor).distinct()
    shared = listed.groupBy("uin").agg(F.count(F.lit(1)).alias("party")).where("party > 1").select("uin")
    among = listed.join(shared, "uin", "left_semi")
    often = among.groupBy("visitor").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= least)
    # The checkpoint keeps the numbers as they are.
    numbered = often.select(F.col("visitor").alias("who"), F.monotonically_increasing_id().alias("id")).checkpoint(eager=True)
    left = among.join(numbered, F.col("visitor").eqNullSafe(F.col("who"))).select("uin", "id").checkpoint(eager=True)
    parties = left.groupBy("uin").agg(F.count(F.lit(1)).alias("party"))
    n_pairs = parties.agg(F.sum(F.col("party") * (F.col("party") - 1) / 2)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_pairs / PAIRS_PER_TASK))
    dealt = left.join(parties.where("party > 1"), "uin").select("uin", "id", F.ceil(F.col("party") / block).cast("int").alias("blocks"))
    blocks = dealt.groupBy("uin", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("j")).agg(F.collect_list("id").alias("ids"))
    one = dealt.select("uin", F.col("id").alias("x"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    met = one.join(blocks, ["uin", "j"]).select("x", F.filter("ids", lambda y: y > F.col("x")).alias("ys")).where(F.size("ys") > 0)
    pairs = met.repartition(tasks, "x").select("x", F.explode("ys").alias("y"))
    counted = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least)
    named = counted.join(numbered.select(F.col("id").alias("x"), F.col("who").alias("p")), "x").join(numbered.select(F.col("id").alias("y"), F.col("who").alias("q")), "y")
    ordered = named.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "shared")
    return ordered.select(*(F.col(f"{p}.{c}").alias(f"{p}_{c}") for p in "ab" for c in NAME), "shared")


def visitor_companions_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_companions(visit_log(spark, root))


# ---------------------------------------------------------------- misspelt names


def _shortened(part: Column) -> Column:
    """``(rest, at, gone)``: a text as it is (``at`` is -1), and without each of its characters."""
    whole = F.struct(part.alias("rest"), F.lit(-1).alias("at"), F.lit("").alias("gone"))
    cut = lambda i: F.struct(
        F.concat(F.substring(part, F.lit(1), i), F.substring(part, i + 2, F.char_length(part))).alias("rest"),
        i.alias("at"),
        F.substring(part, i + 1, F.lit(1)).alias("gone"),
    )
    return F.concat(F.array(whole), F.transform(F.sequence(F.lit(0), F.char_length(part) - 1), cut))


def misspelt_visitors(visits: DataFrame) -> DataFrame:
    """Pairs of visitor names of which one part is equal and the other differs by a single typing error.

    Names are compared after folding case, spaces and Unicode forms. An error
    inserts, deletes or replaces a character or swaps two neighbours. Each name
    is filed under its texts with one character left out; two names with
    one error between them share such an entry, and the places and characters
    left out tell whether it is one. No name is compared with all others.
    """
    spelt = visits.select("last_name", "first_name", "uin").distinct()
    folded = spelt.select(fold_name(F.col("last_name")).alias("last"), fold_name(F.col("first_name")).alias("first"), "uin")
    shared_dir(visits.sparkSession)
    names = folded.where("last IS NOT NULL AND first IS NOT NULL").groupBy("last", "first").agg(F.count_distinct("uin").alias("visits")).checkpoint(eager=True)
    parts = F.array(*(F.struct(F.lit(k).alias("part"), F.col(same).alias("same"), F.col(other).alias("text")) for k, same, other in ((0, "first", "last"), (1, "last", "first"))))
    filed = names.select(F.struct("last", "first", "visits").alias("name"), F.inline(parts)).select("name", "part", "same", F.inline(_shortened(F.col("text"))))
    key = ["part", "same", "rest"]
    x, y = (filed.select(*key, *(F.col(c).alias(f"{side}_{c}") for c in ("name", "at", "gone"))) for side in "xy")
    at, to = F.col("x_at"), F.col("y_at")
    added = (at == -1) & (to >= 0)
    replaced = (at == to) & (at >= 0) & (F.col("x_gone") < F.col("y_gone"))
    swapped = (at >= 0) & (to == at + 1) & (F.col("x_gone") == F.col("y_gone"))
    different = (F.col("x_name.last") != F.col("y_name.last")) | (F.col("x_name.first") != F.col("y_name.first"))
    found = x.join(y, key).where(different & (added | replaced | swapped))
    # Name a has more visits; at a tie it is the smaller one.
    rank = lambda name: F.struct(-F.col(f"{name}.visits"), F.col(f"{name}.last"), F.col(f"{name}.first"))
    ahead = rank("x_name") < rank("y_name")
    a, b = F.when(ahead, F.col("x_name")).otherwise(F.col("y_name")), F.when(ahead, F.col("y_name")).otherwise(F.col("x_name"))
    pairs = found.select(a.alias("a"), b.alias("b")).distinct()
    names_of = [F.col(f"{p}.{c}").alias(f"{p}_{c}_name") for p in "ab" for c in ("last", "first")]
    return pairs.select(*names_of, F.col("a.visits").alias("a_visits"), F.col("b.visits").alias("b_visits"))


def misspelt_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return misspelt_visitors(visit_log(spark, root))


# ---------------------------------------------------------------- returns


def visitor_return_curve(visits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of visitors who have not come back after so many days.

    A visitor's time runs from the first appointment to the second, or to the
    latest appointment of anyone if there is no second. Returns
    ``(days, at_risk, returned, not_returned)`` for each number of days after which someone returned.
    """
    start = calendar_date(parse_appointment_time("appt_start"))
    dated = visits.where(F.col("last_name").isNotNull() & F.col("uin").isNotNull()).select(*VISITOR_KEYS, "uin", start.alias("day")).where("day IS NOT NULL")
    appointments = dated.groupBy(*VISITOR_KEYS, "uin").agg(F.min("day").alias("day"))
    # The two earliest of each visitor: Spark limits each task to two rows of a visitor before the shuffle.
    earliest = Window.partitionBy(*VISITOR_KEYS).orderBy("day", "uin")
    two = appointments.withColumn("place", F.row_number().over(earliest)).where("place <= 2")
    times = two.groupBy(*VISITOR_KEYS).agg(F.min("day").alias("first"), F.max("day").alias("second"), F.count(F.lit(1)).alias("seen"))
    end = appointments.agg(F.max("day").alias("end"))  # one row
    lasted = times.join(F.broadcast(end)).select(
        F.when(F.col("seen") == 2, F.datediff("second", "first")).otherwise(F.datediff("end", "first")).alias("days"), (F.col("seen") == 2).alias("back")
    )
    # One row for each number of days from here on.
    per_day = lasted.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("returned"))
    longer, so_far = Window.orderBy(F.desc("days")), Window.orderBy("days")
    risk = per_day.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
    return risk.select("days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("not_returned"))


def visitor_return_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_return_curve(union_positional([visit_log(spark, root), read_table(spark, root, "visit_archive")]))


# ---------------------------------------------------------------- ways through the organisation


def host_sequences(visits: DataFrame, least_share: float = 0.01, longest: int = 1_000) -> DataFrame:
    """Sequences of two and more hosts that at least ``least_share`` of all visitors met in this order.

    A visitor's path holds each host once, at the first appointment with them;
    other hosts may lie between those of a sequence. ``longest`` bounds the length of a sequence and should
    exceed that of any path. Paths are mined with Spark's PrefixSpan.
    """
    host = F.concat(F.col("visitee_last_name"), F.lit("|"), F.coalesce("visitee_first_name", F.lit(""))).alias("host")
    met = visits.where(F.col("last_name").isNotNull() & F.col("visitee_last_name").isNotNull()).select(*VISITOR_KEYS, host, parse_appointment_time("appt_start").alias("start"))
    first = met.where("start IS NOT NULL").groupBy(*VISITOR_KEYS, "host").agg(F.min("start").alias("start"))
    in_order = F.sort_array(F.collect_list(F.struct("start", "host")))
    paths = first.groupBy(*VISITOR_KEYS).agg(F.transform(in_order, lambda x: F.array(x["host"])).alias("sequence")).select("sequence")
    shared_dir(visits.sparkSession)
    paths = paths.checkpoint(eager=True)
    n = paths.count()
    # PrefixSpan rounds share times paths up; half a path less keeps rounding errors out of it.
    least = math.ceil(Fraction(str(least_share)) * n)
    share = max(0.0, least - 0.5) / max(n, 1)
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(paths)
    return found.where(F.size("sequence") > 1).select(F.array_join(F.flatten("sequence"), " > ").alias("hosts"), F.col("freq").alias("visitors"))


def host_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return host_sequences(visit_log(spark, root))
