"""Activity analytics over the typed visit log: volumes, arrivals, no-shows,
cancellations, lateness per host, party sizes, reach, lead times, repeat
visits, locations, callers, duration percentiles, monthly rankings, host
co-occurrence and peak occupancy.

Every job aggregates with a partial aggregate before its shuffle. Distinct
counts use Spark's distinct aggregation (expand + two-level aggregate).
Rankings within a month filter ``row_number() <= 10``, which Spark plans with
a partial window-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.names import fold_name
from gatehouse.functions.times import calendar_date, month_text, parse_arrival_time, seconds_between
from gatehouse.operators.dense import fill_domain
from gatehouse.operators.ranking import count_by, top_k, top_k_per_group
from gatehouse.plans import answer_sql as rs
from gatehouse.schema import VISITEE_KEYS, VISITOR_KEYS
from gatehouse.sources.tables import posts, visit_log
from gatehouse.sources.visit_files import type_visits


def _typed(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return type_visits(visit_log(spark, root).select(*cols))


def _int_div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("long"))


def visitor_struct(prefix: str = "") -> Column:
    """The visitor name triple as one value; NULL parts compare equal in grouping."""
    return F.struct(*[F.col(f"{prefix}{k}") for k in ("first_name", "last_name", "middle_initial")])


def any_present(cols) -> Column:
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond | e
    return cond


# ---------------------------------------------------------------- volumes


def monthly_visit_volume(typed: DataFrame) -> DataFrame:
    """Per month of appointment start: rows, distinct appointments, arrivals, no-shows."""
    return (
        typed.where(F.col("appt_start").isNotNull())
        .groupBy(month_text("appt_start").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("uin").alias("appointments"),
            F.count("toa").alias("arrived"),
        )
        .withColumn("no_shows", F.col("rows") - F.col("arrived"))
    )


def monthly_visit_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_visit_volume(_typed(spark, root, "appt_start", "uin", "toa"))


MONTHLY_VISIT_VOLUME_SQL = rs.with_typed(
    "SELECT strftime(appt_start, '%Y-%m') AS month, count(*) AS rows, count(DISTINCT uin) AS appointments, "
    "count(toa) AS arrived, count(*) - count(toa) AS no_shows FROM v WHERE appt_start IS NOT NULL GROUP BY 1"
)


def arrivals_by_hour(typed: DataFrame) -> DataFrame:
    """Exactly 24 rows: arrivals per wall-clock hour of ``toa``."""
    grouped = typed.where(F.col("toa").isNotNull()).groupBy(F.hour("toa").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return fill_domain(grouped, "hour", ["n"], 0, 23)


def arrivals_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_hour(_typed(spark, root, "toa"))


ARRIVALS_BY_HOUR_SQL = rs.with_typed(
    "SELECT CAST(h.range AS INTEGER) AS hour, count(v.toa) AS n FROM range(24) h LEFT JOIN v ON hour(v.toa) = h.range GROUP BY h.range"
)


def weekday_load(typed: DataFrame) -> DataFrame:
    """Exactly 7 rows, Monday = 1: rows and distinct appointments by weekday of appointment start."""
    grouped = (
        typed.where(F.col("appt_start").isNotNull())
        .groupBy((F.weekday(calendar_date("appt_start")) + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("uin").alias("appointments"))
    )
    return fill_domain(grouped, "weekday", ["rows", "appointments"], 1, 7)


def weekday_load_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_load(_typed(spark, root, "appt_start", "uin"))


WEEKDAY_LOAD_SQL = rs.with_typed(
    ", w AS (SELECT isodow(appt_start) AS wd, uin FROM v WHERE appt_start IS NOT NULL) "
    "SELECT CAST(d.range AS INTEGER) AS weekday, count(w.wd) AS rows, count(DISTINCT w.uin) AS appointments "
    "FROM range(1, 8) d LEFT JOIN w ON w.wd = d.range GROUP BY d.range"
)


def no_show_rates(typed: DataFrame) -> DataFrame:
    """Per access type: rows, rows without a parsed arrival, and their share."""
    return (
        typed.groupBy("access_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("toa").isNull()).alias("no_shows"))
        .withColumn("rate", F.col("no_shows") / F.col("rows"))
    )


def no_show_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return no_show_rates(_typed(spark, root, "access_type", "toa"))


NO_SHOW_RATES_SQL = rs.with_typed(
    "SELECT access_type, count(*) AS rows, count(*) FILTER (WHERE toa IS NULL) AS no_shows, "
    "(count(*) FILTER (WHERE toa IS NULL))::DOUBLE / count(*) AS rate FROM v GROUP BY access_type"
)


def cancellation_summary(typed: DataFrame) -> DataFrame:
    """Per month of each appointment's earliest start: appointments, cancelled ones, and their share."""
    per_appt = (
        typed.where(F.col("uin").isNotNull())
        .groupBy("uin")
        .agg(F.min("appt_start").alias("start"), F.max(F.col("appt_cancel").isNotNull().cast("int")).alias("cancelled"))
        .where(F.col("start").isNotNull())
    )
    return (
        per_appt.groupBy(month_text("start").alias("month"))
        .agg(F.count(F.lit(1)).alias("appointments"), F.sum("cancelled").cast("long").alias("cancelled"))
        .withColumn("rate", F.col("cancelled") / F.col("appointments"))
    )


def cancellation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_summary(_typed(spark, root, "uin", "appt_start", "appt_cancel"))


CANCELLATION_SUMMARY_SQL = rs.with_typed(
    ", a AS (SELECT uin, min(appt_start) AS s, bool_or(appt_cancel IS NOT NULL) AS c FROM v WHERE uin IS NOT NULL GROUP BY uin) "
    "SELECT strftime(s, '%Y-%m') AS month, count(*) AS appointments, count(*) FILTER (WHERE c) AS cancelled, "
    "(count(*) FILTER (WHERE c))::DOUBLE / count(*) AS rate FROM a WHERE s IS NOT NULL GROUP BY 1"
)

# ---------------------------------------------------------------- hosts, parties, reach


def lateness_by_visitee(typed: DataFrame) -> DataFrame:
    """Per host: arrivals with a lateness value, and its mean, maximum and minimum in seconds."""
    late = typed.select(*VISITEE_KEYS, seconds_between("appt_start", "toa").alias("s")).where(F.col("s").isNotNull())
    return late.groupBy(*VISITEE_KEYS).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg("s").alias("avg_lateness_s"),
        F.max("s").alias("max_lateness_s"),
        F.min("s").alias("min_lateness_s"),
    )


def lateness_by_visitee_job(spark: SparkSession, root: str) -> DataFrame:
    return lateness_by_visitee(_typed(spark, root, *VISITEE_KEYS, "appt_start", "toa"))


LATENESS_BY_VISITEE_SQL = rs.with_typed(
    f", x AS (SELECT visitee_first_name, visitee_last_name, {rs.LATENESS_SECONDS_SQL} AS s FROM v) "
    "SELECT visitee_first_name, visitee_last_name, count(*) AS arrivals, avg(s)::DOUBLE AS avg_lateness_s, "
    "max(s) AS max_lateness_s, min(s) AS min_lateness_s FROM x WHERE s IS NOT NULL GROUP BY ALL"
)


def party_size_per_appointment(typed: DataFrame) -> DataFrame:
    """One row: appointments, those with a party size (largest stated per appointment), and its mean, max and min."""
    per_appt = typed.where(F.col("uin").isNotNull()).groupBy("uin").agg(F.max("total_people").alias("size"))
    return per_appt.agg(
        F.count(F.lit(1)).alias("appointments"),
        # NULL, not 0, when no appointment has a size: every figure but the count is then unknown.
        F.when(F.count("size") > 0, F.count("size")).alias("sized"),
        F.avg("size").alias("avg_size"),
        F.max("size").alias("max_size"),
        F.min("size").alias("min_size"),
    )


def party_size_per_appointment_job(spark: SparkSession, root: str) -> DataFrame:
    return party_size_per_appointment(_typed(spark, root, "uin", "total_people"))


PARTY_SIZE_PER_APPOINTMENT_SQL = rs.with_typed(
    ", a AS (SELECT uin, max(total_people) AS size FROM v WHERE uin IS NOT NULL GROUP BY uin) "
    "SELECT count(*) AS appointments, CASE WHEN count(size) > 0 THEN count(size) END AS sized, avg(size)::DOUBLE AS avg_size, "
    "max(size)::INTEGER AS max_size, min(size)::INTEGER AS min_size FROM a"
)


def party_size_mismatch(typed: DataFrame) -> DataFrame:
    """Per appointment: distinct listed visitors, the largest stated party size, and whether they differ.

    Exact repeated rows cannot change a distinct count or a maximum, so the
    answer equals the one on the de-duplicated log without paying for a
    28-column shuffle.
    """
    return (
        typed.where(F.col("uin").isNotNull())
        .groupBy("uin")
        .agg(F.count_distinct(visitor_struct()).alias("listed"), F.max("total_people").alias("stated"))
        .withColumn("differs", F.coalesce(F.col("stated") != F.col("listed"), F.lit(False)))
    )


def party_size_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return party_size_mismatch(_typed(spark, root, "uin", *VISITOR_KEYS, "total_people"))


PARTY_SIZE_MISMATCH_SQL = rs.with_typed(
    ", d AS (SELECT DISTINCT * FROM v WHERE uin IS NOT NULL) "
    "SELECT uin, count(DISTINCT (last_name, first_name, middle_initial)) AS listed, max(total_people)::INTEGER AS stated, "
    "coalesce(max(total_people) <> count(DISTINCT (last_name, first_name, middle_initial)), false) AS differs FROM d GROUP BY uin"
)


def visitee_reach(visits: DataFrame) -> DataFrame:
    """Per host: rows and distinct visitors (ignoring rows with no visitor name part)."""
    named = F.when(any_present(VISITOR_KEYS), visitor_struct())
    return visits.groupBy(*VISITEE_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(named).alias("visitors"))


def visitee_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return visitee_reach(visit_log(spark, root))


VISITEE_REACH_SQL = (
    "SELECT visitee_first_name, visitee_last_name, count(*) AS rows, count(DISTINCT CASE WHEN first_name IS NOT NULL OR "
    "last_name IS NOT NULL OR middle_initial IS NOT NULL THEN (first_name, last_name, middle_initial) END) AS visitors "
    "FROM visit_log GROUP BY ALL"
)


def booking_lead_time_histogram(typed: DataFrame) -> DataFrame:
    """Rows per whole day of lead time (start minus booking, floored; a booking made late is negative)."""
    s = seconds_between("appt_made", "appt_start")
    lead = typed.select(s.alias("s")).where(F.col("s").isNotNull())
    days = _int_div(F.col("s") - F.pmod(F.col("s"), F.lit(86400).cast("long")), 86400)
    return lead.groupBy(days.alias("lead_days")).agg(F.count(F.lit(1)).alias("n"))


def booking_lead_time_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return booking_lead_time_histogram(_typed(spark, root, "appt_made", "appt_start"))


BOOKING_LEAD_TIME_HISTOGRAM_SQL = rs.with_typed(
    ", x AS (SELECT date_diff('second', appt_made, appt_start) AS s FROM v) "
    "SELECT CAST(floor(s / 86400.0) AS BIGINT) AS lead_days, count(*) AS n FROM x WHERE s IS NOT NULL GROUP BY 1"
)

# ---------------------------------------------------------------- visitors


def repeat_visit_gaps(typed: DataFrame) -> DataFrame:
    """Per named visitor: dated appointments, first and last start, and the longest gap in seconds.

    Consecutive appointments are paired without a window over a visitor's
    whole history: gaps inside one day come from a window per (visitor, day),
    and gaps between active days from a window over one summary row per
    (visitor, day). A visitor with a huge share of rows is thus spread over
    its days instead of one task.
    """
    per_appt = (
        typed.where(F.col("last_name").isNotNull() & F.col("uin").isNotNull())
        .groupBy(*VISITOR_KEYS, "uin")
        .agg(F.min("appt_start").alias("start"))
        .where(F.col("start").isNotNull())
        .withColumn("__day", calendar_date("start"))
    )
    within = Window.partitionBy(*VISITOR_KEYS, "__day").orderBy("start", "uin")
    day_gaps = (
        per_appt.withColumn("__gap", seconds_between(F.lag("start").over(within), F.col("start")))
        .groupBy(*VISITOR_KEYS, "__day")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min("start").alias("__first"),
            F.max("start").alias("__last"),
            F.max("__gap").alias("__inner"),
        )
    )
    across = Window.partitionBy(*VISITOR_KEYS).orderBy("__day")
    linked = day_gaps.withColumn("__cross", seconds_between(F.lag("__last").over(across), F.col("__first")))
    return linked.groupBy(*VISITOR_KEYS).agg(
        F.sum("__n").cast("long").alias("appointments"),
        F.min("__first").alias("first_start"),
        F.max("__last").alias("last_start"),
        F.greatest(F.max("__inner"), F.max("__cross")).alias("max_gap_s"),
    )


def repeat_visit_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_visit_gaps(_typed(spark, root, *VISITOR_KEYS, "uin", "appt_start"))


REPEAT_VISIT_GAPS_SQL = rs.with_typed(
    ", a AS (SELECT first_name, last_name, middle_initial, uin, min(appt_start) AS s FROM v "
    "WHERE last_name IS NOT NULL AND uin IS NOT NULL GROUP BY ALL HAVING min(appt_start) IS NOT NULL), "
    "g AS (SELECT *, date_diff('second', lag(s) OVER (PARTITION BY first_name, last_name, middle_initial ORDER BY s, uin), s) AS gap FROM a) "
    "SELECT first_name, last_name, middle_initial, count(*) AS appointments, min(s) AS first_start, max(s) AS last_start, "
    "max(gap) AS max_gap_s FROM g GROUP BY ALL"
)


def normalized_top_visitors(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent visitors after folding case, spacing and Unicode forms of their names.

    Rows are first counted per exact spelling (partial aggregate), so the
    folding UDF runs once per distinct spelling rather than once per row.
    """
    spellings = visits.groupBy(*VISITOR_KEYS).agg(F.count(F.lit(1)).alias("__rows"))
    folded = spellings.select(*[fold_name(F.col(k)).alias(k) for k in VISITOR_KEYS], "__rows")
    counts = folded.groupBy(*VISITOR_KEYS).agg(
        F.coalesce(F.sum(F.when(F.col("last_name").isNotNull(), F.col("__rows"))), F.lit(0)).cast("long").alias("n")
    )
    return top_k(counts, VISITOR_KEYS, k)


def normalized_top_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return normalized_top_visitors(visit_log(spark, root))


def meeting_location_usage(typed: DataFrame) -> DataFrame:
    """Rows and distinct appointments per meeting location and month of appointment start."""
    return (
        typed.where(F.col("appt_start").isNotNull())
        .groupBy("meeting_location", month_text("appt_start").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("uin").alias("appointments"))
    )


def meeting_location_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return meeting_location_usage(_typed(spark, root, "meeting_location", "appt_start", "uin"))


MEETING_LOCATION_USAGE_SQL = rs.with_typed(
    "SELECT meeting_location, strftime(appt_start, '%Y-%m') AS month, count(*) AS rows, count(DISTINCT uin) AS appointments "
    "FROM v WHERE appt_start IS NOT NULL GROUP BY 1, 2"
)


def caller_activity(visits: DataFrame) -> DataFrame:
    """Per caller: rows, distinct appointments and distinct hosts (ignoring rows with no host name)."""
    host = F.when(any_present(["visitee_last_name", "visitee_first_name"]), F.struct("visitee_last_name", "visitee_first_name"))
    return visits.groupBy("caller_last_name", "caller_first_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("uin").alias("appointments"), F.count_distinct(host).alias("hosts")
    )


def caller_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return caller_activity(visit_log(spark, root))


CALLER_ACTIVITY_SQL = (
    "SELECT caller_last_name, caller_first_name, count(*) AS rows, count(DISTINCT uin) AS appointments, "
    "count(DISTINCT CASE WHEN visitee_last_name IS NOT NULL OR visitee_first_name IS NOT NULL "
    "THEN (visitee_last_name, visitee_first_name) END) AS hosts FROM visit_log GROUP BY ALL"
)


def duration_percentiles(typed: DataFrame) -> DataFrame:
    """Per access type: booked durations, and their nearest-rank median and 90th percentile.

    ``percentile_disc`` keeps a count per distinct value and merges partial
    results, so a large access type is not gathered into one task.
    """
    d = typed.select("access_type", seconds_between("appt_start", "appt_end").alias("d")).where(F.col("d").isNotNull())
    return d.groupBy("access_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("long").alias("p50_s"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY d)").cast("long").alias("p90_s"),
    )


def duration_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_percentiles(_typed(spark, root, "access_type", "appt_start", "appt_end"))


DURATION_PERCENTILES_SQL = rs.with_typed(
    f", x AS (SELECT access_type, {rs.DURATION_SECONDS_SQL} AS d FROM v), "
    "r AS (SELECT access_type, d, row_number() OVER (PARTITION BY access_type ORDER BY d) AS rk, count(*) OVER (PARTITION BY access_type) AS n "
    "FROM x WHERE d IS NOT NULL) "
    "SELECT access_type, any_value(n) AS n, max(d) FILTER (WHERE rk = (50 * n + 99) // 100) AS p50_s, "
    "max(d) FILTER (WHERE rk = (90 * n + 99) // 100) AS p90_s FROM r GROUP BY access_type"
)

# ---------------------------------------------------------------- monthly rankings


def top_per_month(typed: DataFrame, keys, k: int = 10) -> DataFrame:
    """The ``k`` best groups of ``keys`` in each month of appointment start, with their rank."""
    counts = count_by(typed.where(F.col("appt_start").isNotNull()).withColumn("month", month_text("appt_start")), ["month", *keys])
    ranked = top_k_per_group(counts, ["month"], keys, k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), *keys, "n")


def top_visitors_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_per_month(_typed(spark, root, *VISITOR_KEYS, "appt_start"), VISITOR_KEYS)


def top_visitees_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_per_month(_typed(spark, root, *VISITEE_KEYS, "last_name", "appt_start"), VISITEE_KEYS)


def _per_month_sql(keys) -> str:
    cols = ", ".join(keys)
    return rs.with_typed(
        f", c AS (SELECT strftime(appt_start, '%Y-%m') AS month, {cols}, count(last_name) AS n FROM v WHERE appt_start IS NOT NULL GROUP BY ALL), "
        f"r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, {rs.order_keys_sql(keys)}) AS rk FROM c) "
        f"SELECT month, CAST(rk AS INTEGER) AS rank, {cols}, n FROM r WHERE rk <= 10"
    )


TOP_VISITORS_PER_MONTH_SQL = _per_month_sql(VISITOR_KEYS)
TOP_VISITEES_PER_MONTH_SQL = _per_month_sql(VISITEE_KEYS)

# ---------------------------------------------------------------- host co-occurrence


def host_cooccurrence(visits: DataFrame) -> DataFrame:
    """Unordered pairs of different hosts with the number of distinct visitors they share.

    Visitors are first reduced to their sorted host set and counted per set,
    so visitors with the same hosts (most have one) are expanded once; pairs
    are then formed inside each distinct set and summed.
    """
    pairs = (
        visits.where(F.col("last_name").isNotNull() & F.col("visitee_last_name").isNotNull())
        .select(visitor_struct().alias("visitor"), F.struct("visitee_last_name", "visitee_first_name").alias("host"))
        .distinct()
    )
    sets = pairs.groupBy("visitor").agg(F.array_sort(F.collect_set("host")).alias("hosts"))
    weighted = sets.where(F.size("hosts") >= 2).groupBy("hosts").agg(F.count(F.lit(1)).alias("w"))
    a = weighted.select("hosts", "w", F.posexplode("hosts").alias("i", "a"))
    ab = a.select("w", "i", "a", F.posexplode("hosts").alias("j", "b")).where(F.col("i") < F.col("j"))
    return ab.groupBy(
        F.col("a.visitee_last_name").alias("a_last_name"),
        F.col("a.visitee_first_name").alias("a_first_name"),
        F.col("b.visitee_last_name").alias("b_last_name"),
        F.col("b.visitee_first_name").alias("b_first_name"),
    ).agg(F.sum("w").cast("long").alias("shared"))


def host_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return host_cooccurrence(visit_log(spark, root))


HOST_COOCCURRENCE_SQL = (
    "WITH p AS (SELECT DISTINCT first_name, last_name, middle_initial, visitee_last_name AS hl, visitee_first_name AS hf "
    "FROM visit_log WHERE last_name IS NOT NULL AND visitee_last_name IS NOT NULL) "
    "SELECT x.hl AS a_last_name, x.hf AS a_first_name, y.hl AS b_last_name, y.hf AS b_first_name, count(*) AS shared "
    "FROM p x JOIN p y ON x.first_name IS NOT DISTINCT FROM y.first_name AND x.last_name = y.last_name "
    "AND x.middle_initial IS NOT DISTINCT FROM y.middle_initial "
    "AND (x.hl < y.hl OR (x.hl = y.hl AND ((x.hf IS NULL AND y.hf IS NOT NULL) OR x.hf < y.hf))) GROUP BY ALL"
)

# ---------------------------------------------------------------- peak occupancy


def stays(typed: DataFrame) -> DataFrame:
    """Intervals ``[toa, tod)`` of rows with both times parsed and ``tod`` after ``toa``."""
    return typed.select("toa", "tod").where(F.col("toa").isNotNull() & F.col("tod").isNotNull() & (F.col("tod") > F.col("toa")))


def peak_on_site(visits: DataFrame) -> DataFrame:
    """For each date, the largest number of rows on site at one instant.

    Each stay is cut at midnights into per-date segments; every segment adds
    +1 at its start and -1 at its end (ends at the next midnight drop out).
    Deltas are summed per (date, instant) before the running sum, so each
    date's window sees at most one row per distinct instant (1,441 at minute
    precision), however many visits the day has.
    """
    # Whole-row de-duplication: rows that differ only outside toa/tod are different visitors.
    deduped = visits.distinct().select("toa", "tod")
    parsed = deduped.select(parse_arrival_time("toa").alias("toa"), parse_arrival_time("tod").alias("tod"))
    s = stays(parsed)
    days = s.select("toa", "tod", F.explode(F.sequence(calendar_date("toa"), calendar_date("tod"))).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    next_start = F.date_add("day", 1).cast("timestamp_ntz")
    seg = days.select(
        "day", F.greatest(F.col("toa"), day_start).alias("start"), F.least(F.col("tod"), next_start).alias("end"), next_start.alias("next")
    ).where(F.col("end") > F.col("start"))
    arrivals = seg.select("day", F.col("start").alias("t"), F.lit(1).alias("d"))
    departures = seg.where(F.col("end") < F.col("next")).select("day", F.col("end").alias("t"), F.lit(-1).alias("d"))
    net = arrivals.unionByName(departures).groupBy("day", "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = net.withColumn("on_site", F.sum("d").over(w))
    return running.groupBy("day").agg(F.max("on_site").cast("long").alias("peak"))


def peak_on_site_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_on_site(visit_log(spark, root))


def _peak_sql() -> str:
    toa, tod = rs.arrival_sql("toa"), rs.arrival_sql("tod")
    return (
        f"WITH d AS (SELECT DISTINCT * FROM visit_log), s AS (SELECT {toa} AS a, {tod} AS b FROM d), "
        "st AS (SELECT a, b FROM s WHERE a IS NOT NULL AND b IS NOT NULL AND b > a), "
        "dy AS (SELECT a, b, CAST(unnest(generate_series(CAST(a AS DATE), CAST(b AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM st), "
        "sg AS (SELECT day, greatest(a, CAST(day AS TIMESTAMP)) AS s0, least(b, CAST(day + 1 AS TIMESTAMP)) AS s1, "
        "CAST(day + 1 AS TIMESTAMP) AS nx FROM dy), "
        "ev AS (SELECT day, s0 AS t, 1 AS dlt FROM sg WHERE s1 > s0 UNION ALL SELECT day, s1 AS t, -1 AS dlt FROM sg WHERE s1 > s0 AND s1 < nx), "
        "nt AS (SELECT day, t, sum(dlt) AS dlt FROM ev GROUP BY day, t), "
        "rn AS (SELECT day, sum(dlt) OVER (PARTITION BY day ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o FROM nt) "
        "SELECT day, CAST(max(o) AS BIGINT) AS peak FROM rn GROUP BY day"
    )


PEAK_ON_SITE_SQL = _peak_sql()


# ---------------------------------------------------------------- arrival gates


def arrival_post_usage(typed: DataFrame, sites: DataFrame) -> DataFrame:
    """Arrivals per gate of arrival (code trimmed and upper-cased) and month of
    arrival, and whether the gate is in the site list. Rows with no parsed
    arrival or no gate are left out."""
    code = F.upper(F.trim(F.col("poa")))
    arrivals = typed.where(F.col("toa").isNotNull() & F.col("poa").isNotNull()).select(
        code.alias("post"), month_text("toa").alias("month")
    )
    counts = arrivals.groupBy("post", "month").agg(F.count(F.lit(1)).alias("arrivals"))
    known = sites.select(F.col("post"), F.lit(True).alias("__known")).distinct()
    return counts.join(known, "post", "left").select(
        "post", "month", "arrivals", F.coalesce(F.col("__known"), F.lit(False)).alias("known")
    )


def arrival_post_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return arrival_post_usage(_typed(spark, root, "toa", "poa"), posts(spark, root))


ARRIVAL_POST_USAGE_SQL = rs.with_typed(
    ", a AS (SELECT upper(trim(poa)) AS post, strftime(toa, '%Y-%m') AS month FROM v WHERE toa IS NOT NULL AND poa IS NOT NULL) "
    "SELECT a.post, a.month, count(*) AS arrivals, bool_or(p.post IS NOT NULL) AS known FROM a LEFT JOIN posts p ON a.post = p.post "
    "GROUP BY a.post, a.month"
)


# ---------------------------------------------------------------- host load by hour


def host_hourly_load(typed: DataFrame) -> DataFrame:
    """Per host and clock hour of appointment start: booked visitor rows, rows
    with a recorded arrival, and the share that arrived."""
    booked = typed.where(F.col("appt_start").isNotNull())
    return (
        booked.groupBy(*VISITEE_KEYS, F.hour("appt_start").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("booked"), F.count("toa").alias("arrived"))
        .withColumn("arrival_rate", F.col("arrived") / F.col("booked"))
    )


def host_hourly_load_job(spark: SparkSession, root: str) -> DataFrame:
    return host_hourly_load(_typed(spark, root, *VISITEE_KEYS, "appt_start", "toa"))


HOST_HOURLY_LOAD_SQL = rs.with_typed(
    "SELECT visitee_first_name, visitee_last_name, CAST(hour(appt_start) AS INTEGER) AS hour, count(*) AS booked, count(toa) AS arrived, "
    "count(toa)::DOUBLE / count(*) AS arrival_rate FROM v WHERE appt_start IS NOT NULL GROUP BY ALL"
)


# ---------------------------------------------------------------- returning visitors

RETURN_WINDOW_DAYS = 90


def visitor_return_rate(typed: DataFrame, days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Per month: visitor appointments, and how many are followed by a later
    appointment of the same visitor within ``days`` days.

    A visitor is (first, last, middle) with a surname, NULL equal to NULL; its
    appointments are its distinct appointment numbers dated by their earliest
    start, counted once per distinct start time. The next later start is found
    inside a window per (visitor, day), and across days from a window over one
    summary row per (visitor, day), so one frequent visitor is spread over its
    days.
    """
    visits = (
        typed.where(F.col("last_name").isNotNull() & F.col("uin").isNotNull())
        .groupBy(visitor_struct().alias("__v"), "uin")
        .agg(F.min("appt_start").alias("start"))
        .where(F.col("start").isNotNull())
        .select("__v", "start")
        .distinct()
        .withColumn("__day", calendar_date("start"))
    )
    within = Window.partitionBy("__v", "__day").orderBy("start")
    nxt = visits.withColumn("__next", F.lead("start").over(within))
    days_first = visits.groupBy("__v", "__day").agg(F.min("start").alias("__first"))
    across = Window.partitionBy("__v").orderBy("__day")
    following = days_first.select("__v", "__day", F.lead("__first").over(across).alias("__next_day_first"))
    joined = nxt.join(following, ["__v", "__day"], "left")
    later = F.coalesce(F.col("__next"), F.col("__next_day_first"))
    returned = later.isNotNull() & (seconds_between(F.col("start"), later) <= days * 86400)
    return (
        joined.select(month_text(F.col("start")).alias("month"), returned.alias("__returned"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(F.col("__returned")).alias("returned"))
        .withColumn("rate", F.col("returned") / F.col("appointments"))
    )


def visitor_return_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_return_rate(_typed(spark, root, *VISITOR_KEYS, "uin", "appt_start"))


VISITOR_RETURN_RATE_SQL = rs.with_typed(
    ", a AS (SELECT first_name, last_name, middle_initial, uin, min(appt_start) AS s FROM v "
    "WHERE last_name IS NOT NULL AND uin IS NOT NULL GROUP BY ALL HAVING min(appt_start) IS NOT NULL), "
    "d AS (SELECT DISTINCT first_name, last_name, middle_initial, s FROM a), "
    "n AS (SELECT *, lead(s) OVER (PARTITION BY first_name, last_name, middle_initial ORDER BY s) AS nx FROM d) "
    "SELECT strftime(s, '%Y-%m') AS month, count(*) AS appointments, "
    "count(*) FILTER (WHERE nx IS NOT NULL AND date_diff('second', s, nx) <= 90 * 86400) AS returned, "
    "(count(*) FILTER (WHERE nx IS NOT NULL AND date_diff('second', s, nx) <= 90 * 86400))::DOUBLE / count(*) AS rate "
    "FROM n GROUP BY 1"
)
