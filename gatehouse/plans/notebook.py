"""The ten questions of the visitor-log analysis and the timed six-report suite.

Rankings: the most frequent visitors, hosts, visitor-host pairs and visitors
of one host. Summaries: mean, maximum and minimum lateness, booked length and
party size. Histograms: the same three values in equal bins. Each job reads
the raw log, types it (only the columns it needs survive column pruning) and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.times import whole_seconds_between, wrap_day
from gatehouse.functions.bins import bucketize
from gatehouse.operators.ranking import count_by, ranking_order, top_frequent, top_k
from gatehouse.operators.replicate import check_replicated, deal_out, replicate
from gatehouse.operators.stats import histogram, summarize
from gatehouse.plans import answer_sql as rs
from gatehouse.session import shared_dir
from gatehouse.schema import PAIR_KEYS, VISITEE_KEYS, VISITOR_KEYS, VISITOR_KEYS_FML
from gatehouse.sources.tables import visit_log
from gatehouse.sources.visit_files import type_visits

# Histogram parameters of the three plotted values: (lo, hi, bins).
LATENESS_BINS = (-80, 120, 49)
DURATION_BINS = (0, 1200, 99)
PARTY_SIZE_BINS = (0, 200, 49)
HOST_OF_INTEREST = "POTUS"
SUITE_FACTORS = (1, 2, 5, 10, 20)


def typed_log(spark: SparkSession, root: str) -> DataFrame:
    return type_visits(visit_log(spark, root))


def lateness_seconds(df: DataFrame) -> Column:
    """Arrival minus appointment start in whole seconds; positive is late."""
    return whole_seconds_between(F.col("appt_start"), F.col("toa"))


def duration_seconds(df: DataFrame) -> Column:
    """Booked end minus start in whole seconds; negative when the end is before the start."""
    return whole_seconds_between(F.col("appt_start"), F.col("appt_end"))


# ---------------------------------------------------------------- rankings


def top_visitors(visits: DataFrame, k: int = 10, count_col: str | None = "last_name", drop_null_keys: bool = False) -> DataFrame:
    """The ``k`` most frequent visitors by first name, last name, middle initial."""
    return top_frequent(visits, VISITOR_KEYS, k, count_col, drop_null_keys)


def top_visitees(visits: DataFrame, k: int = 10, count_col: str | None = "last_name", drop_null_keys: bool = False) -> DataFrame:
    """The ``k`` most visited hosts by visitee first and last name."""
    return top_frequent(visits, VISITEE_KEYS, k, count_col, drop_null_keys)


def top_pairs(visits: DataFrame, k: int = 10, count_col: str | None = "last_name", drop_null_keys: bool = False) -> DataFrame:
    """The ``k`` most frequent visitor-host combinations."""
    return top_frequent(visits, PAIR_KEYS, k, count_col, drop_null_keys)


def rows_for_host(visits: DataFrame, visitee_last_name: str) -> DataFrame:
    """Rows whose visitee last name equals the text exactly (case-sensitive, untrimmed)."""
    return visits.where(F.col("visitee_last_name") == F.lit(visitee_last_name))


def top_visitors_of(visits: DataFrame, visitee_last_name: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent visitors of one host, by first name, middle initial, last name."""
    return top_frequent(rows_for_host(visits, visitee_last_name), VISITOR_KEYS_FML, k)


def top_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return top_visitors(visit_log(spark, root))


def top_visitees_job(spark: SparkSession, root: str) -> DataFrame:
    return top_visitees(visit_log(spark, root))


def top_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return top_pairs(visit_log(spark, root))


def top_visitors_of_potus_job(spark: SparkSession, root: str) -> DataFrame:
    return top_visitors_of(visit_log(spark, root), HOST_OF_INTEREST)


def top_visitors_rowcount_job(spark: SparkSession, root: str) -> DataFrame:
    return top_visitors(visit_log(spark, root), count_col=None, drop_null_keys=True)


def top_visitees_rowcount_job(spark: SparkSession, root: str) -> DataFrame:
    return top_visitees(visit_log(spark, root), count_col=None, drop_null_keys=True)


def top_pairs_rowcount_job(spark: SparkSession, root: str) -> DataFrame:
    return top_pairs(visit_log(spark, root), count_col=None, drop_null_keys=True)


TOP_VISITORS_SQL = rs.ranking_sql(VISITOR_KEYS)
TOP_VISITEES_SQL = rs.ranking_sql(VISITEE_KEYS)
TOP_PAIRS_SQL = rs.ranking_sql(PAIR_KEYS)
TOP_VISITORS_OF_POTUS_SQL = rs.ranking_sql(VISITOR_KEYS_FML, where="visitee_last_name = 'POTUS'")
TOP_VISITORS_ROWCOUNT_SQL = rs.ranking_sql(VISITOR_KEYS, rowcount=True)
TOP_VISITEES_ROWCOUNT_SQL = rs.ranking_sql(VISITEE_KEYS, rowcount=True)
TOP_PAIRS_ROWCOUNT_SQL = rs.ranking_sql(PAIR_KEYS, rowcount=True)

# ---------------------------------------------------------------- summaries


def lateness_summary(visits: DataFrame) -> DataFrame:
    """Mean, max and min lateness in seconds over rows with both times."""
    return summarize(visits, lateness_seconds(visits))


def duration_summary(visits: DataFrame) -> DataFrame:
    """Mean, max and min booked length in seconds, cancelled visits and no-shows included."""
    return summarize(visits, duration_seconds(visits))


def party_size_summary(visits: DataFrame) -> DataFrame:
    """Mean, max and min party size per log row."""
    return summarize(visits, F.col("total_people"))


def lateness_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return lateness_summary(typed_log(spark, root))


def duration_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_summary(typed_log(spark, root))


def party_size_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return party_size_summary(typed_log(spark, root))


def _summary_sql(value_sql: str, int_type: str = "BIGINT") -> str:
    return rs.with_typed(
        f"SELECT CAST(avg(x) AS DOUBLE) AS avg_value, CAST(max(x) AS {int_type}) AS max_value, "
        f"CAST(min(x) AS {int_type}) AS min_value FROM (SELECT {value_sql} AS x FROM v)"
    )


LATENESS_SUMMARY_SQL = _summary_sql(rs.LATENESS_SECONDS_SQL)
DURATION_SUMMARY_SQL = _summary_sql(rs.DURATION_SECONDS_SQL)
PARTY_SIZE_SUMMARY_SQL = _summary_sql("total_people", "INTEGER")

# ---------------------------------------------------------------- histograms


def lateness_histogram(
    visits: DataFrame, lo: int = LATENESS_BINS[0], hi: int = LATENESS_BINS[1], bins: int = LATENESS_BINS[2],
    closed: str = "left", wrap: bool = False,
) -> DataFrame:
    """Lateness in minutes (seconds / 60) in equal bins; ``wrap`` keeps only the within-day part."""
    s = lateness_seconds(visits)
    return histogram(visits, wrap_day(s) if wrap else s, lo, hi, bins, closed, scale=60)


def duration_histogram(
    visits: DataFrame, lo: int = DURATION_BINS[0], hi: int = DURATION_BINS[1], bins: int = DURATION_BINS[2],
    closed: str = "left", wrap: bool = False,
) -> DataFrame:
    """Booked length in minutes in equal bins; ``wrap`` keeps only the within-day part."""
    s = duration_seconds(visits)
    return histogram(visits, wrap_day(s) if wrap else s, lo, hi, bins, closed, scale=60)


def party_size_histogram(
    visits: DataFrame, lo: int = PARTY_SIZE_BINS[0], hi: int = PARTY_SIZE_BINS[1], bins: int = PARTY_SIZE_BINS[2],
    closed: str = "left",
) -> DataFrame:
    """Party size per log row in equal bins."""
    return histogram(visits, F.col("total_people"), lo, hi, bins, closed)


def lateness_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return lateness_histogram(typed_log(spark, root))


def duration_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_histogram(typed_log(spark, root))


def party_size_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return party_size_histogram(typed_log(spark, root))


def lateness_histogram_wrapped_job(spark: SparkSession, root: str) -> DataFrame:
    return lateness_histogram(typed_log(spark, root), closed="right", wrap=True)


def duration_histogram_wrapped_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_histogram(typed_log(spark, root), closed="right", wrap=True)


def party_size_histogram_right_closed_job(spark: SparkSession, root: str) -> DataFrame:
    return party_size_histogram(typed_log(spark, root), closed="right")


LATENESS_HISTOGRAM_SQL = rs.histogram_sql(rs.LATENESS_SECONDS_SQL, *LATENESS_BINS, scale=60)
DURATION_HISTOGRAM_SQL = rs.histogram_sql(rs.DURATION_SECONDS_SQL, *DURATION_BINS, scale=60)
PARTY_SIZE_HISTOGRAM_SQL = rs.histogram_sql("total_people", *PARTY_SIZE_BINS)
LATENESS_HISTOGRAM_WRAPPED_SQL = rs.histogram_sql(rs.wrapped_sql(rs.LATENESS_SECONDS_SQL), *LATENESS_BINS, closed="right", scale=60)
DURATION_HISTOGRAM_WRAPPED_SQL = rs.histogram_sql(rs.wrapped_sql(rs.DURATION_SECONDS_SQL), *DURATION_BINS, closed="right", scale=60)
PARTY_SIZE_HISTOGRAM_RIGHT_CLOSED_SQL = rs.histogram_sql("total_people", *PARTY_SIZE_BINS, closed="right")

# ---------------------------------------------------------------- counts


def visit_count(visits: DataFrame) -> DataFrame:
    """Rows, rows with a parsed arrival, rows with a visitor surname."""
    return visits.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("toa")).alias("arrived"),
        F.count(F.col("last_name")).alias("named"),
    )


def visit_count_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_count(typed_log(spark, root))


VISIT_COUNT_SQL = rs.with_typed("SELECT count(*) AS rows, count(toa) AS arrived, count(last_name) AS named FROM v")

# ---------------------------------------------------------------- the suite


def _item_text(keys) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])


def _ranking_rows(name: str, ranked: DataFrame, keys) -> DataFrame:
    # Ten rows at most: numbering them in one partition is free.
    w = Window.orderBy(*ranking_order(keys))
    return ranked.select(
        F.lit(name).alias("report"),
        F.row_number().over(w).cast("int").alias("position"),
        _item_text(keys).alias("item"),
        F.col("n").cast("long").alias("n"),
    )


#: The summarized and plotted values: name, histogram parameters, and what a value is divided by before it is binned.
_VALUES = (("lateness", LATENESS_BINS, 60), ("duration", DURATION_BINS, 60), ("party_size", PARTY_SIZE_BINS, 1))
#: The log columns that these values come from.
VALUE_COLUMNS = ("appt_start", "appt_end", "toa", "total_people")


def value_answers(visits: DataFrame, summaries: bool = True) -> DataFrame:
    """The three histograms, and the three summaries if asked for, as ``(report, position, item, value)``.

    One scan of the four columns with times and party sizes. Rows are counted by
    their three bins together, one update for each row; these counts are then
    split by value. The bins, a number set by the parameters, end in one row,
    which is spread over all positions, so that empty bins appear too.
    """
    typed = type_visits(visits.select(*VALUE_COLUMNS))
    values = typed.select(
        lateness_seconds(typed).alias("lateness"), duration_seconds(typed).alias("duration"), F.col("total_people").cast("long").alias("party_size")
    )
    binned = values.select("*", *(bucketize(name, *bins, scale=scale).alias(f"{name}_bin") for name, bins, scale in _VALUES))
    stats_of = {"known": (F.count, F.sum), "total": (F.sum, F.sum), "max": (F.max, F.max), "min": (F.min, F.min)} if summaries else {}
    together = binned.groupBy(*(f"{name}_bin" for name, *_ in _VALUES)).agg(
        F.count(F.lit(1)).alias("n"), *(of(name).alias(f"{name}_{stat}") for name, *_ in _VALUES for stat, (of, _) in stats_of.items())
    )
    split = [
        F.struct(F.lit(name).alias("name"), F.col(f"{name}_bin").alias("bin"), "n", *(F.col(f"{name}_{stat}").alias(stat) for stat in stats_of))
        for name, *_ in _VALUES
    ]
    per_bin = together.select(F.inline(F.array(*split))).groupBy("name", "bin").agg(
        F.sum("n").alias("n"), *(merge(stat).alias(stat) for stat, (_, merge) in stats_of.items())
    )
    found = F.when(F.col("bin").isNotNull(), F.struct(F.struct("name", "bin"), "n"))
    aggs, cells = [F.map_from_entries(F.collect_list(found)).alias("counts")], []
    for name, (_, _, bins), _ in _VALUES:
        own = lambda c: F.when(F.col("name") == name, F.col(c))
        cell = lambda report, position, item, value: F.struct(
            F.lit(report).alias("report"), position.cast("int").alias("position"), item.alias("item"), value.cast("double").alias("value")
        )
        count = lambda i: F.coalesce(F.try_element_at("counts", F.struct(F.lit(name).alias("name"), i.alias("bin"))), F.lit(0))
        cells.append(F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: cell(f"{name}_histogram", i, i.cast("string"), count(i))))
        if summaries:
            stats = {"avg": F.try_divide(F.sum(own("total")), F.sum(own("known"))), "max": F.max(own("max")), "min": F.min(own("min"))}
            aggs += [of.alias(f"{name}_{stat}") for stat, of in stats.items()]
            cells.append(F.array(*(cell(f"{name}_summary", F.lit(i + 1), F.lit(stat), F.col(f"{name}_{stat}")) for i, stat in enumerate(stats))))
    return per_bin.agg(*aggs).select(F.inline(F.concat(*cells)))


def pair_counts(visits: DataFrame) -> DataFrame:
    """Rows with a visitor surname for each visitor-host pair: the counts that all rankings follow from.

    Only these counts, far fewer than log rows, are shuffled with all five
    keys. They are checkpointed, as each ranking reads them.
    """
    shared_dir(visits.sparkSession)
    return count_by(visits, PAIR_KEYS).checkpoint(eager=True)


def _ranking_from(pairs: DataFrame, name: str, keys) -> DataFrame:
    counts = pairs if len(keys) == len(PAIR_KEYS) else pairs.groupBy(*keys).agg(F.sum("n").alias("n"))
    return _ranking_rows(name, top_k(counts, keys, 10), keys)


def report_suite(visits: DataFrame) -> DataFrame:
    """The six timed reports as one long table ``(report, position, item, n)``.

    Rankings give their 1-based rank and keys joined by ``|`` (NULL as empty
    text); histograms give their bin number. At most 227 rows. The rankings
    follow from one count of visitor-host pairs, the histograms from one scan
    of other columns.
    """
    pairs = pair_counts(visits)
    rankings = [_ranking_from(pairs, name, keys) for name, keys in (("top_visitors", VISITOR_KEYS), ("top_visitees", VISITEE_KEYS), ("top_pairs", PAIR_KEYS))]
    histograms = value_answers(visits, summaries=False).select("report", "position", "item", F.col("value").cast("long").alias("n"))
    return reduce(DataFrame.unionByName, [*rankings, histograms])


def report_suite_job(spark: SparkSession, root: str) -> DataFrame:
    return report_suite(visit_log(spark, root))


def report_suite_scaled(visits: DataFrame, factors=SUITE_FACTORS) -> DataFrame:
    """The suite on the log copied ``f`` times for each factor, with a ``factor`` column.

    Each copied table is checked to hold exactly ``f`` times the rows before
    its reports are built; a mismatch fails the job. The columns that the
    reports read are typed once and cached, so that no copy is parsed again; the cache is released at the end.
    """
    shared_dir(visits.sparkSession)
    typed = type_visits(deal_out(visits.select(*PAIR_KEYS, *VALUE_COLUMNS))).persist()
    out = []
    try:
        for f in factors:
            copied = replicate(typed, f)
            check_replicated(typed, copied, f)
            reports = report_suite(copied).checkpoint(eager=True)  # at most 227 rows
            out.append(reports.select(F.lit(f).cast("int").alias("factor"), "*"))
    finally:
        typed.unpersist()
    return reduce(DataFrame.unionByName, out)


def report_suite_scaled_job(spark: SparkSession, root: str) -> DataFrame:
    return report_suite_scaled(visit_log(spark, root))


def _suite_sql_parts(source: str) -> list[str]:
    def ranking(name, keys):
        cols = ", ".join(keys)
        item = " || '|' || ".join(f"coalesce({k}, '')" for k in keys)
        return (
            f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY n DESC, {rs.order_keys_sql(keys)}) AS INTEGER) AS position, "
            f"{item} AS item, n FROM (SELECT {cols}, count(last_name) AS n FROM {source} GROUP BY {cols} "
            f"ORDER BY n DESC, {rs.order_keys_sql(keys)} LIMIT 10)"
        )

    def hist(name, sql):
        return f"SELECT '{name}' AS report, bin AS position, CAST(bin AS VARCHAR) AS item, n FROM ({sql})"

    return [
        ranking("top_visitors", VISITOR_KEYS),
        ranking("top_visitees", VISITEE_KEYS),
        ranking("top_pairs", PAIR_KEYS),
        hist("lateness_histogram", LATENESS_HISTOGRAM_SQL),
        hist("duration_histogram", DURATION_HISTOGRAM_SQL),
        hist("party_size_histogram", PARTY_SIZE_HISTOGRAM_SQL),
    ]


REPORT_SUITE_SQL = " UNION ALL ".join(_suite_sql_parts("visit_log"))
REPORT_SUITE_SCALED_SQL = " UNION ALL ".join(
    f"SELECT CAST({f} AS INTEGER) AS factor, report, position, item, n * {f} AS n FROM ({REPORT_SUITE_SQL})"
    for f in SUITE_FACTORS
)

# ---------------------------------------------------------------- all ten questions


def notebook_questions(visits: DataFrame) -> DataFrame:
    """All ten questions in one table ``(question, position, item, value)``.

    Rankings: position is the rank, item the keys joined by ``|``, value the
    count. Summaries: positions 1-3 are ``avg``, ``max`` and ``min`` (seconds
    for lateness and booked length). Histograms: position and item are the
    bin, value its count.
    """
    pairs = pair_counts(visits)
    rankings = [
        _ranking_from(pairs, "top_visitors", VISITOR_KEYS),
        _ranking_from(pairs, "top_visitees", VISITEE_KEYS),
        _ranking_from(pairs, "top_pairs", PAIR_KEYS),
        _ranking_from(rows_for_host(pairs, HOST_OF_INTEREST), "top_visitors_of_potus", VISITOR_KEYS_FML),
    ]
    counted = reduce(DataFrame.unionByName, rankings).withColumnRenamed("n", "value").withColumn("value", F.col("value").cast("double"))
    return counted.unionByName(value_answers(visits)).withColumnRenamed("report", "question")


def notebook_questions_job(spark: SparkSession, root: str) -> DataFrame:
    return notebook_questions(visit_log(spark, root))


# ---------------------------------------------------------------- replication


REPLICATE_FACTOR = 5


def replicate_visits(visits: DataFrame, factor: int = REPLICATE_FACTOR) -> DataFrame:
    """Every log row ``factor`` times, after checking the copied row count."""
    copied = replicate(visits, factor)
    check_replicated(visits, copied, factor)
    return copied


def replicate_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return replicate_visits(visit_log(spark, root))


REPLICATE_VISITS_SQL = f"SELECT visit_log.* FROM visit_log, range({REPLICATE_FACTOR})"

