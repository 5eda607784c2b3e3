"""Row-level jobs over the visit log: typing, parsing, derived values, filters,
cleanup, quick looks, per-visitor counts and load validation.

All of them are narrow transformations (no shuffle) except the counts, the
ranking, the de-duplication and the quality report, which aggregate with a
partial aggregate before their one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.bins import bucketize
from gatehouse.functions.times import minutes_from_seconds, seconds_between, wrap_day
from gatehouse.operators.dedupe import distinct_rows
from gatehouse.operators.ordering import with_position
from gatehouse.operators.ranking import count_by, ranking_order
from gatehouse.plans import answer_sql as rs
from gatehouse.plans.notebook import HOST_OF_INTEREST, LATENESS_BINS, rows_for_host
from gatehouse.schema import (
    APPOINTMENT_TIME_COLUMNS,
    ARRIVAL_TIME_COLUMN,
    PANDAS_NULL_TOKENS,
    PARTY_SIZE_COLUMN,
    VISIT_LOG_COLUMNS,
    VISITOR_KEYS,
)
from gatehouse.session import table_path
from gatehouse.sources.tables import visit_log
from gatehouse.sources.visit_files import TYPED_SUFFIX, replace_null_tokens, type_visits, with_typed_copies, write_table

# ---------------------------------------------------------------- typing and parsing


def type_visit_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The visit log with six zone-free timestamps and an integer party size."""
    return type_visits(visit_log(spark, root))


def parse_appointment_times(visits: DataFrame) -> DataFrame:
    """``uin``, ``source_file`` and the five appointment-format columns parsed."""
    return type_visits(visits.select("uin", "source_file", *APPOINTMENT_TIME_COLUMNS))


def parse_arrival_times(visits: DataFrame) -> DataFrame:
    """``uin``, ``source_file``, the arrival text unchanged and its parsed value."""
    return type_visits(visits.select("uin", "source_file", F.col("toa").alias("toa_text"), "toa"))


def parse_appointment_times_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_appointment_times(visit_log(spark, root))


def parse_arrival_time_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_arrival_times(visit_log(spark, root))


TYPE_VISIT_LOG_SQL = rs.TYPED_VISIT_LOG_SQL
PARSE_APPOINTMENT_TIMES_SQL = "SELECT uin, source_file, " + ", ".join(
    f"{rs.appointment_sql(c)} AS {c}" for c in APPOINTMENT_TIME_COLUMNS
) + " FROM visit_log"
PARSE_ARRIVAL_TIME_SQL = f"SELECT uin, source_file, toa AS toa_text, {rs.arrival_sql('toa')} AS toa FROM visit_log"

# ---------------------------------------------------------------- derived values


def visit_time_deltas(typed: DataFrame) -> DataFrame:
    """Signed lateness and booked length per row in seconds and minutes, plus within-day forms."""
    secs = typed.select(
        "uin",
        "source_file",
        seconds_between("appt_start", "toa").alias("lateness_s"),
        seconds_between("appt_start", "appt_end").alias("duration_s"),
    )
    late, dur = F.col("lateness_s"), F.col("duration_s")
    return secs.select(
        "uin",
        "source_file",
        late.alias("lateness_s"),
        minutes_from_seconds(late).alias("lateness_min"),
        dur.alias("duration_s"),
        minutes_from_seconds(dur).alias("duration_min"),
        wrap_day(late).alias("lateness_wrapped_s"),
        wrap_day(dur).alias("duration_wrapped_s"),
    )


def lateness_bins(typed: DataFrame, lo: int = LATENESS_BINS[0], hi: int = LATENESS_BINS[1], bins: int = LATENESS_BINS[2]) -> DataFrame:
    """Each row's lateness in minutes and its bin under left- and right-closed bins."""
    secs = typed.select("uin", "source_file", seconds_between("appt_start", "toa").alias("__s"))
    late = F.col("__s")
    return secs.select(
        "uin",
        "source_file",
        minutes_from_seconds(late).alias("lateness_min"),
        bucketize(late, lo, hi, bins, "left", scale=60).alias("bin_left"),
        bucketize(late, lo, hi, bins, "right", scale=60).alias("bin_right"),
    )


def visit_time_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_time_deltas(type_visits(visit_log(spark, root)))


def lateness_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return lateness_bins(type_visits(visit_log(spark, root)))


VISIT_TIME_DELTAS_SQL = rs.with_typed(
    f"SELECT uin, source_file, {rs.LATENESS_SECONDS_SQL} AS lateness_s, {rs.LATENESS_SECONDS_SQL} / 60.0 AS lateness_min, "
    f"{rs.DURATION_SECONDS_SQL} AS duration_s, {rs.DURATION_SECONDS_SQL} / 60.0 AS duration_min, "
    f"{rs.wrapped_sql(rs.LATENESS_SECONDS_SQL)} AS lateness_wrapped_s, {rs.wrapped_sql(rs.DURATION_SECONDS_SQL)} AS duration_wrapped_s FROM v"
)
LATENESS_BINS_SQL = rs.with_typed(
    f", x AS (SELECT uin, source_file, {rs.LATENESS_SECONDS_SQL} AS s FROM v) "
    "SELECT uin, source_file, s / 60.0 AS lateness_min, "
    "CAST(CASE WHEN s >= -4800 AND s <= 7200 THEN least((s + 4800) * 49 // 12000, 48) END AS INTEGER) AS bin_left, "
    "CAST(CASE WHEN s > -4800 AND s <= 7200 THEN ((s + 4800) * 49 + 11999) // 12000 - 1 END AS INTEGER) AS bin_right FROM x"
)

# ---------------------------------------------------------------- filters


def arrived_visits(visits: DataFrame) -> DataFrame:
    """Rows with a parseable arrival: names, ``uin``, ``source_file``, ``toa`` and ``appt_start`` typed."""
    typed = type_visits(
        visits.select(
            "uin", "source_file", "first_name", "last_name", "middle_initial", "visitee_first_name", "visitee_last_name",
            "toa", "appt_start",
        )
    )
    return typed.where(F.col("toa").isNotNull())


def arrived_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return arrived_visits(visit_log(spark, root))


def visits_to_host_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the host recorded under the title POTUS, columns unchanged."""
    return rows_for_host(visit_log(spark, root), HOST_OF_INTEREST)


ARRIVED_VISITS_SQL = rs.with_typed(
    "SELECT uin, source_file, first_name, last_name, middle_initial, visitee_first_name, visitee_last_name, toa, appt_start "
    "FROM v WHERE toa IS NOT NULL"
)
VISITS_TO_HOST_SQL = "SELECT * FROM visit_log WHERE visitee_last_name = 'POTUS'"

# ---------------------------------------------------------------- cleanup and preview


def null_token_cleanup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every text value equal to a pandas missing-value word becomes NULL."""
    return replace_null_tokens(visit_log(spark, root), PANDAS_NULL_TOKENS)


def preview(visits: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by source file, appointment number, then the other columns, NULL first."""
    order_cols = ["source_file", "uin"] + [c for c in visits.columns if c not in ("source_file", "uin")]
    return visits.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).limit(n)


def visits_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return preview(visit_log(spark, root))


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in PANDAS_NULL_TOKENS)
NULL_TOKEN_CLEANUP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in VISIT_LOG_COLUMNS
) + " FROM visit_log"
VISITS_PREVIEW_SQL = "SELECT * FROM visit_log ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["source_file", "uin"] + [c for c in VISIT_LOG_COLUMNS if c not in ("source_file", "uin")]
) + " LIMIT 20"

# ---------------------------------------------------------------- per-visitor counts


def visitor_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every visitor name group with its count of non-NULL surnames (NULL parts kept)."""
    return count_by(visit_log(spark, root), VISITOR_KEYS)


def visitor_group_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fully named visitor with its row count."""
    return count_by(visit_log(spark, root), VISITOR_KEYS, count_col=None, drop_null_keys=True)


def visitor_ranking(visits: DataFrame) -> DataFrame:
    """Every visitor group with its count and 1-based rank (count descending, keys ascending, NULL last)."""
    return with_position(count_by(visits, VISITOR_KEYS), ranking_order(VISITOR_KEYS), "rank")


def visitor_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_ranking(visit_log(spark, root))


VISITOR_COUNTS_SQL = "SELECT first_name, last_name, middle_initial, count(last_name) AS n FROM visit_log GROUP BY ALL"
VISITOR_GROUP_SIZES_SQL = (
    "SELECT first_name, last_name, middle_initial, count(*) AS n FROM visit_log "
    "WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND middle_initial IS NOT NULL GROUP BY ALL"
)
VISITOR_RANKING_SQL = (
    "SELECT *, row_number() OVER (ORDER BY n DESC, first_name ASC NULLS LAST, last_name ASC NULLS LAST, "
    f"middle_initial ASC NULLS LAST) AS rank FROM ({VISITOR_COUNTS_SQL})"
)

# ---------------------------------------------------------------- de-duplication


def dedupe_visit_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct log row; re-released records that differ in any column all stay."""
    return distinct_rows(visit_log(spark, root))


DEDUPE_VISIT_ROWS_SQL = "SELECT DISTINCT * FROM visit_log"

# ---------------------------------------------------------------- validation


def invalid_times(visits: DataFrame) -> DataFrame:
    """One row per log row and time column whose text is present but does not parse."""
    names = list(APPOINTMENT_TIME_COLUMNS) + [ARRIVAL_TIME_COLUMN]
    typed = with_typed_copies(visits.select("source_file", "uin", *names))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_text"),
                (F.col(c).isNotNull() & F.col(c + TYPED_SUFFIX).isNull()).alias("bad"),
            )
            for c in names
        ]
    )
    return (
        typed.select("source_file", "uin", F.explode(cells).alias("cell"))
        .where(F.col("cell.bad"))
        .select("source_file", "uin", "cell.column_name", "cell.raw_text")
    )


def validate_times(visits: DataFrame, strict: bool = False, quarantine_path: str | None = None) -> DataFrame:
    """Find unparseable time text; strict mode fails on the first, otherwise the rows are
    written to ``quarantine_path`` (replacing an earlier run) when one is given."""
    bad = invalid_times(visits)
    if strict:
        first = bad.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"unparseable {r['column_name']} {r['raw_text']!r} in {r['source_file']} (uin {r['uin']})")
        return bad
    if quarantine_path is not None:
        write_table(bad, quarantine_path)
        return visits.sparkSession.read.parquet(quarantine_path)
    return bad


def strict_time_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_times(visit_log(spark, root), strict=False, quarantine_path=table_path(spark, "time_quarantine", root))


STRICT_TIME_VALIDATION_SQL = " UNION ALL ".join(
    [
        f"SELECT source_file, uin, '{c}' AS column_name, {c} AS raw_text FROM visit_log WHERE {c} IS NOT NULL AND {rs.appointment_sql(c)} IS NULL"
        for c in APPOINTMENT_TIME_COLUMNS
    ]
    + [f"SELECT source_file, uin, 'toa' AS column_name, toa AS raw_text FROM visit_log WHERE toa IS NOT NULL AND {rs.arrival_sql('toa')} IS NULL"]
)


def data_quality_report(visits: DataFrame) -> DataFrame:
    """Per column: rows, NULL values, and present values that fail their type (28 rows).

    One pass: a single global aggregate with one counter pair per column, then
    an unpivot of its one row.
    """
    typed = with_typed_copies(visits)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in visits.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
        has_type = c + TYPED_SUFFIX in typed.columns
        bad = (F.col(c).isNotNull() & F.col(c + TYPED_SUFFIX).isNull()) if has_type else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"bad__{c}"))
    wide = typed.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"nulls__{c}").alias("nulls"), F.col(f"bad__{c}").alias("bad"))
            for c in visits.columns
        ]
    )
    return wide.select("rows", F.explode(cells).alias("c")).select("c.column_name", "rows", "c.nulls", "c.bad")


def data_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return data_quality_report(visit_log(spark, root))


def _quality_sql() -> str:
    parts = []
    for c in VISIT_LOG_COLUMNS:
        if c in APPOINTMENT_TIME_COLUMNS:
            typed = rs.appointment_sql(c)
        elif c == ARRIVAL_TIME_COLUMN:
            typed = rs.arrival_sql(c)
        elif c == PARTY_SIZE_COLUMN:
            typed = rs.count_text_sql(c)
        else:
            typed = None
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {typed} IS NULL)" if typed else "CAST(0 AS BIGINT)"
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, {bad} AS bad FROM visit_log")
    return " UNION ALL ".join(parts)


DATA_QUALITY_REPORT_SQL = _quality_sql()
