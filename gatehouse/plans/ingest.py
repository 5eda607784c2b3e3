"""Loading and auditing the monthly release files.

* :func:`load_visit_log` parses raw CSV lines into the typed visit table and
  writes it; :func:`quarantine_bad_lines` sets aside lines that cannot be
  bound to the 27 fields.
* :func:`header_spelling_audit` and :func:`release_row_counts` check each file
  against the release manifest.
* :func:`latest_release_upsert` merges re-released records so the newest
  version of each wins; :func:`release_lag` measures how late records arrive.
* :func:`export_monthly_csv` publishes the typed table as headed CSV files.

Small manifest tables (one row per monthly file) are joined without hints:
the optimizer broadcasts them when their measured size is under the
broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions import csvline
from gatehouse.functions.times import (
    format_appointment_time,
    format_arrival_time,
    month_text,
)
from gatehouse.plans import answer_sql as rs
from gatehouse.schema import (
    APPOINTMENT_TIME_COLUMNS,
    ARRIVAL_TIME_COLUMN,
    HEADER_TITLE,
    VISIT_FIELDS,
    VISIT_LOG_COLUMNS,
)
from gatehouse.session import shared_dir, table_path
from gatehouse.sources.tables import releases, visit_lines, visit_log
from gatehouse.sources.visit_files import (
    N_FIELDS,
    classify_lines,
    parse_visit_lines,
    read_visit_csv,
    record_lines,
    type_visits,
    write_table,
)

# ---------------------------------------------------------------- load


def load_visit_log(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Parse raw lines into the typed visit table, write it at ``path`` (replacing
    any earlier run) and return the table as written.

    The table is partitioned by file name, one folder per monthly file, so
    jobs that look at some files read only their folders.
    """
    typed = parse_visit_lines(lines)
    write_table(typed, path, partition_by=["file_name"])
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def load_visit_log_job(spark: SparkSession, root: str) -> DataFrame:
    return load_visit_log(spark, visit_lines(spark, root), table_path(spark, "visits", root))


LOAD_VISIT_LOG_SQL = rs.LOADED_VISITS_SQL

# ---------------------------------------------------------------- quarantine


def bad_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines that are empty, have an unclosed quote, or do not have 27 fields."""
    c = classify_lines(lines)
    n = F.size(F.col("fields"))
    reason = (
        F.when(F.col("is_empty"), F.lit("empty"))
        .when(F.col("unclosed"), F.lit("unclosed_quote"))
        .when(n < N_FIELDS, F.lit("too_few_fields"))
        .when(n > N_FIELDS, F.lit("too_many_fields"))
    )
    n_fields = F.when(F.col("is_empty"), F.lit(0)).when(F.col("unclosed"), F.lit(None).cast("int")).otherwise(n)
    return (
        c.where(~F.col("is_header"))
        .select("file_name", "line_no", "text", reason.alias("reason"), n_fields.cast("int").alias("n_fields"))
        .where(F.col("reason").isNotNull())
    )


def quarantine_bad_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the bad lines with their reason to their own table and return it."""
    write_table(bad_lines(lines), path)
    return spark.read.parquet(path)


def quarantine_bad_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_lines(spark, visit_lines(spark, root), table_path(spark, "quarantined_lines", root))


QUARANTINE_BAD_LINES_SQL = (
    "SELECT file_name, line_no, text, CASE WHEN is_empty THEN 'empty' WHEN unclosed THEN 'unclosed_quote' "
    "WHEN len(f) < 27 THEN 'too_few_fields' WHEN len(f) > 27 THEN 'too_many_fields' END AS reason, "
    "CAST(CASE WHEN is_empty THEN 0 WHEN unclosed THEN NULL ELSE len(f) END AS INTEGER) AS n_fields "
    f"FROM ({rs.CLASSIFIED_LINES_SQL}) WHERE NOT is_header AND (is_empty OR unclosed OR len(f) <> 27)"
)

# ---------------------------------------------------------------- audits


def header_spelling_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per raw file: header spelling found, byte-order mark, CRLF endings, and agreement with the manifest."""
    line = csvline.clean_line(F.col("text"))
    spelled = csvline.header_spelling(line)
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(spelled == "upper", 1).when(spelled == "title", 0)).alias("__spelling"),
        F.max(F.col("text").startswith(csvline.BYTE_ORDER_MARK).cast("int")).alias("__bom"),
        F.min(F.when(F.col("text") != "", F.col("text").endswith("\r").cast("int"))).alias("__crlf"),
    )
    m = manifest.select(F.col("file_name"), F.col("header_spelling").alias("manifest_spelling"))
    spelling = F.when(F.col("__spelling") == 1, F.lit("upper")).when(F.col("__spelling") == 0, F.lit("title"))
    return (
        per_file.join(m, "file_name", "left")
        .select(
            "file_name",
            spelling.alias("header_spelling"),
            (F.col("__bom") == 1).alias("has_bom"),
            F.coalesce(F.col("__crlf") == 1, F.lit(True)).alias("crlf"),
            "manifest_spelling",
        )
        .withColumn(
            "agrees",
            F.coalesce(F.col("header_spelling") == F.col("manifest_spelling"), F.lit(False)),
        )
    )


def header_spelling_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return header_spelling_audit(visit_lines(spark, root), releases(spark, root))


HEADER_SPELLING_AUDIT_SQL = (
    "WITH l AS (SELECT file_name, text, " + rs.clean_line_sql("text") + " AS line FROM visit_lines), "
    f"p AS (SELECT file_name, max(CASE WHEN line = {rs.HEADER_UPPER_SQL} THEN 1 WHEN line = {rs.HEADER_TITLE_SQL} THEN 0 END) AS sp, "
    "bool_or(starts_with(text, chr(65279))) AS has_bom, coalesce(bool_and(ends_with(text, chr(13))) FILTER (WHERE text <> ''), true) AS crlf "
    "FROM l GROUP BY file_name) "
    "SELECT p.file_name, CASE sp WHEN 1 THEN 'upper' WHEN 0 THEN 'title' END AS header_spelling, has_bom, crlf, "
    "r.header_spelling AS manifest_spelling, "
    "coalesce(CASE sp WHEN 1 THEN 'upper' WHEN 0 THEN 'title' END = r.header_spelling, false) AS agrees "
    "FROM p LEFT JOIN releases r ON p.file_name = r.file_name"
)


def release_row_counts(visits: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows and distinct appointments per release: from the loaded log for loaded files,
    from the raw lines (records only) for the others; 0 when a file has none."""
    loaded = visits.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_distinct(F.col("uin")).alias("log_appointments")
    )
    raw = (
        record_lines(lines)
        .select("file_name", csvline.field_value(F.col("fields"), 4).alias("uin"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(F.col("uin")).alias("raw_appointments"))
    )
    m = manifest.select("release_id", "file_name", "loaded")
    joined = m.join(loaded, "file_name", "left").join(raw, "file_name", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "release_id",
        "file_name",
        "loaded",
        F.coalesce(F.when(F.col("loaded"), F.col("log_rows")).otherwise(F.col("raw_rows")), zero).alias("rows"),
        F.coalesce(F.when(F.col("loaded"), F.col("log_appointments")).otherwise(F.col("raw_appointments")), zero).alias("appointments"),
    )


def release_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return release_row_counts(visit_log(spark, root), visit_lines(spark, root), releases(spark, root))


RELEASE_ROW_COUNTS_SQL = (
    "WITH lg AS (SELECT source_file AS file_name, count(*) AS n, count(DISTINCT uin) AS a FROM visit_log GROUP BY 1), "
    f"rw AS (SELECT file_name, count(*) AS n, count(DISTINCT uin) AS a FROM ({rs.BOUND_LINES_SQL}) GROUP BY 1) "
    "SELECT r.release_id, r.file_name, r.loaded, coalesce(CASE WHEN r.loaded THEN lg.n ELSE rw.n END, 0) AS rows, "
    "coalesce(CASE WHEN r.loaded THEN lg.a ELSE rw.a END, 0) AS appointments "
    "FROM releases r LEFT JOIN lg ON r.file_name = lg.file_name LEFT JOIN rw ON r.file_name = rw.file_name"
)

# ---------------------------------------------------------------- upsert of re-released records

RECORD_KEY = ("uin", "last_name", "first_name", "middle_initial")
UPSERT_COLUMNS = (
    "uin", "last_name", "first_name", "middle_initial", "toa", "appt_start", "appt_end", "appt_cancel",
    "total_people", "last_entry", "release_date", "source_file",
)


def release_day(text: Column) -> Column:
    """Days since 1970 of an ``M/d/yyyy`` release date; NULL when it does not parse."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" 0:00 +0000")), F.lit("M/d/yyyy H:mm Z"))
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.floor(F.unix_seconds(parsed) / 86400))


def latest_per_record(visits: DataFrame) -> DataFrame:
    """One row per record key (NULL equal to NULL): the version of the latest release.

    Latest means the greatest release date (unparseable or NULL is earliest),
    then the greatest source file; remaining ties go to the row smallest in the
    other columns, NULL first. Each row is shuffled once and nothing is sorted
    before that: the versions of a record meet in one task, which keeps the first.
    """
    rest = [F.col(c).asc_nulls_first() for c in visits.columns if c not in RECORD_KEY]
    latest = Window.partitionBy(*RECORD_KEY).orderBy(F.col("__day").desc_nulls_last(), F.col("source_file").desc_nulls_last(), *rest)
    dealt = visits.repartition(*RECORD_KEY).withColumn("__day", release_day(F.col("release_date")))
    return dealt.withColumn("__place", F.row_number().over(latest)).where("__place = 1").select(*visits.columns)


def merge_release(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one release into the current table: the latest version of each record wins.

    The pick is a total order, so applying releases one at a time in any order
    gives the same table, and applying the same release again changes nothing.
    The merged table is checkpointed into the session's shared folder so a
    chain of releases does not grow one ever deeper plan.
    """
    shared_dir(current.sparkSession)
    return latest_per_record(current.unionByName(incoming)).checkpoint(eager=True)


def latest_release_upsert(spark: SparkSession, visits: DataFrame, path: str) -> DataFrame:
    """Write the current table (all log columns, one row per record) at ``path`` and return it."""
    write_table(latest_per_record(visits), path)
    return spark.read.parquet(path)


def latest_release_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    table = latest_release_upsert(spark, visit_log(spark, root), table_path(spark, "current_visits", root))
    return table.select(*UPSERT_COLUMNS)


def _latest_sql() -> str:
    day = "CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(release_date, '%m/%d/%Y') END"
    rest = [c for c in VISIT_LOG_COLUMNS if c not in RECORD_KEY]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    return (
        f"SELECT {', '.join(UPSERT_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY uin, last_name, first_name, middle_initial "
        f"ORDER BY ({day}) DESC NULLS LAST, source_file DESC, {order}) AS rn FROM visit_log) WHERE rn = 1"
    )


LATEST_RELEASE_UPSERT_SQL = _latest_sql()

# ---------------------------------------------------------------- lag


def month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def release_lag(visits_typed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per loaded file: rows, rows belonging to an earlier month than the file covers,
    and the largest lag in whole months (0 if none is late, NULL if no row has a start)."""
    m = manifest.where(F.col("loaded")).select("file_name", "period")
    period_parts = F.split(F.col("period"), "-")
    period_index = period_parts.getItem(0).cast("int") * 12 + period_parts.getItem(1).cast("int")
    # Counted per file and month of start first: the join sees a few rows per file.
    v = visits_typed.groupBy(F.col("source_file").alias("file_name"), month_index(F.col("appt_start")).alias("__mi")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    joined = m.join(v, "file_name", "left").withColumn("__lag", period_index - F.col("__mi"))
    return joined.groupBy("file_name", "period").agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__lag") > 0, F.col("__rows"))), F.lit(0)).alias("late_rows"),
        F.max("__lag").alias("__max"),
    ).select(
        "file_name",
        "period",
        "rows",
        "late_rows",
        F.when(F.col("__max").isNotNull(), F.greatest(F.col("__max"), F.lit(0))).cast("int").alias("max_lag_months"),
    )


def release_lag_job(spark: SparkSession, root: str) -> DataFrame:
    visits = type_visits(visit_log(spark, root).select("source_file", "appt_start"))
    return release_lag(visits, releases(spark, root))


RELEASE_LAG_SQL = rs.with_typed(
    ", x AS (SELECT r.file_name, r.period, v.source_file, "
    "CAST(split_part(r.period, '-', 1) AS INTEGER) * 12 + CAST(split_part(r.period, '-', 2) AS INTEGER) "
    "- (year(v.appt_start) * 12 + month(v.appt_start)) AS lag FROM releases r LEFT JOIN v ON v.source_file = r.file_name WHERE r.loaded) "
    "SELECT file_name, period, count(source_file) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows, "
    "CAST(CASE WHEN max(lag) IS NOT NULL THEN greatest(max(lag), 0) END AS INTEGER) AS max_lag_months FROM x GROUP BY file_name, period"
)

# ---------------------------------------------------------------- export

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def export_frame(typed: DataFrame) -> DataFrame:
    """The typed table rendered as text in its source formats, named by the title header, plus ``month``."""
    rendered = []
    header = HEADER_TITLE.split(",")
    for name, title in zip(VISIT_FIELDS, header):
        c = F.col(name)
        if name in APPOINTMENT_TIME_COLUMNS:
            c = format_appointment_time(c)
        elif name == ARRIVAL_TIME_COLUMN:
            c = format_arrival_time(c)
        elif name == "total_people":
            c = c.cast("string")
        rendered.append(c.alias(title))
    return typed.select(*rendered, month_text(F.col("appt_start")).alias("month"))


def export_monthly_csv(spark: SparkSession, typed: DataFrame, path: str) -> DataFrame:
    """Write headed CSV files, one ``month=yyyy-MM`` folder per month of appointment start
    (rows without a start go to the NULL partition), replacing an earlier export.

    Text is written exactly (no whitespace trimming), NULL as an empty field,
    and fields with commas or quotes are quoted with doubled inner quotes.
    Returns, per folder, the month and the rows written, counted by reading the
    written files back.
    """
    (
        export_frame(typed)
        .write.mode("overwrite")
        .partitionBy("month")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read_exported(spark, path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the load rules, keeping the ``month`` folder value."""
    read = read_visit_csv(spark, path, folders=("month",))
    # The folder of rows without a start date carries Hive's NULL partition name.
    return read.withColumn("month", F.when(F.col("month") != F.lit(NULL_PARTITION), F.col("month")))


def export_monthly_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_monthly_csv(spark, type_visits(visit_log(spark, root)), table_path(spark, "monthly_csv", root))


EXPORT_MONTHLY_CSV_SQL = rs.with_typed(
    "SELECT CASE WHEN appt_start IS NULL THEN NULL ELSE strftime(appt_start, '%Y-%m') END AS month, count(*) AS rows FROM v GROUP BY 1"
)



# ---------------------------------------------------------------- changes between releases

TRACKED_COLUMNS = ("toa", "total_people", "last_entry", "appt_start", "appt_end", "appt_cancel")


def release_changes(visits: DataFrame) -> DataFrame:
    """Per monthly file and tracked column: how many re-released records changed
    that column relative to the record's previous release.

    A record is (uin, last_name, first_name, middle_initial), NULL equal to
    NULL. Versions of a record are ordered by release date (unparseable
    earliest), then file name; exact repeats inside one file are one version.
    Only files that re-release at least one record appear.
    """
    keys = list(RECORD_KEY)
    versions = (
        visits.select(*keys, "source_file", "release_date", *TRACKED_COLUMNS)
        .distinct()
        .withColumn("__day", F.coalesce(release_day(F.col("release_date")).cast("long"), F.lit(-(10**9)).cast("long")))
    )
    w = Window.partitionBy(*keys).orderBy("__day", "source_file", *TRACKED_COLUMNS)
    with_prev = versions.select(
        "source_file",
        F.lag("source_file").over(w).alias("__prev_file"),
        *[F.col(c) for c in TRACKED_COLUMNS],
        *[F.lag(c).over(w).alias(f"__prev_{c}") for c in TRACKED_COLUMNS],
    ).where(F.col("__prev_file").isNotNull())
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), (~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))).alias("changed"))
            for c in TRACKED_COLUMNS
        ]
    )
    return (
        with_prev.select("source_file", F.explode(cells).alias("c"))
        .groupBy("source_file", F.col("c.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("rereleased"), F.count_if(F.col("c.changed")).alias("changed"))
    )


def release_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return release_changes(visit_log(spark, root))


def _release_changes_sql() -> str:
    day = "coalesce(CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(release_date, '%m/%d/%Y') END, TIMESTAMP '1000-01-01')"
    cols = ", ".join(TRACKED_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in TRACKED_COLUMNS)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in TRACKED_COLUMNS)
    unions = " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS column_name, {c} IS DISTINCT FROM p_{c} AS ch FROM x" for c in TRACKED_COLUMNS
    )
    return (
        f"WITH d AS (SELECT DISTINCT uin, last_name, first_name, middle_initial, source_file, release_date, {cols} FROM visit_log), "
        f"x AS (SELECT *, lag(source_file) OVER w AS pf, {lags} FROM d "
        f"WINDOW w AS (PARTITION BY uin, last_name, first_name, middle_initial ORDER BY {day}, source_file, {order})), "
        f"x2 AS (SELECT * FROM x WHERE pf IS NOT NULL), u AS ({unions.replace('FROM x', 'FROM x2')}) "
        "SELECT source_file, column_name, count(*) AS rereleased, count(*) FILTER (WHERE ch) AS changed FROM u GROUP BY ALL"
    )


RELEASE_CHANGES_SQL = _release_changes_sql()
