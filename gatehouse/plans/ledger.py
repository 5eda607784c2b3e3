"""Publishing month by month: what each file brought, and the totals that follow from the records it replaced.

A record is known by its appointment and visitor name. Files count in the order
in which the manifest publishes them, and a record's current row is the one in
the latest file that has it. Every job here works on one row for each record and file.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.times import month_text, parse_appointment_time, parse_arrival_time
from gatehouse.plans.ingest import quarantine_bad_lines
from gatehouse.plans.versions import BOOKKEEPING, RECORD
from gatehouse.schema import VISIT_LOG_COLUMNS
from gatehouse.session import shared_dir, table_path
from gatehouse.sources.tables import releases, visit_lines, visit_log
from gatehouse.sources.visit_files import bind_fields, record_lines, write_table
from gatehouse.streaming.feeds import NOTHING_WRITTEN

OTHERS = tuple(c for c in VISIT_LOG_COLUMNS if c not in RECORD)


def publication_order(manifest: DataFrame) -> DataFrame:
    """``(source_file, published)`` for each file: when it first came out, then its name."""
    published = manifest.groupBy(F.col("file_name").alias("source_file")).agg(F.min("published_at").cast("timestamp_ntz").alias("at"))
    return published.select("source_file", F.struct("at", "source_file").alias("published"))


def records_by_file(visits: DataFrame) -> DataFrame:
    """``(record key, source_file, n_rows, row)``: of several rows of a record in a file the smallest one,
    column by column in table order, NULL first."""
    parts = [x for c in OTHERS for x in (F.col(c).isNotNull().alias(f"{c}_set"), F.col(c))]
    least = visits.groupBy(*RECORD, "source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.min(F.struct(*parts)).alias("least"))
    return least.select(*RECORD, "source_file", "n_rows", F.struct(*(F.col(f"least.{c}").alias(c) for c in OTHERS)).alias("row"))


# ---------------------------------------------------------------- what each file brought


def release_ledger(spark: SparkSession, visits: DataFrame, lines: DataFrame, manifest: DataFrame, path: str) -> DataFrame:
    """Account for every line of every listed file, and write the current table and the lines set aside below ``path``.

    Returns ``(file_name, n_lines, set_aside, repeats, added, changed, unchanged)``
    for each file of the manifest; the last five add up to ``n_lines``. A record is changed
    if any column but the bookkeeping ones differs from its row in the latest earlier file that has it.
    Both tables are replaced as a whole: the same files give the same tables.
    """
    shared_dir(spark)
    order = publication_order(manifest)
    listed = lines.join(order.select(F.col("source_file").alias("file_name")), "file_name", "left_semi")
    aside = quarantine_bad_lines(spark, listed, posixpath.join(path, "set_aside"))
    good = record_lines(listed).where(~F.col("unclosed") & (F.size("fields") == len(VISIT_LOG_COLUMNS) - 1))
    raw = bind_fields(good, ["file_name"]).withColumnRenamed("file_name", "source_file")
    rows = visits.select(*VISIT_LOG_COLUMNS).unionByName(raw.select(*VISIT_LOG_COLUMNS)).join(order.select("source_file"), "source_file", "left_semi")
    by_time = Window.partitionBy(*RECORD).orderBy("published")
    content = F.struct(*(F.col(f"row.{c}").alias(c) for c in OTHERS if c not in BOOKKEEPING))
    found = records_by_file(rows).join(order, "source_file")
    seen = found.select(
        *RECORD,
        "source_file",
        "n_rows",
        "row",
        F.lag(F.lit(True)).over(by_time).isNull().alias("is_new"),
        F.lag(content).over(by_time).eqNullSafe(content).alias("is_same"),
        F.lead(F.lit(True)).over(by_time).isNull().alias("is_current"),
    ).checkpoint(eager=True)
    write_table(seen.where("is_current").select(*(F.col(c) if c in RECORD else F.col(f"row.{c}") for c in VISIT_LOG_COLUMNS)), posixpath.join(path, "current"))
    counted = seen.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum(F.col("n_rows") - 1).alias("repeats"),
        F.count_if("is_new").alias("added"),
        F.count_if(~F.col("is_new") & ~F.col("is_same")).alias("changed"),
        F.count_if(~F.col("is_new") & F.col("is_same")).alias("unchanged"),
    )
    bad = aside.groupBy("file_name").agg(F.count(F.lit(1)).alias("set_aside"))
    kinds = ["set_aside", "repeats", "added", "changed", "unchanged"]
    joined = order.select(F.col("source_file").alias("file_name")).join(counted, "file_name", "left").join(bad, "file_name", "left")
    filled = joined.select("file_name", *(F.coalesce(k, F.lit(0)).alias(k) for k in kinds))
    return filled.select("file_name", sum(F.col(k) for k in kinds).alias("n_lines"), *kinds)


def release_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return release_ledger(spark, visit_log(spark, root), visit_lines(spark, root), releases(spark, root), table_path(spark, "release_ledger", root))


# ---------------------------------------------------------------- totals kept up to date


def _stored_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """``(file_name, month, records, arrived, run)`` as kept by earlier runs; the last run that wrote a file counts."""
    try:
        written = spark.read.parquet(posixpath.join(path, "totals"))
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return None
    return written.withColumn("last", F.max("run").over(Window.partitionBy("file_name"))).where("run = last").drop("last")


def monthly_totals_by_release(spark: SparkSession, visits: DataFrame, manifest: DataFrame, path: str) -> DataFrame:
    """``(file_name, month, records, arrived)``: each month's totals after each file.

    The totals and the month of every current record are kept below ``path``. A
    run reads only files that are not in them yet: each adds its records and
    takes back what their replaced rows had counted. A file published before one that was
    already applied would change the past, so everything is then counted anew.
    """
    shared_dir(spark)
    # At most one row for each file of the manifest.
    files = [r.source_file for r in visits.select("source_file").distinct().join(publication_order(manifest), "source_file").orderBy("published").collect()]
    kept = _stored_totals(spark, path)
    runs = {} if kept is None else {r.file_name: r.run for r in kept.select("file_name", "run").distinct().collect()}
    applied = [f for f in files if f in runs]
    run = max(runs.values(), default=0) + 1
    if files != applied:
        follows = bool(applied) and files[: len(applied)] == applied
        _apply_files(spark, visits, files[len(applied) :] if follows else files, path, run, kept.where(F.col("file_name") == applied[-1]) if follows else None)
    totals = _stored_totals(spark, path)
    if totals is None:
        return spark.createDataFrame([], "file_name string, month string, records long, arrived long")
    return totals.select("file_name", "month", "records", "arrived")


def _apply_files(spark: SparkSession, visits: DataFrame, files: list[str], path: str, run: int, last: DataFrame | None) -> None:
    """Write the totals after each of ``files``, which follow the file with the totals ``last``."""
    current = posixpath.join(path, "current")
    step = F.array_position(F.array(*map(F.lit, files)), F.col("source_file")).cast("int").alias("step")
    rows = records_by_file(visits.where(F.col("source_file").isin(files)))
    month, arrived = month_text(parse_appointment_time(F.col("row.appt_start"))), parse_arrival_time(F.col("row.toa")).isNotNull()
    versions = rows.select(*RECORD, step, month.alias("month"), arrived.alias("arrived"))
    if last is not None:
        versions = versions.unionByName(spark.read.parquet(f"{current}/run={last.agg(F.max('run')).first()[0]}").withColumn("step", F.lit(0)))
    by_time = Window.partitionBy(*RECORD).orderBy("step")
    replaced = F.lag(F.struct("month", "arrived")).over(by_time).alias("replaced")
    followed = versions.select("*", replaced, F.lead("step").over(by_time).isNull().alias("is_current")).checkpoint(eager=True)
    write_table(followed.where("is_current").select(*RECORD, "month", "arrived"), f"{current}/run={run}")
    added = F.struct("month", F.lit(1).alias("records"), F.col("arrived").cast("int").alias("arrived"))
    taken = F.struct(F.col("replaced.month").alias("month"), F.lit(-1).alias("records"), (-F.col("replaced.arrived").cast("int")).alias("arrived"))
    changes = followed.where("step > 0").select("step", F.inline(F.array(added, taken))).groupBy("step", "month").agg(F.sum("records").alias("records"), F.sum("arrived").alias("arrived"))
    if last is not None:
        changes = changes.unionByName(last.select(F.lit(1).alias("step"), "month", "records", "arrived"))
    # A few rows for each file and month: a change counts in its own file and in all later ones.
    later = changes.where("month IS NOT NULL").withColumn("at", F.explode(F.sequence("step", F.lit(len(files)))))
    totals = later.groupBy("at", "month").agg(F.sum("records").alias("records"), F.sum("arrived").alias("arrived")).where("records > 0")
    named = totals.select(F.element_at(F.array(*map(F.lit, files)), F.col("at")).alias("file_name"), "month", "records", "arrived")
    write_table(named, posixpath.join(path, "totals", f"run={run}"))


def monthly_totals_by_release_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_totals_by_release(spark, visit_log(spark, root), releases(spark, root), table_path(spark, "monthly_totals", root))
