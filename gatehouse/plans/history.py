"""Jobs over all years of visit records: the loaded log, the year before it, and new raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.times import month_text, parse_appointment_time
from gatehouse.plans.activity import any_present
from gatehouse.schema import VISITOR_KEYS
from gatehouse.session import table_path
from gatehouse.sources.tables import read_table, visit_lines, visit_log
from gatehouse.sources.visit_files import parse_visit_lines, type_visits, union_positional, write_table


def shared_badges(visits: DataFrame) -> DataFrame:
    """Badge numbers carried under more than one visitor name, one row per badge
    and name with the months of appointment start in which it was carried.

    Names and numbers are compared exactly. Rows are first reduced to the
    distinct names and months of a badge, so a badge with many rows is small.
    """
    carried = visits.where(F.col("badge_number").isNotNull() & any_present(VISITOR_KEYS))
    months = F.array_sort(F.collect_set(month_text("start")))
    by_name = carried.withColumn("start", parse_appointment_time("appt_start")).groupBy("badge_number", *VISITOR_KEYS).agg(months.alias("months"))
    shared = by_name.groupBy(F.col("badge_number").alias("__badge")).agg(F.count(F.lit(1)).alias("__names")).where("__names > 1")
    return by_name.join(shared, F.col("badge_number") == F.col("__badge"), "left_semi")


def shared_badges_job(spark: SparkSession, root: str) -> DataFrame:
    needed = ["badge_number", *VISITOR_KEYS, "appt_start"]
    return shared_badges(union_positional([visit_log(spark, root), read_table(spark, root, "visit_archive")]).select(*needed))


def visit_history(spark: SparkSession, loaded: DataFrame, archive: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write one typed table of the loaded log, the archive and the new raw lines at ``path``, replacing an earlier one.

    The archive's columns are bound by position. Every row stays, repeated ones too.
    """
    typed = type_visits(union_positional([loaded, archive]))
    new = parse_visit_lines(lines).withColumnRenamed("file_name", "source_file").select(*typed.columns)
    write_table(typed.unionByName(new), path)
    return spark.read.schema(typed.schema).parquet(path)


def visit_history_job(spark: SparkSession, root: str) -> DataFrame:
    archive = read_table(spark, root, "visit_archive")
    return visit_history(spark, visit_log(spark, root), archive, visit_lines(spark, root), table_path(spark, "visit_history", root))
