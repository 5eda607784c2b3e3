"""The history of each visit record over the monthly releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.operators.dedupe import first_per_key
from gatehouse.sources.tables import releases, visit_log

RECORD = ("uin", "last_name", "first_name", "middle_initial")
#: Columns that differ between releases without the record having changed.
BOOKKEEPING = ("last_entry", "release_date", "source_file")


def record_versions(visits: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per version of a record, with the time from and until which it is the valid one.

    A row is published when its file is. Rows of files missing from the
    manifest are left out. Of several rows of a record published at the same
    time the smallest counts, column by column, NULL first. A new version
    begins where anything but the bookkeeping columns changed. The window runs
    over at most one row for each record and publication time.
    """
    published = manifest.groupBy(F.col("file_name").alias("source_file")).agg(F.min("published_at").cast("timestamp_ntz").alias("published_at"))
    rows = visits.join(published, "source_file").select(*visits.columns, "published_at")
    others = [c for c in visits.columns if c not in RECORD]
    one = first_per_key(rows, [*RECORD, "published_at"], [], null_first_tiebreak=others)
    by_time = Window.partitionBy(*RECORD).orderBy("published_at")
    content = F.struct(*[c for c in others if c not in BOOKKEEPING])
    before = F.lag(content).over(by_time)
    changed = one.withColumn("__new", before.isNull() | ~before.eqNullSafe(content)).where("__new")
    return changed.select(
        *RECORD,
        F.row_number().over(by_time).alias("version"),
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(by_time).alias("valid_to"),
        "badge_number",
        "toa",
        "appt_start",
        "total_people",
    )


def record_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return record_versions(visit_log(spark, root), releases(spark, root))
