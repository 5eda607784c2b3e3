"""Streaming jobs over monthly visit files as they land.

* :func:`run_visit_ingest` appends the typed rows of each newly landed file to
  the visits table exactly once; a file name that was already loaded adds
  nothing.
* :func:`run_top_visitees` keeps per-host counts in streaming state and
  rewrites the top-ten ranking after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.ranking import top_k
from gatehouse.schema import VISITEE_KEYS
from gatehouse.sources.tables import table_file
from gatehouse.sources.visit_files import parse_visit_lines
from gatehouse.streaming.feeds import (
    BATCH_COL,
    latest_per_key,
    read_batches,
    read_parquet_stream,
    run_available,
    stream_location,
    write_batch,
)

INGEST_COLUMNS = (
    "file_name", "line_no", "last_name", "first_name", "middle_initial", "uin", "toa", "appt_start", "appt_end",
    "total_people", "visitee_last_name", "visitee_first_name",
)


def run_visit_ingest(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse each batch of raw lines and append it, skipping files already loaded by earlier batches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A file delivered twice in one batch counts once, like one that comes again later.
        typed = parse_visit_lines(batch).dropDuplicates(["file_name", "line_no"])
        earlier = read_batches(session, out)
        if earlier is not None:
            loaded = earlier.where(F.col(BATCH_COL) != batch_id).select("file_name").distinct()
            typed = typed.join(loaded, "file_name", "left_anti")
        write_batch(typed, out, batch_id)

    run_available(lines.writeStream.foreachBatch(process), checkpoint)


def stream_ingest_visit_files_job(spark: SparkSession, root: str) -> DataFrame:
    source = table_file(root, "visit_lines")
    out, ck = stream_location(spark, "visit_ingest", source)
    run_visit_ingest(spark, read_parquet_stream(spark, source), out, ck)
    return spark.read.parquet(out).select(*INGEST_COLUMNS)


def host_counts_stream(lines: DataFrame) -> DataFrame:
    """Streaming per-host counts of rows with a visitor surname."""
    typed = parse_visit_lines(lines)
    return typed.groupBy(*VISITEE_KEYS).agg(F.count(F.col("last_name")).alias("n"))


def run_top_visitees(spark: SparkSession, lines: DataFrame, counts_out: str, ranking_out: str, checkpoint: str, k: int = 10) -> None:
    """Maintain host counts as a changelog and write the current top ``k`` after each batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, counts_out, batch_id)
        current = latest_per_key(session.read.parquet(counts_out), list(VISITEE_KEYS))
        write_batch(top_k(current, VISITEE_KEYS, k), ranking_out, batch_id)

    run_available(host_counts_stream(lines).writeStream.outputMode("update").foreachBatch(process), checkpoint)


def stream_top_visitees_job(spark: SparkSession, root: str) -> DataFrame:
    source = table_file(root, "visit_lines")
    out, ck = stream_location(spark, "top_visitees", source)
    ranking_out = f"{out}/ranking"
    run_top_visitees(spark, read_parquet_stream(spark, source), f"{out}/counts", ranking_out, ck)
    rankings = spark.read.parquet(ranking_out)
    last = rankings.select(F.max(BATCH_COL)).scalar()
    return rankings.where(F.col(BATCH_COL) == last).select(*VISITEE_KEYS, "n")


def _loaded_sql() -> str:
    from gatehouse.plans import answer_sql as rs

    return rs.LOADED_VISITS_SQL


STREAM_INGEST_VISIT_FILES_SQL = f"SELECT {', '.join(INGEST_COLUMNS)} FROM ({_loaded_sql()})"
STREAM_TOP_VISITEES_SQL = (
    f"SELECT visitee_first_name, visitee_last_name, count(last_name) AS n FROM ({_loaded_sql()}) GROUP BY ALL "
    "ORDER BY n DESC, visitee_first_name ASC NULLS LAST, visitee_last_name ASC NULLS LAST LIMIT 10"
)
