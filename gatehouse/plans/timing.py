"""The timing study: how the run time of the report suite grows with the log."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.replicate import check_replicated, deal_out, replicate
from gatehouse.plans.notebook import SUITE_FACTORS, report_suite
from gatehouse.sources.visit_files import load_visits


def timing_study(spark: SparkSession, paths: str | list[str], factors: tuple[int, ...] = SUITE_FACTORS, runs: int = 10) -> DataFrame:
    """Mean time of the six reports over the records of headed CSV files, copied once and more.

    Returns one row ``(multiplier, n_rows, counted, runs, avg_seconds)`` for
    each factor; ``counted`` is the sum of all counts that the reports give. The files are read and typed once,
    before any run is timed, and the cached table is released at the end, also after a failure.
    Every run computes all reports anew. A copy with a wrong number of rows,
    or runs that count differently, end the study with an error.
    """
    visits = deal_out(load_visits(spark, paths)).persist()  # files may be few or uneven
    rows = []
    try:
        report_suite(visits).collect()  # untimed: the first run also fills the cache and compiles code
        for factor in factors:
            copied = replicate(visits, factor)
            n_rows = check_replicated(visits, copied, factor)
            start, counted = time.perf_counter(), set()
            for _ in range(runs):
                counted.add(sum(r.n for r in report_suite(copied).collect()))  # at most 227 rows
            seconds = (time.perf_counter() - start) / runs
            if len(counted) > 1:
                raise AssertionError(f"runs over the same rows counted {sorted(counted)}")
            rows.append((factor, n_rows, counted.pop(), runs, seconds))
    finally:
        visits.unpersist()
    return spark.createDataFrame(rows, "multiplier int, n_rows long, counted long, runs int, avg_seconds double")
