import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gatehouse.plans import ingest
from gatehouse.sources.tables import visit_log
from gatehouse.sources.visit_files import parse_visit_lines, type_visits

from .oracle import assert_same_rows

CASES = [
    (ingest.load_visit_log_job, ingest.LOAD_VISIT_LOG_SQL),
    (ingest.quarantine_bad_lines_job, ingest.QUARANTINE_BAD_LINES_SQL),
    (ingest.header_spelling_audit_job, ingest.HEADER_SPELLING_AUDIT_SQL),
    (ingest.release_row_counts_job, ingest.RELEASE_ROW_COUNTS_SQL),
    (ingest.latest_release_upsert_job, ingest.LATEST_RELEASE_UPSERT_SQL),
    (ingest.release_lag_job, ingest.RELEASE_LAG_SQL),
    (ingest.export_monthly_csv_job, ingest.EXPORT_MONTHLY_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_csv_line_rules(spark):
    # Made-up lines: a byte-order mark, CRLF, quoted comma, doubled quote, short and long rows.
    header = "Last Name,First Name,Middle Initial,UIN,BDGNBR,Access Type,TOA,POA,TOD,POD,Appointment Made Date,Appointment Start Date,Appointment End Date,Appointment Cancel Date,Total People,Last Updated By,POST,Last Entry Date,Terminal Suffix,Visitee Last Name,Visitee First Name,Meeting Location,Meeting Room,Caller Last Name,Caller First Name,CALLER_ROOM,RELEASEDATE"
    rows = [
        ("f.csv", 1, "﻿" + header + "\r"),
        ("f.csv", 2, '"POE, JR",MAX,B,U4,,VA,Jul  4 2030 12:00AM,,,,7/1/2030 8:00,7/3/2030 22:00,7/4/2030 18:00,,0,CD,P2,7/1/2030 8:00,CD,"SAY ""HI""",ALEX,ANNEX,12,KIM,LEE,7,10/31/2030\r'),
        ("f.csv", 3, "ROE,SAM"),
        ("f.csv", 4, ""),
        ("f.csv", 5, ",".join(["x"] * 30)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, text string")
    got = {r["line_no"]: r for r in parse_visit_lines(lines).collect()}
    assert sorted(got) == [2, 3, 5]
    assert got[2]["last_name"] == "POE, JR"
    assert got[2]["visitee_last_name"] == 'SAY "HI"'
    assert got[2]["release_date"] == "10/31/2030"
    assert got[2]["total_people"] == 0
    assert str(got[2]["toa"]) == "2030-07-04 00:00:00"
    assert got[3]["first_name"] == "SAM" and got[3]["uin"] is None
    assert got[5]["release_date"] == "x"
    bad = {r["line_no"]: (r["reason"], r["n_fields"]) for r in ingest.bad_lines(lines).collect()}
    assert bad == {3: ("too_few_fields", 2), 4: ("empty", 0), 5: ("too_many_fields", 30)}


def test_export_round_trip(spark, sf0001):
    typed = type_visits(visit_log(spark, sf0001))
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    counts = ingest.export_monthly_csv(spark, typed, out)
    assert counts.agg(F.sum("rows")).first()[0] == typed.count()
    back = ingest.read_exported(spark, out).drop("month")
    expected = typed.drop("source_file")
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_upsert_is_order_free(spark, sf0001):
    log = visit_log(spark, sf0001)
    files = [r[0] for r in log.select("source_file").distinct().collect()]
    one_by_one = None
    for f in reversed(sorted(files)):
        part = log.where(F.col("source_file") == f)
        one_by_one = part if one_by_one is None else ingest.merge_release(one_by_one, part)
    one_by_one = ingest.latest_per_record(one_by_one)
    at_once = ingest.latest_per_record(log)
    assert one_by_one.exceptAll(at_once).count() == 0 and at_once.exceptAll(one_by_one).count() == 0
    again = ingest.merge_release(at_once, log)
    assert again.exceptAll(at_once).count() == 0 and at_once.exceptAll(again).count() == 0


def test_release_changes(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(ingest.release_changes_job(spark, root), ingest.RELEASE_CHANGES_SQL, root)


def test_upsert_shuffles_each_row_once(spark, sf0001):
    plan = ingest.latest_per_record(visit_log(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
