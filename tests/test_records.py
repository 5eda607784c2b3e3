import pytest

from gatehouse.plans import records as rec

from .oracle import assert_same_rows

CASES = [
    (rec.type_visit_log_job, rec.TYPE_VISIT_LOG_SQL),
    (rec.parse_appointment_times_job, rec.PARSE_APPOINTMENT_TIMES_SQL),
    (rec.parse_arrival_time_job, rec.PARSE_ARRIVAL_TIME_SQL),
    (rec.visit_time_deltas_job, rec.VISIT_TIME_DELTAS_SQL),
    (rec.lateness_bins_job, rec.LATENESS_BINS_SQL),
    (rec.arrived_visits_job, rec.ARRIVED_VISITS_SQL),
    (rec.visits_to_host_job, rec.VISITS_TO_HOST_SQL),
    (rec.null_token_cleanup_job, rec.NULL_TOKEN_CLEANUP_SQL),
    (rec.visits_preview_job, rec.VISITS_PREVIEW_SQL),
    (rec.visitor_counts_job, rec.VISITOR_COUNTS_SQL),
    (rec.visitor_group_sizes_job, rec.VISITOR_GROUP_SIZES_SQL),
    (rec.visitor_ranking_job, rec.VISITOR_RANKING_SQL),
    (rec.dedupe_visit_rows_job, rec.DEDUPE_VISIT_ROWS_SQL),
    (rec.strict_time_validation_job, rec.STRICT_TIME_VALIDATION_SQL),
    (rec.data_quality_report_job, rec.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_strict_mode_fails_on_bad_time(spark):
    # Made-up rows for the test: one good and one impossible date.
    df = spark.createDataFrame(
        [("f.csv", "U1", "6/1/2031 9:05", None, None, None, None, None), ("f.csv", "U2", "2/30/2031 9:05", None, None, None, None, None)],
        "source_file string, uin string, appt_made string, appt_start string, appt_end string, appt_cancel string, last_entry string, toa string",
    )
    with pytest.raises(ValueError, match="2/30/2031"):
        rec.validate_times(df, strict=True)
