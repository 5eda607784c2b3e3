import unicodedata

import pytest

from gatehouse.functions.names import fold_name_text
from gatehouse.plans import activity as act
from gatehouse.sources.tables import visit_log

from .oracle import assert_same_rows

CASES = [
    (act.monthly_visit_volume_job, act.MONTHLY_VISIT_VOLUME_SQL),
    (act.arrivals_by_hour_job, act.ARRIVALS_BY_HOUR_SQL),
    (act.weekday_load_job, act.WEEKDAY_LOAD_SQL),
    (act.no_show_rates_job, act.NO_SHOW_RATES_SQL),
    (act.cancellation_summary_job, act.CANCELLATION_SUMMARY_SQL),
    (act.lateness_by_visitee_job, act.LATENESS_BY_VISITEE_SQL),
    (act.party_size_per_appointment_job, act.PARTY_SIZE_PER_APPOINTMENT_SQL),
    (act.party_size_mismatch_job, act.PARTY_SIZE_MISMATCH_SQL),
    (act.visitee_reach_job, act.VISITEE_REACH_SQL),
    (act.booking_lead_time_histogram_job, act.BOOKING_LEAD_TIME_HISTOGRAM_SQL),
    (act.repeat_visit_gaps_job, act.REPEAT_VISIT_GAPS_SQL),
    (act.meeting_location_usage_job, act.MEETING_LOCATION_USAGE_SQL),
    (act.caller_activity_job, act.CALLER_ACTIVITY_SQL),
    (act.duration_percentiles_job, act.DURATION_PERCENTILES_SQL),
    (act.top_visitors_per_month_job, act.TOP_VISITORS_PER_MONTH_SQL),
    (act.top_visitees_per_month_job, act.TOP_VISITEES_PER_MONTH_SQL),
    (act.host_cooccurrence_job, act.HOST_COOCCURRENCE_SQL),
    (act.peak_on_site_job, act.PEAK_ON_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_fold_name_text():
    decomposed = unicodedata.normalize("NFD", "José")
    assert fold_name_text("  josé  ") == "JOSÉ"
    assert fold_name_text(decomposed) == "JOSÉ"
    assert fold_name_text("mary   ann") == "MARY ANN"
    assert fold_name_text("   ") is None
    assert fold_name_text(None) is None


def test_normalized_top_visitors_matches_brute_force(spark, sf001):
    rows = visit_log(spark, sf001).select("first_name", "last_name", "middle_initial").collect()
    counts = {}
    for r in rows:
        key = tuple(fold_name_text(v) for v in r)
        counts[key] = counts.get(key, 0) + (1 if key[1] is not None else 0)

    def order(item):
        key, n = item
        return (-n, *[(v is None, v or "") for v in key])

    expected = sorted(counts.items(), key=order)[:10]
    got = [((r[0], r[1], r[2]), r[3]) for r in act.normalized_top_visitors_job(spark, sf001).collect()]
    assert got == expected


def test_arrival_post_usage(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(act.arrival_post_usage_job(spark, root), act.ARRIVAL_POST_USAGE_SQL, root)


def test_party_size_per_appointment_without_sizes(spark):
    # Made-up rows for the test: two appointments, no usable party size.
    df = spark.createDataFrame([("U1", "many"), ("U2", None), ("U2", " 4")], "uin string, total_people string")
    from gatehouse.sources.visit_files import type_visits

    row = act.party_size_per_appointment(type_visits(df)).collect()[0].asDict()
    assert row == {"appointments": 2, "sized": None, "avg_size": None, "max_size": None, "min_size": None}


def test_host_hourly_load(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(act.host_hourly_load_job(spark, root), act.HOST_HOURLY_LOAD_SQL, root)


def test_visitor_return_rate(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(act.visitor_return_rate_job(spark, root), act.VISITOR_RETURN_RATE_SQL, root)
