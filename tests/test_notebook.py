import pytest

from gatehouse.plans import notebook as nb

from .oracle import assert_same_rows

CASES = [
    (nb.top_visitors_job, nb.TOP_VISITORS_SQL),
    (nb.top_visitees_job, nb.TOP_VISITEES_SQL),
    (nb.top_pairs_job, nb.TOP_PAIRS_SQL),
    (nb.top_visitors_of_potus_job, nb.TOP_VISITORS_OF_POTUS_SQL),
    (nb.top_visitors_rowcount_job, nb.TOP_VISITORS_ROWCOUNT_SQL),
    (nb.top_visitees_rowcount_job, nb.TOP_VISITEES_ROWCOUNT_SQL),
    (nb.top_pairs_rowcount_job, nb.TOP_PAIRS_ROWCOUNT_SQL),
    (nb.lateness_summary_job, nb.LATENESS_SUMMARY_SQL),
    (nb.duration_summary_job, nb.DURATION_SUMMARY_SQL),
    (nb.party_size_summary_job, nb.PARTY_SIZE_SUMMARY_SQL),
    (nb.lateness_histogram_job, nb.LATENESS_HISTOGRAM_SQL),
    (nb.duration_histogram_job, nb.DURATION_HISTOGRAM_SQL),
    (nb.party_size_histogram_job, nb.PARTY_SIZE_HISTOGRAM_SQL),
    (nb.lateness_histogram_wrapped_job, nb.LATENESS_HISTOGRAM_WRAPPED_SQL),
    (nb.duration_histogram_wrapped_job, nb.DURATION_HISTOGRAM_WRAPPED_SQL),
    (nb.party_size_histogram_right_closed_job, nb.PARTY_SIZE_HISTOGRAM_RIGHT_CLOSED_SQL),
    (nb.visit_count_job, nb.VISIT_COUNT_SQL),
    (nb.report_suite_job, nb.REPORT_SUITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_answer_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_rankings_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_ranking_order_is_count_then_keys(spark, sf001):
    rows = nb.top_visitors_job(spark, sf001).collect()
    counts = [r["n"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert len(rows) == 10


def test_notebook_questions_agree_with_single_reports(spark, sf001):
    from gatehouse.sources.tables import visit_log

    log = visit_log(spark, sf001)
    got = {}
    for r in nb.notebook_questions(log).collect():
        got.setdefault(r["question"], []).append((r["position"], r["item"], r["value"]))
    suite = {}
    for r in nb.report_suite(log).collect():
        suite.setdefault(r["report"], []).append((r["position"], r["item"], float(r["n"])))
    for name in suite:
        assert sorted(got[name]) == sorted(suite[name])
    potus = [(i + 1, "|".join("" if v is None else v for v in r[:3]), float(r[3])) for i, r in enumerate(nb.top_visitors_of(log, "POTUS").collect())]
    assert sorted(got["top_visitors_of_potus"]) == sorted(potus)
    for name, fn in (("lateness_summary", nb.lateness_summary), ("duration_summary", nb.duration_summary), ("party_size_summary", nb.party_size_summary)):
        a, mx, mn = fn(nb.type_visits(log)).collect()[0]
        vals = {item: v for _, item, v in got[name]}
        assert abs(vals["avg"] - a) < 1e-9 and vals["max"] == mx and vals["min"] == mn
