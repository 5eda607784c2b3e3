from gatehouse.plans import estimates as est
from gatehouse.plans import answer_sql as rs

from .oracle import duckdb_rows

EXACT_VISITORS_PER_MONTH = rs.with_typed(
    "SELECT strftime(appt_start, '%Y-%m') AS month, count(DISTINCT CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL "
    "OR middle_initial IS NOT NULL THEN (first_name, last_name, middle_initial) END) AS n FROM v WHERE appt_start IS NOT NULL GROUP BY 1"
)
EXACT_VISITORS_PER_HOST = (
    "SELECT visitee_first_name, visitee_last_name, count(DISTINCT CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL "
    "OR middle_initial IS NOT NULL THEN (first_name, last_name, middle_initial) END) AS n FROM visit_log GROUP BY ALL"
)
EXACT_HOST_ROWS = "SELECT visitee_first_name, visitee_last_name, count(*) AS n FROM visit_log GROUP BY ALL"
LATENESS_VALUES = rs.with_typed(f"SELECT {rs.LATENESS_SECONDS_SQL} AS s FROM v WHERE {rs.LATENESS_SECONDS_SQL} IS NOT NULL")


def test_distinct_visitors_within_five_percent(spark, sf001):
    exact = dict(duckdb_rows(EXACT_VISITORS_PER_MONTH, sf001)[1])
    got = {r["month"]: r["visitors_estimate"] for r in est.approx_distinct_visitors_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_visitors_per_host_within_bound(spark, sf001):
    exact = {(a, b): n for a, b, n in duckdb_rows(EXACT_VISITORS_PER_HOST, sf001)[1]}
    got = {(r[0], r[1]): r[2] for r in est.approx_visitors_per_host_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_lateness_quantiles_rank_within_one_percent(spark, sf001):
    values = sorted(r[0] for r in duckdb_rows(LATENESS_VALUES, sf001)[1])
    n = len(values)
    rows = est.approx_lateness_quantiles_job(spark, sf001).collect()
    assert [r["q"] for r in rows] == list(est.QUANTILES)
    for r in rows:
        v = r["value"]
        assert v in set(values)
        lo = sum(1 for x in values if x < v) + 1
        hi = sum(1 for x in values if x <= v)
        target = r["q"] * n
        assert min(abs(target - k) for k in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_heavy_hitters(spark, sf001):
    exact = {(a, b): n for a, b, n in duckdb_rows(EXACT_HOST_ROWS, sf001)[1]}
    total = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in est.approx_top_visitees_job(spark, sf001).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.009 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total


def test_quantiles_of_nothing(spark):
    # Made-up rows for the test: nobody arrived.
    df = spark.createDataFrame([("7/4/2030 9:00", None)], "appt_start string, toa string")
    from gatehouse.sources.visit_files import type_visits

    rows = [tuple(r) for r in est.approx_lateness_quantiles(type_visits(df)).collect()]
    assert rows == [(q, None) for q in est.QUANTILES]
