"""Properties: exact binning, distributed ranks, ANSI independence, replication scaling."""

from fractions import Fraction
from math import ceil, floor

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions.bins import bucketize
from gatehouse.operators.ordering import with_position
from gatehouse.operators.replicate import replicate
from gatehouse.plans import notebook as nb
from gatehouse.plans import records as rec
from gatehouse.sources.tables import visit_log

from .oracle import assert_same_rows


def _expected_bin(x: int, scale: int, lo: int, hi: int, bins: int, closed: str):
    v = Fraction(x, scale)
    p = (v - lo) * bins / (hi - lo)
    if closed == "left":
        if lo <= v <= hi:
            return min(floor(p), bins - 1)
        return None
    if lo < v <= hi:
        return ceil(p) - 1
    return None


@settings(max_examples=25, deadline=None)
@given(
    values=st.lists(st.integers(min_value=-200_000, max_value=200_000), min_size=1, max_size=40),
    lo=st.integers(min_value=-300, max_value=300),
    width=st.integers(min_value=1, max_value=2000),
    bins=st.integers(min_value=1, max_value=120),
    scale=st.sampled_from([1, 60]),
    closed=st.sampled_from(["left", "right"]),
)
def test_bucketize_is_exact(spark, values, lo, width, bins, scale, closed):
    hi = lo + width
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = [r[0] for r in df.select(bucketize("x", lo, hi, bins, closed, scale)).collect()]
    assert got == [_expected_bin(v, scale, lo, hi, bins, closed) for v in values]


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    ranked = with_position(df, [F.col("v").desc()], "rank").collect()
    by_rank = sorted((r["rank"], r["v"]) for r in ranked)
    assert [r for r, _ in by_rank] == list(range(1, 5001))
    assert [v for _, v in by_rank] == list(range(4999, -1, -1))


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert_same_rows(rec.type_visit_log_job(spark, sf001), rec.TYPE_VISIT_LOG_SQL, sf001)
        assert_same_rows(nb.lateness_histogram_job(spark, sf001), nb.LATENESS_HISTOGRAM_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_replication_scales_every_count(spark, sf0001):
    log = visit_log(spark, sf0001)
    once = {(r["report"], r["position"]): (r["item"], r["n"]) for r in nb.report_suite(log).collect()}
    thrice = {(r["report"], r["position"]): (r["item"], r["n"]) for r in nb.report_suite(replicate(log, 3)).collect()}
    assert set(once) == set(thrice)
    for k, (item, n) in once.items():
        assert thrice[k] == (item, 3 * n)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    log = visit_log(spark, sf0001)
    one = sorted(tuple(r) for r in nb.report_suite(log.coalesce(1)).collect())
    many = sorted(tuple(r) for r in nb.report_suite(log.repartition(7)).collect())
    assert one == many
