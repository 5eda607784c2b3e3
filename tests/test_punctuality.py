"""Punctuality from summaries against all values, on made-up visits."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from gatehouse.plans.punctuality import host_punctuality, lateness_summaries


@pytest.mark.parametrize("points", [200, 10])
def test_ranks_are_within_the_error(spark, points):
    rng = random.Random(points)
    rows, late = [], defaultdict(list)
    for _ in range(6000):
        host = rng.choice([("H", "A"), ("H", None), ("K", "B"), (None, "C")])
        start = datetime(2031, 3, 1, 9) + timedelta(days=int(rng.triangular(0, 70, 5)))
        # One value is far more frequent than all others.
        seconds = 60 * rng.choice([0, rng.randrange(-600, 600)])
        rows.append((*host, start, None if rng.random() < 0.1 else start + timedelta(seconds=seconds)))
        if host[0] and rows[-1][3]:
            late[host, start.date()].append(seconds)
    visits = spark.createDataFrame(rows, "visitee_last_name string, visitee_first_name string, appt_start timestamp_ntz, toa timestamp_ntz")
    summaries = lateness_summaries(visits, points)
    assert all(len(r["values"]) <= points + 1 for r in summaries.collect())
    got = host_punctuality(summaries).collect()
    assert {((r.visitee_last_name, r.visitee_first_name), r.day) for r in got} == set(late) and len(got) == len(late)
    for r in got:
        host = (r.visitee_last_name, r.visitee_first_name)
        values = sorted(x for back in range(28) for x in late.get((host, r.day - timedelta(days=back)), []))
        assert r.n == len(values)
        for q, value in ((0.5, r.median), (0.9, r.p90)):
            first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
            off = max(first - q * r.n, q * r.n - last, 0)
            assert off <= max(2 * r.n / points, 1)
    assert any(d > date(2031, 4, 5) for _, d in late)
