"""Jobs about visitors against brute force, on made-up records."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from gatehouse.plans import visitors
from gatehouse.schema import VISIT_FIELDS

COLUMNS = ["last_name", "first_name", "middle_initial", "uin", "appt_start", "visitee_last_name", "visitee_first_name"]


def log(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def records(seed, n=900, people=40, appointments=120):
    rng = random.Random(seed)
    names = [(rng.choice(["ROE", "DOE", "Poe", None, "É"]), rng.choice(["ANN", "BO", None]), rng.choice([None, "A", "B"])) for _ in range(people)]
    hosts = [("H", None), ("H", "I"), ("K", "L"), (None, "M"), ("N", "")]
    start = lambda: rng.choice(["junk", None]) if rng.random() < 0.1 else f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/2031 {rng.randint(8, 17)}:00"
    rows = [(*rng.choice(names), f"U{rng.randrange(appointments)}", start(), *rng.choice(hosts)) for _ in range(n)]
    return rows + rows[:50]


def by_code_point(name):
    return tuple((x is not None, x or "") for x in name)


@pytest.mark.parametrize("block", [2, 64])
def test_companions(spark, block):
    rows = records(1, people=25) + [(f"T{i}", None, None, f"U{u}", None, None, None) for i in range(40) for u in (1, 2, 3)[: 2 + i % 2]]
    parties = defaultdict(set)
    for last, first, middle, uin, *_ in rows:
        if last is not None:
            parties[uin].add((last, first, middle))
    shared = Counter(tuple(sorted(p, key=by_code_point)) for party in parties.values() for p in combinations(party, 2))
    want = {(*a, *b, n) for (a, b), n in shared.items() if n >= 3}
    got = [tuple(r) for r in visitors.visitor_companions(log(spark, rows), block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_companions_are_counted_where_they_are_paired(spark):
    plan = visitors.visitor_companions(log(spark, records(2, n=200)))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(x#\d+L, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\(\w+#\d+L?, \w+#\d+L?, \d+\), ENSURE_REQUIREMENTS.*\n.*HashAggregate\(.*partial_count", plan)


def one_typing_error(a, b):
    letters = set(a + b)
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + j :] for i in range(len(a) + 1) for j in (0, 1) for c in letters}
    return a != b and b in made | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_misspelt_names(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("ABÉ") for _ in range(rng.randint(1, 5)))
    rows = [(rng.choice([word(), word().lower(), f" {word()} "]), word(), None, rng.choice([f"U{rng.randrange(60)}", None]), None, None, None) for _ in range(700)]
    rows += [("  ", "ANN", None, "U1", None, None, None), ("ROE", None, None, "U1", None, None, None), *rows[:40]]
    count = defaultdict(set)
    for last, first, _, uin, *_ in rows:
        if last.strip() and first:
            count[last.strip().upper(), first.strip().upper()].add(uin)
    size = {name: len(uins - {None}) for name, uins in count.items()}
    want = set()
    for a, b in combinations(size, 2):
        if a[0] == b[0] and one_typing_error(a[1], b[1]) or a[1] == b[1] and one_typing_error(a[0], b[0]):
            a, b = sorted((a, b), key=lambda name: (-size[name], name))
            want.add((*a, *b, size[a], size[b]))
    got = [tuple(r) for r in visitors.misspelt_visitors(log(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def parsed(text):
    if text in (None, "junk"):
        return None
    day, hour = text.split(" ")
    m, d, y = map(int, day.split("/"))
    return date(y, m, d), int(hour.split(":")[0])


def test_return_curve(spark):
    rows = records(3, n=400, people=150, appointments=600)
    days = defaultdict(dict)
    for last, first, middle, uin, start, *_ in rows:
        if last is not None and parsed(start):
            own = days[last, first, middle]
            own[uin] = min(own.get(uin, date.max), parsed(start)[0])
    end = max(d for own in days.values() for d in own.values())
    times = []
    for own in days.values():
        first, *later = sorted(own.values())
        times.append(((later[0] if later else end) - first, bool(later)))
    want, left = [], 1.0
    for day in sorted({t for t, back in times if back}):
        risk, back = sum(t >= day for t, _ in times), sum(t == day and b for t, b in times)
        left *= 1 - back / risk
        want.append((day.days, risk, back, left))
    got = sorted(tuple(r) for r in visitors.visitor_return_curve(log(spark, rows)).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want] and len(want) > 10
    assert all(math.isclose(g[3], w[3], abs_tol=1e-12) for g, w in zip(got, want))


def test_host_sequences(spark):
    rows = records(4, n=260, people=90, appointments=400)
    met = defaultdict(dict)
    for last, first, middle, _, start, host, host_first in rows:
        if last is not None and host is not None and parsed(start):
            own, name = met[last, first, middle], f"{host}|{host_first or ''}"
            own[name] = min(own.get(name, (date.max, 0)), parsed(start))
    paths = [sorted(own, key=lambda h: (own[h], h)) for own in met.values()]
    held = Counter(c for path in paths for n in range(2, len(path) + 1) for c in combinations(path, n))
    want = {(" > ".join(hosts), n) for hosts, n in held.items() if n >= 0.1 * len(paths)}
    got = [tuple(r) for r in visitors.host_sequences(log(spark, rows), least_share=0.1).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 5


def test_empty_log(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in VISIT_FIELDS))
    for job in (visitors.visitor_companions, visitors.misspelt_visitors, visitors.visitor_return_curve, visitors.host_sequences):
        assert job(empty).collect() == []
