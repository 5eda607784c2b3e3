"""Completed visit times against a search of all scans for every row, on made-up rows."""

import random
from datetime import datetime, timedelta

from gatehouse.plans.completion import complete_visit_times

DAY = datetime(2031, 3, 8)  # the next night is the change to daylight saving in the tests' session zone


def test_equals_a_search_of_all_scans(spark):
    rng = random.Random(5)
    minute = lambda days=4: DAY + timedelta(minutes=rng.randrange(days * 1440 // 30) * 30)
    clock = lambda t: None if t is None else f"{t:%b} {t.day:2d} {t.year} {(t.hour + 11) % 12 + 1:2d}:{t:%M%p}"
    booked = lambda t: None if t is None else f"{t.month}/{t.day}/{t.year} {t.hour}:{t:%M}"
    maybe = lambda p: minute() if rng.random() < p else None
    badges = ["1", "2", "02", None]
    visits = [(f"U{i}", rng.choice(badges), "f", maybe(0.4), maybe(0.3), maybe(0.9)) for i in range(500)]
    visits += visits[:30]
    scans = [(rng.choice(badges), rng.choice(["IN", " in", "OUT", "out ", "x", None]), minute(5)) for _ in range(150)]
    scans += scans[:20]

    def expected(uin, badge, file, toa, tod, start):
        own = [(d.strip().upper(), t) for b, d, t in scans if b == badge and b is not None and d]
        entry = min((t for d, t in own if d == "IN" and start and t.date() == start.date()), default=None)
        arrived = toa or entry
        leave = max((t for d, t in own if d == "OUT" and arrived and arrived < t <= arrived + timedelta(hours=24)), default=None)
        source = lambda logged, found: "log" if logged else "gate" if found else None
        return uin, badge, file, arrived, source(toa, entry), tod or leave, source(tod, leave)

    log = spark.createDataFrame(
        [(u, b, f, clock(toa), clock(tod) or "??", booked(start)) for u, b, f, toa, tod, start in visits],
        "uin string, badge_number string, source_file string, toa string, tod string, appt_start string",
    )
    feed = spark.createDataFrame(scans, "badge_number string, direction string, scanned_at timestamp_ntz")
    key = lambda r: [str(x) for x in r]
    got = sorted((tuple(r) for r in complete_visit_times(log, feed).collect()), key=key)
    assert got == sorted((expected(*v) for v in visits), key=key)
    assert {"log", "gate", None} == {r[4] for r in got} == {r[6] for r in got}
