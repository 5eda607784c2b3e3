"""The release ledger and the monthly totals against a replay of the files one by one."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gatehouse.functions.times import month_text, parse_appointment_time, parse_arrival_time
from gatehouse.plans.ledger import monthly_totals_by_release, release_ledger
from gatehouse.schema import HEADER_TITLE, VISIT_LOG_COLUMNS
from gatehouse.sources.tables import releases, visit_lines, visit_log

RECORD = ("uin", "last_name", "first_name", "middle_initial")


def in_order(manifest):
    """Listed files by their first publication, then by name."""
    first = {}
    for r in manifest.collect():
        first[r.file_name] = min(first.get(r.file_name, r.published_at), r.published_at)
    return sorted(first, key=lambda f: (first[f], f))


def replay(rows, files):
    """For each file its records: (record, row, number of rows); the smallest row counts, column by column, NULL first."""
    by_file = defaultdict(lambda: defaultdict(list))
    for r in rows:
        by_file[r["source_file"]][tuple(r[c] for c in RECORD)].append(r)
    least = lambda r: [(r[c] is not None, r[c] or "") for c in VISIT_LOG_COLUMNS if c not in RECORD]
    for f in files:
        yield f, [(record, min(own, key=least), len(own)) for record, own in by_file[f].items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_equals_a_replay(spark, tmp_path, folder, sf0001, odd_dir):
    root = odd_dir if folder == "odd" else sf0001
    visits, manifest = visit_log(spark, root), releases(spark, root)
    no_lines = visit_lines(spark, root).where("false")
    path = str(tmp_path / "ledger")
    got = {r.file_name: tuple(r)[1:] for r in release_ledger(spark, visits, no_lines, manifest, path).collect()}
    current, want = {}, {}
    for f, records in replay([r.asDict() for r in visits.collect()], in_order(manifest)):
        kinds = Counter(repeats=sum(n - 1 for *_, n in records))
        for record, row, _ in records:
            before = current.get(record)
            same = before and all(before[c] == row[c] for c in VISIT_LOG_COLUMNS if c not in ("last_entry", "release_date", "source_file"))
            kinds["unchanged" if same else "changed" if before else "added"] += 1
            current[record] = row
        want[f] = (sum(kinds.values()), 0, *(kinds[k] for k in ("repeats", "added", "changed", "unchanged")))
    assert got == want and sum(w[4] for w in want.values()) > 0
    table = spark.read.parquet(f"{path}/current")
    assert table.columns == list(VISIT_LOG_COLUMNS)
    key = lambda r: [str(r[c]) for c in VISIT_LOG_COLUMNS]
    assert sorted((r.asDict() for r in table.collect()), key=key) == sorted(current.values(), key=key)


def test_every_raw_line_is_accounted_for(spark, tmp_path):
    """Made-up lines: a header, a good record, its repeat, a short line, an empty one and an open quote."""
    good = ",".join(["ROE", "ANN", "", "U1", *[""] * 23])
    lines = [HEADER_TITLE, good, good + "\r", "a,b", "", good.replace("ANN", '"ANN'), good.replace("ANN", "BO")]
    again = [HEADER_TITLE, good.replace("U1,,", "U1,7,"), good.replace("ANN", "BO")]
    rows = [("f", i, t) for i, t in enumerate(lines)] + [("g", i, t) for i, t in enumerate(again)] + [("unlisted", 1, good)]
    raw = spark.createDataFrame(rows, "file_name string, line_no long, text string")
    manifest = spark.createDataFrame([("f", 1), ("g", 2), ("none", 3)], "file_name string, at long").withColumn("published_at", F.timestamp_seconds("at"))
    log = spark.createDataFrame([], ", ".join(f"{c} string" for c in VISIT_LOG_COLUMNS))
    for _ in range(2):  # the same files again change nothing
        got = {tuple(r) for r in release_ledger(spark, log, raw, manifest, str(tmp_path)).collect()}
        assert got == {("f", 6, 3, 1, 2, 0, 0), ("g", 2, 0, 0, 0, 1, 1), ("none", 0, 0, 0, 0, 0, 0)}
        assert {(r.first_name, r.badge_number, r.source_file) for r in spark.read.parquet(f"{tmp_path}/current").collect()} == {("ANN", "7", "g"), ("BO", None, "g")}
        assert sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/set_aside").collect()) == ["empty", "too_few_fields", "unclosed_quote"]


def test_totals_equal_a_recount_in_any_number_of_runs(spark, tmp_path, sf0001):
    visits, manifest = visit_log(spark, sf0001), releases(spark, sf0001)
    typed = visits.withColumns({"m": month_text(parse_appointment_time("appt_start")), "t": parse_arrival_time("toa")})
    files = [f for f in in_order(manifest) if visits.where(F.col("source_file") == f).count()]
    current, want = {}, set()
    for f, records in replay([r.asDict() for r in typed.collect()], files):
        current |= {record: row for record, row, _ in records}
        months = Counter(r["m"] for r in current.values() if r["m"])
        arrived = Counter(r["m"] for r in current.values() if r["m"] and r["t"])
        want |= {(f, m, n, arrived[m]) for m, n in months.items()}

    def run(name, some):
        return {tuple(r) for r in monthly_totals_by_release(spark, visits.where(F.col("source_file").isin(some)), manifest, str(tmp_path / name)).collect()}

    assert run("once", files) == want
    for some in (files[:3], files[:3], files[:4], files):  # file by file, and one run that brings nothing new
        assert run("grown", some) == {w for w in want if w[0] in some}
    late = [files[0], *files[2:5]]
    run("late", late)
    assert run("late", files[:5]) == {w for w in want if w[0] in files[:5]}
