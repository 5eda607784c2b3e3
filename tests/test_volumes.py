"""The estimate of final volumes: error bound on the stored log, independence of later files, and a hand-made triangle."""

from pyspark.sql import functions as F

from gatehouse.functions.times import parse_appointment_time
from gatehouse.plans.versions import RECORD
from gatehouse.plans.volumes import final_volume_estimate
from gatehouse.sources.tables import releases, visit_log


def test_a_triangle_by_hand(spark):
    """Made-up records: half of each month comes a month late, and a few after two months."""
    files = {f"f{m}": f"2031-{m:02d}" for m in range(1, 6)}
    rows = [(f"U{m}-{i}", f"{m}/3/2031 9:00", f"f{m + late}") for m in range(1, 6) for i, late in enumerate([0] * 20 + [1] * 10 + [2] * 3) if m + late <= 5]
    rows += rows[:9] + [("U9", "junk", "f1"), ("U9", "1/1/2031 9:00", "unlisted"), ("old", "12/5/2030 9:00", "f1")]
    visits = spark.createDataFrame(rows, "uin string, appt_start string, source_file string").withColumns({c: F.lit("x") for c in ("last_name", "first_name", "middle_initial")})
    manifest = spark.createDataFrame(list(files.items()), "file_name string, period string")
    got = {r.month: (r.published, round(r.estimate, 9)) for r in final_volume_estimate(visits, manifest, "2031-01", "2031-06").collect()}
    assert got == {"2031-01": (20, 20), "2031-02": (20, 30), **{f"2031-0{m}": (20, 33) for m in (3, 4, 5)}, "2031-06": (0, 0)}


def published_by(visits, manifest):
    """``count(month, period)``: the month's records that first appear in a file of that period or an earlier one."""
    periods = {r.file_name: r.period for r in manifest.collect()}
    first = {}
    for *record, file, start in visits.select(*RECORD, "source_file", parse_appointment_time("appt_start")).collect():
        if start and file in periods:
            seen = (periods[file], start)
            first[tuple(record)] = min(first.get(tuple(record), seen), seen)
    return lambda month, period: sum(p <= period and f"{start:%Y-%m}" == month for p, start in first.values())


def test_error_bound_and_later_files(spark, sf001):
    visits, manifest = visit_log(spark, sf001), releases(spark, sf001)
    got = {r.month: r for r in final_volume_estimate(visits, manifest).collect()}
    assert sorted(got) == ["2030-11", "2030-12"] + [f"2031-0{m}" for m in range(1, 7)]
    count = published_by(visits, manifest)
    assert {m: r.published for m, r in got.items()} == {m: count(m, m) for m in got}
    final = {m: count(m, "9999-12") for m in sorted(got)[:5]}
    assert sum(abs(got[m].estimate - n) for m, n in final.items()) <= sum(abs(got[m].published - n) for m, n in final.items()) / 2
    early = visits.join(manifest.where("period <= '2031-01'").select(F.col("file_name").alias("source_file")), "source_file")
    for r in final_volume_estimate(early, manifest, last="2031-01").collect():
        assert r == got[r.month]
