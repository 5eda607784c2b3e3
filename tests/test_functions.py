"""Edge cases of the column functions and operators, on small rows built here."""

import datetime as dt
import os
import tempfile

import pytest

from gatehouse.functions.bins import bucketize
from gatehouse.functions.times import parse_appointment_time, parse_arrival_time, seconds_between, whole_seconds_between, wrap_day
from gatehouse.operators.ranking import count_by, top_k
from gatehouse.operators.replicate import replicate
from gatehouse.operators.stats import histogram, summarize
from gatehouse.plans import notebook as nb
from gatehouse.sources.visit_files import load_visits, read_visit_csv, union_positional

D = dt.datetime

APPOINTMENT_CASES = [
    ("6/1/2022 9:05", D(2022, 6, 1, 9, 5)),
    ("06/01/2022 09:05", D(2022, 6, 1, 9, 5)),
    ("3/12/2023 2:30", D(2023, 3, 12, 2, 30)),
    ("2/30/2023 10:00", None),
    ("6/1/2022 9:05:30", None),
    ("6/1/22 9:05", None),
    ("6/1/2022", None),
    ("6/1/2022 24:00", None),
    (" 6/1/2022 9:05", None),
    ("", None),
    (None, None),
]
ARRIVAL_CASES = [
    ("jun 1 2022 9:05am", D(2022, 6, 1, 9, 5)),
    ("Jun  1 2022  9:05AM", D(2022, 6, 1, 9, 5)),
    ("Jun 15 2022 12:00AM", D(2022, 6, 15, 0, 0)),
    ("Jun 15 2022 12:30PM", D(2022, 6, 15, 12, 30)),
    ("Jun 15 2022  1:07PM", D(2022, 6, 15, 13, 7)),
    ("Mar 12 2023  2:30AM", D(2023, 3, 12, 2, 30)),
    ("Jun 15 2022 13:07PM", None),
    ("Jun 15 2022 0:07AM", None),
    ("Feb 30 2023 1:00PM", None),
    ("6/1/2022 9:05", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_appointment_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in APPOINTMENT_CASES], "t string")
    got = [r[0] for r in df.select(parse_appointment_time("t")).collect()]
    assert got == [e for _, e in APPOINTMENT_CASES]


def test_arrival_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in ARRIVAL_CASES], "t string")
    got = [r[0] for r in df.select(parse_arrival_time("t")).collect()]
    assert got == [e for _, e in ARRIVAL_CASES]


def test_differences_ignore_daylight_saving(spark):
    df = spark.createDataFrame([("3/12/2023 1:30", "3/12/2023 3:30"), ("3/12/2023 2:30", "3/12/2023 2:25")], "a string, b string")
    secs = df.select(seconds_between(parse_appointment_time("a"), parse_appointment_time("b")).alias("s"))
    assert [r[0] for r in secs.collect()] == [7200, -300]
    assert [r[0] for r in secs.select(wrap_day("s")).collect()] == [7200, 86100]
    whole = df.select(whole_seconds_between(parse_appointment_time("a"), parse_appointment_time("b")).alias("s"))
    assert [r[0] for r in whole.collect()] == [7200, -300]


@pytest.mark.parametrize(
    "closed,expected",
    [("left", [None, 0, 33, 66, 98, None, None]), ("right", [None, None, 32, 65, 98, None, None])],
)
def test_bin_edges(spark, closed, expected):
    values = [-1, 0, 400, 800, 1200, 1201, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(bucketize("v", 0, 1200, 99, closed)).collect()]
    assert got == expected


def test_minute_bins_are_exact_on_edges(spark):
    # 400 minutes is an interior edge of 99 bins over 0..1200: exactly bin 33.
    df = spark.createDataFrame([(400 * 60,), (400 * 60 - 1,), (1200 * 60,)], "s long")
    got = [r[0] for r in df.select(bucketize("s", 0, 1200, 99, "left", scale=60)).collect()]
    assert got == [33, 32, 98]


def test_bad_bin_arguments():
    with pytest.raises(ValueError):
        bucketize("v", 10, 10, 5)
    with pytest.raises(ValueError):
        bucketize("v", 0, 10, 0)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "last_name string, first_name string, middle_initial string, v long")
    assert summarize(empty, "v").collect()[0].asDict() == {"avg_value": None, "max_value": None, "min_value": None}
    h = histogram(empty, "v", 0, 10, 5).collect()
    assert [r["n"] for r in h] == [0] * 5 and [r["bin"] for r in h] == list(range(5))
    assert nb.top_visitors(empty).count() == 0


def test_top_k_none_sorts_everything(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), (None, "z")], "k string, last_name string")
    rows = top_k(count_by(df, ["k"]), ["k"], None).collect()
    assert [(r["k"], r["n"]) for r in rows] == [("b", 2), ("a", 1), (None, 1)]


def test_replicate(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    assert replicate(df, 3).count() == 9
    assert replicate(df, 1).count() == 3
    with pytest.raises(ValueError):
        replicate(df, 0)


def test_union_positional_keeps_first_names(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, "y")], "other int, label string")
    u = union_positional([a, b])
    assert u.columns == ["id", "name"] and sorted(r[0] for r in u.collect()) == [1, 2]


# Two made-up monthly files with the two header spellings (invented names and values).
UPPER_FILE = """Last Name,First Name,Middle Initial,UIN,BDGNBR,Access Type,TOA,POA,TOD,POD,Appointment Made Date,Appointment Start Date,Appointment End Date,Appointment Cancel Date,Total People,Last Updated By,POST,Last Entry Date,Terminal Suffix,Visitee Last Name,Visitee First Name,Meeting Location,Meeting Room,Caller Last Name,Caller First Name,CALLER_ROOM,RELEASEDATE
DOE,JANE,A,U1,101,VA,Jun  1 2022  9:05AM,,,,5/30/2022 8:00,6/1/2022 9:00,6/1/2022 10:00,,1,AB,P1,5/30/2022 8:00,AB,POTUS,,MAIN,EAST,KIM,LEE,,9/30/2022
DOE,JANE,A,U2,,VA,Jun 15 2022  1:07PM,,,,6/10/2022 8:00,6/15/2022 13:30,6/15/2022 20:10,,200,AB,P1,6/10/2022 8:00,AB,POTUS,,MAIN,EAST,KIM,LEE,,9/30/2022
ROE,SAM,,U3,,VA,,,,,6/10/2022 8:00,6/20/2022 0:00,6/21/2022 1:00,6/19/2022 17:45,201,AB,P1,6/19/2022 17:45,AB,SMITH,ALEX,ANNEX,12,KIM,LEE,,9/30/2022
"""
TITLE_FILE = """Last Name,First Name,Middle Initial,UIN,BDGNBR,Access Type,TOA,POA,TOD,POD,Appointment Made Date,Appointment Start Date,Appointment End Date,Appointment Cancel Date,Total People,Last Updated By,POST,Last Entry Date,Terminal Suffix,Visitee Last Name,Visitee First Name,Meeting Location,Meeting Room,Caller Last Name,Caller First Name,Caller Room,Release Date
"POE, JR",MAX,B,U4,,VA,Jul  4 2022 12:00AM,,,,7/1/2022 8:00,7/3/2022 22:00,7/4/2022 18:00,,0,CD,P2,7/1/2022 8:00,CD,SMITH,ALEX,ANNEX,12,KIM,LEE,7,10/31/2022
,PAT,C,U5,,VA,junk,,,,7/1/2022 8:00,7/5/2022 9:00,7/5/2022 8:30,,,CD,P2,7/1/2022 8:00,CD,SMITH,ALEX,ANNEX,12,KIM,LEE,7,10/31/2022
NA,KAI,D,U6,,VA,Jul 10 2022 12:30PM,,,,7/1/2022 8:00,7/10/2022 12:30,2/30/2023 10:00,,many,CD,P2,7/1/2022 8:00,CD,,,ANNEX,12,KIM,LEE,7,10/31/2022
"""


@pytest.fixture(scope="module")
def golden(spark):
    d = tempfile.mkdtemp(prefix="golden-")
    for name, text in (("a.csv", UPPER_FILE), ("b.csv", TITLE_FILE)):
        with open(os.path.join(d, name), "w") as f:
            f.write(text)
    return read_visit_csv(spark, os.path.join(d, "*.csv"))


def test_golden_rankings(golden):
    top = [tuple(r) for r in nb.top_visitors(golden).collect()]
    assert top == [("JANE", "DOE", "A", 2), ("KAI", "NA", "D", 1), ("MAX", "POE, JR", "B", 1), ("SAM", "ROE", None, 1), ("PAT", None, "C", 0)]
    hosts = [tuple(r) for r in nb.top_visitees(golden).collect()]
    assert hosts == [("ALEX", "SMITH", 2), (None, "POTUS", 2), (None, None, 1)]
    potus = [tuple(r) for r in nb.top_visitors_of(golden, "POTUS").collect()]
    assert potus == [("JANE", "A", "DOE", 2)]


def test_golden_summaries_and_bins(golden):
    assert tuple(nb.lateness_summary(golden).collect()[0]) == (1530.0, 7200, -1380)
    assert tuple(nb.duration_summary(golden).collect()[0]) == (37560.0, 90000, -1800)
    assert tuple(nb.party_size_summary(golden).collect()[0]) == (100.5, 201, 0)

    def nonempty(h):
        return {r["bin"]: r["n"] for r in h.collect() if r["n"]}

    assert nonempty(nb.lateness_histogram(golden)) == {13: 1, 19: 1, 20: 1, 48: 1}
    assert nonempty(nb.duration_histogram(golden)) == {4: 1, 33: 1, 98: 1}
    assert nonempty(nb.party_size_histogram(golden)) == {0: 2, 48: 1}


def test_golden_alternative_rules(golden):
    hosts = [tuple(r) for r in nb.top_visitees(golden, count_col=None, drop_null_keys=True).collect()]
    assert hosts == [("ALEX", "SMITH", 3)]

    def nonempty(h):
        return {r["bin"]: r["n"] for r in h.collect() if r["n"]}

    assert nonempty(nb.lateness_histogram(golden, closed="right", wrap=True)) == {19: 1, 20: 1, 48: 1}
    assert nonempty(nb.duration_histogram(golden, closed="right", wrap=True)) == {4: 2, 32: 1, 98: 1}
    assert nonempty(nb.party_size_histogram(golden, closed="right")) == {0: 1, 48: 1}


def test_cached_load(spark, golden):
    d = tempfile.mkdtemp(prefix="golden-cache-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write(UPPER_FILE)
    df = load_visits(spark, d, cache=True)
    assert df.is_cached and df.count() == 3
    df.unpersist()


def test_strict_parsing_fails_on_bad_text(spark):
    from gatehouse.functions.times import parse_times

    good = spark.createDataFrame([("6/1/2022 9:05", "Jun  1 2022  9:05AM"), (None, None)], "appt_start string, toa string")
    rows = parse_times(good, ["appt_start"], ["toa"], strict_mode=True).collect()
    assert rows[0]["appt_start"] == D(2022, 6, 1, 9, 5) and rows[1]["toa"] is None
    bad = spark.createDataFrame([("2/30/2023 10:00", None)], "appt_start string, toa string")
    with pytest.raises(Exception, match="unparseable appt_start"):
        parse_times(bad, ["appt_start"], ["toa"], strict_mode=True).collect()
    lenient = parse_times(bad, ["appt_start"], ["toa"]).collect()
    assert lenient[0]["appt_start"] is None


def test_typing_twice_changes_nothing(spark, golden):
    from gatehouse.sources.visit_files import type_visits

    again = type_visits(golden)
    assert again.dtypes == golden.dtypes
    assert again.exceptAll(golden).count() == 0
    assert sorted(nb.report_suite(golden).collect()) == sorted(nb.report_suite(again).collect())
