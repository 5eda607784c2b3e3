from gatehouse.functions.csvline import clean_line, split_fields
from gatehouse.functions.numbers import parse_count
from gatehouse.plans.history import shared_badges, visit_history_job
from gatehouse.sources.tables import read_table
from gatehouse.sources.visit_files import record_lines


def test_shared_badges_on_made_up_rows(spark):
    rows = [
        ("7", "ANN", "DOE", None, "6/1/2031 9:05"),
        ("7", "ANN", "DOE", None, "6/1/2031 9:05"),
        ("7", "ANN", "DOE", None, "12/24/2030 9:05"),
        ("7", "Ann", "DOE", None, "junk"),
        ("8", "ANN", "DOE", None, "6/1/2031 9:05"),
        ("8", None, None, None, "6/1/2031 9:05"),
        (None, "BOB", "ROE", None, "6/1/2031 9:05"),
        (None, "ANN", "DOE", None, "6/1/2031 9:05"),
    ]
    df = spark.createDataFrame(rows, "badge_number string, first_name string, last_name string, middle_initial string, appt_start string")
    got = sorted(tuple(r) for r in shared_badges(df).collect())
    assert got == [("7", "ANN", "DOE", None, ["2030-12", "2031-06"]), ("7", "Ann", "DOE", None, [])]


def test_visit_history_keeps_every_row_and_replaces_itself(spark, sf0001):
    parts = [read_table(spark, sf0001, t).count() for t in ("visit_log", "visit_archive")]
    lines = record_lines(read_table(spark, sf0001, "visit_lines")).count()
    for _ in range(2):
        table = visit_history_job(spark, sf0001)
        assert table.count() == sum(parts) + lines
    assert len(table.columns) == 28 and table.where("appt_start IS NOT NULL").groupBy("source_file").count().count() > 20


def test_text_edges(spark):
    # Made-up lines: separators used inside the splitter, line breaks after digits, two carriage returns.
    line = 'a,"b\x1f,c\x1e1""",d\x1e0'
    df = spark.createDataFrame([("12\n", line), ("12\r", "abc\r\r"), ("012", "x")], "n string, t string")
    got = df.select(parse_count("n"), split_fields(df.t), clean_line("t")).collect()
    assert [r[0] for r in got] == [None, None, 12]
    assert got[0][1] == ["a", 'b\x1f,c\x1e1"', "d\x1e0"] and got[1][2] == "abc\r"
