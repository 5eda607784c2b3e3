"""Interval coverage and record versions, on rows made up for the tests."""

from datetime import datetime
from gatehouse.plans.versions import record_versions
from gatehouse.schema import VISIT_LOG_COLUMNS


def test_versions_begin_where_a_record_changes(spark):
    def row(file, **values):
        return tuple({"uin": "1", "last_name": "DOE", "source_file": file, **values}.get(c) for c in VISIT_LOG_COLUMNS)

    rows = [
        row("f1", toa="x", last_entry="1"),
        row("f2", toa="x", last_entry="2"),  # only bookkeeping differs
        row("f3", toa="z"),
        row("f3", toa="y"),  # the smaller one of the same file counts
        row("f4", toa="x"),
        row("unlisted", toa="w"),
        row("f4", uin=None, toa=None),
    ]
    visits = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in VISIT_LOG_COLUMNS))
    at = {f"f{i}": datetime(2031, i, 1) for i in range(1, 5)}
    manifest = spark.createDataFrame([*at.items(), ("f1", datetime(2031, 9, 1))], "file_name string, published_at timestamp_ntz")
    got = record_versions(visits, manifest).select("uin", "version", "valid_from", "valid_to", "toa").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("1", 1, at["f1"], at["f3"], "x"), ("1", 2, at["f3"], at["f4"], "y"), ("1", 3, at["f4"], None, "x"), (None, 1, at["f4"], None, None)], key=str
    )
