import pytest

from gatehouse.plans import timing
from gatehouse.plans.notebook import report_suite
from gatehouse.schema import HEADER_TITLE, HEADER_UPPER
from gatehouse.sources.visit_files import read_visit_csv


@pytest.fixture
def files(tmp_path):
    """Two monthly files with made-up records."""
    record = '"ROE, JR",ANN,,U{n},17,VA,7/1/2031 9:05,G1,,,6/1/2031 9:00,7/1/2031 9:00,7/1/2031 10:00,,{n},,G1,,,POTUS,,WH,,,,,8/1/2031'
    for i, header in enumerate((HEADER_UPPER, HEADER_TITLE)):
        (tmp_path / f"{i}.csv").write_text("\n".join([header, *(record.format(n=n) for n in range(3 + i))]) + "\n")
    return str(tmp_path)


def test_counts_grow_with_the_copies_and_the_cache_is_released(spark, files):
    rows = timing.timing_study(spark, files, factors=(1, 3), runs=2).collect()
    counted = sum(r.n for r in report_suite(read_visit_csv(spark, files)).collect())
    assert [(r.multiplier, r.n_rows, r.counted, r.runs) for r in rows] == [(1, 7, counted, 2), (3, 21, 3 * counted, 2)]
    assert all(r.avg_seconds > 0 for r in rows) and counted > 0
    assert not read_visit_csv(spark, files).storageLevel.useMemory


def test_the_cache_is_released_after_a_failure(spark, files):
    with pytest.raises(ValueError):
        timing.timing_study(spark, files, factors=(0,))
    assert not read_visit_csv(spark, files).storageLevel.useMemory


def test_rows_are_dealt_over_tasks_before_they_are_copied(spark, files, monkeypatch):
    parts = set()
    monkeypatch.setattr(timing, "replicate", lambda df, factor: parts.add(df.rdd.getNumPartitions()) or df)
    timing.timing_study(spark, files, factors=(1,), runs=1)
    assert parts == {int(spark.conf.get("spark.sql.shuffle.partitions"))}
