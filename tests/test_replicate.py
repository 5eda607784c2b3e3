import pytest

from gatehouse.operators.replicate import check_replicated, replicate
from gatehouse.plans import notebook
from gatehouse.plans.notebook import report_suite, report_suite_scaled
from gatehouse.sources.tables import visit_log


def test_a_wrong_number_of_copies_fails(spark):
    rows = spark.range(5)
    check_replicated(rows, replicate(rows, 3), 3)
    with pytest.raises(Exception, match="10"):
        check_replicated(rows, replicate(rows, 2), 3)


def test_suite_on_copies_counts_each_row_as_often(spark, sf0001):
    visits = visit_log(spark, sf0001)
    once = {(r.report, r.position, r.item): r.n for r in report_suite(visits).collect()}
    twice = {(r.report, r.position, r.item): r.n for r in report_suite_scaled(visits, [2]).collect()}
    assert twice == {k: 2 * n for k, n in once.items()}


def test_suite_types_the_log_before_it_is_copied(spark, sf0001, monkeypatch):
    copied = []
    monkeypatch.setattr(notebook, "replicate", lambda df, factor: copied.append(df) or replicate(df, factor))
    report_suite_scaled(visit_log(spark, sf0001), [1, 2])
    assert [dict(df.dtypes)["toa"] for df in copied] == ["timestamp_ntz"] * 2
    assert not copied[0].storageLevel.useMemory
