"""Physical plans of the core jobs: pruned scans, partial aggregation, no Python."""

import contextlib
import io

import pytest

from gatehouse.plans import activity as act
from gatehouse.plans import notebook as nb


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [nb.top_visitors_job, nb.top_visitees_job, nb.top_pairs_job, nb.top_visitors_of_potus_job])
def test_rankings_take_ordered_from_a_pruned_scan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all(line.count(":string") <= 5 for line in read)


def test_monthly_ranking_limits_before_the_shuffle(spark, sf001):
    text = plan_text(act.top_visitors_per_month_job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "job",
    [nb.lateness_histogram_job, nb.duration_summary_job, nb.visit_count_job, act.monthly_visit_volume_job, act.peak_on_site_job],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_potus_filter_reaches_the_scan(spark, sf001):
    text = plan_text(nb.top_visitors_of_potus_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(visitee_last_name), EqualTo(visitee_last_name,POTUS)]" in text
