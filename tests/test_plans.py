"""Physical plans: Python only where workbooks are read or written, and windows always partitioned."""

from __future__ import annotations

import pytest

from copiste.plans import reports, results, rosters

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

RESULT_SIDE = [
    results.parse_result_lines,
    results.results_clean_and_quarantine,
    results.grade_lookup,
    results.results_preview,
    reports.pass_rate,
    reports.bonus_impact,
    reports.distinct_grades,
    reports.grade_frequency_ranking,
    reports.department_pass_rates,
    reports.anomaly_rates,
]
ROSTER_SIDE = [rosters.roster_rows, reports.transfer_grades, reports.merged_gradebook, rosters.skip_rows]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RESULT_SIDE + ROSTER_SIDE, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf001, job):
    # The roster grid is landed first, so roster jobs read a table and run no Python either.
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("job", RESULT_SIDE + ROSTER_SIDE, ids=lambda f: f.__name__)
def test_no_single_partition_exchange(spark, sf001, job):
    # A window or sort without a partition key would gather everything into one task.
    assert "SinglePartition" not in plan_text(job(spark, sf001))


def test_papers_scan_is_pruned(spark, sf001):
    text = plan_text(reports.pass_rate(spark, sf001))
    assert "ReadSchema: struct<exam_id:bigint,read_code:string,grade:double>" in text
    assert "PushedFilters: [Not(EqualNullSafe(read_code,NONE))]" in text
