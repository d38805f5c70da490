"""Invariants of the jobs: nothing lost by a split, row counts kept, only two cells
rewritten, bonuses never lowering a pass rate, and results independent of partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark
from copiste.operators import stats
from copiste.operators.reconcile import template_positions
from copiste.plans import reports, results, rosters
from copiste.plans.batch import ExamBatch


def test_split_keeps_every_paper_once(spark, sf001):
    papers = results.parse_result_lines(spark, sf001).select("file_id", "line_no")
    split = results.results_clean_and_quarantine(spark, sf001)
    clean = split.filter(F.col("reason").isNull()).select("file_id", "line_no")
    rejected = split.filter(F.col("reason").isNotNull()).select("file_id", "line_no")
    assert_same_rows(rows_of_spark(clean.unionAll(rejected), ["file_id", "line_no"]), rows_of_spark(papers, ["file_id", "line_no"]))


def test_transfer_keeps_the_row_count(spark, sf001):
    b = ExamBatch.open(spark, sf001)
    body = b.grid.join(b.template_headers.select("file_id", "header_idx"), "file_id").filter("row_idx > header_idx")
    assert reports.transfer_grades(spark, sf001).count() == body.count()


def test_in_place_transfer_changes_two_cells_at_most(spark, sf001):
    b = ExamBatch.open(spark, sf001)
    before = {(r.file_id, r.row_idx): (list(r.cells), list(r.kinds)) for r in b.grid.collect()}
    after = reports.workbook_grade_transfer(spark, sf001).collect()
    positions = {r.file_id: (r.code_pos, r.note_pos) for r in template_positions(b.template_headers).collect()}
    assert after
    for r in after:
        cells, kinds = before[(r.file_id, r.row_idx)]
        changed = {j for j, (a, c) in enumerate(zip(cells, r.cells)) if a != c}
        changed |= {j for j, (a, c) in enumerate(zip(kinds, r.kinds)) if a != c}
        assert changed <= set(positions[r.file_id]), (r.file_id, r.row_idx, changed)


grades = st.lists(st.one_of(st.none(), st.integers(0, 84).map(lambda q: q / 4)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(grades)
def test_bonus_never_lowers_the_pass_rate(spark, values):
    clean = spark.createDataFrame([(1, g) for g in values], "exam_id long, grade double")
    rates = [r.pass_rate for r in stats.bonus_impact(clean).orderBy("bonus").collect()]
    assert rates == sorted(rates)
    base = stats.pass_counts(clean).collect()[0].pass_rate
    assert rates[0] == base


def test_partitioning_changes_no_result(spark, sf001):
    jobs = [reports.transfer_grades, results.grade_lookup, rosters.roster_list_export, reports.bonus_impact]
    before = {job.__name__: rows_of_spark(job(spark, sf001), job(spark, sf001).columns) for job in jobs}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for job in jobs:
            df = job(spark, sf001)
            assert_same_rows(rows_of_spark(df, df.columns), before[job.__name__])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
