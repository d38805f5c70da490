"""A hand-worked exam: roster list, cleaning, merge, transfer and statistics."""

from __future__ import annotations

import pytest

from copiste.plans import reports, results, rosters
from builders import golden_folder


@pytest.fixture(scope="module")
def golden(tmp_path_factory) -> str:
    return golden_folder(str(tmp_path_factory.mktemp("golden")))


def test_header_found_below_preamble(spark, golden):
    row = rosters.find_header(spark, golden).collect()[0]
    assert row.header_idx == 2 and row.preamble_rows == 2
    assert rosters.find_header_trimmed(spark, golden).collect()[0].header_idx == 2
    pre = rosters.split_preamble(spark, golden).orderBy("row_idx").collect()
    assert [r.row_idx for r in pre] == [0, 1] and pre[0].cells[0] == "Faculté des sciences"


def test_cleaning_rules(spark, golden):
    reasons = {r.line_no: r.reason for r in results.results_clean_and_quarantine(spark, golden).collect()}
    assert reasons == {1: None, 2: "unidentified", 3: None, 4: None, 5: None}
    incomplete = {r.line_no: r.reason for r in results.split_incomplete(spark, golden).collect()}
    assert incomplete == {1: None, 2: "incomplete", 3: None, 4: None, 5: "incomplete"}
    mismatch = {r.line_no: r.reason for r in results.split_code_mismatch(spark, golden).collect()}
    assert mismatch == {1: None, 2: "unidentified", 3: None, 4: None, 5: "mismatch"}


def test_merge_multiplies_repeated_codes(spark, golden):
    merged = reports.merged_gradebook(spark, golden).collect()
    assert len(merged) == 6
    assert sorted(r.grade for r in merged if r.code == "101") == [8.0, 12.0]


def test_transfer_keeps_row_count_and_erases_old_grades(spark, golden):
    got = {r.code: r.grade for r in reports.transfer_grades(spark, golden).collect()}
    assert got == {"101": 12.0, "102": 19.5, "103": None, "104": None, "105": None}
    erased = reports.overwritten_roster_grades(spark, golden).collect()
    assert [(r.code, r.old, r.grade) for r in erased] == [("104", "7", None)]


def test_workbook_transfer_rewrites_two_cells_only(spark, golden):
    rows = {r.row_idx: r for r in reports.workbook_grade_transfer(spark, golden).collect()}
    assert rows[0].cells[0] == "Faculté des sciences"
    assert rows[3].cells[:4] == ["101", "C1", "Alami", "Inès"] and rows[3].cells[7] == "12"
    assert rows[3].kinds[0] == "text" and rows[3].kinds[7] == "number"
    assert rows[6].cells[7] is None and rows[6].kinds[7] is None
    assert rows[4].cells[7] == "19.5"


def test_statistics(spark, golden):
    s = reports.exam_statistics_report(spark, golden).collect()[0]
    assert (s.total, s.present, s.unidentified, s.absent, s.pass_rate) == (5, 4, 1, 0, 50.0)
    bonus = {r.bonus: r.pass_rate for r in reports.bonus_impact(spark, golden).collect()}
    assert bonus[0.0] == 50.0 and bonus[2.0] == 75.0
    dist = {(r.bonus, r.grade): r.n for r in reports.bonus_distribution(spark, golden).collect() if r.bonus == 2.0}
    assert dist == {(2.0, 10.0): 1, (2.0, 20.0): 1, (2.0, 14.0): 1}
    att = reports.attendance_summary(spark, golden).collect()[0]
    assert (att.total_roster, att.total_merged, att.absent_roster, att.absent_merged_keep) == (5, 6, 0, 2)


def test_closing_a_batch_releases_it(spark, golden):
    from copiste.plans.batch import ExamBatch

    batch = ExamBatch.open(spark, golden)
    assert batch.papers.count() == 5
    batch.close()
    again = ExamBatch.open(spark, golden)
    assert again is not batch and again.papers.count() == 5
