"""Follow-up jobs on two made-up exams that started at the same time, with expected rows worked out by hand."""

from __future__ import annotations

import pytest

from builders import school_folder
from copiste.plans import followup


@pytest.fixture(scope="module")
def school(tmp_path_factory) -> str:
    return school_folder(str(tmp_path_factory.mktemp("school")))


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_missing_cells_are_named_row_by_row(spark, school):
    got = rows(followup.incomplete_row_marks(spark, school), "kind", "file_id", "row_no", "missing")
    assert got == [("results", 20, 4, ["Code", "Note"]), ("roster", 11, 4, ["Prénom"])]


def test_history_joins_the_archive_to_this_year(spark, school):
    got = rows(followup.exam_grade_history(spark, school), "code", "attempt", "grade", "failures", "exam_id", "record_id")
    assert got == [("102", 1, 7.0, 1, None, 2), ("102", 2, 15.0, 1, 1, None)]


def test_students_that_a_lost_paper_may_belong_to(spark, school):
    columns = ["file_id", "line_no", "student_code", "same_code", "one_character", "same_name", "has_paper"]
    assert rows(followup.lost_paper_candidates(spark, school), *columns) == [
        (20, 3, "102", False, True, False, True),
        (20, 3, "103", True, True, True, False),
        (20, 3, "104", False, True, False, False),
        (21, 2, "103", False, True, False, True),
    ]


def test_roster_changes_between_uploads(spark, school):
    got = rows(followup.roster_changes_between_uploads(spark, school), "old_file_id", "new_file_id", "code", "change", "last_name")
    assert got == [(10, 11, "101", "removed", "Ba"), (10, 11, "103", "added", "Gh"), (10, 11, "104", "added", "Ij")]


def test_papers_in_two_exams_at_one_time(spark, school):
    columns = ["code", "exam_a", "exam_b", "grade_a", "grade_b", "listed_a", "listed_b"]
    assert rows(followup.simultaneous_papers(spark, school), *columns) == [("102", 1, 2, 15.0, 10.0, True, False)]


def test_the_exam_that_lists_most_students_of_a_file(spark, school):
    got = {r.file_id: tuple(r)[1:] for r in followup.result_file_best_exam(spark, school).collect()}
    # Codes 102 and 109 in file 20, 102 and 103 in file 21: exam 1 lists 102, 103 and 104, exam 2 only 103.
    assert got == {20: (1, 2, 3, 1, 1, 1), 21: (2, 2, 1, 1, 1, 2)}
